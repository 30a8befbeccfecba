"""Finding license notices in documents by MinHash retrieval and exact verification.

Texts and templates are compared by their lower-cased runs of letters and digits, in shingles of five words; a
shorter template is one shingle. A template matches where one window of the text holds ``min_containment`` of its
shingles. Templates of like length form a shelf, for which the text is cut into windows that overlap by half and are
wide enough that a whole template always fits into one. The MinHash bands of a window retrieve candidate templates,
and their containment is then counted exactly.

A matching template has a least Jaccard similarity with its window, and each shelf takes as many bands as make a
miss at that similarity rarer than ``miss_probability``. Shingles that occur in no template are left out of a
window's signature, which can only raise the similarity. Nothing is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallymine.llm.arrays import (
    Batches,
    binary_array,
    bounded,
    flat_bytes,
    run_starts,
    split_words,
)
from tallymine.llm.frames import document_id, whole_text
from tallymine.llm.license_templates import standard_templates

SHINGLE_WORDS = 5
BAND_ROWS = 2

_BATCH_BYTES = 4 * 2**20
# Lower-cases ASCII letters and makes every other ASCII sign but the digits a space.
_FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# The punctuation and spaces beyond ASCII that notices are typeset with: Latin-1 signs, dashes and quotes.
_TYPOGRAPHY = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_MATCHES = "array<struct<license: string, containment: double, first_word: bigint, n_words: bigint>>"
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "containment": "double",
        "first_word": "int64",
        "n_words": "int64",
    }
)


def notice_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts as they are compared, and the offsets of each text's words."""
    data, offsets = flat_bytes(pc.replace_substring_regex(texts, _TYPOGRAPHY, " "))
    return split_words(
        binary_array(data.tobytes().translate(_FOLDED), offsets).view(pa.string())
    )


def bands_for(similarity: float, miss_probability: float) -> int:
    """The fewest bands with which two sets of this Jaccard similarity share none at most that often."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def _shingles_at(codes: np.ndarray, starts: np.ndarray, n_words: int) -> pa.Array:
    """Each shingle as the bytes of its word codes."""
    rows = codes[starts[:, None] + np.arange(n_words)].astype(np.int32)
    return binary_array(
        rows.ravel(), np.arange(len(starts) + 1) * n_words * rows.itemsize
    )


class _Template(NamedTuple):
    license_id: str
    shingles: frozenset[int]
    n_needed: int


class _Shelf:
    """The band index of templates that span at most ``stride`` shingles. Its windows are two strides wide."""

    def __init__(
        self, stride: int, templates: Sequence[_Template], miss_probability: float
    ) -> None:
        self.stride, self._templates = stride, templates
        self._shingles = np.array(
            sorted(set().union(*(template.shingles for template in templates)))
        )
        similarity = min(
            n_needed / (2 * stride + len(shingles) - n_needed)
            for _, shingles, n_needed in templates
        )
        n_hashes = bands_for(similarity, miss_probability) * BAND_ROWS
        self._salts = np.random.default_rng(stride).integers(
            2**64, size=n_hashes, dtype=np.uint64
        )
        self._bands = defaultdict(list)
        for number, template in enumerate(templates):
            for band in self._signature(np.array(list(template.shingles))):
                self._bands[band].append(number)

    def _signature(self, shingles: np.ndarray) -> list[int]:
        """One key per band. Each hash function is the SplitMix64 finalizer under a salt of its own."""
        hashes = shingles.astype(np.uint64)[:, None] + self._salts
        hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
        return hashes.min(axis=0).reshape(-1, BAND_ROWS).sum(axis=1).tolist()

    def matches(
        self, texts: np.ndarray, places: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple]:
        """``(text, template, containment, places of its shingles)``, given where known shingles stand in texts."""
        own = np.flatnonzero(np.isin(shingles, self._shingles))
        # Window n starts at place n * stride, so every shingle lies in two.
        rows = np.tile(own, 2)
        windows = np.append(places[own] // self.stride - 1, places[own] // self.stride)
        order = np.lexsort((rows, windows, texts[rows]))
        fewest_needed = min(template.n_needed for template in self._templates)
        for window in np.split(
            rows[order], run_starts(texts[rows[order]], windows[order])[1:]
        ):
            present = set(shingles[window].tolist())
            if len(present) < fewest_needed:
                continue
            bands = self._bands.keys() & self._signature(shingles[window])
            for number in sorted(
                {number for band in bands for number in self._bands[band]}
            ):
                template = self._templates[number]
                if len(common := template.shingles & present) >= template.n_needed:
                    found_at = [
                        places[row] for row in window if shingles[row] in common
                    ]
                    yield texts[window[0]], template, len(common) / len(
                        template.shingles
                    ), found_at


class LicenseIndex:
    """Templates, given as pairs of a license and a wording, ready for retrieval. It travels with every task."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] | None = None,
        min_containment: float = 0.8,
        miss_probability: float = 1e-6,
    ) -> None:
        if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the containment and the miss probability are shares above zero"
            )
        templates = list(standard_templates() if templates is None else templates)
        words, offsets = notice_words(
            pa.array([wording for _, wording in templates], pa.string())
        )
        if not templates or not np.diff(offsets).all():
            raise ValueError("an index needs templates, and each needs a word")
        words = words.dictionary_encode()
        self._words = words.dictionary
        numbers = defaultdict(dict)
        shelves = defaultdict(list)
        for (license_id, _), codes in zip(
            templates, np.split(words.indices.to_numpy(), offsets[1:-1]), strict=True
        ):
            n_words = min(len(codes), SHINGLE_WORDS)
            known, rows = numbers[n_words], sliding_window_view(codes, n_words)
            shingles = frozenset(
                known.setdefault(row.tobytes(), len(known)) for row in rows
            )
            n_needed = math.ceil(round(min_containment * len(shingles), 9))
            shelves[n_words, 1 << (len(rows) - 1).bit_length()].append(
                _Template(license_id, shingles, n_needed)
            )
        self._shingles = {
            n_words: pa.array(list(known)) for n_words, known in numbers.items()
        }
        self._shelves = defaultdict(list)
        for (n_words, stride), shelved in shelves.items():
            self._shelves[n_words].append(_Shelf(stride, shelved, miss_probability))

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        words, offsets = notice_words(texts)
        codes = pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy()
        familiar = np.flatnonzero(codes >= 0)
        owners = np.searchsorted(offsets, familiar, side="right") - 1
        for n_words, known in self._shingles.items():
            firsts = np.arange(len(familiar) - n_words + 1)
            lasts = firsts + n_words - 1
            firsts = firsts[
                (familiar[lasts] - familiar[firsts] < n_words)
                & (owners[lasts] == owners[firsts])
            ]
            shingles = pc.index_in(
                _shingles_at(codes, familiar[firsts], n_words), value_set=known
            )
            firsts = firsts[np.flatnonzero(shingles.is_valid())]
            sightings = (
                owners[firsts],
                familiar[firsts] - offsets[owners[firsts]],
                shingles.drop_null().to_numpy(),
            )
            for shelf in self._shelves[n_words]:
                for text, template, containment, places in shelf.matches(*sightings):
                    yield text, template.license_id, containment, places[0], places[
                        -1
                    ] - places[0] + n_words

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Per text, the best match of each license: the most complete, then the first, then the longest."""
        best = [{} for _ in range(len(texts))]
        for text, *match in sorted(
            self._matches(texts), key=lambda found: (-found[2], found[3], -found[4])
        ):
            best[text].setdefault(match[0], tuple(match))
        return [sorted(matches.values()) for matches in best]


def _scan_batches(batches: Batches, index: LicenseIndex) -> Batches:
    for batch in bounded(batches, "text", _BATCH_BYTES):
        matches = pa.array(index.scan(batch["text"]), pa.list_(_MATCH))
        yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})


def scan_licenses(documents: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """``doc_id`` and ``matches`` for every row, repeated rows and null ids included.

    There is one match per ``license`` found, in order of name, with its ``containment`` and the ``first_word``
    (from 0) and ``n_words`` of the notice. A null or empty text has none. By default ``index`` holds the
    ``standard_templates``.
    """
    scan = partial(_scan_batches, index=index or LicenseIndex())
    return documents.select(document_id(), whole_text()).mapInArrow(
        scan, f"doc_id bigint, matches {_MATCHES}"
    )
