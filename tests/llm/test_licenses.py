"""Test license detection against a brute-force comparison of every template with every document."""

import random

import pyarrow as pa
import pytest

from tallymine.llm import queries
from tallymine.llm.license_templates import ALL_RIGHTS_RESERVED, iter_standard_templates
from tallymine.llm.licenses import (
    ROWS_PER_BAND,
    LicenseIndex,
    compute_num_bands,
    scan_licenses,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def index():
    return LicenseIndex()


def detect_licenses(index, texts):
    return [[match[0] for match in matches] for matches in index.scan(pa.array(texts))]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.5])
def test_num_bands_is_minimal_for_false_negative_rate(similarity):
    n_bands = compute_num_bands(similarity, 1e-6)
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    assert (
        band_miss_probability**n_bands <= 1e-6 < band_miss_probability ** (n_bands - 1)
    )


def test_detects_every_template_at_any_offset(index):
    for license_id, template_text in iter_standard_templates():
        texts = [
            f"{make_random_text(n, n)} {template_text.upper()} {make_random_text(-n, 70 - n)}"
            for n in range(0, 71, 7)
        ]
        assert all(
            license_id in detected_ids for detected_ids in detect_licenses(index, texts)
        ), template_text


def test_distinguishes_similar_licenses(index):
    texts = [
        "Under CC\xa0BY‑NC 4.0.",
        "CC BY-NC-SA 4.0",
        "GNU General Public License, version 2",
        "all rights",
        "",
    ]
    assert detect_licenses(index, texts) == [
        ["CC-BY-NC-4.0"],
        ["CC-BY-NC-SA-4.0"],
        ["GPL-2.0"],
        [],
        [],
    ]
    assert detect_licenses(index, ["all rights", "reserved"]) == [[], []]


def test_edited_notices_match_iff_containment_meets_threshold():
    rng = random.Random(7)
    templates = {f"L{n}": make_random_text(n, 20 + 9 * n).split() for n in range(20)}
    texts = []
    for n, words in enumerate([*templates.values()] * 10):
        edited_words = [word if rng.random() > 0.04 else "edited" for word in words]
        texts.append(
            f"{make_random_text(500 + n, rng.randrange(300))} {' '.join(edited_words)} {make_random_text(900 + n, 50)}"
        )
    matches_per_doc = LicenseIndex(
        (name, " ".join(words)) for name, words in templates.items()
    ).scan(pa.array(texts))
    assert 50 < sum(map(bool, matches_per_doc)) < 190
    for matches, doc_shingles in zip(
        matches_per_doc, (shingles(text.split()) for text in texts), strict=True
    ):
        containment = {
            name: len(shingles(words) & doc_shingles) / len(shingles(words))
            for name, words in templates.items()
        }
        assert [match[:2] for match in matches] == [
            (name, score) for name, score in containment.items() if score >= 0.8
        ]


def test_rejects_templates_without_words():
    with pytest.raises(ValueError, match="needs a word"):
        LicenseIndex([("L", "(-)")])


def test_returns_one_row_per_edge_case_document(spark, no_documents):
    docs_with_notices = [
        (1, "© Nobody. All rights reserved. All rights reserved, or the MIT license.")
    ] * 2
    result = scan_licenses(
        make_documents_df(spark, docs_with_notices + make_edge_case_documents())
    )
    matches = [(ALL_RIGHTS_RESERVED, 1.0, 1, 3), ("MIT", 1.0, 8, 3)]
    assert rows_of(result) == sort_rows(
        [(1, matches)] * 2 + [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    )
    assert rows_of(scan_licenses(no_documents)) == []


def test_report_matches_substring_search(spark, sf_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
    }
    license_by_phrase |= {"rights reserved": ALL_RIGHTS_RESERVED, "MIT License": "MIT"}
    expected = [
        (
            doc_id,
            ",".join(
                license_by_phrase[phrase]
                for phrase in license_by_phrase
                if phrase in text
            ),
        )
        for doc_id, text in load_sample_documents(sf_dir)
    ]
    assert rows_of(
        queries.license_notices(spark, sf_dir).select("doc_id", "licenses")
    ) == sort_rows(expected)
