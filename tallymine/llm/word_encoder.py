"""Text encoding with the ``tokenizers`` library. Words can be cached, as a lookup is far cheaper than tokenizing."""

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymine.llm.arrays import slice_by_size, split_words
from tallymine.llm.token_ids import flatten_ids

_MEMO_BYTES = 96 * 2**20
_BYTES_PER_CALL = 2**17
_ID_LIST_TYPE = pa.list_(pa.int32())
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# Up to four ASCII punctuation characters.
_TRAILING_PUNCTUATION_PATTERN = r"[!-/:-@\[-`{-~]{0,4}"


class _FastPathEncoder:
    """Calls the tokenizer's model directly for words made of Latin letters and optional trailing punctuation.

    The library spends most of its time tracking offsets through the normalizer and pre-tokenizer. This class probes
    them once for each letter inside a word and for each punctuation suffix, and caches the results. Only letters
    that are mapped independently of their context and suffixes that are split off qualify for the fast path.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        @lru_cache(maxsize=4_096)
        def encode_suffix(suffix: str) -> list[int] | None:
            first, *rest = pre_tokenize(f"a{suffix}")
            return (
                [token.id for piece in rest for token in self._tokenize(piece)]
                if first == "a"
                else None
            )

        normalized = {
            letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
        }
        letter_map = {
            raw: norm
            for raw, norm in normalized.items()
            if norm and pre_tokenize(f"a{raw}{raw}a") == [f"a{norm}{norm}a"]
        }
        self._tokenize = tokenizer.model.tokenize
        self._letters = str.maketrans(letter_map)
        self._ending_ids = encode_suffix
        pattern = f"([{''.join(letter_map)}]+)({_TRAILING_PUNCTUATION_PATTERN})"
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_supported = "a" in letter_map and not any(
            re.fullmatch(pattern, f"a{content}") for content in added_tokens
        )
        self._parse = re.compile(pattern if is_supported else "(?!)").fullmatch

    def spell(self, word: str) -> list[int] | None:
        """Return the word's token ids, or None if it does not qualify for the fast path."""
        if (
            not (match := self._parse(word))
            or (suffix_ids := self._ending_ids(match[2])) is None
        ):
            return None
        return [
            token.id for token in self._tokenize(match[1].translate(self._letters))
        ] + suffix_ids


class TextEncoder:
    """Encodes texts as token ids without adding special tokens, padding or truncating. Use one instance per task.

    Set ``by_word`` only if the tokenizer drops whitespace and never uses context across it, so that a text's ids are
    the concatenated ids of its words. Each distinct word is then encoded once and cached, up to a memory limit.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._plain_words = _FastPathEncoder(self._tokenizer) if by_word else None
        self._memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _ID_LIST_TYPE)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._plain_words is None:
            return flatten_ids(self._tokenize(texts))
        words, word_offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        ids, offsets = flatten_ids(
            self._spell(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, offsets[word_offsets]

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the given distinct words, using the cache where possible."""
        # Build the hash table on the batch, which is the smaller side, and probe it with the cache.
        batch_indices = pc.index_in(self._memo["word"], value_set=words)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            {
                "word": words.take(miss_indices),
                "ids": self._tokenize(words.take(miss_indices)),
            }
        )
        token_ids = pa.concat_arrays(
            self._memo["ids"].filter(batch_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        if self._memo.nbytes + new_entries.nbytes <= _MEMO_BYTES:
            # Append a chunk without copying. Recopying a growing array would leave the allocator holding old buffers.
            self._memo = pa.concat_tables([self._memo, new_entries])
        return token_ids.take(np.concatenate((hit_indices, miss_indices)).argsort())

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[row_slice].to_pylist()
            fast_path_ids = (
                list(map(self._plain_words.spell, batch))
                if self._plain_words
                else [None] * len(batch)
            )
            fallback_texts = [
                text
                for text, ids in zip(batch, fast_path_ids, strict=True)
                if ids is None
            ]
            encodings = iter(
                self._tokenizer.encode_batch_fast(
                    fallback_texts, add_special_tokens=False
                )
            )
            chunks.append(
                pa.array(
                    [
                        next(encodings).ids if ids is None else ids
                        for ids in fast_path_ids
                    ],
                    _ID_LIST_TYPE,
                )
            )
        return pa.concat_arrays(chunks)
