"""Tests for lossless token file round trips and token ID parity with the tokenizers library."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymine.llm import queries, word_encoder
from tallymine.llm.planes import BlockLayout, PlaneReader, PlaneWriter
from tallymine.llm.token_files import Encoding, read_token_files, write_token_files
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import rows_of


def make_plane_file(pieces, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for piece in pieces:
        writer.append(np.array(piece, np.int64))
    writer.finish()
    return stream.getvalue().to_pybytes()


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_range_reads_return_written_ids(pieces, block_ids, plane_bits, data):
    ids = [token_id for piece in pieces for token_id in piece]
    reader = PlaneReader(
        pa.BufferReader(make_plane_file(pieces, BlockLayout(block_ids, plane_bits)))
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.read(0, reader.n_ids).tolist() == ids
    assert reader.read(start, stop).tolist() == ids[start:stop]


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0201, 0x0403, 0x0002])
    assert BlockLayout(plane_bits=8).to_planes(ids).tolist() == [
        [1, 3, 2],
        [2, 4, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]
    assert (
        BlockLayout(plane_bits=1).to_planes(ids).ravel().tolist()
        == [0b011, 0b110] + [0] * 7 + [0b001, 0b010] + [0] * 21
    )


def test_reader_detects_truncated_and_corrupt_files():
    file_bytes = make_plane_file([range(1_000)], BlockLayout())
    # Corrupt the file deliberately: first by truncating it, then by flipping a bit.
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(file_bytes[:-3]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(
                file_bytes[:40] + bytes([file_bytes[40] ^ 1]) + file_bytes[41:]
            )
        ).read(0, 1_000)


@pytest.mark.parametrize("memo_bytes", [0, 3_000, 2**20])
def test_word_cache_preserves_token_ids(monkeypatch, memo_bytes):
    monkeypatch.setattr(word_encoder, "_MEMO_BYTES", memo_bytes)
    encoding = Encoding.load(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE), end_id=1
    )
    encoder = word_encoder.TextEncoder(encoding.tokenizer_json, by_word=True)
    reference_encode = load_reference_encoder(queries.WORD_TOKENIZER_FILE)
    for text in [
        make_random_text(1, 80),
        "",
        make_random_text(2, 300),
        make_random_text(1, 90),
        "a \u0301b\x1c'S \u2003x\u0085y ΑΣ Σ",
    ]:
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


@pytest.mark.parametrize("added_tokens", [[], ["ing"]])
def test_plain_word_fast_path_preserves_token_ids(added_tokens):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    tokenizer.add_tokens(added_tokens)
    rng = random.Random(8)
    fragments = [*map(chr, range(0x21, 0x310)), *["ing", "The", "'s", *".,;:!?"] * 30]
    text = " ".join(
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(30_000)
    )
    ids, _ = word_encoder.TextEncoder(tokenizer.to_str(), by_word=True).encode(
        pa.array([text])
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, name, by_word, plane_bits
):
    path = tmp_path / "my tokens"
    encoding = Encoding.load(queries.get_tokenizer_path(name), 7, by_word)
    write_token_files(
        make_documents_df(spark, make_edge_case_documents()),
        str(path),
        encoding,
        BlockLayout(100, plane_bits),
    )
    # Simulate a partial file left by a task whose executor was lost.
    (path / "ids" / "shard-000000000-lost.planes").write_bytes(b"half a file")
    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    reference_encode = load_reference_encoder(name)
    expected = sort_rows(
        (doc_id, [*reference_encode(text), 7])
        for doc_id, text in make_edge_case_documents()
    )
    assert sort_rows((row.doc_id, row.ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(
    spark, tmp_path, no_documents
):
    path = str(tmp_path / "tokens")
    encoding = Encoding.load(queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE), 1)
    write_token_files(no_documents, path, encoding)
    assert rows_of(read_token_files(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, path, encoding)


def test_report_offsets_and_checksums_match_reference(spark, sf_dir):
    reference_encode = load_reference_encoder(queries.WORD_TOKENIZER_FILE)
    expected = []
    start = 0
    for doc_id, text in sorted(load_sample_documents(sf_dir)):
        ids = [*reference_encode(text), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows_of(queries.token_file_round_trip(spark, sf_dir)) == expected
