"""Test tokenizers on handwritten cases and against character-level reference implementations on random text."""

import string
import unicodedata
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymine.functions.tokens import (
    APOSTROPHE,
    BOUNDARY,
    LOWERCASE,
    NORMALIZED,
    PLAIN,
    TOKENIZERS,
)
from tallymine.plans.bounds import create_local_dataframe

CHARACTERS = "aZ9_'’ \t\x0b\f\r\n\u00a0\u2028\x85.-\"\\éİΣ\u0301²٣語😀𝐀"


def find_matching_runs(text, predicate):
    return ["".join(run) for is_match, run in groupby(text, predicate) if is_match]


def is_word_character(character):
    return character == "_" or unicodedata.category(character)[0] in "LN"


def reference_boundary_tokens(text):
    tokens = []
    for line in text.replace("\r", "\n").split("\n"):
        segments = [
            "".join(run)
            for _, run in groupby(
                line, lambda c: c == "_" or c.isalpha() or c.isdecimal()
            )
        ]
        for i, segment in enumerate(segments):
            segment = segment.lstrip(string.whitespace) if i > 0 else segment
            tokens.append(
                segment.rstrip(string.whitespace) if i < len(segments) - 1 else segment
            )
    return [token for token in tokens if token]


def expected_tokens(text):
    apostrophe_tokens = find_matching_runs(
        text, lambda c: c == "'" or is_word_character(c)
    )
    return {
        "boundary": reference_boundary_tokens(text),
        "normalized": [
            run.lower()
            for run in find_matching_runs(
                text.replace("'", ""), lambda c: c.isascii() and c.isalnum()
            )
        ],
        "apostrophe": apostrophe_tokens,
        "lowercase": [word.lower() for word in apostrophe_tokens],
        "plain": [word.lower() for word in find_matching_runs(text, is_word_character)],
    }


@pytest.mark.parametrize(
    ("tokenizer", "cases"),
    [
        (
            BOUNDARY,
            {
                "Can't -- ; go. ": ["Can", "'", "t", "-- ;", "go", ". "],
                "  (x) ": ["  (", "x", ") "],
            },
        ),
        (
            BOUNDARY,
            {
                "   ": ["   "],
                "  a  ": ["a"],
                "snake_case 3.14": ["snake_case", "3", ".", "14"],
            },
        ),
        (
            NORMALIZED,
            {
                "Can't STOP a_b": ["cant", "stop", "a", "b"],
                "Café über": ["caf", "ber"],
                " --- ": [],
            },
        ),
        (
            APOSTROPHE,
            {"'tis the Dogs' ' it’s": ["'tis", "the", "Dogs'", "'", "it", "s"]},
        ),
        (LOWERCASE, {"Can't ÜBER ΟΔΟΣ": ["can't", "über", "οδος"]}),
        (PLAIN, {"Can't stop": ["can", "t", "stop"]}),
    ],
)
def test_tokenizer_returns_expected_tokens(spark, tokenizer, cases):
    cases = cases | {"": [], None: None}
    lines_df = create_local_dataframe(spark, zip(cases), "text string")
    assert (
        dict(lines_df.select("text", tokenizer.tokens(col("text"))).collect()) == cases
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(CHARACTERS, max_size=14), min_size=40, max_size=80))
def test_tokenizers_match_reference_on_random_text(spark, texts):
    columns = [
        tokenizer.tokens(col("text")).alias(name)
        for name, tokenizer in TOKENIZERS.items()
    ]
    rows = (
        create_local_dataframe(spark, zip(texts), "text string")
        .select(columns)
        .collect()
    )
    assert [row.asDict() for row in rows] == [expected_tokens(text) for text in texts]


def test_boundary_tokenizer_handles_long_character_runs(spark):
    text = (
        "a" * 200_000
        + " " * 200_000
        + "-" * 200_000
        + " " * 200_000
        + "b " * 50_000
        + "\n"
        + " " * 200_000
    )
    tokens = (
        create_local_dataframe(spark, [(text,)], "text string")
        .select(BOUNDARY.tokens(col("text")))
        .first()[0]
    )
    assert tokens == reference_boundary_tokens(text)
