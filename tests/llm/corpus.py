"""Small test corpora. All of their text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tallymine.plans.bounds import create_local_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ré", "ün", "the", "ing")
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "data",
    "ids",
    "hash",
    "peers",
    "kept",
    "words",
    "start",
    "fingerprint",
    "hit_words",
)

Document = tuple[int | None, str | None]


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words in which no 5-gram is likely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, special characters, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n\r\x0b\x0c "),
        (
            903,
            "İstanbul ΣΟΦΟΣ 😀 e\u0301 \x00 a\xa0b \x1c it's 12.5% <|endoftext|> \\ \ufeff",
        ),
        (904, "\n".join(make_random_text(9_000 + line, 40) for line in range(1_000))),
        (905, make_random_text(905, 60)),
        (905, make_random_text(905, 60)),
        (906, make_random_text(906, 60)),
        (906, make_random_text(907, 60)),
        (None, make_random_text(908, 60)),
        (None, None),
        (-(2**40), "x"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with ``CONFLICTING_COLUMNS``. ``lang`` and ``source`` default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(3)
    return df.withColumns(
        {"n_chars": length("text").cast("bigint")}
        | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def load_sample_documents(sf_dir: str, table_name: str = "documents") -> list[Document]:
    """Load the first two columns of a sample table as tuples."""
    columns = pq.read_table(f"{sf_dir}/{table_name}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist(), strict=True))
