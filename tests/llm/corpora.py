"""Small test corpora. All texts are synthetic, and the malformed and edge-case ones are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import cycle

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\n\n  lines,\N{NO-BREAK SPACE} they'll say \x1c\x85 ",
    "ÉCOLE école 日本語。テスト \N{FISH}\N{FISH} e\N{COMBINING ACUTE ACCENT} \x00",
    "<|endoftext|> stays text",
    "ab" * 30_000,
    " ".join(f"w{number % 977}." for number in range(40_000)),
]
# The edge-case texts, plus a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "no id"),
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "clauses",
        "spans",
        "ids",
        "decoded",
        "shard",
        "slot",
        "run",
        "start",
        "length",
        "offset",
        "key",
        "row",
    ),
    *(
        "label",
        "id",
        "size",
        "node",
        "term",
        "edits",
        "block",
        "position",
        "number",
        "rank",
        "_slice",
        "a.b",
    ),
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def make_labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, label int")


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(CONFLICTING_COLUMNS, cycle([F.lit("x"), F.lit(None).cast("string")])))
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    words = (_make_word(int(vocab_size ** rng.random())) for _ in range(num_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_holdout_predictions(
    scores_df: DataFrame, data_dir: str, label_column: str
) -> list[tuple[int, int]]:
    """Return a (label, prediction) pair for each labelled document in the holdout set."""
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", label_column))
    return [
        (labels[row.doc_id], row.predicted)
        for row in scores_df.filter("held_out").collect()
        if row.doc_id in labels
    ]


def split_words(text: str | None) -> Sequence[bytes]:
    return (text or "").encode().lower().split()


def _make_word(number: int) -> str:
    return "".join(
        "bdfgklmprz"[int(digit)] + "aeiou"[i % 5] for i, digit in enumerate(str(number))
    )
