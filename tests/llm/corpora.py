"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "block",
    "spans",
    "score",
    "rate",
    "kept",
    "toxicity",
    "length",
    "n_words",
    "id",
    "stratum",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Éa\u00a0b\x1cc \U0001f600\u2003d\x00e",
    " two\nwords ",
)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns whose names collide with the operators' own."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(num_partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(rng: random.Random, num_words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(1000)}"
    return " ".join(tokens)
