"""Column expressions for text and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized text, to avoid name collisions with an operator's own columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in log n doubling steps instead of n array copies."""

    def step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, step
        )

    return let(values, scan)


def hash_partition_id(num_partitions: Column | int, *keys: str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed partition id from 0 to ``num_partitions`` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def all_partition_ids(num_partitions: Column | int) -> Column:
    return F.sequence(F.lit(0), F.lit(num_partitions).cast("int") - 1)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labels by hash and join them to their texts. The limit makes the broadcast safe."""
    valid_labels = labels.select("doc_id", label_column).dropna().distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), label_column).limit(
        max_examples
    )
    return select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
