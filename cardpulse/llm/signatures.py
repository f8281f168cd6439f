"""Shingling, b-bit MinHash signatures and multi-index hashing for Hamming-distance search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    changes,
    hash64,
    window_hashes,
)
from cardpulse.llm.columns import all_partition_ids


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle. A text with no words has no shingles.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    hashes = window_hashes(padded, shingle_size)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - shingle_size + 1, np.sign(words.lengths))
    sorted_shingles = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[changes(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class HammingIndex:
    """Index over signatures of ``chunks`` x ``chunk_symbols`` MinHash values, truncated to their lowest ``bits`` bits.

    Two signatures that differ in at most :attr:`radius` symbols have, by the pigeonhole principle, a chunk
    with at most ``chunk_errors`` mismatches. Each chunk is indexed once per combination of ``chunk_errors``
    omitted symbols, so such signatures always share a key.

    With the defaults, sets with a Jaccard similarity of 0.8 fall outside the radius with probability 1 in 100,000.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks >= 1
            and 0 <= self.chunk_errors < self.chunk_symbols
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "An index needs chunks with more symbols than errors, and 1 to 16 bits per symbol"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _symbol_type(self) -> np.dtype:
        return np.dtype("<u2" if self.bits > 8 else "u1")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        n = self.symbols
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def sign(self, sets: Sequence[np.ndarray]) -> pa.BinaryArray:
        """Compute the MinHash signature of each shingle set, or null for an empty set."""
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        is_nonempty = np.diff(offsets) > 0
        values = np.concatenate(sets).astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        min_hashes = np.zeros((len(sets), self.symbols), np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        for symbol, multiplier in enumerate(
            hash64(np.arange(self.symbols)).astype(np.uint32) | 1
        ):
            min_hashes[is_nonempty, symbol] = np.minimum.reduceat(
                values * multiplier, starts
            )
        signatures = (min_hashes & (2**self.bits - 1)).astype(self._symbol_type)
        return pa.array(
            [row.tobytes() for row in signatures], pa.binary(), mask=~is_nonempty
        )

    def keys(self, signatures_df: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one (``doc_id``, ``key``) row per index key."""
        symbol_bytes = self._symbol_type.itemsize
        chunk_id = F.col("chunk")
        symbols = [
            F.substring(
                "signature",
                (chunk_id * self.chunk_symbols + pos) * symbol_bytes + 1,
                symbol_bytes,
            ).alias(f"symbol_{pos}")
            for pos in range(self.chunk_symbols)
        ]
        position_subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        keys = [
            F.xxhash64(
                chunk_id, F.lit(subset_id), *(f"symbol_{pos}" for pos in positions)
            )
            for subset_id, positions in enumerate(position_subsets)
        ]
        chunks_df = signatures_df.withColumn(
            "chunk", F.explode(all_partition_ids(self.chunks))
        ).select("doc_id", "chunk", *symbols)
        return chunks_df.select("doc_id", F.explode(F.array(*keys)).alias("key"))

    def matrix(self, signatures: pa.BinaryArray) -> np.ndarray:
        return np.frombuffer(
            b"".join(signatures.to_pylist()), self._symbol_type
        ).reshape(-1, self.symbols)

    def distances(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (
            (others != signature)
            .view(np.uint8)
            .sum(axis=1, dtype=np.min_scalar_type(self.symbols))
        )
