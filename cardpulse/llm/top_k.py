"""Exact top-k search by inner product, with norm-sorted candidates and partial sums in the SVD basis.

Each task holds one block of queries and scans one shard of candidates in descending norm order. By Cauchy-Schwarz,
a query can stop early once its norm times the candidate's norm is below its k-th best score. Until then, inner
products are computed over the leading singular directions only, and the remainder is bounded by the product of the
residual norms. Only pairs that this bound cannot prune are scored exactly, using integer arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.arrays import Batches, to_numpy
from cardpulse.llm.columns import all_partition_ids, hash_partition_id
from cardpulse.llm.scratch import written
from cardpulse.session import get_parallelism

_PAIRS_PER_STEP = 1 << 20
# Upper bounds are widened by this fraction of the product of norms, which far exceeds any rounding error.
_SLACK = 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    head_energy: float = 0.85,
    block_queries: int = 1 << 15,
    shard_candidates: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Partial sums cover the
    directions that capture a ``head_energy`` fraction of the candidates' total squared norm. Neither this
    setting nor the block and shard sizes affect the result.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. Rows with a
    null id, vector or component are dropped, and the rest are deduplicated. Shorter vectors are zero-padded.
    Scores that overflow are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_candidates, dim = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_shards = math.ceil(
        max(
            n_candidates / shard_candidates,
            get_parallelism(queries.sparkSession) / n_blocks,
        )
    )

    query_blocks = queries.select(
        "*",
        F.lit(True).alias("is_query"),
        hash_partition_id(n_blocks, "vec_id").alias("block"),
    )
    candidate_shards = candidates.select(
        "*",
        F.lit(False).alias("is_query"),
        hash_partition_id(n_shards, "vec_id").alias("shard"),
    )
    partitioned_df = (
        query_blocks.withColumn("shard", F.explode(all_partition_ids(n_shards)))
        .unionByName(
            candidate_shards.withColumn("block", F.explode(all_partition_ids(n_blocks)))
        )
        .repartitionById(
            n_blocks * n_shards, F.col("block") * n_shards + F.col("shard")
        )
        .sortWithinPartitions(F.desc("is_query"), F.desc("squared_length"))
    )
    search = partial(
        _search_cell, _singular_basis(candidates, dim, head_energy), k, exclude_own_id
    )
    local_top_k_df = partitioned_df.mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_df = typed_df.where(F.forall("vector", lambda x: x.isNotNull())).distinct()
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return written(valid_df.withColumn("squared_length", squared_norm), "vectors")


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dim``. Truncated query components would only multiply zeros."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < to_numpy(vectors.value_lengths())[:, None]] = to_numpy(
        vectors.flatten()
    )
    return matrix


@dataclass(frozen=True)
class _Basis:
    """Right singular vectors as columns, by descending singular value, and the number used in partial sums."""

    rotation: np.ndarray
    head: int


def _singular_basis(candidates: DataFrame, dim: int, head_energy: float) -> _Basis:
    """Compute the SVD basis from the candidates' Gram matrix, whose size depends only on ``dim``."""

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((dim, dim))
        for batch in batches:
            rows = _to_matrix(batch["vector"], dim).astype(float)
            gram += rows.T @ rows
        yield pa.record_batch({"place": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "place long, value double"
    )
    gram_entries = (
        partial_grams.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    rotation, energies, _ = np.linalg.svd(
        to_numpy(gram_entries["value"]).reshape(dim, dim)
    )
    return _Basis(
        rotation,
        int(np.searchsorted(np.cumsum(energies), head_energy * energies.sum())) + 1,
    )


class _Vectors:
    def __init__(self, rows: pa.RecordBatch, basis: _Basis) -> None:
        self.ids = to_numpy(rows["vec_id"])
        self.exact = _to_matrix(rows["vector"], len(basis.rotation))
        rotated = self.exact.astype(float) @ basis.rotation
        self.lengths = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, basis.head :], axis=1)
        # The dot product of two such rows is an upper bound on the score: partial sum + residual bound + slack.
        self.bounding = np.column_stack(
            [rotated[:, : basis.head], residual_norms, self.lengths * math.sqrt(_SLACK)]
        )


class _TopKAccumulator:
    """Track the running top-k candidates for each query in a block."""

    def __init__(self, queries: _Vectors, k: int, exclude_own_id: bool) -> None:
        self._queries = queries
        self._k = k
        self._exclude_own_id = exclude_own_id
        self._to_beat = np.full(len(queries.ids), -np.inf)
        self._best = np.empty((3, 0), np.int64)
        self._seen = 0
        self.finished = False

    def offer(self, candidates: _Vectors) -> None:
        """Process candidates sorted by descending norm. Steps start small, as there is no pruning threshold yet."""
        queries, start = self._queries, 0
        while start < len(candidates.ids):
            active = np.flatnonzero(
                queries.lengths * candidates.lengths[start] * (1 + _SLACK)
                >= self._to_beat
            )
            if not len(active):
                self.finished = True
                return
            step = min(
                self._seen + self._k + 1, math.ceil(_PAIRS_PER_STEP / len(active))
            )
            upper_bounds = (
                queries.bounding[active] @ candidates.bounding[start : start + step].T
            )
            rows, columns = np.nonzero(upper_bounds >= self._to_beat[active, None])
            rows, columns = active[rows], start + columns
            ids = candidates.ids[columns]
            scores = _products(queries.exact, rows, candidates.exact, columns)
            is_eligible = (scores >= self._to_beat[rows]) & (
                (ids != queries.ids[rows]) | (not self._exclude_own_id)
            )
            self._merge(np.stack([rows, ids, scores])[:, is_eligible])
            start, self._seen = start + step, self._seen + step

    def _merge(self, scored_pairs: np.ndarray) -> None:
        needs_rerank = np.isin(self._best[0], scored_pairs[0])
        rows, ids, scores = merged = np.hstack(
            [self._best[:, needs_rerank], scored_pairs]
        )
        rows, _, scores = merged = merged[:, np.lexsort((ids, ~scores, rows))]
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        self._to_beat[rows[ranks == self._k]] = scores[ranks == self._k]
        self._best = np.hstack(
            [self._best[:, ~needs_rerank], merged[:, ranks <= self._k]]
        )

    def result(self) -> pa.RecordBatch:
        rows, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._queries.ids[rows], "vec_id": ids, "score": scores}
        )


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    step = math.ceil(_PAIRS_PER_STEP / left.shape[1])
    for start in range(0, len(rows), step):
        lhs = left[rows[start : start + step]]
        rhs = right[columns[start : start + step]]
        exact = np.einsum("ij,ij->i", lhs, rhs)
        approx = np.einsum("ij,ij->i", lhs, rhs, dtype=float)
        scores[start : start + step] = np.select(
            [approx > _LONG.max, approx < _LONG.min], [_LONG.max, _LONG.min], exact
        )
    return scores


def _search_cell(
    basis: _Basis, k: int, exclude_own_id: bool, batches: Batches
) -> Batches:
    queries, top_k = [], None
    for batch in batches:
        n_queries = batch["is_query"].true_count
        if n_queries:
            queries.append(batch[:n_queries])
        if queries and n_queries < len(batch):
            top_k = top_k or _TopKAccumulator(
                _Vectors(pa.concat_batches(queries), basis), k, exclude_own_id
            )
            if not top_k.finished:
                top_k.offer(_Vectors(batch[n_queries:], basis))
    if top_k:
        yield top_k.result()
