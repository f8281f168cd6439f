from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import top_k
from cardpulse.llm.top_k import quantize, top_inner_products
from tests.compare import assert_rows_equal, to_sorted_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "score", F.lit("other")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_skewed_vectors(count):
    rng = np.random.default_rng(18)
    return (
        rng.normal(size=(count, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(4, 1, (count, 1))
    ).astype(int)


@pytest.mark.parametrize("block_queries, shard_candidates", [(1000, 10_000), (20, 400)])
def test_search_matches_brute_force_with_ties_and_edge_case_rows(
    spark, block_queries, shard_candidates
):
    rows = list(
        enumerate(
            [
                *make_skewed_vectors(900).tolist(),
                *[[900] * 12] * 450,
                [0] * 12,
                [],
                [5, -7],
            ]
        )
    )
    queries = [*rows[::25], *rows[-3:], (-1, [1] * 20)]
    dirty_rows = [(None, [9999] * 12), (5000, None), (5001, [9999, None]), rows[0]]
    queries_df = make_vectors_df(spark, queries + dirty_rows)
    candidates_df = make_vectors_df(spark, rows + dirty_rows)
    result_df = top_inner_products(
        queries_df,
        candidates_df,
        block_queries=block_queries,
        shard_candidates=shard_candidates,
    )
    assert_rows_equal(
        to_sorted_rows(result_df), brute_force_top_k(dict(queries).items(), rows, 5)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1])],
        [
            (1, [2**31, 1]),
            (2, [2**31, 2]),
            (3, [2**31, 3]),
            (4, [-(2**62), 0]),
            (5, [2**62, 0]),
        ],
    ],
)
def test_search_handles_fewer_than_k_candidates_and_int64_overflow(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        to_sorted_rows(top_inner_products(vectors_df, vectors_df)),
        brute_force_top_k(rows, rows, 5),
    )


def test_bounds_prune_nearly_all_inner_products(monkeypatch):
    vectors = make_skewed_vectors(20_000)
    scored_counts = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: scored_counts.append(len(args[1])) or original_products(*args),
    )
    ordered_vectors = [
        *vectors[:50],
        *vectors[np.argsort(-np.linalg.norm(vectors, axis=1))],
    ]
    ids = np.arange(len(ordered_vectors))
    batch = pa.record_batch(
        {"vec_id": ids, "vector": ordered_vectors, "is_query": ids < 50}
    )
    [result] = top_k._search_cell(top_k._Basis(np.eye(12), 4), 5, True, [batch])
    assert len(result) == 250 and sum(scored_counts) < 0.01 * 50 * len(vectors)


def test_quantize_floors_values_and_rejects_null_or_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    result = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize(F.col("embedding")))
        .collect()
    )
    assert [row[0] for row in result] == [[128, -1], None, None, None, None]
