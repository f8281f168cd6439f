from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cardpulse.llm.components import connected_components
from cardpulse.llm.near_duplicates import near_duplicate_classes, remove_near_duplicates
from cardpulse.llm.scratch import Scratch
from cardpulse.llm.signatures import HammingIndex, shingle_sets
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    lowercase_ascii,
    prose,
    words,
)


def brute_force_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(lowercase_ascii(text))
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted([component[left], component[right]])
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize("block_size", [1024, 4])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_size):
    rng = random.Random(1)
    base_text = prose(rng, 120)
    chain = [prose(rng, 100)]
    long_text = prose(rng, 60_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)]
        + chain
        + [prose(rng, 40) for _ in range(30)]
    )
    texts += [chain[3].upper()] * 40 + [
        long_text,
        apply_random_edits(rng, long_text, 500),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
    ]
    rows = list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))
    rows += rows[:5]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), shingle_words=4, block_size=block_size
    )
    assert_rows_equal(to_sorted_rows(clusters_df), brute_force_clusters(rows, 4))


def test_threshold_is_inclusive_and_null_id_rows_are_kept(spark):
    rows = [
        (3, "a b c d e f g h i"),
        (2, "A b c d e f g h"),
        (1, "a b c d e f g"),
        (None, "a b c d e f g"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(to_sorted_rows(deduplicated_df, "doc_id", "text"), rows[1:])


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_rejects_index_with_low_recall_at_similarity_threshold(spark):
    assert HammingIndex().miss_probability(0.8) < 2e-5
    with pytest.raises(ValueError, match="would miss"):
        near_duplicate_classes(make_documents_df(spark, []), similarity=0.6)


@pytest.mark.parametrize(
    "index",
    [HammingIndex(4, 6, 1, 16), HammingIndex(3, 5, 2, 3), HammingIndex(5, 3, 0, 8)],
)
def test_signatures_share_key_within_radius_but_not_in_worst_case_beyond_it(
    spark, index
):
    rng = np.random.default_rng(2)
    dtype = np.uint16 if index.bits > 8 else np.uint8
    base_signature = rng.integers(2**index.bits, size=index.symbols).astype(dtype)
    worst_case = np.flatnonzero(
        np.arange(index.symbols) % index.chunk_symbols <= index.chunk_errors
    )
    within_radius = [
        worst_case[1:],
        *(rng.choice(index.symbols, index.radius, replace=False) for _ in range(200)),
    ]
    signatures = [
        base_signature ^ np.isin(np.arange(index.symbols), errors)
        for errors in [[], worst_case, *within_radius]
    ]
    signatures_df = spark.createDataFrame(
        [(n, row.tobytes()) for n, row in enumerate(signatures)],
        ["doc_id", "signature"],
    )
    keys = to_sorted_rows(index.keys(signatures_df))
    base_keys = {key for doc_id, key in keys if doc_id == 0}
    assert {doc_id for doc_id, key in keys if key in base_keys} == set(
        range(len(signatures))
    ) - {1}


def test_signature_distances_follow_binomial_distribution():
    index = HammingIndex()
    shingles = (
        np.random.default_rng(3).integers(2**63, size=(3000, 100)).astype(np.uint64)
    )
    left, right = (
        index.matrix(index.sign(list(subset)))
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.01)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)


def test_shingling_uses_ascii_only_lowercasing_and_whitespace():
    shingles = shingle_sets(pa.array(["É a", "é A", "É\tA", "É\u00a0a"]), 4)
    assert [np.array_equal(shingles[0], other) for other in shingles[1:]] == [
        False,
        True,
        False,
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(1000), 300)
    path, star = nodes[:100], nodes[100:]
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(path), *((star[0], leaf) for leaf in star[1:])]
    ]
    with Scratch(spark, "components") as scratch:
        actual = to_sorted_rows(
            connected_components(
                spark.createDataFrame(edges * 2, "node long, root long"), scratch
            )
        )
    assert_rows_equal(
        actual,
        [
            (node, min(group))
            for group in (path, star)
            for node in group
            if node != min(group)
        ],
    )
