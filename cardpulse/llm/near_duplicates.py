"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Every pair within the index's radius is either verified on its full shingle sets or already known to be
connected. Pairs are never materialized, so the cost of a large duplicate cluster is roughly linear in its size:

1. Documents with identical shingle sets are deduplicated.
2. Documents that share an index key are partitioned into blocks of bounded size, keeping similar ones together.
3. Each block links its own documents (residents) with each other and with the lowest-id document for each of
   their keys (the leader). This connects nearly all of a cluster, however many blocks it spans.
4. For each key that still has several components, the documents outside the largest are compared by
   signature with all the others, and are sent as probes to each block in which they have a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_numpy,
    split_batches,
    iter_sorted_groups,
)
from cardpulse.llm.columns import all_partition_ids, hash_partition_id, select_texts
from cardpulse.llm.components import connected_components
from cardpulse.llm.scratch import Scratch, written
from cardpulse.llm.signatures import HammingIndex, shingle_sets
from cardpulse.session import get_parallelism

MAX_MISS_PROBABILITY = 0.01

# Small enough that a batch's shingles stay in the CPU cache while they are permuted.
_BATCH_BYTES = 1 << 20
# A document uses one unit of block capacity (the "places" column) per this many shingles.
_SHINGLES_PER_PLACE = 512
# Each signature expands to hundreds of keys, so a whole file of signatures would be too large for one task.
_SIGNATURES_PER_TASK = 4096


@dataclass(frozen=True)
class _Settings:
    shingle_words: int
    similarity: Fraction
    index: HammingIndex
    block_size: int


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: HammingIndex = HammingIndex(),
    block_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` (whether
    the row has that id) for each row. A task compares about ``block_size`` documents with as many others at a time,
    or fewer if they are long.

    A null text, or one without words, is never linked. A row with a null id is kept and has a null component.
    Rows that share an id are treated as one document and get the same component. Other columns are ignored.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    if index.miss_probability(similarity) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{index} would miss many pairs at a similarity of {similarity}; allow more errors"
        )
    settings = _Settings(
        shingle_words, Fraction(similarity).limit_denominator(10**6), index, block_size
    )
    texts = select_texts(documents)
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        fingerprints = scratch.keep(
            texts.mapInArrow(
                partial(_fingerprint, settings),
                "doc_id long, n_shingles long, digest binary, signature binary",
            )
        )
        unique_docs = scratch.keep(
            fingerprints.dropna()
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        roots = _find_components(texts, unique_docs, settings, scratch)
        digest_components = _with_component(unique_docs, roots).select(
            "digest", "component"
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
        )
        result = fingerprints.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return written(result, "near-duplicate-classes")


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` marks as kept, with all their columns."""
    duplicates = near_duplicate_classes(documents, shingle_words, similarity).where(
        "NOT kept"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_components(
    texts: DataFrame, unique_docs: DataFrame, settings: _Settings, scratch: Scratch
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest id in its connected component."""
    n_tasks = max(
        unique_docs.count() // _SIGNATURES_PER_TASK, get_parallelism(texts.sparkSession)
    )
    keys = settings.index.keys(unique_docs.repartition(n_tasks, "doc_id"))
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("holders")
    )
    leaders = scratch.keep(key_stats.where("holders > 1").drop("holders"))
    postings = scratch.keep(keys.join(leaders.hint("shuffle_hash"), "key"))
    assignments = _assign_blocks(unique_docs, postings, settings, scratch)
    members = scratch.keep(
        texts.join(assignments, "doc_id").mapInArrow(
            partial(_add_shingles, settings),
            "doc_id long, block long, places long, signature binary, shingles binary",
        )
    )

    block_leaders = postings.join(assignments, "doc_id").select(
        "block", F.col("leader").alias("doc_id")
    )
    probes = block_leaders.distinct().join(
        assignments, ["block", "doc_id"], "left_anti"
    )
    roots = connected_components(
        _verify_candidates(members, probes, settings, scratch, link_residents=True),
        scratch,
    )

    probes = _find_remaining_probes(
        postings, _with_component(assignments, roots), settings, scratch
    )
    new_edges = _verify_candidates(
        members, probes, settings, scratch, link_residents=False
    )
    return connected_components(roots.unionByName(new_edges), scratch)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_blocks(
    unique_docs: DataFrame, postings: DataFrame, settings: _Settings, scratch: Scratch
) -> DataFrame:
    """Group documents by their lowest leader id and hash-partition each group into as many blocks as it needs."""
    anchors = postings.groupBy("doc_id").agg(F.min("leader").alias("anchor"))
    sized = unique_docs.join(anchors, "doc_id").withColumn(
        "places", F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE)
    )
    counts = scratch.keep(
        sized.groupBy("anchor").agg(
            F.ceil(F.sum("places") / settings.block_size).alias("blocks")
        )
    )
    block = F.xxhash64("anchor", hash_partition_id(F.col("blocks"), "doc_id"))
    return scratch.keep(
        sized.join(counts, "anchor").select(
            "doc_id", block.alias("block"), "places", "signature"
        )
    )


def _verify_candidates(
    members: DataFrame,
    probes: DataFrame,
    settings: _Settings,
    scratch: Scratch,
    link_residents: bool,
) -> DataFrame:
    """Return verified edges between each block's residents and probes, splitting large probe sets into partitions."""
    probe_docs = scratch.keep(probes.join(members.drop("block"), "doc_id"))
    split_counts = scratch.keep(
        probe_docs.groupBy("block").agg(
            F.ceil(F.sum("places") / settings.block_size).alias("turns")
        )
    )
    residents = members.join(
        split_counts, "block", "left" if link_residents else "inner"
    ).fillna({"turns": 1})
    rows = residents.select(
        "*",
        F.lit(False).alias("is_guest"),
        F.explode(all_partition_ids(F.col("turns"))).alias("turn"),
    )
    rows = rows.unionByName(
        probe_docs.join(split_counts, "block").withColumns(
            {
                "is_guest": F.lit(True),
                "turn": hash_partition_id(F.col("turns"), "doc_id"),
            }
        )
    )
    cells = rows.select(
        F.xxhash64("block", "turn").alias("cell"),
        "is_guest",
        "doc_id",
        "signature",
        "shingles",
    )
    ordered = cells.repartition(
        get_parallelism(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell", "is_guest")
    return scratch.keep(
        ordered.mapInArrow(
            partial(_link_cells, settings, link_residents), "node long, root long"
        )
    )


def _find_remaining_probes(
    postings: DataFrame, assignments: DataFrame, settings: _Settings, scratch: Scratch
) -> DataFrame:
    """Return the probes needed to co-locate all pairs within the radius that are in different components and blocks.

    Each key's comparisons are split into a grid of tiles. Documents outside its largest component (``is_stray``)
    are hash-partitioned across the rows, and all its documents across the columns.
    """
    component_stats = (
        postings.join(assignments, "doc_id")
        .groupBy("key", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("block").alias("least"),
            F.max("block").alias("most"),
        )
    )
    grids = component_stats.groupBy("key").agg(
        F.max_by("component", "n").alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / settings.block_size).alias("rows"),
        F.ceil(F.sum("n") / settings.block_size).alias("columns"),
        (F.min("least") < F.max("most")).alias("spans_blocks"),
    )
    unresolved = postings.join(
        scratch.keep(grids.where("rows > 0 AND spans_blocks")), "key"
    ).join(assignments, "doc_id")

    n_rows = F.col("rows")
    n_columns = F.col("columns")
    tile = F.col("tile")
    row = hash_partition_id(n_rows, "doc_id")
    column = hash_partition_id(n_columns, "doc_id")
    outside_largest = F.col("component") != F.col("largest")
    column_tiles = F.transform(
        all_partition_ids(n_rows), lambda i: i * n_columns + column
    )
    row_tiles = F.transform(all_partition_ids(n_columns), lambda j: row * n_columns + j)
    tiles = unresolved.withColumn(
        "tile",
        F.explode(
            F.when(outside_largest, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    cells = tiles.select(
        F.xxhash64("key", "tile").alias("cell"),
        outside_largest.alias("is_stray"),
        (outside_largest & (F.floor(tile / n_columns) == row)).alias("in_row"),
        (tile % n_columns == column).alias("in_column"),
        *("doc_id", "block", "component", "signature"),
    )
    ordered = cells.repartition(
        get_parallelism(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    return ordered.mapInArrow(
        partial(_match_tiles, settings.index), "block long, doc_id long"
    ).distinct()


def _fingerprint(settings: _Settings, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": settings.index.sign(sets),
            }
        )


def _add_shingles(settings: _Settings, batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], settings.shingle_words)
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array([shingles.tobytes() for shingles in sets])
        )


def _match_tiles(index: HammingIndex, batches: Batches) -> Batches:
    for tile in iter_sorted_groups(batches, "cell"):
        ids, blocks, components, outside_largest, in_row, in_column = (
            to_numpy(tile[name])
            for name in (
                "doc_id",
                "block",
                "component",
                "is_stray",
                "in_row",
                "in_column",
            )
        )
        signatures = index.matrix(tile["signature"])
        probes = []
        for i in np.flatnonzero(in_row):
            is_candidate = (
                in_column & (components != components[i]) & (blocks != blocks[i])
            )
            # If both documents are outside the largest component, only the one with the higher id becomes a probe.
            candidates = np.flatnonzero(
                is_candidate & (~outside_largest | (ids < ids[i]))
            )
            neighbours = candidates[
                index.distances(signatures[i], signatures[candidates]) <= index.radius
            ]
            probes += [(block, ids[i]) for block in set(blocks[neighbours].tolist())]
        if probes:
            yield pa.record_batch(list(np.array(probes).T), ["block", "doc_id"])


def _link_cells(settings: _Settings, link_residents: bool, batches: Batches) -> Batches:
    for cell in iter_sorted_groups(batches, "cell"):
        ids = to_numpy(cell["doc_id"])
        roots = _find_component_roots(cell, settings, link_residents)
        if (linked := roots < ids).any():
            yield pa.record_batch({"node": ids[linked], "root": roots[linked]})


def _find_component_roots(
    cell: pa.RecordBatch, settings: _Settings, link_residents: bool
) -> np.ndarray:
    """Return the lowest id reachable from each document via verified edges. Residents must come first in ``cell``."""
    index = settings.index
    similarity = settings.similarity
    roots = to_numpy(cell["doc_id"]).copy()
    n_residents = cell["is_guest"].false_count
    signatures = index.matrix(cell["signature"])
    sets = _ShingleSets(cell["shingles"].to_pylist())
    for row in range(1 if link_residents else n_residents, len(cell)):
        distances = index.distances(
            signatures[row], signatures[: min(row, n_residents)]
        )
        neighbours = np.flatnonzero(distances <= index.radius)
        neighbours = neighbours[np.argsort(distances[neighbours])]
        # In a dense cluster the nearest neighbour connects the document to all the rest, which can then be skipped.
        for candidates in (neighbours[:1], neighbours[1:]):
            candidates = candidates[roots[candidates] != roots[row]]
            if len(candidates):
                intersection = sets.overlaps(row, candidates)
                union = sets.sizes[row] + sets.sizes[candidates] - intersection
                linked = candidates[
                    intersection * similarity.denominator
                    >= union * similarity.numerator
                ]
                merged = np.append(roots[linked], roots[row])
                roots[np.isin(roots, merged)] = merged.min()
    return roots


class _ShingleSets:
    """Shingle sets, dictionary-encoded so that an intersection takes one table lookup per shingle."""

    def __init__(self, packed: Sequence[bytes]) -> None:
        encoded = pa.array(
            np.frombuffer(b"".join(packed), np.uint64)
        ).dictionary_encode()
        self.sizes = np.array([len(shingles) // 8 for shingles in packed])
        self._members = np.split(
            to_numpy(encoded.indices), lengths_to_offsets(self.sizes)[1:-1]
        )
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked[self._members[row]] = True
        is_shared = self._marked.take(
            np.concatenate([self._members[i] for i in candidates.tolist()])
        )
        self._marked[self._members[row]] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
