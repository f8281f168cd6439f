"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and one on the whole corpus. To be comparable, they
share their vocabulary, order and smoothing, and the corpus counts are scaled to the target's size.

Neither the vocabulary nor the models are pruned or broadcast. The corpus is split into chunks. Each chunk
sends its partial counts to the shards that own the keys and receives the totals for only those keys. This
avoids skew from frequent words, because a shard receives each key at most once per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import parcels
from cardpulse.llm.arrays import (
    Batches,
    TokenizedTexts,
    lengths_to_offsets,
    to_numpy,
    split_batches,
)
from cardpulse.llm.columns import select_texts
from cardpulse.llm.scratch import Scratch, written
from cardpulse.session import get_parallelism

# Token ids start at 1 so that n-grams of different orders have different keys.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_TASK = 2
_SCORES = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"
_MODELS = ("target", "background")


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, excluding their n-gram counts. Tuples are (target, background)."""

    order: int
    smoothing: float
    shards: int
    vocabulary: int
    radix: int
    tokens: tuple[int, int]
    documents: tuple[int, int]


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 1000.0,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Score each row by how much better the documents in ``target_ids`` predict it than the whole corpus does.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token,
    and their difference as ``score``, where lower means closer to the target. A row's own n-grams are excluded
    from the counts that score it (leave-one-out), so target documents have no advantage.

    Tokens are the words, with A-Z lowercased, plus an end token. Words that occur fewer than ``min_count``
    times in the target map to a single unknown token. Each order is interpolated with the next lower order,
    weighted as ``smoothing`` observations; unigrams are interpolated with a uniform distribution.

    A null or empty text has only the end token. Duplicate rows are each counted, and a row with a null id is not
    in the target. With an empty target both models are uniform and every score is 0. Other columns are ignored.
    """
    if order < 1 or min_count < 1 or smoothing <= 0:
        raise ValueError(
            "The order, the least count and the smoothing must be positive"
        )
    spark = documents.sparkSession
    # The target can be arbitrarily large, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    target_flags = (
        target_ids.select("doc_id", F.lit(True).alias("in_target"))
        .distinct()
        .hint("shuffle_hash")
    )
    flagged = (
        select_texts(documents)
        .join(target_flags, "doc_id", "left")
        .fillna({"in_target": False})
    )
    with Scratch(spark, "cross-entropy") as scratch:
        chunked = flagged.mapInArrow(
            _build_chunks,
            "rows binary, words binary, tokens array<long>, documents array<long>",
        )
        chunks = scratch.keep(
            chunked.withColumn("chunk", F.xxhash64(F.monotonically_increasing_id()))
        )
        sums = [
            F.zeroifnull(F.sum(F.col(name)[model_idx]))
            for name in ("tokens", "documents")
            for model_idx in (0, 1)
        ]
        sizes = tuple(chunks.agg(*sums).first())
        n_chunks = chunks.count()
        shards = max(math.ceil(sizes[1] / shard_tokens), get_parallelism(spark))

        def query_shards(
            df: DataFrame,
            request_fn: Callable,
            response_fn: Callable,
            schema: str = parcels.PARCELS,
        ) -> DataFrame:
            requests = parcels.delivered(
                df.mapInArrow(request_fn, parcels.PARCELS), shards
            )
            return scratch.keep(requests.mapInArrow(response_fn, schema))

        def apply_per_chunk(
            df: DataFrame, responses: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            n_tasks = max(n_chunks // _CHUNKS_PER_TASK, get_parallelism(spark))
            routed = parcels.split_by_destination(
                responses.select("to", "parcel"), n_chunks
            ).repartition(n_tasks, "to")
            cogrouped = (
                df.repartition(n_tasks, "chunk")
                .groupBy("chunk")
                .cogroup(routed.groupBy("to"))
            )
            return cogrouped.applyInArrow(func, schema)

        word_ids = query_shards(
            chunks.select("chunk", "words"),
            partial(_request_word_ids, shards),
            partial(_assign_word_ids, min_count, shards, n_chunks),
            f"{parcels.PARCELS}, shard long, known long",
        )
        shard_vocab_sizes = word_ids.select("shard", "known").distinct()
        n_words, max_shard_words = (
            shard_vocab_sizes.agg(F.sum("known"), F.max("known")).fillna(0).first()
        )
        radix = (_FIRST_WORD + max_shard_words * shards) | 1
        models = _ModelParams(
            order, smoothing, shards, n_words + 2, radix, sizes[:2], sizes[2:]
        )
        encoded = scratch.keep(
            apply_per_chunk(
                chunks,
                word_ids,
                lambda chunk, responses: _encode_chunk(shards, chunk, responses),
                "chunk long, rows binary",
            )
        )
        scratch.discard(chunks, word_ids)

        counts = query_shards(
            encoded,
            partial(_request_ngram_counts, models),
            partial(_sum_ngram_counts, n_chunks),
        )
        losses = apply_per_chunk(
            encoded,
            counts,
            lambda chunk, responses: _compute_losses(models, chunk, responses),
            _SCORES,
        )
        return written(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss")),
            "lm-scores",
        )


def _build_chunks(batches: Batches) -> Batches:
    """Yield one row per chunk, with its documents encoded as indices into a chunk-local vocabulary."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        in_target = to_numpy(batch["in_target"])
        hashes, indices = words.encoded()
        rows = batch.drop_columns("text").append_column(
            "tokens", pa.ListArray.from_arrays(words.bounds, indices)
        )
        n_tokens = words.lengths + 1
        yield pa.record_batch(
            {
                "rows": [parcels.serialize_table(pa.table(rows))],
                "words": [
                    parcels.serialize_table(
                        _count_keys(
                            hashes, indices, np.repeat(in_target, words.lengths)
                        )
                    )
                ],
                "tokens": [[n_tokens[in_target].sum(), n_tokens.sum()]],
                "documents": [[in_target.sum(), len(batch)]],
            }
        )


def _count_keys(
    keys: np.ndarray, indices: np.ndarray, in_target: np.ndarray
) -> pa.Table:
    counts = [
        np.bincount(subset, minlength=len(keys)).astype(np.int32)
        for subset in (indices[in_target], indices)
    ]
    return pa.table([keys, *counts], ["key", *_MODELS])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_inverse=True)


def _pack_request(chunk: int, key_counts: pa.Table, shards: int) -> pa.RecordBatch:
    shard_ids = parcels.hash_destination(to_numpy(key_counts["key"]), shards)
    records = key_counts.append_column("to", [shard_ids]).append_column(
        "chunk", [np.full(len(shard_ids), chunk)]
    )
    return parcels.pack_records(records, shards)


def _pack_response(
    requests: pa.Table, values: dict[str, np.ndarray], n_chunks: int
) -> pa.RecordBatch:
    return parcels.pack_records(
        pa.table({"to": requests["chunk"], "shard": requests["to"], **values}), n_chunks
    )


def _align_responses(keys: np.ndarray, responses: pa.Table, shards: int) -> pa.Table:
    """Reorder responses to match ``keys``. Shards preserve request order, so responses can omit the keys."""
    records = parcels.deserialize_tables(responses["parcel"]).combine_chunks()
    shard_dtype = np.min_scalar_type(shards)
    indices = np.empty(len(keys), np.int64)
    request_order = np.argsort(
        parcels.hash_destination(keys, shards).astype(shard_dtype), kind="stable"
    )
    indices[request_order] = np.argsort(
        to_numpy(records["shard"]).astype(shard_dtype), kind="stable"
    )
    return records.drop_columns(["to", "shard"]).take(indices)


def _request_word_ids(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk, words in zip(batch["chunk"].to_pylist(), batch["words"]):
            yield _pack_request(chunk, parcels.deserialize_tables([words]), shards)


def _assign_word_ids(
    min_count: int, shards: int, n_chunks: int, batches: Batches
) -> Batches:
    """Assign globally unique ids to a shard's vocabulary words and report its vocabulary size."""
    if (requests := parcels.unpack_records(batches)) is None:
        return
    shard = requests["to"][0].as_py()
    indices = _distinct(to_numpy(requests["key"]))[1]
    in_vocab = np.bincount(indices, to_numpy(requests["target"])) >= min_count
    tokens = np.where(
        in_vocab,
        _FIRST_WORD + lengths_to_offsets(in_vocab)[:-1] * shards + shard,
        _UNKNOWN,
    )
    response = _pack_response(requests, {"token": tokens[indices]}, n_chunks)
    yield response.append_column("shard", [shard] * len(response)).append_column(
        "known", [in_vocab.sum()] * len(response)
    )


def _encode_chunk(shards: int, chunk: pa.Table, responses: pa.Table) -> pa.Table:
    rows = parcels.deserialize_tables(chunk["rows"])
    hashes = to_numpy(parcels.deserialize_tables(chunk["words"])["key"])
    tokens = (
        to_numpy(_align_responses(hashes, responses, shards)["token"])
        if len(hashes)
        else np.empty(0, np.int64)
    )
    indices = rows["tokens"].chunk(0)
    encoded = pa.ListArray.from_arrays(
        indices.offsets, pa.DictionaryArray.from_arrays(indices.values, tokens)
    )
    rows = rows.drop_columns("tokens").append_column("tokens", encoded)
    return pa.table({"chunk": chunk["chunk"], "rows": [parcels.serialize_table(rows)]})


class _Ngrams:
    """A chunk's distinct n-gram keys for each order, with the index of the n-gram that ends at each token.

    A key packs an n-gram's token ids as digits in base ``radix``. Beyond 64 bits it overflows and acts as a hash.
    """

    def __init__(self, rows: pa.Table, models: _ModelParams) -> None:
        texts = rows["tokens"].chunk(0)
        tokens = np.insert(
            to_numpy(texts.values.dictionary_decode()),
            to_numpy(texts.offsets)[1:],
            _BOUNDARY,
        )
        self.lengths = np.diff(to_numpy(texts.offsets)).astype(np.int64) + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.in_target = np.repeat(to_numpy(rows["in_target"]), self.lengths)
        keys = tokens = tokens.view(np.uint64)
        self.orders = [_distinct(keys)]
        for _ in range(1, models.order):
            tokens = self.before(tokens, _BOUNDARY)
            keys = keys * np.uint64(models.radix) + tokens
            self.orders.append(_distinct(keys))

    def before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        lagged = np.roll(values, 1)
        lagged[self.starts] = fill_value
        return lagged


def _request_ngram_counts(models: _ModelParams, batches: Batches) -> Batches:
    for batch in batches:
        for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"]):
            ngrams = _Ngrams(parcels.deserialize_tables([rows]), models)
            counts = pa.concat_tables(
                _count_keys(keys, indices, ngrams.in_target)
                for keys, indices in ngrams.orders
            )
            yield _pack_request(chunk, counts.combine_chunks(), models.shards)


def _sum_ngram_counts(n_chunks: int, batches: Batches) -> Batches:
    if (requests := parcels.unpack_records(batches)) is None:
        return
    indices = to_numpy(requests["key"].chunk(0).dictionary_encode().indices)
    totals = {
        name: np.bincount(indices, to_numpy(requests[name])).astype(np.int64)[indices]
        for name in _MODELS
    }
    yield _pack_response(requests, totals, n_chunks)


def _compute_losses(
    models: _ModelParams, chunk: pa.Table, responses: pa.Table
) -> pa.Table:
    rows = parcels.deserialize_tables(chunk["rows"])
    ngrams = _Ngrams(rows, models)
    totals = _align_responses(
        np.concatenate([keys for keys, _ in ngrams.orders]), responses, models.shards
    )
    order_offsets = lengths_to_offsets([len(keys) for keys, _ in ngrams.orders])
    token_to_row = np.repeat(np.arange(len(rows)), ngrams.lengths)
    doc_counts_by_order = [
        _occurrence_counts(token_to_row * len(keys) + indices)
        for keys, indices in ngrams.orders
    ]

    def compute_loss(model_idx: int, in_training: np.ndarray) -> np.ndarray:
        counts = to_numpy(totals[_MODELS[model_idx]])
        scale = models.tokens[0] / max(models.tokens[model_idx], 1)
        probability = 1 / models.vocabulary
        context_counts = (models.tokens[model_idx] - in_training * ngrams.lengths)[
            token_to_row
        ]
        for offset, (_, indices), doc_counts in zip(
            order_offsets, ngrams.orders, doc_counts_by_order
        ):
            ngram_counts = (
                counts[offset + indices] - in_training[token_to_row] * doc_counts
            )
            probability = (scale * ngram_counts + models.smoothing * probability) / (
                scale * context_counts + models.smoothing
            )
            context_counts = ngrams.before(
                ngram_counts, models.documents[model_idx] - in_training
            )
        return np.add.reduceat(-np.log2(probability), ngrams.starts) / ngrams.lengths

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "in_target": rows["in_target"],
            "n_tokens": ngrams.lengths,
            "target_loss": compute_loss(0, to_numpy(rows["in_target"])),
            "background_loss": compute_loss(1, np.ones(len(rows), bool)),
        }
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    indices = _distinct(values)[1]
    return np.bincount(indices)[indices]
