"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cardpulse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_numpy,
    split_batches,
    concat_ranges,
)
from cardpulse.llm.columns import select_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PORTION_BYTES = 4 << 20
_MAX_REMEMBERED = 1 << 19
_FRAGMENTS_PER_CALL = 64
# UTF-8 leading bytes of all whitespace characters.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only the sequences longer than ``capacity``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.
    ``tokenizer_file`` is read on the driver and defaults to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.

    Null or empty text yields only ``eos_id``. Every row produces its own pieces, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_partition(batches: Batches) -> Batches:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = tokenizer_broadcast.value
        if "encode" not in worker_state:
            worker_state["encode"] = build_encoder(worker_state["definition"])
        for batch in split_batches(batches, _PORTION_BYTES):
            yield _split_into_pieces(
                batch["doc_id"], worker_state["encode"](batch["text"]), capacity, eos_id
            )

    return select_texts(documents).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-token-ids function from a JSON tokenizer definition. No special tokens are added."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingBpeEncoder(tokenizer)
        if _CachingBpeEncoder.suits(tokenizer)
        else partial(_encode, tokenizer)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts.to_pylist(), 256)
    )
    ids = [
        np.array(encoding.ids, np.uint32)
        for encoding in chain.from_iterable(encoded_batches)
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


class _CachingBpeEncoder:
    """Byte-level BPE encoder with a bounded cache of token ids for each distinct word.

    For supported tokenizers, a space followed by a visible character always starts a new token. Splitting there
    and concatenating the fragments' token ids gives exactly the same result as encoding the whole text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        )
        self._may_follow_cut = np.ones(256, bool)
        added_lead_bytes = [
            ord(token.content[0])
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._may_follow_cut[_SPACE_LEADS + added_lead_bytes] = False
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not any(
                getattr(model, affix, True)
                for affix in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip
                or token.rstrip
                or " " in token.content
                or not token.content.isascii()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = _get_string_buffers(texts.cast(pa.string()))
        is_split_point = self._safe_cuts(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = _values(pa.string(), split_points, data).dictionary_encode()
        cache_indices = self._places(fragments.dictionary)
        ids = self._ids.take(cache_indices).take(fragments.indices)
        # Frequent words tend to appear early, so keep the oldest entries when truncating the cache.
        self._known, self._ids = (
            self._known[:_MAX_REMEMBERED],
            self._ids[:_MAX_REMEMBERED],
        )
        return pa.ListArray.from_arrays(
            to_numpy(ids.offsets)[np.searchsorted(split_points, offsets)], ids.values
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_safe = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_safe[spaces[self._may_follow_cut[data[spaces + 1]]]] = True
        return is_safe

    def _places(self, fragments: pa.StringArray) -> np.ndarray:
        """Return each fragment's cache index, encoding and caching any misses.

        The lookup builds its hash table on ``fragments``, which is much smaller than the cache.
        """
        fragment_indices = to_numpy(pc.index_in(self._known, fragments).fill_null(-1))
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(fragments.take(misses))
        return cache_indices

    def _learn(self, fragments: pa.StringArray) -> None:
        """Encode fragments in concatenated groups, split the token ids by byte offset, and cache the results."""
        offsets, data = _get_string_buffers(fragments)
        can_concat = self._safe_cuts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        can_concat[::_FRAGMENTS_PER_CALL] = False
        ids = _encode(
            self._tokenizer, _values(pa.string(), offsets[~can_concat], data)
        ).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[to_numpy(ids)]), offsets
        )
        self._known = pa.concat_arrays([self._known, fragments])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(token_offsets, ids)]
        )


def _get_string_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the string offsets, rebased to 0, and a zero-copy view of the data buffer."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _values(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = to_numpy(encoded.offsets).astype(np.int64)
    ids = np.insert(to_numpy(encoded.values), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _values(
                pa.binary(), lengths_to_offsets(lengths) * ids.itemsize, ids
            ),
        }
    )
