"""Vectorised steps on the Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def split_batches(batches: Iterable[pa.RecordBatch], text_bytes: int) -> Batches:
    """Cut batches between rows, so that each holds about ``text_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        ends = lengths_to_offsets(to_numpy(pc.binary_length(batch["text"])))
        marks = np.linspace(0, ends[-1], round(ends[-1] / text_bytes), endpoint=False)
        for start, end in pairwise(
            sorted({0, *np.searchsorted(ends, marks), len(batch)})
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Python workers outlive their tasks, and would otherwise each hold on to the most they ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """One batch per value of a sorted column. For tiny groups this costs far less than ``applyInArrow``."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = to_numpy(batch[key])
        for start, end in pairwise([*np.flatnonzero(changes(keys)), len(batch)]):
            if held and keys[start] != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = keys[start]
    if held:
        yield pa.concat_batches(held)
    release_memory()


def changes(values: np.ndarray) -> np.ndarray:
    """True at the first of each run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given stretches, one stretch after another."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def hash64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer; different integers get different hashes."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= _GOLDEN
        combined += hashes[shift : shift + count]
    return hash64(combined)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts in one array; those of text ``i`` lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = to_numpy(pc.binary_length(parts.values)) > 0
        return cls(
            parts.values.filter(is_word),
            lengths_to_offsets(is_word)[to_numpy(parts.offsets)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hashes of the different words, and each word's place among them."""
        encoded = self.values.dictionary_encode()
        different = to_numpy(encoded.dictionary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, different), np.uint64
        ), to_numpy(encoded.indices)

    def hashes(self) -> np.ndarray:
        different, places = self.encoded()
        return different[places]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every ``width`` consecutive words that lie within one text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """The given stretches of words as texts."""
        return TokenizedTexts(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        ).texts()

    def where(self, wanted: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.values.filter(wanted), lengths_to_offsets(wanted)[self.bounds]
        )

    def texts(self) -> pa.StringArray:
        """Each text's words, joined by one space."""
        return pc.binary_join(pa.ListArray.from_arrays(self.bounds, self.values), " ")
