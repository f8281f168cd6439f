"""Column expressions for text spans. Offsets are zero-based, measured in code points and end-exclusive."""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.llm.columns import let, prefix_scan


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``value``, ``start``, ``end`` and ``nearby``.

    ``nearby`` holds up to ``context`` characters from each side and may include other matches. Spark does not
    expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column, gaps: Column, utf32: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = end - F.length(values[i])
            context_parts = _slice_utf32(
                utf32, F.greatest(start - context, F.lit(0)), start
            ), _slice_utf32(utf32, end, end + context)
            nearby = F.concat_ws(" ", *context_parts) if context else F.lit(" ")
            return F.struct(
                values[i].alias("value"),
                start.alias("start"),
                end.alias("end"),
                nearby.alias("nearby"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def build_matches(values: Column) -> Column:
        matches = let(
            _encode_utf32(text if context else F.lit("")),
            lambda utf32: let(
                F.split(text, pattern), lambda gaps: add_offsets(values, gaps, utf32)
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches)


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    )["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def prefix_max_ends(spans: Column) -> Column:
    """Return the running maximum of end offsets, prefixed with 0, for spans sorted by start."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged into the first."""

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            mask = F.format_string("[%S]", span.kind)
            return F.when(
                span.start >= max_ends[i],
                F.concat(_slice_utf32(utf32, max_ends[i], span.start), mask),
            )

        suffix = _slice_utf32(
            utf32, F.element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    return let(
        _encode_utf32(text),
        lambda utf32: let(
            sort_spans(spans, lambda span: [span.start, -span.end]),
            lambda sorted_spans: let(
                prefix_max_ends(sorted_spans),
                lambda max_ends: build_masked_text(utf32, sorted_spans, max_ends),
            ),
        ),
    )


def _encode_utf32(text: Column) -> Column:
    """Encode as UTF-32 for constant-time indexing; UTF-8 would require a scan from the start for every span."""
    return F.encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
    return F.decode(
        F.concat(F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
