"""Detect, list and replace text spans using native Spark expressions.

Offsets are zero-based code point positions, and `end` is exclusive. Spans are stored as an array in
the same row as their text, so no shuffle is needed. Processing `k` spans takes `O(k log k)` time.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


class Detector(NamedTuple):
    """A Java regex and a predicate that filters its leftmost non-overlapping matches."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, doubling the stride at each step."""

    def step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)))
        return F.aggregate(levels, numbers, step)

    return let(values, scan)


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def detect(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's spans, computing offsets from cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            end - F.length(value), F.lit(rank), end, F.lit(detector.kind), value
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, _prefix_scan(lengths, lambda a, b: a + b), build_span
        ).cast(SPANS_SCHEMA)
        valid_spans = F.filter(spans, lambda span: detector.accepts(span["value"]))
        has_valid_match = F.exists(matches, lambda value: detector.accepts(value))
        return F.when(has_valid_match, valid_spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches)


def detect_all(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start offset and then by detector order."""
    return F.sort_array(
        F.concat(
            *(detect(text, detector, rank) for rank, detector in enumerate(detectors))
        )
    )


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))


def add_uncovered(spans: Column, extra_spans: Column, kind: str) -> Column:
    """Merge and sort both span arrays, dropping spans of `kind` contained in another span."""

    def prune(merged: Column) -> Column:
        def null_if_covered(span: Column, preceding_end: Column) -> Column:
            return F.when((span["kind"] != kind) | (span["end"] > preceding_end), span)

        nullable_spans = F.zip_with(
            merged, _max_preceding_ends(merged), null_if_covered
        )
        return F.filter(nullable_spans, lambda span: span.isNotNull())

    return let(F.sort_array(F.concat(spans, extra_spans)), prune)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted `spans` in `text`. Overlapping spans use the first span's replacement."""

    def rebuild(utf32: Column, preceding_ends: Column) -> Column:
        # UTF-32 is fixed-width, so it allows random access by offset. Prepend a byte order mark
        # because the decoder strips one from the start.
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded_slice), "UTF-32")

        def build_segment(span: Column, preceding_end: Column) -> Column:
            return F.when(
                span.isNull(), slice_text(preceding_end, F.length(text))
            ).when(
                span["start"] >= preceding_end,
                F.concat(slice_text(preceding_end, span["start"]), replacement(span)),
            )

        return F.array_join(F.zip_with(spans, preceding_ends, build_segment), "")

    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda utf32: rebuild(utf32, _max_preceding_ends(spans)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def span_summary(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return summary columns for the spans without exposing their content.

    The columns are `n_<kind>` (a count per detector), `base_sha256` (a hash of those detectors'
    formatted spans) and `spans` (all spans). The format is comma-separated `kind:start:end`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        entries = F.transform(
            selected_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    kinds = [detector.kind for detector in detectors]
    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
