"""Row-level column expressions for finding, formatting and redacting text spans.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``score``. Positions are zero-based code point offsets,
and ``end`` is exclusive. ``rank`` is the index of the kind in its operator's list, so spans sort by start, then kind.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a non-empty integer array using ``combine``, starting from 0.

    Appending to an array copies it, so the n values are scanned in blocks of size sqrt(n).
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            F.slice(block, 1, F.size(block) - 1),
            F.array(initial).cast("array<int>"),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(array))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(array), block_size),
            lambda start: F.slice(array, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(F.zip_with(blocks, scan(block_totals, F.lit(0)), scan))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def search(
    text: Column,
    pattern: str,
    kind: str,
    get_span_length: Callable[[Column], Column],
    group: int = 0,
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` for :func:`find_spans`, or null if there are none.

    ``get_span_length`` receives the capture ``group``, which must start where its match does. It returns the span
    length, or null to reject the match.
    """

    def build_matches(matches: Column, gaps: Column) -> Column:
        def build_match(candidate: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind),
                F.length(gaps[index]),
                F.length(matches[index]),
                get_span_length(candidate),
            )

        candidates = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        )
        return F.transform(candidates, build_match).cast(
            "array<struct<kind: string, gap: int, length: int, accepted: int>>"
        )

    def build_if_nonempty(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, pattern), lambda gaps: build_matches(matches, gaps)
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_nonempty)


def find_spans(*searches: Column) -> Column:
    """Convert the accepted matches to sorted spans with a score of 1. Kinds are ranked in the order of ``searches``."""

    def build_spans(matches: Column, rank: Column) -> Column:
        def build_span(match: Column, previous_end: Column) -> Column:
            start = previous_end + match["gap"]
            return F.struct(
                start, rank, start + match["accepted"], match["kind"], F.lit(1.0)
            )

        strides = F.transform(matches, lambda match: match["gap"] + match["length"])
        return F.when(
            matches.isNotNull(),
            F.zip_with(matches, exclusive_scan(strides, add), build_span),
        )

    spans = F.flatten(
        F.array_compact(F.transform(F.array(*searches), build_spans))
    ).cast(SPANS_TYPE)
    return F.sort_array(F.filter(spans, lambda span: span["end"].isNotNull()))


def _with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` extracts that substring of ``text``.

    UTF-32 allows constant-time indexing, whereas a string is scanned from the start for every substring.
    """

    def slice_text(utf32_bytes: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: body(partial(slice_text, utf32_bytes)),
    )


def rescore_spans(
    text: Column,
    spans: Column,
    context_chars: int,
    score_span: Callable[[Column, Column], Column],
) -> Column:
    """Recompute the ``score`` of each span, dropping spans whose new score is null.

    ``score_span`` receives a span and the ``context_chars`` characters on either side of it, joined by a space.
    """

    def rescore(bound_spans: Column, slice_text: Callable) -> Column:
        def with_score(span: Column) -> Column:
            start, end = span["start"], span["end"]
            context = F.concat_ws(
                " ",
                slice_text(F.greatest(start - context_chars, F.lit(0)), start),
                slice_text(end, end + context_chars),
            )
            return span.withField(
                "score",
                bind_once(
                    context, lambda bound_context: score_span(span, bound_context)
                ),
            )

        return F.filter(
            F.transform(bound_spans, with_score), lambda span: span["score"].isNotNull()
        )

    def rescore_if_nonempty(bound_spans: Column) -> Column:
        return F.when(
            F.size(bound_spans) > 0,
            _with_text_slicer(text, partial(rescore, bound_spans)),
        ).otherwise(bound_spans)

    return bind_once(spans, rescore_if_nonempty)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated list of ``kind:start:end``."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``[KIND]``. Overlaps share the first span's placeholder."""

    def redact(bound_spans: Column, slice_text: Callable) -> Column:
        def build_segment(span: Column, previous_end: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        segments = F.zip_with(
            bound_spans, exclusive_scan(bound_spans["end"], F.greatest), build_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(bound_spans["end"]), F.length(text)),
        )

    def redact_if_nonempty(bound_spans: Column) -> Column:
        return F.when(
            F.size(bound_spans) > 0,
            _with_text_slicer(text, partial(redact, bound_spans)),
        ).otherwise(text)

    return bind_once(spans, redact_if_nonempty)
