"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    floor,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array.

    Appending to an array copies it, so a naive scan takes quadratic time. Instead, this scans
    blocks of about sqrt(n) elements, offsetting each by the prefix sum of the block totals.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda sums, value: array_append(sums, element_at(sums, -1) + value),
            lambda sums: F.slice(sums, 1, size(sums) - 1),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = floor(sqrt(size(values))).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        block_offsets = scan(transform(blocks, total), lit(0).cast("bigint"))
        return flatten(zip_with(blocks, block_offsets, scan))

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are in code points, and ``end`` is exclusive. The pattern must not match the empty
    string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = let(
            strides,
            lambda lengths: zip_with(
                exclusive_prefix_sums(lengths), lengths, lambda a, b: a + b
            ),
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
