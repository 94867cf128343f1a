"""Column expressions over arrays of spans, which are structs of ``start`` and exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

UTF32_BOM = b"\x00\x00\xfe\xff"


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge_boundaries(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return evaluate_once(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_boundaries,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans with `merge_spans` and replace each with ``replacement``. Offsets are in code points.

    The text is sliced as fixed-width UTF-32, so an offset can be located without scanning from the start.
    """

    def extract_retained_segments(inputs: Column) -> Column:
        starts = array_prepend(inputs["spans"]["end"], 0)
        ends = array_append(
            inputs["spans"]["start"], shiftright(length(inputs["wide"]), 2)
        )

        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = substring(
                inputs["wide"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(UTF32_BOM), utf32_bytes), "UTF-32")

        return zip_with(starts, ends, slice_text)

    inputs = struct(
        encode(text, "UTF-32").alias("wide"), merge_spans(spans).alias("spans")
    )
    return array_join(evaluate_once(inputs, extract_retained_segments), replacement)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]
