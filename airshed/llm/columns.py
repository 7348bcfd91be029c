"""String and array column expressions that run entirely in the JVM."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def end_offsets(parts: Column) -> Column:
    """Return the end offset of each string in the concatenation of ``parts``, in code points."""
    return prefix_scan(
        F.transform(parts, lambda part: F.length(part)), lambda acc, x: acc + x
    )


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. ``spans`` must be non-empty and sorted by ``start``."""

    def merge_groups(max_ends: Column, group_starts: Column) -> Column:
        group_ends = F.concat(
            F.slice(group_starts, 2, F.size(group_starts)), F.array(F.size(spans))
        )
        return F.zip_with(
            group_starts,
            group_ends,
            lambda start, stop: F.struct(
                spans[start]["start"].alias("start"), max_ends[stop - 1].alias("end")
            ),
        )

    def find_group_starts(max_ends: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(spans) - 1)
        return F.filter(
            indices,
            lambda i: F.coalesce(
                spans[i]["start"] > F.get(max_ends, i - 1), F.lit(True)
            ),
        )

    running_max = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    return let(
        running_max,
        lambda ends: let(
            find_group_starts(ends), lambda indices: merge_groups(ends, indices)
        ),
    )


def map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the start and length of each gap before, between and after merged spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(starts, ends, lambda start, end: func(start, end - start))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span of ``text`` with ``mask``. Spans must already be merged and use code point offsets."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, length: Column) -> Column:
            # Decoding drops a leading byte order mark, so prepend an extra one to preserve any in the text.
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE),
                    F.substring(utf32_bytes, 4 * start + 1, 4 * length),
                ),
                "UTF-32",
            )

        return map_gaps(spans, F.length(text), decode_slice)

    # UTF-32 is fixed-width, so the cost of a substring depends on its length rather than its offset.
    return F.when(
        F.size(spans) > 0,
        F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), mask),
    ).otherwise(text)
