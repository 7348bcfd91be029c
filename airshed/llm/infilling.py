"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with Arrow kernels.

Each batch of texts is split into lists of units and flattened. Parent indices map each unit to its text, and
its position assigns it to the prefix, middle or suffix. The units of each part are then filtered, regrouped
into lists and concatenated. These steps need no per-row Python code and no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import let, text_or_empty
from airshed.llm.frames import unused_column_name, add_result_columns
from airshed.llm.words import SLICE_BYTES, slice_batches, split_by_weight

RESULT_TYPES = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}
N_RANDOM_DRAWS = 4
CONTEXT_CHARS = 8_192


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting texts and ordering the prefix, middle and suffix.

    A unit ends after each ``separator``, or after each code point if the separator is empty. ``percent`` of the
    texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle (SPM) order.
    """

    seed: int = 7
    separator: str = "\n"
    percent: int = 100
    spm_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100.")
        has_nested_sentinels = any(
            inner in outer for inner, outer in permutations(self.marks, 2)
        )
        suffixes = [
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        ]
        if has_nested_sentinels or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(self.marks, suffixes)
        ):
            raise ValueError(
                "Marks that contain or overlap each other cannot be told apart in the output."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _as_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _split_code_points(texts: pa.Array) -> pa.ListArray:
    data = pc.binary_join(_as_lists(texts, np.array([len(texts)])), "")[0].as_buffer()
    starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = pa.py_buffer(np.r_[starts, data.size].astype(np.int32))
    return _as_lists(
        pa.StringArray.from_buffers(len(starts), offsets, data),
        pc.utf8_length(texts).to_numpy(),
    )


def _split_units(texts: pa.Array, separator: str) -> pa.ListArray:
    """Split each text into non-empty units, keeping separators so that concatenation restores the text."""
    if not separator:
        return _split_code_points(texts)
    segment_lists = pc.split_pattern(texts, separator)
    segments = pc.list_flatten(segment_lists)
    parent_indices = pc.list_parent_indices(segment_lists)
    is_last = pc.equal(
        np.arange(1, len(segments) + 1), segment_lists.offsets[1:].take(parent_indices)
    )
    units = pc.binary_join_element_wise(
        segments, pc.if_else(is_last, "", separator), ""
    )
    is_non_empty = pc.not_equal(units, "")
    return _as_lists(
        units.filter(is_non_empty),
        np.bincount(parent_indices.filter(is_non_empty), minlength=len(texts)),
    )


def _split_parts(
    unit_lists: pa.ListArray, prefix_ends: np.ndarray, middle_ends: np.ndarray
) -> Iterator[pa.Array]:
    """Yield the prefix, middle and suffix arrays, in that order."""
    units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        np.arange(len(units)), unit_lists.offsets.take(parent_indices)
    )
    in_prefix = pc.less(positions, pc.take(prefix_ends, parent_indices))
    in_suffix = pc.greater_equal(positions, pc.take(middle_ends, parent_indices))
    for part_mask in (in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix):
        lengths = np.bincount(
            parent_indices.filter(part_mask), minlength=len(unit_lists)
        )
        yield pc.binary_join(_as_lists(units.filter(part_mask), lengths), "")


def _transform(
    texts: pa.Array, draws: np.ndarray, settings: InfillingConfig
) -> pa.StructArray:
    unit_lists = _split_units(texts, settings.separator)
    n_units = pc.list_value_length(unit_lists).to_numpy().astype(np.int64)
    prefix, middle, suffix = _split_parts(
        unit_lists, *np.sort(draws[:2] % (n_units + 1), axis=0)
    )

    is_plain = pa.array((n_units == 0) | (draws[2] % 100 >= settings.percent))
    for sentinel in settings.marks:
        is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
    is_spm = pa.array(draws[3] % 100 < settings.spm_percent)

    prefix_segment = (settings.prefix_mark, prefix)
    suffix_segment = (settings.suffix_mark, suffix)
    context = (
        pc.if_else(is_spm, spm, psm)
        for spm, psm in zip(
            suffix_segment + prefix_segment, prefix_segment + suffix_segment
        )
    )
    fim_texts = pc.binary_join_element_wise(*context, settings.middle_mark, middle, "")
    columns = [
        pa.array(n_units),
        pc.if_else(is_plain, "plain", pc.if_else(is_spm, "spm", "psm")),
        *(
            pc.if_else(is_plain, None, pc.utf8_length(part).cast(pa.int64()))
            for part in (prefix, middle)
        ),
        pc.if_else(is_plain, texts, fim_texts),
    ]
    return pa.StructArray.from_arrays(columns, list(RESULT_TYPES))


def _seeded_draws(seed: int) -> Column:
    """Return the leading 32-bit integers of the SHA-256 of ``<seed>:<doc_id>``, so task retries are deterministic."""
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    return F.array(
        *(
            F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(N_RANDOM_DRAWS)
        )
    )


def fill_in_middle(
    docs: DataFrame, settings: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each text at two unit boundaries and move the middle to the end.

    Adds ``output``, its ``form`` (``psm``, ``spm`` or ``plain``), ``n_units``, and ``prefix_chars`` and
    ``middle_chars`` in code points. A text stays ``plain``, with null lengths, if it is not sampled, already
    contains a sentinel, or is empty or null. For a given seed, random draws depend only on the ID: duplicate rows
    get the same output, and a null ID is treated as empty. Equal split points produce an empty middle. Texts are
    never truncated. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in RESULT_TYPES.items())
    )
    def transform(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, draws in batches:
            draw_matrix = draws.flatten().to_numpy().reshape(-1, N_RANDOM_DRAWS)
            for row_slice in split_by_weight(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield _transform(
                    texts[row_slice].cast(pa.string()),
                    draw_matrix[row_slice].T,
                    settings,
                )

    transformed = transform(
        F.make_valid_utf8(text_or_empty()), _seeded_draws(settings.seed)
    )
    return add_result_columns(
        docs, transformed, lambda result: {name: result[name] for name in RESULT_TYPES}
    )


def _split_windows(text: str, window_size: int, separator: str) -> Iterator[str]:
    """Yield windows of at most ``window_size`` code points, each with as many whole units as fit."""
    start = 0
    while len(text) - start > window_size:
        separator_pos = text.rfind(separator, start, start + window_size)
        end = (
            start + window_size if separator_pos < 0 else separator_pos + len(separator)
        )
        yield text[start:end]
        start = end
    yield text[start:]


def fill_in_windows(
    docs: DataFrame,
    max_chars: int = CONTEXT_CHARS,
    settings: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Apply FIM per window, so that no ``output`` exceeds ``max_chars`` code points, including sentinels.

    Chunking a long text to a model's context length after FIM would separate the middle from its prefix and
    suffix. Instead, each window becomes a row with a zero-based ``window_no``, its own ``text`` and random draws,
    and the columns from ``fill_in_middle``. Concatenating the windows restores the text. A unit is split only if it
    exceeds the window size. An empty or null text produces one empty ``plain`` window, and duplicate rows produce
    duplicate windows.
    """
    window_size = max_chars - sum(map(len, settings.marks))
    if window_size < 1:
        raise ValueError("max_chars must leave room beside the three marks.")

    @F.arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            window_lists = [
                list(_split_windows(text, window_size, settings.separator))
                for text in texts.to_pylist()
            ]
            yield pa.array(window_lists, pa.list_(pa.string()))

    original_id_col, window_no_col, window_text_col = (
        f"{unused_column_name(docs)}{suffix}" for suffix in ("id", "number", "piece")
    )
    exploded = F.posexplode_outer(
        split_texts(F.make_valid_utf8(text_or_empty()))
    ).alias(window_no_col, window_text_col)
    windows = docs.select(
        "*", F.col("doc_id").alias(original_id_col), exploded
    ).withColumns(
        {
            "doc_id": F.concat_ws(":", "doc_id", window_no_col),
            "text": F.col(window_text_col),
            "window_no": F.col(window_no_col),
        }
    )
    return (
        fill_in_middle(windows, settings)
        .withColumn("doc_id", F.col(original_id_col))
        .drop(original_id_col, window_no_col, window_text_col)
    )


def restore_text(
    output: Column, form: Column, settings: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from a FIM ``output`` and its ``form``."""

    def reorder_parts(parts: Column) -> Column:
        first = parts[1]
        second = parts[2]
        middle = parts[3]
        return F.when(form == "psm", F.concat(first, middle, second)).otherwise(
            F.concat(second, middle, first)
        )

    output_parts = F.split(output, "|".join(map(re.escape, settings.marks)))
    return F.when(form == "plain", output).otherwise(let(output_parts, reorder_parts))
