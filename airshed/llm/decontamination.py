"""Detect benchmark contamination in documents, including partial and reordered matches.

A seed is an n-gram of ``min_match`` words. Documents are joined to benchmark items on their seeds, with a
Bloom filter pruning other n-grams before the join. The words covered by shared seeds give an upper bound on
tile coverage, so greedy string tiling runs only on pairs that could reach the threshold. Each text is hashed
once, and hashes are retained only for documents that contain a seed.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.columns import text_or_empty
from airshed.llm.frames import (
    document_key,
    join_results,
    checkpoint_with_broadcast_hint,
    stored,
)
from airshed.llm.tiling import Tile, greedy_string_tiling
from airshed.llm.words import (
    hash_shingles,
    hash_words,
    normalize_text,
    slice_batches,
    sorted_unique,
)
from airshed.operators.skew import LookupTable, join_groups

MIN_MATCH = 4
MIN_COVERAGE = 0.5
COMMON_SEED_THRESHOLD = 16
MIN_FILTER_WORDS = 2**16
MAX_FILTER_WORDS = 2**22
ITEM_BATCH_SIZE = 64

# Scripts that are written without spaces. Each of their characters counts as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets three bits of one 64-bit word per seed.

    The size is capped at 32 MB, beyond which more seeds only raise the false positive rate.
    """
    size = 2 ** math.ceil(
        math.log2(min(max(seeds.count(), MIN_FILTER_WORDS), MAX_FILTER_WORDS))
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 46, 52)
    )
    by_word = seeds.groupBy(F.pmod("seed", F.lit(size)).alias("word"))
    word_masks = by_word.agg(F.bit_or(F.expr(mask_expr)).alias("bits")).toArrow()
    bloom = np.zeros(size, np.int64)
    bloom[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom


def _apply_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    for shift in (40, 46, 52):
        seeds = seeds[bloom[seeds & (len(bloom) - 1)] >> (seeds >> shift & 63) & 1 == 1]
    return sorted_unique(seeds)


def _hash_words_and_seeds(seed_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a struct of a text's ``seeds`` and its hashed ``words`` as bytes (null if there are no seeds)."""

    @F.arrow_udf("seeds array<long>, words binary")
    def hash_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            word_hashes = hash_words(
                pc.replace_substring_regex(
                    normalize_text(texts), UNSPACED_SCRIPT_PATTERN, r" \1 "
                )
            )
            seeds = list(map(seed_fn, word_hashes))
            word_bytes = pa.array(
                [
                    hashes.tobytes() if len(text_seeds) else None
                    for hashes, text_seeds in zip(word_hashes, seeds)
                ],
                pa.binary(),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(seeds, pa.list_(pa.int64())), word_bytes], ["seeds", "words"]
            )

    return hash_text(F.make_valid_utf8(text_or_empty()))


def _extract_seeds(
    df: DataFrame, key: Column, seed_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    with_seeds = F.filter(
        F.array(_hash_words_and_seeds(seed_fn)),
        lambda hashed: hashed["words"].isNotNull(),
    )
    return stored(df.select(key, F.inline(with_seeds)))


def _count_covered_words(starts: Column, min_match: int) -> Column:
    covered = F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + min_match - 1))
        )
    )
    return F.least(F.size(covered), "length")


def _is_common_seed() -> Column:
    return F.col("size") > COMMON_SEED_THRESHOLD


def _template_key(common_seeds: Column, min_match: int) -> Column:
    """Hash the sequence and overlaps of an item's common seeds. Equal keys imply equal covered word counts."""
    gaps = F.zip_with(
        common_seeds,
        F.slice(common_seeds, 2, F.size(common_seeds)),
        lambda seed, next_seed: next_seed["start"] - seed["start"],
    )
    return F.xxhash64(
        common_seeds["seed"],
        F.transform(gaps, lambda gap: F.least(gap, F.lit(min_match))),
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the seed index to join on, and each template's items with their ``length`` and ``keeper``.

    Each seed has its ``item``, ``start`` and frequency (``size``), plus the item's ``length`` and ``credit``.
    Boilerplate would cause a many-to-many join between all documents and items that contain it, so common seeds
    are excluded and the words they cover are credited to every pair. Common seeds that reach the threshold on
    their own form a template. Its shortest item (``keeper``) has the highest coverage, so it retains those seeds
    and represents all items of the template in the join.
    """
    seeds = items.select("item", "length", F.posexplode("seeds").alias("start", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("size"))
    common_seeds = F.sort_array(
        F.collect_list(F.when(_is_common_seed(), F.struct("start", "seed")))
    )
    by_item = (
        join_groups(seeds, seed_counts, ["seed"])
        .groupBy("item", "length")
        .agg(
            F.collect_list(F.struct("seed", "start", "size")).alias("seeds"),
            _count_covered_words(common_seeds["start"], min_match).alias(
                "common_words"
            ),
            _template_key(common_seeds, min_match).alias("template"),
        )
    )
    by_item = stored(by_item)
    template_items = by_item.where(
        F.col("common_words") / F.col("length") >= min_coverage
    ).drop("seeds")
    shortest_item = F.min_by("item", F.struct("length", "item")).alias("keeper")
    representatives = template_items.groupBy("template").agg(
        shortest_item, F.count("*").alias("size")
    )
    template_members = join_groups(
        template_items, representatives, ["template"]
    ).select("keeper", "length", "item")

    credit_overrides = representatives.selectExpr("keeper AS item", "0 AS credit")
    credit = F.coalesce("credit", "common_words").alias("credit")
    seeds_with_credit = by_item.join(credit_overrides, "item", "left").select(
        "item", "length", credit, F.inline("seeds")
    )
    return (
        seeds_with_credit.where((F.col("credit") == 0) | ~_is_common_seed()),
        template_members,
    )


def _find_candidate_pairs(
    shared_seeds: DataFrame,
    template_members: LookupTable,
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Return the (``document``, ``item``) pairs that could reach the threshold, based on their shared seeds.

    Template words matched through a representative apply to all items of that template, so the document is
    also paired with the ``template_members`` that are short enough to reach the threshold.
    """
    pairs = shared_seeds.groupBy("document", "item", "length", "credit").agg(
        _count_covered_words(F.collect_set("start"), min_match).alias("covered"),
        _count_covered_words(
            F.collect_set(F.when(_is_common_seed(), F.col("start"))), min_match
        ).alias("template_words"),
    )
    candidates = pairs.where(
        (F.col("covered") + F.col("credit")) / F.col("length") >= min_coverage
    )
    candidates = stored(candidates.select("document", "item", "template_words"))
    direct_pairs = candidates.select("document", "item")
    if template_members.is_empty:
        return direct_pairs
    template_matches = candidates.where("template_words > 0").withColumnRenamed(
        "item", "keeper"
    )
    with_lengths = LookupTable(
        template_members.table.select("keeper", "length").distinct()
    ).join(template_matches, ["keeper"])
    eligible_matches = with_lengths.where(
        F.col("template_words") / F.col("length") >= min_coverage
    )
    return stored(
        direct_pairs.union(
            template_members.join(eligible_matches, ["keeper", "length"]).select(
                "document", "item"
            )
        ).distinct()
    )


def _build_candidate_batches(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return rows with a ``document``, its ``words`` and a bounded batch of candidate ``items``."""
    seed_index, template_members = map(
        LookupTable, _build_seed_index(items, min_match, min_coverage)
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seed_index.table)
    )
    seed_lengths = items.agg(
        F.collect_set(F.least("length", F.lit(min_match)))
    ).first()[0] or [min_match]

    def get_candidate_seeds(word_hashes: np.ndarray) -> np.ndarray:
        shingles = np.concatenate(
            [hash_shingles(word_hashes, length) for length in seed_lengths]
        )
        return _apply_bloom_filter(shingles.view(np.int64), bloom.value)

    hashed_docs = _extract_seeds(
        docs, document_key().alias("document"), get_candidate_seeds
    )
    shared_seeds = seed_index.join(
        hashed_docs.select("document", F.explode("seeds").alias("seed")), ["seed"]
    )
    candidates = _find_candidate_pairs(
        shared_seeds, template_members, min_match, min_coverage
    )

    with_words = LookupTable(items.select("item", "words")).join(candidates, ["item"])
    batch_id = F.expr(
        f"row_number() OVER (PARTITION BY document ORDER BY item) DIV {ITEM_BATCH_SIZE}"
    )
    candidate_items = F.collect_list(F.struct("item.item_id", "words")).alias("items")
    item_batches = (
        with_words.withColumn("share", batch_id)
        .groupBy("document", "share")
        .agg(candidate_items)
    )
    return item_batches.join(
        hashed_docs.select("document", "words").distinct(), "document"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_match: int, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = []
        for candidate in batch.to_pylist():
            doc_words = np.frombuffer(candidate["words"], np.uint64)
            for item in candidate["items"]:
                item_words = np.frombuffer(item["words"], np.uint64)
                tiles = sorted(
                    greedy_string_tiling(
                        item_words, doc_words, min(min_match, len(item_words))
                    )
                )
                if (
                    coverage := sum(tile.length for tile in tiles) / len(item_words)
                ) >= min_coverage:
                    leaks.append(
                        dict(
                            candidate["document"],
                            item_id=item["item_id"],
                            coverage=coverage,
                            tiles=tiles,
                        )
                    )
        yield pa.RecordBatch.from_pylist(leaks, LEAK_SCHEMA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the benchmark items that reach ``min_coverage`` and their tiles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation, and tile
    positions are zero-based word offsets. Items shorter than ``min_match`` words must match in full. A document
    containing only a template shared by many items is reported for each item that the template sufficiently
    covers. Texts are never truncated, and documents or items that are null or have no words match nothing.
    Duplicate items count once. Matching uses only the text, so IDs may be null or duplicated on either side.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )

    def get_item_seeds(word_hashes: np.ndarray) -> np.ndarray:
        return hash_shingles(
            word_hashes, max(min(min_match, len(word_hashes)), 1)
        ).view(np.int64)

    item_key = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    hashed_items = _extract_seeds(
        benchmark.select("item_id", "text").distinct(),
        item_key.alias("item"),
        get_item_seeds,
    )
    items = hashed_items.withColumn("length", F.expr("int(length(words) DIV 8)"))
    verify = partial(_verify_candidates, min_match=min_match, min_coverage=min_coverage)
    verified_pairs = _build_candidate_batches(
        docs, items, min_match, min_coverage
    ).mapInArrow(verify, from_arrow_schema(LEAK_SCHEMA))
    leaks = F.sort_array(
        F.collect_list(F.struct("item_id", "coverage", "tiles"))
    ).alias("leaks")
    leaks_by_doc = checkpoint_with_broadcast_hint(
        verified_pairs.groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
            leaks
        )
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "leaks": F.coalesce(match["leaks"], F.array()),
            "contaminated": match.isNotNull(),
        }

    return join_results(docs, document_key(), leaks_by_doc, build_result_columns)
