"""Fuzzy matching of misspelt city names against the registry.

Two names within ``k`` edits of each other can be made equal by deleting at most ``k`` code points from each.
Names are therefore equi-joined on these deletion variants, and edit distance is computed only for pairs that
share one. Contiguous n-grams would be poor blocking keys: all towns that start with "Port" or end in "ford"
share some, whereas a deletion variant is nearly the whole name and is shared only by similar names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.text import fold_name
from airshed.operators.skew import LookupTable, sort_merge_join
from airshed.runtime import checkpoint

MAX_EDITS = 2
MAX_EXACT_LENGTH = 3
END_LENGTH = 16


def _deletion_variants(name: Column, max_deletions: int) -> Column:
    """Return the variants of a name with up to ``max_deletions`` code points deleted.

    Long names are reduced to their prefix and suffix to bound the number of variants. An edit requires at most
    one deletion from each reduced name, so no matching pair is missed.
    """

    def expand_deletions(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda pos: F.overlay(variant, F.lit(""), pos, 1),
        )

    prefix_and_suffix = F.concat(
        F.left(name, F.lit(END_LENGTH)), F.right(name, F.lit(END_LENGTH))
    )
    variants = F.array(
        F.when(F.length(name) > 2 * END_LENGTH, prefix_and_suffix).otherwise(name)
    )
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, expand_deletions)))
    return variants


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Return the hashes ``left_id`` and ``right_id`` of name pairs that share a deletion variant.

    Each input must be a single column of distinct names.
    """

    def build_index(names_df: DataFrame, id_col: str) -> DataFrame:
        variants = F.explode(_deletion_variants(names_df[0], max_edits)).alias("gram")
        return names_df.select(
            F.xxhash64(names_df[0]).alias(id_col), variants
        ).withColumn("gram", F.xxhash64("gram"))

    return (
        sort_merge_join(
            build_index(left, "left_id"), build_index(right, "right_id"), ["gram"]
        )
        .drop("gram")
        .distinct()
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return all name pairs with a Levenshtein ``distance`` of at most ``max_edits``.

    Each input must be a single column of distinct names.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    (left_col,), (right_col,) = left.columns, right.columns
    return (
        find_candidate_pairs(left, right, max_edits)
        .join(left.withColumn("left_id", F.xxhash64(left_col)), "left_id")
        .join(right.withColumn("right_id", F.xxhash64(right_col)), "right_id")
        .select(
            left_col,
            right_col,
            F.levenshtein(left_col, right_col, max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _with_normalized_name(df: DataFrame, name: str, form: str) -> DataFrame:
    return checkpoint(df.withColumn(form, fold_name(F.col(name)))).filter(
        F.col(form) != ""
    )


def _select_top_two(candidates_df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*sort_cols))
    return (
        candidates_df.withColumn("place", row_number).filter("place <= 2").drop("place")
    )


def resolve_names(
    names_df: DataFrame, registry_df: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Resolve each distinct ``typed`` name to ``city``, ``distance``, ``runner_up`` and ``n_candidates``.

    Names without candidates are omitted. ``registry_df`` must have ``city`` and ``population``. Matching ignores
    case, accents and extra whitespace, and normalised names of up to three code points must match exactly.
    A verbatim match ranks first, then candidates are ordered by edit distance, descending population and name.
    All cities with the same normalised name are counted, but only the top two are compared.
    """
    typed_df = _with_normalized_name(
        names_df.select("typed").distinct(), "typed", "typed_form"
    )
    cities_df = _with_normalized_name(
        registry_df.selectExpr("city", "~coalesce(population, 0) AS smallness"),
        "city",
        "form",
    )
    name_counts_df = cities_df.groupBy("form").count()
    matches_df = checkpoint(
        edit_distance_join(
            typed_df.select("typed_form").distinct(),
            name_counts_df.select("form"),
            max_edits,
        ).filter((F.col("distance") == 0) | (F.length("typed_form") > MAX_EXACT_LENGTH))
    )
    candidate_counts_df = (
        matches_df.join(name_counts_df, "form")
        .groupBy("typed_form")
        .agg(F.sum("count").alias("n_candidates"))
    )
    sort_cols = ("distance", "smallness", "city")
    top_two_df = _select_top_two(
        matches_df.join(_select_top_two(cities_df, "form", *sort_cols[1:]), "form"),
        "typed_form",
        *sort_cols
    )
    candidate_lists_df = top_two_df.groupBy("typed_form").agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("best")
    )

    ranked_cities = F.array_distinct(
        F.array_compact(F.array_prepend("best.city", F.col("exact")))
    )
    return (
        typed_df.join(
            candidate_counts_df.join(candidate_lists_df, "typed_form"), "typed_form"
        )
        .join(cities_df.selectExpr("city AS typed", "city AS exact"), "typed", "left")
        .select(
            "typed",
            F.get(ranked_cities, 0).alias("city"),
            F.get("best.distance", 0).alias("distance"),
            F.get(ranked_cities, 1).alias("runner_up"),
            "n_candidates",
        )
    )


def with_ambiguity_flag(resolutions_df: DataFrame) -> DataFrame:
    """Add ``is_ambiguous``, true when a name has no verbatim match and its top two candidates tie on edit distance."""
    runner_up_distance = F.levenshtein(
        fold_name(F.col("typed")), fold_name(F.col("runner_up"))
    )
    is_tied = runner_up_distance.eqNullSafe(F.col("distance"))
    return resolutions_df.withColumn(
        "is_ambiguous", is_tied & (F.col("city") != F.col("typed"))
    )


def with_corrected_city(
    df: DataFrame, registry_df: DataFrame, known_cities_df: DataFrame, max_edits: int
) -> DataFrame:
    """Correct ``city`` where it has a unique closest match in the registry, keeping the original as ``typed``.

    Names in the registry or ``known_cities_df`` are left unchanged, so a town with its own data is not treated as
    a misspelling of a similar name. ``verdict`` is ``known``, ``corrected``, ``ambiguous`` or ``unknown``. For
    ambiguous names, ``choices`` holds the top two candidates.
    """
    typed_df = df.withColumnRenamed("city", "typed")
    valid_names_df = (
        registry_df.select("city")
        .union(known_cities_df.select("city"))
        .distinct()
        .toDF("typed")
    )
    unmatched_df = checkpoint(
        sort_merge_join(
            typed_df.select("typed").distinct(), valid_names_df, ["typed"], "left_anti"
        )
    )
    corrections_df = unmatched_df.join(
        with_ambiguity_flag(resolve_names(unmatched_df, registry_df, max_edits)),
        "typed",
        "left",
    ).selectExpr(
        "typed",
        "if(is_ambiguous, NULL, city) AS city",
        "CASE WHEN city IS NULL THEN 'unknown' WHEN is_ambiguous THEN 'ambiguous' ELSE 'corrected' END AS verdict",
        "if(is_ambiguous, array(city, runner_up), NULL) AS choices",
    )
    default_verdict = F.when(F.col("typed").isNull(), "unknown").otherwise("known")
    return (
        LookupTable(corrections_df)
        .join(typed_df, ["typed"], "left")
        .withColumns(
            {
                "city": F.coalesce("city", "typed"),
                "verdict": F.coalesce("verdict", default_verdict),
            }
        )
        .select(*df.columns, "typed", "verdict", "choices")
    )


def with_resolved_city(df: DataFrame, resolutions: LookupTable) -> DataFrame:
    """Rename ``city`` to ``typed`` and left-join the ``resolve_names`` output. Unmatched names get a null ``city``."""
    return resolutions.join(
        df.withColumnRenamed("city", "typed"), ["typed"], "left"
    ).fillna(0, ["n_candidates"])
