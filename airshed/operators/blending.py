"""Spatial interpolation of daily weather from nearby sources using inverse distance weighting (IDW)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, WEATHER_MEASURES
from airshed.functions.geo import normalize_bearing, signed_angle_difference
from airshed.functions.numeric import finite_or_null
from airshed.operators.skew import salted_join, join_groups
from airshed.runtime import (
    checkpoint,
    ensure_partitioned_by_city,
    estimate_partitions_for_rows,
)

NUM_SOURCES = 4
MIN_DISTANCE_KM = 1.0
MIN_RESULTANT = 1e-6
# The join replicates a source's rows per linked city, so sources above this limit are salted across tasks.
MAX_SERVED_CITIES = 200
POINTS_PER_GROUP = 100


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum(
        F.when(value.isNotNull(), F.col("weight"))
    )


def _blend_measure(measure: str) -> Column:
    """Return the weighted mean of a measure. Wind direction uses a circular mean, null if the vectors cancel out."""
    if measure != "wdir":
        return _weighted_mean(F.col(measure))
    east, north = (
        _weighted_mean(trig_fn(F.radians(measure))) for trig_fn in (F.sin, F.cos)
    )
    return F.when(
        F.hypot(east, north) >= MIN_RESULTANT,
        normalize_bearing(F.degrees(F.atan2(east, north))),
    )


def _nullify_non_finite(weather: DataFrame) -> DataFrame:
    return weather.select(
        *CITY_DAY,
        *(finite_or_null(F.col(name)).alias(name) for name in WEATHER_MEASURES),
    )


def _inverse_distance_weight() -> Column:
    return 1 / F.greatest("distance_km", F.lit(MIN_DISTANCE_KM))


def _join_source_days(links: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each link to its source's daily weather and add the link's inverse distance ``weight``."""
    weighted_links = links.withColumn("weight", _inverse_distance_weight())
    source_days = _nullify_non_finite(weather).withColumnRenamed("city", "source")
    return salted_join(
        weighted_links, source_days, ["source"], max_key_rows=MAX_SERVED_CITIES
    )


def _group_points_by_source(links: DataFrame, key: str) -> DataFrame:
    """Collect the linked ``points`` per ``_group`` and ``source``, keeping all of a point's links in one group.

    Points are grouped by their minimum source, so they tend to share their other sources too.
    Large groups are split by salting.
    """
    point_links = F.collect_list(F.struct("source", "distance_km")).alias("links")
    points = checkpoint(
        links.groupBy(key).agg(F.min("source").alias("least"), point_links)
    )
    group_sizes = points.groupBy("least").agg(F.count("*").alias("size"))
    group_id = F.xxhash64(
        "least", F.pmod(F.xxhash64(key), F.ceil(F.col("size") / POINTS_PER_GROUP))
    )
    grouped = join_groups(points, group_sizes, ["least"]).select(
        group_id.alias("_group"), key, F.inline("links")
    )
    return grouped.groupBy("_group", "source").agg(
        F.collect_list(F.struct(key, "distance_km")).alias("points")
    )


def _join_source_days_grouped(
    links: DataFrame, weather: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``_join_source_days``, partitioned by ``_group`` and ``_year``.

    Each year of a source's data is shuffled as one array per group, and only then exploded for each point.
    """
    source_points = checkpoint(_group_points_by_source(links, key))
    day_counts = weather.groupBy(F.col("city").alias("source")).count()
    n_output_rows = (
        source_points.join(day_counts, "source")
        .agg(F.sum(F.size("points") * F.col("count")))
        .first()[0]
        or 0
    )
    source_years = (
        ensure_partitioned_by_city(_nullify_non_finite(weather))
        .groupBy(F.col("city").alias("source"), F.year("date").alias("_year"))
        .agg(F.collect_list(F.struct("date", *WEATHER_MEASURES)).alias("days"))
    )
    return (
        salted_join(
            source_points, source_years, ["source"], max_key_rows=MAX_SERVED_CITIES
        )
        .repartition(
            estimate_partitions_for_rows(links.sparkSession, n_output_rows),
            "_group",
            "_year",
        )
        .select("_group", "_year", "days", F.inline("points"))
        .select(
            "_group",
            "_year",
            key,
            "distance_km",
            _inverse_distance_weight().alias("weight"),
            F.inline("days"),
        )
    )


def interpolate_weather_at_points(
    links: DataFrame, weather: DataFrame, key: str
) -> DataFrame:
    """Interpolate the six weather measures at each point for every day on which one of its sources has a row.

    ``links`` has the point identifier ``key``, ``source`` and ``distance_km``. As quality indicators, each output
    row has ``n_sources``, the number of sources with that day, and ``nearest_km``, the distance to the nearest one.
    """
    blends = (
        _join_source_days_grouped(links, weather, key)
        .groupBy("_group", "_year", key, "date")
        .agg(
            F.count("*").cast("int").alias("n_sources"),
            F.min("distance_km").alias("nearest_km"),
            *(_blend_measure(name).alias(name) for name in WEATHER_MEASURES),
        )
    )
    return blends.drop("_group", "_year")


def blend_days(
    links: DataFrame, weather: DataFrame, other_days: DataFrame
) -> DataFrame:
    """Blend the finite values of each city's sources for every day in ``weather`` or ``other_days``.

    ``links`` has ``city``, ``source`` and ``distance_km``. Each output row has ``n_sources`` (the number of sources
    with that day), the six blended measures, and the city's observed values in ``own``. Days absent from
    ``weather`` are flagged ``is_missing`` and have null observed values.
    Source, observed and requested rows are unioned so that one shuffle handles both the blend and the join.
    """
    source_days = _join_source_days(links, weather)
    observed = _nullify_non_finite(weather).select(
        *CITY_DAY, F.struct(*WEATHER_MEASURES).alias("own")
    )
    target_days = observed.unionByName(
        other_days.select(CITY_DAY), allowMissingColumns=True
    )
    return (
        source_days.unionByName(target_days, allowMissingColumns=True)
        .repartition("city")
        .groupBy(CITY_DAY)
        .agg(
            (F.count("*") > F.count("weight")).alias("is_wanted"),
            (F.count("own") == 0).alias("is_missing"),
            F.count("weight").cast("int").alias("n_sources"),
            *(_blend_measure(name).alias(name) for name in WEATHER_MEASURES),
            F.struct(
                *(F.max(f"own.{name}").alias(name) for name in WEATHER_MEASURES)
            ).alias("own"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def fill_missing_days(weather: DataFrame, blends: DataFrame) -> DataFrame:
    """Append blended rows, flagged ``is_blended``, for missing days with a source. Existing rows are unchanged."""
    imputed_days = blends.filter("is_missing AND n_sources > 0").select(weather.columns)
    return weather.withColumn("is_blended", F.lit(False)).union(
        imputed_days.withColumn("is_blended", F.lit(True))
    )


def compute_leave_one_out_errors(blends: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of the blends against the held-out observations, per city and ``measure``."""

    def compute_error(name: str) -> Column:
        observed = F.col(f"own.{name}")
        blended = F.col(name)
        return (
            signed_angle_difference(observed, blended)
            if name == "wdir"
            else blended - observed
        ).alias(name)

    errors = (
        blends.select("city", *map(compute_error, WEATHER_MEASURES))
        .unpivot("city", None, "measure", "error")
        .dropna()
    )
    return errors.groupBy("city", "measure").agg(
        F.count("*").alias("n_days"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
    )
