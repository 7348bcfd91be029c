"""Relationships between pollution and weather: regressions, confidence bands, correlations and scatter samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.air_quality import is_dangerous
from airshed.functions.dates import IS_WEEKEND
from airshed.functions.numeric import clamp, is_finite

Z_95 = 1.96
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Maps each trend name to its (x, y) SQL expressions.
RELATIONS = {
    "pm10_wspd": ("wspd", "pm10_mean"),
    "pm10_tavg": ("tavg", "pm10_mean"),
    "log_pm10_wspd": ("wspd", "ln(pm10_mean)"),
}

MOMENTS = (
    "count(*) AS n_days",
    "min(x) AS x_min",
    "max(x) AS x_max",
    "avg(x) AS x_mean",
    "min(y) AS y_min",
    "max(y) AS y_max",
    "avg(y) AS y_mean",
    "regr_sxx(y, x) AS sxx",
    "regr_sxy(y, x) AS sxy",
    "regr_syy(y, x) AS syy",
)


def _compute_moments(
    daily_df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    group_keys: Sequence[str] = ("city",),
    **labels: Sequence[str],
) -> DataFrame:
    """Compute centred sums per group and (x, y) pair in one pass, skipping days where either value is missing.

    Each entry in ``labels`` names an output column and lists its value for each pair.
    """
    structs_sql = ", ".join(
        f"struct({index} AS pair, {x} AS x, {y} AS y)"
        for index, (x, y) in enumerate(pairs)
    )
    return (
        daily_df.selectExpr(*group_keys, f"inline(array({structs_sql}))")
        .dropna(subset=["x", "y"])
        .groupBy(*group_keys, "pair")
        .agg(*map(F.expr, MOMENTS))
        .withColumn("slope", F.expr("if(x_min < x_max, try_divide(sxy, sxx), NULL)"))
        .withColumns(
            {
                name: F.get(F.lit(list(values)), "pair")
                for name, values in labels.items()
            }
        )
    )


def fit_weather_trends(
    daily_df: DataFrame, group_keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Fit per-group least-squares lines of PM10 on wind speed and on temperature, and of log PM10 on wind speed."""
    moments_df = _compute_moments(
        daily_df, list(RELATIONS.values()), group_keys, relation=list(RELATIONS)
    )
    return moments_df.selectExpr(
        *group_keys,
        "relation",
        "n_days",
        "slope",
        "y_mean - slope * x_mean AS intercept",
    )


def _compute_confidence_bands(moments_df: DataFrame, n_points: int) -> DataFrame:
    """Evaluate each regression line and its 95% confidence band at evenly spaced x values.

    Groups with fewer than three days or two distinct x values are omitted.
    """
    n = F.col("n_days")
    slope = F.col("slope")
    x_centred = F.col("x") - F.col("x_mean")
    fraction = F.col("point_no") / (n_points - 1)
    residual_variance = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / (
        n - 2
    )
    margin = Z_95 * F.sqrt(residual_variance * (1 / n + x_centred**2 / F.col("sxx")))
    fitted = F.col("y_mean") + slope * x_centred
    return (
        moments_df.filter((n >= 3) & slope.isNotNull())
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("x", F.col("x_min") * (1 - fraction) + F.col("x_max") * fraction)
        .withColumns(
            {
                "fitted": fitted,
                "band_low": fitted - margin,
                "band_high": fitted + margin,
            }
        )
    )


def compute_trend_bands(
    daily_df: DataFrame,
    predictors: Sequence[str] = ("wspd", "tavg"),
    n_points: int = 100,
) -> DataFrame:
    """Compute the confidence band for each city's regression of PM10 on each predictor."""
    moments_df = _compute_moments(
        daily_df, [(name, "pm10_mean") for name in predictors], predictor=predictors
    )
    return _compute_confidence_bands(moments_df, n_points).select(
        "city", "predictor", "point_no", "x", "fitted", "band_low", "band_high"
    )


def compute_log_wind_bands(daily_df: DataFrame, n_points: int = 100) -> DataFrame:
    """Compute the confidence band for each city's regression of log PM10 on wind speed, using finite values only."""
    finite_df = daily_df.filter(
        is_finite(F.col("wspd")) & is_finite(F.col("pm10_mean"))
    )
    moments_df = _compute_moments(finite_df, [RELATIONS["log_pm10_wspd"]])
    return _compute_confidence_bands(moments_df, n_points).select(
        "city", "point_no", "n_days", "x", "fitted", "band_low", "band_high"
    )


def compute_weather_correlations(
    daily_df: DataFrame,
    measures: Sequence[str] = ("pm10_mean", "pm25_mean", "pm10_max"),
    predictors: Sequence[str] = ("tavg", "prcp", "wspd", "wpgt", "pres"),
) -> DataFrame:
    """Compute the Pearson correlation per city, measure and predictor. It is null if either variable is constant."""
    pairs = [(x, y) for y in measures for x in predictors]
    both_vary = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    pearson = clamp(
        F.try_divide("sxy", F.sqrt("sxx") * F.sqrt("syy")), F.lit(-1.0), F.lit(1.0)
    )
    return _compute_moments(
        daily_df, pairs, predictor=[x for x, _ in pairs], measure=[y for _, y in pairs]
    ).select(
        "city",
        "measure",
        "predictor",
        "n_days",
        F.when(both_vary, pearson).alias("correlation"),
    )


def wind_rose(daily_df: DataFrame) -> DataFrame:
    """Compute each city's mean PM10 by the direction the wind comes from, and its ratio to the city's overall mean."""
    sector_width = 360 / len(COMPASS_POINTS)
    sector = F.floor(
        F.pmod(F.col("wdir") + sector_width / 2, F.lit(360)) / sector_width
    ).cast("int")
    city_window = Window.partitionBy("city")
    city_mean = F.sum(F.col("pm10_avg") * F.col("n_days")).over(city_window) / F.sum(
        "n_days"
    ).over(city_window)
    return (
        daily_df.filter(is_finite(F.col("wdir")) & F.col("pm10_mean").isNotNull())
        .groupBy("city", F.get(F.lit(list(COMPASS_POINTS)), sector).alias("wind_from"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_dangerous()).alias("dangerous_days"),
            F.avg("pm10_mean").alias("pm10_avg"),
        )
        .withColumn("pm10_ratio", F.try_divide("pm10_avg", city_mean))
    )


def sample_scatter_points(
    daily_df: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` days with wind speed and PM10 per city, selected by hash for reproducibility."""
    city_window = Window.partitionBy("city")
    sample_rank = F.row_number().over(
        city_window.orderBy(F.xxhash64("city", "date", F.lit(seed)), "date")
    )
    return (
        daily_df.filter(F.col("wspd").isNotNull() & F.col("pm10_mean").isNotNull())
        .select("city", "date", "wspd", "tavg", "prcp", "pm10_mean", "pm10_max")
        .withColumn("is_weekend", F.expr(IS_WEEKEND))
        .withColumns({"n_days": F.count("*").over(city_window), "draw": sample_rank})
        .filter(F.col("draw") <= sample_size)
        .drop("draw")
    )
