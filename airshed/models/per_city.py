"""Per-city models, all fitted in a single pass.

MLlib fits one model per call, which would require a job for every city. A city has at most one row
per calendar day, so Spark groups the rows by city and each task fits its cities sequentially.

A models DataFrame has one row per city with ``n_days`` and ``weights``, a struct of the intercept and
one field per feature. Scoring joins that DataFrame and runs entirely in the JVM. A fit results DataFrame
also has a row for each city that could not be fitted, with the cause in ``reason``.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.numeric import is_finite, sigmoid
from airshed.models import solvers
from airshed.models.features import (
    CALENDAR_FEATURES,
    LABEL,
    LOG_PM10,
    WEATHER_FEATURES,
    WIND_FEATURES,
    feature_sql,
)
from airshed.runtime import ensure_partitioned_by_city


def _non_calendar_features(features: Sequence[str]) -> list[str]:
    return [name for name in features if name not in CALENDAR_FEATURES]


def _model_key_columns(df: DataFrame, *value_cols: str) -> list[str]:
    """Return the columns that identify a model in a models or coefficients DataFrame: city and any extra keys."""
    return [name for name in df.columns if name not in ("n_days", *value_cols)]


def repartition_by_city(
    train_df: DataFrame, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select the model's columns and partition by city, so fitting, scoring and evaluation share one shuffle."""
    return ensure_partitioned_by_city(
        train_df.select(*CITY_DAY, *_non_calendar_features(features), *extra_cols)
    )


def try_fit_classifiers(
    days: DataFrame,
    features: Sequence[str] = WIND_FEATURES,
    per: Sequence[str] = ("city",),
) -> DataFrame:
    """Try to fit an L2-regularised logistic model of dangerous days for each city. Both classes must be present.

    ``per`` may include additional grouping columns, such as request or fold.
    """
    return _try_fit_per_group(
        days,
        per,
        features,
        LABEL,
        solvers.ridge_logistic,
        {0: "no_dangerous_day", 1: "no_safe_day"},
    )


def try_fit_log_linear(
    days: DataFrame, features: Sequence[str] = WEATHER_FEATURES
) -> DataFrame:
    """Try to fit a least-squares model of log PM10 for each city, ignoring rows with a null target."""
    return _try_fit_per_group(
        days, ["city"], features, LOG_PM10, solvers.least_squares, {}
    )


def filter_successful_fits(fit_results: DataFrame) -> DataFrame:
    """Return the successful fits as a models DataFrame."""
    return fit_results.filter("reason IS NULL").drop("reason")


def fit_classifiers(
    train_df: DataFrame,
    features: Sequence[str] = WIND_FEATURES,
    per: Sequence[str] = ("city",),
) -> DataFrame:
    """Run ``try_fit_classifiers`` and return only the successful fits."""
    return filter_successful_fits(try_fit_classifiers(train_df, features, per))


def fit_log_linear(
    train_df: DataFrame, features: Sequence[str] = WEATHER_FEATURES
) -> DataFrame:
    """Run ``try_fit_log_linear`` and return only the successful fits."""
    return filter_successful_fits(try_fit_log_linear(train_df, features))


def _try_fit_per_group(
    days: DataFrame,
    per: Sequence[str],
    features: Sequence[str],
    target: str,
    solver: Callable[[np.ndarray, np.ndarray], np.ndarray],
    constant_target_reasons: Mapping[int, str],
) -> DataFrame:
    """Fit one model per group, recording a ``reason`` for each failure.

    Rows with a null ``target`` are excluded from the fit, but their group still appears in the output.
    ``constant_target_reasons`` maps a target value to the reason for skipping a group that has only that value.
    """

    def try_fit(data: np.ndarray) -> tuple[np.ndarray | None, str | None]:
        if not len(data):
            return None, "no_complete_day"
        if data[0, 0] in constant_target_reasons and (data[:, 0] == data[0, 0]).all():
            return None, constant_target_reasons[data[0, 0]]
        if not np.isfinite(data).all():
            return None, "infinite_measure"
        try:
            # Round so that floating-point noise in zero weights does not break ties between equal scores.
            return solver(data[:, 1:], data[:, 0]).round(13) + 0.0, None
        except (solvers.ConvergenceError, np.linalg.LinAlgError):
            return None, "not_converged"

    def fit_group(group: pa.Table) -> pa.Table:
        data = np.column_stack([group[name].to_numpy() for name in (target, *features)])
        # Sort by date for a deterministic summation order, so reruns produce identical models.
        data = data[np.argsort(group["date"].to_numpy())].astype(float)
        data = data[~np.isnan(data[:, 0])]
        weights, reason = try_fit(data)
        arrays = [
            pa.array([len(data)]),
            pa.array([weights], pa.list_(pa.float64())),
            pa.array([reason], pa.string()),
        ]
        return pa.table(
            [*group.select(list(per))[:1].columns, *arrays],
            [*per, "n_days", "fit", "reason"],
        )

    result_exprs = (
        "bigint(NULL) AS n_days",
        "CAST(NULL AS array<double>) AS fit",
        "string(NULL) AS reason",
    )
    weight_fields = ", ".join(
        f"fit[{index}] AS {term}" for index, term in enumerate(("intercept", *features))
    )
    return (
        days.selectExpr(
            *per,
            "date",
            target,
            *(f"{feature_sql(name)} AS {name}" for name in features),
        )
        .groupBy(*per)
        .applyInArrow(fit_group, days.selectExpr(*per, *result_exprs).schema)
        .selectExpr(*per, "n_days", f"struct({weight_fields}) AS weights", "reason")
    )


def find_unmodelled_cities(
    all_cities: DataFrame,
    models: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    other_reason: str,
) -> DataFrame:
    """Return the cities in ``all_cities`` that have no classifier in ``models``, each with a ``reason``."""
    all_finite = reduce(
        operator.and_,
        (is_finite(F.col(name)) for name in _non_calendar_features(features)),
    )
    city_stats = train_df.groupBy("city").agg(
        F.avg(LABEL).alias("mean"), F.bool_and(all_finite).alias("finite")
    )
    reason = (
        F.when(F.col("finite").isNull(), "no_complete_day")
        .when(F.col("mean") == 0, "no_dangerous_day")
        .when(F.col("mean") == 1, "no_safe_day")
        .when(~F.col("finite"), "infinite_measure")
        .otherwise(other_reason)
    )
    unmodelled_df = (
        all_cities.select("city").distinct().join(models, "city", "left_anti")
    )
    return unmodelled_df.join(city_stats, "city", "left").select(
        "city", reason.alias("reason")
    )


def to_coefficients(models: DataFrame) -> DataFrame:
    """Unpivot a models DataFrame to the published format, with one row per city and ``term``."""
    terms = models.schema["weights"].dataType.names
    term_structs = (
        F.expr(f"struct('{term}' AS term, weights.{term} AS coefficient)")
        for term in terms
    )
    return models.select(
        *_model_key_columns(models, "weights"),
        F.inline(F.array(*term_structs)),
        "n_days",
    )


def from_coefficients(
    coefficients: DataFrame, features: Sequence[str] = WIND_FEATURES
) -> DataFrame:
    """Convert published coefficients back to a models DataFrame."""
    key_cols = _model_key_columns(coefficients, "term", "coefficient")
    weight_fields = ", ".join(
        f"by_term['{term}'] AS {term}" for term in ("intercept", *features)
    )
    return (
        coefficients.groupBy(*key_cols, "n_days")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias(
                "by_term"
            )
        )
        .selectExpr(*key_cols, "n_days", f"struct({weight_fields}) AS weights")
    )


def linear_predictor(models: DataFrame) -> Column:
    """Return the intercept plus the weighted sum of features, for rows joined with ``models``."""
    _, *features = models.schema["weights"].dataType.names
    return F.expr(
        " + ".join(
            [
                "weights.intercept",
                *(f"weights.{name} * {feature_sql(name)}" for name in features),
            ]
        )
    )


def with_probability(days: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``prob``, the probability of dangerous pollution, dropping rows with no matching model."""
    joined_df = days.join(models.drop("n_days"), _model_key_columns(models, "weights"))
    return joined_df.withColumn("prob", sigmoid(linear_predictor(models))).drop(
        "weights"
    )


def compute_residuals(train_df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute daily ``fitted`` PM10 and ``residual`` from each city's log-linear model, without bias correction."""
    return (
        train_df.filter(F.col(LOG_PM10).isNotNull())
        .join(models, "city")
        .select(*CITY_DAY, "pm10_mean", F.exp(linear_predictor(models)).alias("fitted"))
        .withColumn("residual", F.col("pm10_mean") - F.col("fitted"))
    )
