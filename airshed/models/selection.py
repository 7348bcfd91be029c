"""Per-city feature selection by blocked cross-validation, with folds of consecutive days."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.models import per_city
from airshed.models.features import GUST_FEATURES, LABEL, WIND_FEATURES

FOLDS = 5
# Candidate feature sets. Ties go to the one listed first.
FEATURE_SETS = {
    "wind_month": WIND_FEATURES,
    "gust_temperature_month": GUST_FEATURES,
    "wind_temperature": ("wspd", "tavg", "is_weekend"),
}
ALL_FEATURES = tuple(
    dict.fromkeys(name for features in FEATURE_SETS.values() for name in features)
)


def cross_validate(train_df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Compute the mean out-of-fold ``log_loss`` per city and ``feature_set``, flagging the lowest with ``is_best``.

    A city is included only if a model can be fitted for every feature set and held-out fold.
    """
    date_window = Window.partitionBy("city").orderBy("date")
    n_days = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fold = F.floor(n_folds * (F.row_number().over(date_window) - 1) / n_days).cast(
        "int"
    )
    days = train_df.withColumns({"fold": fold, "all_days": n_days})
    train_folds = days.withColumn(
        "fold", F.explode(F.array_remove(F.lit(list(range(n_folds))), F.col("fold")))
    )

    # Sum in date order so feature sets with equal losses tie exactly.
    sorted_losses = F.sort_array(F.collect_list(F.struct("date", "loss")))
    total_loss = F.aggregate(sorted_losses, F.lit(0.0), lambda acc, x: acc + x["loss"])

    def compute_log_loss(name: str) -> DataFrame:
        models = per_city.fit_classifiers(
            train_folds, FEATURE_SETS[name], per=("city", "fold")
        )
        neg_margin = per_city.linear_predictor(models) * (1 - 2 * F.col(LABEL))
        loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
        # Collect each city's models into one row so its days are scored and aggregated without another shuffle.
        weights_by_fold = F.map_from_entries(
            F.collect_list(F.struct("fold", "weights"))
        ).alias("by_fold")
        return (
            days.join(models.groupBy("city").agg(weights_by_fold), "city")
            .withColumn("weights", F.try_element_at("by_fold", "fold"))
            .select(
                "city",
                "all_days",
                "date",
                F.when(F.col("weights").isNotNull(), loss).alias("loss"),
            )
            .groupBy("city", "all_days")
            .agg(
                F.count("loss").alias("n_days"),
                (total_loss / F.count("*")).alias("log_loss"),
            )
            .select(
                "city",
                F.lit(name).alias("feature_set"),
                "all_days",
                "n_days",
                "log_loss",
            )
        )

    city_window = Window.partitionBy("city")
    tiebreaker = F.array_position(F.lit([*FEATURE_SETS]), F.col("feature_set"))
    rank = F.row_number().over(city_window.orderBy("log_loss", tiebreaker))
    return (
        reduce(DataFrame.union, map(compute_log_loss, FEATURE_SETS))
        .withColumns(
            {"is_best": rank == 1, "scored": F.sum("n_days").over(city_window)}
        )
        .filter(F.col("scored") == len(FEATURE_SETS) * F.col("all_days"))
        .drop("scored", "all_days")
    )


def fit_best_models(train_df: DataFrame, cv_results: DataFrame) -> DataFrame:
    """Refit each city's best ``feature_set`` on all its training data and return the coefficients."""

    def fit_feature_set(name: str) -> DataFrame:
        cities = (
            cv_results.filter(F.col("is_best") & (F.col("feature_set") == name))
            .select("city")
            .distinct()
        )
        # Use an inner join: Spark would push a semi-join below the repartition by city and shuffle the data twice.
        models = per_city.fit_classifiers(
            train_df.join(cities, "city"), FEATURE_SETS[name]
        )
        return per_city.to_coefficients(models).withColumn("feature_set", F.lit(name))

    return reduce(DataFrame.union, map(fit_feature_set, FEATURE_SETS))


def with_best_model_probability(days: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``prob`` using each city's model from ``fit_best_models``, dropping cities with no model."""

    def score_feature_set(name: str) -> DataFrame:
        selected_coefficients = coefficients.filter(F.col("feature_set") == name).drop(
            "feature_set"
        )
        return per_city.with_probability(
            days, per_city.from_coefficients(selected_coefficients, FEATURE_SETS[name])
        )

    return reduce(DataFrame.union, map(score_feature_set, FEATURE_SETS))
