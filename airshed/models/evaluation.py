"""Model evaluation metrics. Predictions are daily rows with ``city``, ``is_pollution`` and ``prob``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.numeric import has_multiple_values
from airshed.models.features import LABEL, WIND_FEATURES
from airshed.models.per_city import fit_classifiers, with_probability
from airshed.operators.skew import with_running_totals

CLASSES = ("positives", "negatives")


def brier_score() -> Column:
    """Return an aggregate expression for the mean squared error between probability and label."""
    return F.avg((F.col("prob") - F.col(LABEL)) ** 2)


def compute_mean_prob_by_class(predictions: DataFrame) -> DataFrame:
    """Compute the day count and mean predicted probability per city and label."""
    return predictions.groupBy("city", LABEL).agg(
        F.count("*").alias("n_days"), F.avg("prob").alias("mean_prob")
    )


def _count_by_threshold(predictions: DataFrame, *group_cols: str) -> DataFrame:
    return predictions.groupBy(*group_cols, F.col("prob").alias("threshold")).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def _count_by_city_threshold(predictions: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each class per city and distinct probability, with running and overall totals."""
    city_window = Window.partitionBy("city", *extra_keys)
    running_window = city_window.orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_by_threshold(predictions, "city", *extra_keys).withColumns(
        {
            "points_so_far": F.count("*").over(running_window),
            **{f"{name}_so_far": F.sum(name).over(running_window) for name in CLASSES},
            **{f"{name}_total": F.sum(name).over(full_window) for name in CLASSES},
        }
    )


def _to_roc_points(threshold_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Convert running totals to ROC points, prepending the origin to each curve."""
    point = F.struct(
        F.col("points_so_far").alias("point_no"),
        "threshold",
        *CLASSES,
        F.try_divide("negatives_so_far", "negatives_total").alias("fpr"),
        F.try_divide("positives_so_far", "positives_total").alias("tpr"),
    )
    origin = F.expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS positives, 0L AS negatives, "
        "0D AS fpr, 0D AS tpr)"
    )
    points = F.when(F.col("points_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return threshold_counts.select(*group_cols, F.inline(points))


def compute_roc_curves(predictions: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each city's ROC curve: the origin, then one point per distinct probability in descending order."""
    return _to_roc_points(
        _count_by_city_threshold(predictions, *extra_keys), "city", *extra_keys
    )


def compute_pooled_roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute one ROC curve over all predictions.

    The curve grows with the number of cities, so this avoids a single-partition sort.
    """
    weights = {"points": F.lit(1), **{name: F.col(name) for name in CLASSES}}
    return _to_roc_points(
        with_running_totals(
            _count_by_threshold(predictions), [], F.desc("threshold"), weights
        )
    )


def compute_auc(roc_points: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each city's ``auc`` from its ROC points: the probability that a positive ranks above a negative."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    tie_correction = F.try_divide(F.sum(negatives * positives), F.sum(positives))
    auc = F.try_divide(
        F.sum(negatives * F.col("tpr")) - tie_correction / 2, F.sum(negatives)
    )
    return roc_points.groupBy("city", *extra_keys).agg(auc.alias("auc"))


def evaluate_classifiers(predictions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each city's class counts, ``brier`` score and ``auc`` (null unless both classes are present).

    ``passthrough_cols`` are retained in the output and must have one value per city.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    prob = F.col("threshold")
    concordant_pairs = F.sum(negatives * (F.col("positives_so_far") - positives / 2))
    squared_error = F.sum(positives * (1 - prob) ** 2 + negatives * prob**2)
    return (
        _count_by_city_threshold(predictions, *passthrough_cols)
        .groupBy("city", *passthrough_cols)
        .agg(
            *(F.sum(name).alias(name) for name in CLASSES),
            (squared_error / F.sum(positives + negatives)).alias("brier"),
            F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            ),
        )
    )


def find_best_thresholds(predictions: DataFrame) -> DataFrame:
    """Find each city's alert threshold that maximises Youden's J (TPR - FPR). Ties go to the highest threshold."""
    scaled_youden_j = F.expr(
        "positives_so_far * negatives_total - negatives_so_far * positives_total"
    )
    rank_window = Window.partitionBy("city").orderBy(
        scaled_youden_j.desc(), F.desc("threshold")
    )
    return (
        _count_by_city_threshold(predictions)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr(
            "city",
            "threshold",
            "positives_so_far AS hits",
            "positives_total - positives_so_far AS misses",
            "negatives_so_far AS false_alarms",
            "negatives_total - negatives_so_far AS quiet_days",
        )
    )


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in equal-width probability bins."""
    bin_index = F.least(F.floor(F.col("prob") * n_bins), F.lit(n_bins - 1)).cast("int")
    return predictions.groupBy(bin_index.alias("bin_no")).agg(
        F.count("*").alias("n_days"),
        F.avg("prob").alias("mean_prob"),
        F.avg(LABEL).alias("dangerous_share"),
    )


def evaluate_regression(residuals: DataFrame) -> DataFrame:
    """Compute each city's log-linear R-squared (log scale), bias and RMSE (micrograms per cubic metre)."""
    log_observed = F.log("pm10_mean")
    unexplained_ratio = F.try_divide(
        F.avg((log_observed - F.log("fitted")) ** 2), F.var_pop(log_observed)
    )
    return residuals.groupBy("city").agg(
        F.count("*").alias("n_days"),
        F.when(has_multiple_values(log_observed), 1 - unexplained_ratio).alias(
            "r_squared"
        ),
        F.avg("residual").alias("bias"),
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
    )


def evaluate_holdout(
    train_df: DataFrame,
    features: Sequence[str] = WIND_FEATURES,
    train_percent: int = 80,
) -> DataFrame:
    """Fit and evaluate each city's classifier on a chronological train/test split."""
    date_window = Window.partitionBy("city").orderBy("date")
    n_days = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    split_df = train_df.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "n_train": F.floor(n_days * train_percent / 100),
        }
    )
    models = fit_classifiers(split_df.filter("day_no <= n_train"), features)
    metrics = evaluate_classifiers(
        with_probability(split_df.filter("day_no > n_train"), models), "n_train"
    )
    return metrics.selectExpr(
        "city", "n_train", "positives + negatives AS n_test", "brier", "auc"
    )
