"""Pooled models fitted across all cities.

Days with the same wind speed, month, weekend flag and label are aggregated into one weighted example. The
fit is unchanged, but each of its many iterations scans only the distinct examples instead of every day.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import BAND_NAMES
from airshed.functions.dates import MONTH_NAMES
from airshed.functions.numeric import clamp, is_finite
from airshed.models.features import (
    LABEL,
    MONTH_DUMMIES,
    WIND_FEATURES,
    feature,
    feature_sql,
)
from airshed.models.solvers import ConvergenceError
from airshed.models.svm import fit_linear_svm
from airshed.runtime import checkpoint, new_work_folder

EXAMPLES_PER_TASK = 250_000
MAX_ITERATIONS = 1_000
TREE_FEATURES = ("wspd", "is_weekend", "month")


@dataclass(frozen=True)
class WeightedExamples:
    """Distinct combinations of features and ``label``, each weighted by its ``count`` of days.

    Days with an infinite wind speed are excluded from fitting because no weights can reduce their loss. They are
    counted in ``days_by_label`` and ``n_days``, but not in ``rows`` or ``fitted_by_label``.
    """

    rows: DataFrame
    n_rows: int
    days_by_label: dict[int, int]
    fitted_by_label: dict[int, int]

    @property
    def n_days(self) -> int:
        return sum(self.days_by_label.values())


def build_weighted_examples(
    train_df: DataFrame, label_col: str = LABEL
) -> WeightedExamples:
    """Aggregate days into weighted examples, deterministically partitioned and sorted.

    The partition count scales with the number of examples.
    """
    columns = [*WIND_FEATURES, "label"]
    counts = checkpoint(
        train_df.groupBy(
            *map(feature, WIND_FEATURES), F.col(label_col).alias("label")
        ).count()
    )
    is_valid = is_finite(F.col("wspd"))
    label_stats = counts.groupBy("label").agg(
        F.sum("count").alias("days"),
        F.sum(F.when(is_valid, F.col("count"))).alias("fitted"),
        F.count_if(is_valid).alias("size"),
    )
    label_stats = sorted(label_stats.collect())
    n_rows = sum(row.size for row in label_stats)
    rows = (
        counts.filter(is_valid)
        .repartition(n_rows // EXAMPLES_PER_TASK + 1, *columns)
        .sortWithinPartitions(columns)
    )
    fitted_by_label = {row.label: row.fitted for row in label_stats if row.fitted}
    return WeightedExamples(
        rows, n_rows, {row.label: row.days for row in label_stats}, fitted_by_label
    )


def _assemble_features(
    df: DataFrame, features: Sequence[str] = WIND_FEATURES
) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _ridge_params(examples: WeightedExamples) -> dict:
    """Return L2 parameters. MLlib averages the loss, so 1/n equals a penalty of ||w||^2 / 2 on the summed loss."""
    return {
        "regParam": 1 / sum(examples.fitted_by_label.values()),
        "standardization": False,
        "weightCol": "count",
    }


def _to_named_weights(
    intercept: float, coefficients: Sequence[float]
) -> dict[str, float]:
    return dict(
        zip(("intercept", *WIND_FEATURES), map(float, (intercept, *coefficients)))
    )


def to_coefficients(
    spark: SparkSession, weights: Mapping[str, float], **counts: int
) -> DataFrame:
    """Convert weights to ``term`` and ``coefficient`` rows, with a constant column for each of ``counts``."""
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(weight_map.cast("map<string, double>")).alias("term", "coefficient"),
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
    )


def from_coefficients(coefficients: DataFrame) -> dict[str, float]:
    """Collect one model's ``to_coefficients`` output into a dict of weights by term."""
    return {row.term: row.coefficient for row in coefficients.collect()}


def margin(weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted sum of features, or null if ``weights`` is empty."""
    feature_exprs = {
        name: "1" if name == "intercept" else feature_sql(name) for name in weights
    }
    terms = (
        f"double('{weight!r}') * {feature_exprs[name]}"
        for name, weight in weights.items()
    )
    return F.expr(" + ".join(terms) or "double(NULL)")


def _fit_to_convergence(
    estimator: LogisticRegression, df: DataFrame
) -> LogisticRegressionModel:
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(_assemble_features(df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The logistic model did not reach its optimum in {MAX_ITERATIONS} iterations."
        )
    return model


def fit_logistic(examples: WeightedExamples) -> dict[str, float]:
    """Fit an L2-regularised logistic model and return its weights by term (empty unless both classes are present)."""
    if len(examples.fitted_by_label) < 2:
        return {}
    model = _fit_to_convergence(
        LogisticRegression(tol=1e-12, **_ridge_params(examples)), examples.rows
    )
    return _to_named_weights(model.intercept, model.coefficients.toArray())


def fit_svm(examples: WeightedExamples) -> dict[str, float]:
    """Fit a class-balanced linear SVM and return its weights by term (empty unless both classes are present)."""
    if len(examples.fitted_by_label) < 2:
        return {}
    class_weights = F.lit(
        [examples.n_days / (2 * days) for days in examples.days_by_label.values()]
    )
    cost = F.col("count") * class_weights[F.col("label")]
    sign = 2 * F.col("label") - 1
    weighted_df = examples.rows.select(
        cost.alias("cost"), sign.alias("sign"), *WIND_FEATURES
    )
    intercept, *slopes = fit_linear_svm(checkpoint(weighted_df))
    return _to_named_weights(intercept, slopes)


def with_band_probabilities(train_df: DataFrame) -> DataFrame:
    """Fit a multinomial model of ``band`` and add a probability column per band (0 for unseen bands)."""
    examples = build_weighted_examples(train_df, "band")
    bands = list(examples.fitted_by_label)
    margins = {band: F.lit(0.0) for band in bands}
    if len(bands) > 1:
        indexed_df = examples.rows.withColumn(
            "label", F.array_position(F.lit(bands), F.col("label")) - 1
        )
        model = _fit_to_convergence(
            LogisticRegression(
                family="multinomial", tol=1e-8, **_ridge_params(examples)
            ),
            indexed_df,
        )
        fits = zip(
            bands, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )
        margins = {
            band: margin(_to_named_weights(intercept, slopes))
            for band, intercept, slopes in fits
        }

    all_margins = (
        margins.get(band, F.lit(-math.inf)) for band in range(len(BAND_NAMES))
    )
    exp_margins = [
        F.exp(F.col("_margins")[band] - F.array_max("_margins"))
        for band in range(len(BAND_NAMES))
    ]
    return (
        train_df.withColumn("_margins", F.array(*all_margins))
        .withColumns(
            {
                f"prob_{name}": value / sum(exp_margins)
                for name, value in zip(BAND_NAMES, exp_margins)
            }
        )
        .drop("_margins")
    )


def _clamp_wind_speed(days: DataFrame) -> DataFrame:
    """Clamp infinite wind speeds to the widest range MLlib can split on. Trees depend only on value order."""
    limit = sys.float_info.max / 2
    return days.withColumn("wspd", clamp(F.col("wspd"), F.lit(-limit), F.lit(limit)))


def _assemble_tree_features(df: DataFrame, month: Column) -> DataFrame:
    """Assemble tree features with month as a zero-based category, so splits can use any subset of months."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(MONTH_NAMES)}}
    return _assemble_features(
        df.select("*", (month - 1.0).alias("month", metadata=metadata)), TREE_FEATURES
    )


def fit_tree(
    train_df: DataFrame, max_depth: int = 5
) -> DecisionTreeRegressionModel | None:
    """Fit a decision tree that predicts dangerous days, or return None if the input is empty.

    On a 0/1 label, a regression tree makes the same splits as a Gini classifier and predicts each leaf's
    positive rate. MLlib's classifier would merge leaves that have the same majority class.
    """
    examples = build_weighted_examples(_clamp_wind_speed(train_df))
    if not examples.n_days:
        return None
    # MLlib requires at least as many examples as categories. Replicating all rows equally does not affect splits.
    n_copies = math.ceil(len(MONTH_NAMES) / examples.n_rows)
    replicated_df = examples.rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(n_copies)))
    )
    month = F.greatest(
        F.lit(1), *(F.col(name) * month for name, month in MONTH_DUMMIES.items())
    )
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=512,
        weightCol="count",
        predictionCol="prob",
        leafCol="leaf",
        seed=0,
    )
    return estimator.fit(_assemble_tree_features(replicated_df, month))


def with_tree_leaves(days: DataFrame, tree: DecisionTreeRegressionModel) -> DataFrame:
    """Add each day's ``leaf`` and ``prob``, the fraction of training days in that leaf that were dangerous."""
    input_df = (
        _clamp_wind_speed(days)
        .drop("month")
        .withColumn("is_weekend", feature("is_weekend"))
    )
    predictions = tree.transform(_assemble_tree_features(input_df, F.month("date")))
    return predictions.withColumn("leaf", F.col("leaf").cast("int")).drop(
        "features", "month"
    )


def tree_nodes(spark: SparkSession, tree: DecisionTreeRegressionModel) -> DataFrame:
    """Return one row per tree node. Splits go left if the feature is at most ``threshold`` or in ``left_months``."""
    model_path = new_work_folder(spark)
    tree.save(model_path)
    is_internal = F.col("leftChild") >= 0
    split_feature = F.when(
        is_internal, F.get(F.lit(list(TREE_FEATURES)), F.col("split.featureIndex"))
    )
    split_values = F.col("split.leftCategoriesOrThreshold")
    months = F.sort_array(
        F.transform(split_values, lambda category: category.cast("int") + 1)
    )
    return spark.read.parquet(f"{model_path}/data").select(
        F.col("id").alias("node"),
        split_feature.alias("feature"),
        F.when(split_feature != "month", F.get(split_values, 0)).alias("threshold"),
        F.when(split_feature == "month", months).alias("left_months"),
        F.when(is_internal, F.col("leftChild")).alias("left_node"),
        F.when(is_internal, F.col("rightChild")).alias("right_node"),
        F.col("prediction").alias("prob"),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """Fit a least-squares model from a single covariance aggregation and return its weights by term.

    The pseudo-inverse gives an exact solution for collinear features, such as country-level statistics
    when few countries are present. The result is empty if the input has no rows.
    """
    columns = [*features, target]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in features)),
    ).first()
    if means[-1] is None:
        return {}
    covariances = np.array(covariances)
    slopes = (
        np.linalg.pinv(covariances[:, :-1], rcond=1e-12, hermitian=True)
        @ covariances[:, -1]
    )
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(features, map(float, slopes))),
    }
