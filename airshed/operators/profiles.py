"""Mean PM10 by calendar feature, with bootstrap confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import add_calendar_columns
from airshed.runtime import ensure_partitioned_by_city

PROFILE_KEYS = {
    "month": ("month", "month_string"),
    "day": ("day",),
    "is_weekend": ("is_weekend",),
}


def compute_calendar_profile(
    days: DataFrame, profile: str, per: Sequence[str] = ("city",)
) -> DataFrame:
    """Average the daily PM10 means by ``month``, ``day`` of the week or ``is_weekend``."""
    return (
        add_calendar_columns(days.where(F.col("pm10_mean").isNotNull()))
        .groupBy(*per, *PROFILE_KEYS[profile])
        .agg(F.count("*").alias("n_days"), F.avg("pm10_mean").alias("pm10_avg"))
    )


def bootstrap_profile_intervals(
    days: DataFrame, n_resamples: int = 1_000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute all three profiles per city, with percentile bootstrap bounds ``ci_low`` and ``ci_high``.

    A group has at most one value per calendar day, so it is resampled within its task instead of
    being exploded and shuffled. Groups of equal size share the resample indices, and each permutes
    its values independently. Both are derived from ``seed``, so the bounds are deterministic.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("pm10_avg double, ci_low double, ci_high double")
    def bootstrap(groups: pd.Series) -> pd.DataFrame:
        sizes = groups.map(len).to_numpy()
        uniform_draws = np.random.default_rng(seed).random(
            (sizes.max(initial=0), n_resamples)
        )
        results = np.empty((len(groups), 3))
        for size in np.unique(sizes):
            # Row r of ``weights`` holds the weight of each position in resample r.
            sample_indices = (uniform_draws[:size] * size).astype(np.intp) + np.arange(
                n_resamples
            ) * size
            weights = (
                np.bincount(
                    sample_indices.ravel(), minlength=n_resamples * size
                ).reshape(n_resamples, size)
                / size
            )
            values = np.stack(groups[sizes == size].to_list())
            bounds = np.quantile(
                [weights @ group for group in values], quantiles, axis=1
            )
            results[sizes == size] = np.clip(
                [values.mean(axis=1), *bounds], values.min(axis=1), values.max(axis=1)
            ).T
        return pd.DataFrame(results, columns=["pm10_avg", "ci_low", "ci_high"])

    group_keys = ["city", "profile", "level"]
    daily_pm10 = days.where(F.col("pm10_mean").isNotNull()).select(
        "city", "date", "pm10_mean"
    )
    level_structs = ", ".join(
        f"struct('{name}' AS profile, {name} AS level)" for name in PROFILE_KEYS
    )
    permuted_values = F.sort_array(F.collect_list(F.struct("order", "pm10_mean")))[
        "pm10_mean"
    ]
    return (
        add_calendar_columns(ensure_partitioned_by_city(daily_pm10))
        .withColumn("order", F.xxhash64("city", "date", F.lit(seed)))
        .selectExpr("city", "order", "pm10_mean", f"inline(array({level_structs}))")
        .groupBy(group_keys)
        .agg(F.count("*").alias("n_days"), permuted_values.alias("values"))
        .select(*group_keys, "n_days", bootstrap("values").alias("found"))
        .select(*group_keys, "n_days", "found.*")
    )
