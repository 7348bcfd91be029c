"""End-to-end jobs that turn raw feeds or legacy exports into a panel, models and alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.domain import CITY_DAY, DEFAULT_AS_OF, MEASURES_BY_KIND
from airshed.models import evaluation, forecast, per_city
from airshed.models.features import (
    GUST_FEATURES,
    LABEL,
    WEATHER_FEATURES,
    WIND_FEATURES,
    training_days,
)
from airshed.models.summary import summarise_cities, summarise_requests
from airshed.operators import (
    demographics,
    events,
    panel,
    quality,
    ranges,
    requests,
    stores,
    trends,
)
from airshed.operators.profiles import compute_calendar_profile
from airshed.plans import files, inputs
from airshed.runtime import checkpoint, run_in_parallel, estimate_measurement_partitions
from airshed.sources.bucketed import STORES, BucketedStores
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DataDir, Selection, Tables


def city_panel(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build the spike-screened panel of pollution, weather and calendar features for all registered cities.

    Days missing from the stores are backfilled from the raw feeds. Writes ``panel``.
    """
    return Outputs(spark, output_dir).write(
        "panel", inputs.load_backfilled_panel(Tables(spark, data_dir))
    )


def _write_buckets(tables: Tables, folder: str, buckets: int) -> None:
    buckets = buckets or estimate_measurement_partitions(
        stores.union_by_kind(tables.stores())
    )
    BucketedStores(tables.spark, folder).write(
        {name: tables[name] for name in STORES}, buckets
    )


def bucketed_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Write both stores bucketed by city, then build their panel without shuffling the daily rows again.

    Writes ``bucketed_stores``. Downstream study, training and forecast jobs read these directly when passed this
    ``output_dir`` as their ``stores_dir``. By default the bucket count is estimated from the size of the stores.
    """
    folder = Outputs(spark, output_dir).folder
    input_tables = Tables(spark, data_dir)
    _write_buckets(input_tables, folder, buckets)
    bucketed_tables = Tables(spark, Selection(data_dir, stores_dir=folder))
    return panel.build_city_panel(
        {kind: [df] for kind, df in bucketed_tables.stores().items()},
        input_tables["cities"],
    )


def upsert_bucketed_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Upsert both feeds into the bucketed stores, overwriting matches, and return their union tagged by ``kind``.

    Only feed rows are shuffled: each task reads one existing bucket and writes its next version. The new version
    of ``bucketed_stores`` becomes visible once both stores are committed, and the upsert is idempotent.
    The input stores and ``buckets`` are used only on the first run.
    """
    folder = Outputs(spark, output_dir).folder
    target = BucketedStores(spark, folder)
    bucketed_tables = Tables(spark, Selection(data_dir, stores_dir=folder))
    if not target.exists():
        _write_buckets(Tables(spark, data_dir), folder, buckets)
    target.write(
        {
            f"{kind}_store": inputs.load_merged_store(bucketed_tables, kind)
            for kind in MEASURES_BY_KIND
        },
        target.buckets(),
    )
    return stores.union_by_kind(bucketed_tables.stores())


def _refresh_stores_and_build_panel(tables: Tables, outputs: Outputs) -> DataFrame:
    """Upsert the feeds into the working copies of both stores and join them into the panel."""

    def refresh_store(kind: str) -> list[DataFrame]:
        is_new = not outputs.table(f"{kind}_store").exists()
        store = inputs.open_working_store(tables, outputs, kind)
        incoming_df = stores.find_missing_days(
            inputs.load_feed_days(tables, kind), tables.store(kind)
        )
        store.upsert(
            incoming_df
            if is_new
            else stores.filter_changed(
                stores.classify_changes(incoming_df, store.read())
            )
        )
        return [store.read()]

    refreshed = run_in_parallel(
        tables.spark, *(partial(refresh_store, kind) for kind in MEASURES_BY_KIND)
    )
    return panel.build_city_panel(
        dict(zip(MEASURES_BY_KIND, refreshed)), tables["cities"]
    )


def air_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the daily pipeline from raw feeds to alerts and return one summary row per registered city.

    Updates the working copies ``pollution_store`` and ``weather_store``, and writes the panel, profiles,
    trends, event series, demographics, coefficients, ROC points, alerts and summary under
    ``report/<as_of>``. A rerun for the same date skips tables that are already committed.
    Rows from the input stores always take precedence. Rows from a feed are updated by each later report, so
    late-arriving readings complete a day and observations replace forecasts.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    report = Outputs(spark, outputs.path(f"report/{as_of}"))
    cities = tables["cities"]

    panel_df = report.once(
        "panel", lambda: _refresh_stores_and_build_panel(tables, outputs)
    )
    training_df = training_days(panel_df, settle=True)
    labelled_df = per_city.repartition_by_city(training_df, WIND_FEATURES, LABEL)
    analysis_tables = report.all_once(
        coefficients=lambda: per_city.to_coefficients(
            per_city.fit_classifiers(labelled_df)
        ),
        monthly_profile=lambda: compute_calendar_profile(panel_df, "month"),
        weekend_profile=lambda: compute_calendar_profile(panel_df, "is_weekend"),
        weather_trends=lambda: trends.fit_weather_trends(panel_df),
        event_series=lambda: events.build_event_series(
            tables["event_windows"], panel_df
        ),
        gdp=lambda: demographics.get_country_metric_by_city(
            tables["country_sheets"], cities, "gdp_per_head"
        ),
        population=lambda: demographics.get_population_by_city(
            tables["population_sheets"], cities
        ),
    )

    models = per_city.from_coefficients(analysis_tables["coefficients"])
    forecast_df = forecast.get_latest_forecasts(tables["weather_feed"], as_of).select(
        *CITY_DAY, "wspd"
    )
    scoring_tables = report.all_once(
        roc_points=lambda: evaluation.compute_roc_curves(
            per_city.with_probability(labelled_df, models)
        ),
        alerts=lambda: forecast.build_alerts(forecast_df, models),
    )
    summary = summarise_cities(
        cities,
        panel_df,
        training_df,
        scoring_tables["roc_points"],
        scoring_tables["alerts"],
        as_of,
    )
    return report.once(
        "summary", lambda: summary.withColumnRenamed("joined_days", "panel_days")
    )


def run_range_studies(
    tables: Tables, outputs: Outputs, requests_df: DataFrame
) -> DataFrame:
    """Analyse each requested ``city`` from ``first_day`` to ``last_day`` and summarise by ``request_id``.

    Writes ``range_panels`` and each panel's monthly profile, weekend profile and trends. For panels with both
    label classes, also writes the coefficients and ROC points of a classifier trained only on that panel.
    """
    group_keys = ("request_id", "city")
    cities = tables["cities"].join(requests_df.select("city").distinct(), "city")
    backfilled_df = inputs.load_backfilled_panel(
        tables, cities, ranges.compute_covering_spans(requests_df)
    )
    joined_df = ranges.join_days_to_ranges(requests_df, backfilled_df).select(
        "request_id", *backfilled_df.columns
    )
    panel_df = outputs.write("range_panels", joined_df)

    labelled_df = training_days(panel_df, settle=True).select(
        *group_keys, "date", "wspd", LABEL
    )
    labelled_df = labelled_df.repartition(
        estimate_measurement_partitions(panel_df), *group_keys
    )
    analysis_tables = outputs.write_all(
        range_coefficients=per_city.to_coefficients(
            per_city.fit_classifiers(labelled_df, per=group_keys)
        ),
        range_monthly_profiles=compute_calendar_profile(panel_df, "month", group_keys),
        range_weekend_profiles=compute_calendar_profile(
            panel_df, "is_weekend", group_keys
        ),
        range_trends=trends.fit_weather_trends(panel_df, group_keys),
    )
    scored_df = per_city.with_probability(
        labelled_df, per_city.from_coefficients(analysis_tables["range_coefficients"])
    )
    roc_points = outputs.write(
        "range_roc_points", evaluation.compute_roc_curves(scored_df, "request_id")
    )
    return summarise_requests(
        requests_df,
        panel_df,
        analysis_tables["range_trends"],
        analysis_tables["range_coefficients"],
        roc_points,
    )


def city_range_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis for each requested city and date range, returning one summary row per valid request.

    Writes ``refused_requests`` and the output tables of ``run_range_studies``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    checked_requests = checkpoint(
        requests.check_requests(tables["fetch_requests"], tables["cities"])
    )
    outputs.write("refused_requests", requests.filter_rejected(checked_requests))
    return run_range_studies(tables, outputs, requests.filter_valid(checked_requests))


def regression_study_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the regression study on the legacy CSV exports, using gust and temperature as classifier features.

    Returns one summary row per city with joined days. In addition to the outputs of ``import_daily_files``,
    writes the incomplete days, three calendar profiles, the classifiers with their ROC points and alerts,
    and the log-linear models with their residuals.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files.import_daily_files(spark, data_dir, outputs.folder)
    pollution, weather = (
        outputs.read(f"imported_{kind}").drop("file_id") for kind in MEASURES_BY_KIND
    )
    joined_df = outputs.write("joined_days", panel.joined_days(pollution, weather))

    training_df = training_days(joined_df)
    labelled_df = per_city.repartition_by_city(training_df, GUST_FEATURES, LABEL)
    analysis_tables = outputs.write_all(
        gust_coefficients=per_city.to_coefficients(
            per_city.fit_classifiers(labelled_df, GUST_FEATURES)
        ),
        log_linear_coefficients=per_city.to_coefficients(
            per_city.fit_log_linear(training_df)
        ),
        incomplete_days=quality.incomplete_days(joined_df),
        monthly_profile=compute_calendar_profile(joined_df, "month"),
        weekday_profile=compute_calendar_profile(joined_df, "day"),
        weekend_profile=compute_calendar_profile(joined_df, "is_weekend"),
    )

    classifiers = per_city.from_coefficients(
        analysis_tables["gust_coefficients"], GUST_FEATURES
    )
    log_linear_models = per_city.from_coefficients(
        analysis_tables["log_linear_coefficients"], WEATHER_FEATURES
    )
    scoring_tables = outputs.write_all(
        roc_points=evaluation.compute_roc_curves(
            per_city.with_probability(labelled_df, classifiers)
        ),
        alerts=forecast.build_alerts(
            forecast.get_latest_forecasts(tables["weather_feed"], as_of), classifiers
        ),
        residuals=per_city.compute_residuals(training_df, log_linear_models),
    )
    cities = joined_df.select("city").distinct()
    return summarise_cities(
        cities,
        joined_df,
        training_df,
        scoring_tables["roc_points"],
        scoring_tables["alerts"],
        as_of,
    )
