"""Shared loaders for the DataFrames that jobs derive from the input tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, MEASURES_BY_KIND
from airshed.models import features, per_city, pooled
from airshed.operators import daily, panel, places, readings
from airshed.runtime import repartition_if_large
from airshed.sources.folders import qualify_path
from airshed.sources.outputs import Outputs
from airshed.sources.tables import SCHEMAS, Tables
from airshed.sources.versioned import VersionedTable


def load_centres(tables: Tables, cities: DataFrame | None = None) -> DataFrame:
    """Load the centres of successfully geocoded registered cities, optionally limited to ``cities``."""
    return places.resolve_cities(
        tables["cities"] if cities is None else cities, tables["geocode_responses"]
    )


def load_registry(tables: Tables) -> DataFrame:
    """Load every registered ``city`` with its ``population`` from the geocoder, if available."""
    return (
        tables["cities"]
        .join(load_centres(tables), "city", "left")
        .select("city", "population")
    )


def build_radius_index(
    tables: Tables, cities: DataFrame | None = None
) -> places.CityRadiusIndex:
    """Build the spatial index that matches readings to nearby city centres."""
    return places.CityRadiusIndex(load_centres(tables, cities))


def load_feed_days(
    tables: Tables,
    kind: str,
    cities: DataFrame | None = None,
    spans: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Load daily records of the given kind from the raw feed, using the schema of the corresponding store.

    Optionally filter the input by ``cities``, a subset of the registry, and ``spans``, inclusive date ranges.
    """
    table_name, date_col = (
        ("weather_feed", F.col("time"))
        if kind == "weather"
        else ("readings", F.col("ts_local").cast("date"))
    )
    feed = tables.selection.of_days(tables[table_name], date_col)
    if spans:
        feed = feed.filter(
            reduce(operator.or_, (date_col.between(start, end) for start, end in spans))
        )
    if kind == "weather":
        feed = repartition_if_large(feed, ["city"])
        return daily.build_daily_weather(
            feed if cities is None else feed.join(cities, "city", "left_semi")
        )
    return daily.aggregate_daily_pollution(
        readings.filter_usable(feed), build_radius_index(tables, cities)
    ).drop("n_readings")


def load_backfilled_panel(
    tables: Tables,
    cities: DataFrame | None = None,
    spans: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Build the city panel from the stores, backfilling missing days from ``load_feed_days``."""
    sources = {
        kind: [
            stored,
            tables.beside_stores(load_feed_days(tables, kind, cities, spans)),
        ]
        for kind, stored in tables.stores().items()
    }
    return panel.build_city_panel(
        sources, tables["cities"] if cities is None else cities
    )


def load_merged_store(tables: Tables, kind: str) -> DataFrame:
    """Merge a store with the daily records from its feed. Feed rows take precedence."""
    return panel.merge_by_priority(
        [tables.beside_stores(load_feed_days(tables, kind)), tables.store(kind)]
    )


def open_working_store(tables: Tables, outputs: Outputs, kind: str) -> VersionedTable:
    """Open a daily store's working copy in the output directory: a link to the input store plus later changes."""
    table_name = f"{kind}_store"
    store = outputs.table(table_name, CITY_DAY)
    if not store.exists():
        store.link(
            qualify_path(tables.spark, tables.path(table_name)), SCHEMAS[table_name]
        )
    return store


def joined_days(tables: Tables) -> DataFrame:
    """Inner-join the pollution and weather stores on city and date."""
    return panel.joined_days(tables.store("pollution"), tables.store("weather"))


def load_panel_days(tables: Tables) -> DataFrame:
    """Load the days present in both stores, dropping spike days for cities flagged for spike removal."""
    return panel.drop_spike_days(joined_days(tables), tables["cities"])


def training_days(tables: Tables) -> DataFrame:
    """Load the labelled days that have all twelve measures in the stores.

    Incomplete rows are dropped before the join, so only the measures a model uses are shuffled.
    """
    complete_dfs = (tables[f"{kind}_store"].dropna() for kind in MEASURES_BY_KIND)
    return features.with_targets(panel.joined_days(*complete_dfs))


def stored_days(tables: Tables) -> DataFrame:
    """Load the days present in either store, so that fitting sees every city. Only training days are labelled."""
    masked_dfs = map(features.all_or_nothing, tables.stores().values())
    return features.with_targets(panel.joined_days(*masked_dfs, both_only=False))


def load_wind_training_days(tables: Tables) -> DataFrame:
    """Load the training days for the wind speed classifiers, partitioned by city."""
    return per_city.repartition_by_city(
        training_days(tables), features.WIND_FEATURES, features.LABEL
    )


def load_or_fit_wind_classifiers(
    tables: Tables, models_dir: str | None = None
) -> DataFrame:
    """Load the per-city classifiers on wind speed, weekend and month from ``models_dir`` if given, or fit them."""
    if models_dir is not None:
        return per_city.from_coefficients(
            Outputs(tables.spark, models_dir).read("wind_coefficients")
        )
    return per_city.fit_classifiers(load_wind_training_days(tables))


def load_or_fit_log_linear_models(
    tables: Tables, models_dir: str | None = None
) -> DataFrame:
    """Load the per-city linear models of log PM10 from ``models_dir`` if given, or fit them."""
    if models_dir is not None:
        coefficients = Outputs(tables.spark, models_dir).read("log_linear_coefficients")
        return per_city.from_coefficients(coefficients, features.WEATHER_FEATURES)
    training_df = per_city.repartition_by_city(
        training_days(tables), features.WEATHER_FEATURES, features.LOG_PM10
    )
    return per_city.fit_log_linear(training_df)


def load_or_fit_pooled_classifier(
    tables: Tables, models_dir: str | None = None
) -> dict[str, float]:
    """Load the pooled classifier's weights from ``models_dir`` if given, or fit them across all cities."""
    if models_dir is not None:
        return pooled.from_coefficients(
            Outputs(tables.spark, models_dir).read("pooled_coefficients")
        )
    return pooled.fit_logistic(pooled.build_weighted_examples(training_days(tables)))
