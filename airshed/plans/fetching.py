"""Jobs that validate and serve requests and keep the daily stores up to date.

The input stores are read-only. On its first run, a job links a store into its output directory and
writes its changes there. Later runs with the same directory continue from that working copy.
"""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import (
    CHUNK_DAYS,
    CITY_DAY,
    DEFAULT_AS_OF,
    HISTORY_START,
    MEASURES_BY_KIND,
)
from airshed.functions.dates import day_count, start_of_day
from airshed.operators import (
    backfill,
    daily,
    places,
    ranges,
    readings,
    requests,
    spelling,
    stores,
)
from airshed.plans import inputs
from airshed.runtime import checkpoint, run_in_parallel
from airshed.sources.outputs import Outputs
from airshed.sources.tables import SCHEMAS, Selection, Tables
from airshed.sources.versioned import VersionedTable


def _load_validated_requests(tables: Tables) -> DataFrame:
    return requests.check_requests(tables["fetch_requests"], tables["cities"])


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's status and, if valid, its country and date range. Writes ``refused_requests``."""
    validated = _load_validated_requests(Tables(spark, data_dir))
    Outputs(spark, output_dir).write(
        "refused_requests", requests.filter_rejected(validated)
    )
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return validated.select(
        "request_id",
        "status",
        "country_code",
        start_of_day(first_day).alias("dt_from"),
        start_of_day(last_day).alias("dt_to"),
        day_count(first_day, last_day).alias("n_days"),
    )


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store already covers the full date range of each valid request."""
    tables = Tables(spark, data_dir)
    return requests.compute_coverage(
        requests.filter_valid(_load_validated_requests(tables)), tables.stores()
    )


def plan_fetch_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid pollution request into 30-day chunks, clamped to its city's earliest available date."""
    tables = Tables(spark, data_dir)
    availability = places.get_earliest_availability(
        tables["stations"], inputs.load_centres(tables)
    )
    valid_requests = requests.filter_valid(
        _load_validated_requests(tables), "pollution"
    )
    chunks = ranges.split_into_chunks(
        places.clamp_to_availability(valid_requests, availability)
    )
    return chunks.select("request_id", "chunk_no", "city", "chunk_from", "chunk_to")


def _serve_from_store(
    tables: Tables, store: VersionedTable, kind: str, valid_requests: DataFrame
) -> DataFrame:
    """Serve valid requests from a store's working copy, fetching and upserting only the missing days from the feed."""
    stored = tables.selection.of_cities(store.read())
    gaps = checkpoint(ranges.find_missing_ranges(valid_requests, stored))
    fetched = stored.limit(0)
    if spans := ranges.compute_covering_spans(gaps):
        feed_days = inputs.load_feed_days(
            tables, kind, tables["cities"].join(gaps, "city", "left_semi"), spans
        )
        in_gap = F.expr("day.city = gap.city AND date BETWEEN first_day AND last_day")
        fetched = checkpoint(
            feed_days.alias("day").join(gaps.alias("gap"), in_gap).select("day.*")
        )
    responses, _ = run_in_parallel(
        tables.spark,
        lambda: requests.serve_requests(valid_requests, stored, fetched),
        lambda: None if fetched.isEmpty() else store.upsert(fetched),
    )
    return responses


def _fetch(tables: Tables, outputs: Outputs, kind: str) -> DataFrame:
    validated, store = run_in_parallel(
        tables.spark,
        lambda: _load_validated_requests(tables),
        lambda: inputs.open_working_store(tables, outputs, kind),
    )
    responses, _ = run_in_parallel(
        tables.spark,
        lambda: _serve_from_store(
            tables, store, kind, requests.filter_valid(validated, kind)
        ),
        lambda: outputs.write("refused_requests", requests.filter_rejected(validated)),
    )
    return responses


def _resolve_city_name(tables: Tables, raw_name: str, max_edits: int) -> str:
    name_df = tables.spark.createDataFrame([(raw_name,)], "typed string")
    best_match = spelling.with_ambiguity_flag(
        spelling.resolve_names(name_df, inputs.load_registry(tables), max_edits)
    ).first()
    if best_match and best_match.is_ambiguous:
        raise ValueError(
            f"{raw_name!r} may mean {best_match.city!r} or {best_match.runner_up!r}."
        )
    return best_match.city if best_match else raw_name


def fetch_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str,
    kind: str,
    date_from: str | None = None,
    date_to: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    max_edits: int = 0,
) -> DataFrame:
    """Fetch one city's daily pollution or weather, serving and persisting it like any other request.

    Date bounds use ddMMyyyy or yyyy-MM-dd and default to a 30-day lookback from ``as_of``. Raises ``ValueError``
    for an unknown city or kind, or an invalid range. If ``max_edits`` is positive, the city name is fuzzy-matched
    within that edit distance, ignoring case and accents. The closest registered city must be unique.
    """
    city = (
        _resolve_city_name(Tables(spark, data_dir), city, max_edits)
        if max_edits
        else city
    )
    tables = Tables(spark, Selection(data_dir, [city]))
    request_row = (0, city, kind, date_from, date_to, datetime.combine(as_of, time.min))
    validated = requests.check_requests(
        spark.createDataFrame([request_row], SCHEMAS["fetch_requests"]),
        tables["cities"],
    )
    status = validated.first().status
    if status != requests.OK:
        raise ValueError(f"Cannot fetch {kind!r} for {city!r}: {status}.")
    store = inputs.open_working_store(tables, Outputs(spark, output_dir), kind)
    return (
        _serve_from_store(tables, store, kind, requests.filter_valid(validated))
        .drop("request_id")
        .orderBy("date")
    )


def fetch_pollution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve pollution requests from the store, computing missing days from the readings.

    Those days are added atomically to the working copy ``pollution_store``, so a failed run leaves
    it unchanged and reruns are idempotent. Also writes ``refused_requests``.
    """
    return _fetch(Tables(spark, data_dir), Outputs(spark, output_dir), "pollution")


def fetch_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve weather requests from the store, loading missing days from the feed.

    Those days are added atomically to the working copy ``weather_store``, so a failed run leaves
    it unchanged and reruns are idempotent. Also writes ``refused_requests``.
    """
    return _fetch(Tables(spark, data_dir), Outputs(spark, output_dir), "weather")


def fetch_misspelt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_edits: int = spelling.MAX_EDITS,
) -> DataFrame:
    """Serve requests rejected as ``unknown_city`` that have an unambiguous fuzzy match to a registered city.

    Days from the feeds are added to the working copies ``pollution_store`` and ``weather_store``, as in the regular
    fetch jobs. Writes ``corrected_requests``, with the original and corrected names, and ``uncorrected_requests``,
    with the rejection reason and, for ambiguous names, the top two candidate cities.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    unmatched = (
        requests.filter_rejected(_load_validated_requests(tables))
        .filter("reason = 'unknown_city'")
        .drop("reason")
    )
    resolutions = spelling.resolve_names(
        unmatched.selectExpr("city AS typed"), inputs.load_registry(tables), max_edits
    )
    validated = checkpoint(
        requests.validate_corrected_requests(unmatched, resolutions, tables["cities"])
    )
    corrected = validated.filter(F.col("status") == requests.OK).drop("status")
    outputs.write_all(
        corrected_requests=corrected,
        uncorrected_requests=requests.filter_rejected(validated),
    )

    def serve(kind: str) -> DataFrame:
        return _serve_from_store(
            tables,
            inputs.open_working_store(tables, outputs, kind),
            kind,
            requests.filter_valid(validated, kind),
        )

    responses = run_in_parallel(
        spark, *(partial(serve, kind) for kind in MEASURES_BY_KIND)
    )
    return stores.union_by_kind(dict(zip(MEASURES_BY_KIND, responses)))


def _upsert(tables: Tables, outputs: Outputs, kind: str) -> DataFrame:
    store, incoming = run_in_parallel(
        tables.spark,
        lambda: inputs.open_working_store(tables, outputs, kind),
        lambda: checkpoint(inputs.load_feed_days(tables, kind)),
    )
    changes = checkpoint(stores.classify_changes(incoming, store.read()))
    rows_to_upsert = stores.filter_changed(changes)
    if not rows_to_upsert.isEmpty():
        store.upsert(rows_to_upsert)
    return stores.annotate_merge(store.read(), changes)


def upsert_pollution_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's daily aggregates into the working copy ``pollution_store``.

    Returns the store with each row's action: ``inserted``, ``replaced`` or ``kept``. Only new or changed
    rows are written, in one atomic commit, so upserting the same rows again is a no-op.
    """
    merged = _upsert(Tables(spark, data_dir), Outputs(spark, output_dir), "pollution")
    return merged.replace(["updated", "unchanged"], "replaced", "action")


def upsert_weather_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's latest issued records into the working copy ``weather_store``.

    Returns the store with each row's action: ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    Only new or changed rows are written, in one atomic commit, so upserting the same rows again is a no-op.
    """
    return _upsert(Tables(spark, data_dir), Outputs(spark, output_dir), "weather")


def backfill_pollution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
    days_per_commit: int = 365,
) -> DataFrame:
    """Backfill each city's pollution history in 30-day chunks and return the log of completed chunks.

    Chunks that start in the same ``days_per_commit``-day window are batched across cities. Each batch is
    upserted into ``pollution_history`` before it is recorded in ``finished_chunks``, so an
    interrupted run resumes from the pending chunks without creating duplicates.
    """
    if start > as_of or days_per_commit < 1:
        raise ValueError(
            "start must not be after as_of, and days_per_commit must be at least 1."
        )
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history = outputs.table("pollution_history", key=CITY_DAY)
    chunk_log = outputs.table("finished_chunks", key=["city", "chunk_no"])
    centres = checkpoint(inputs.load_centres(tables))
    radius_index = places.CityRadiusIndex(centres)

    pending = backfill.plan_chunks(
        places.get_earliest_availability(tables["stations"], centres), start, as_of
    )
    if chunk_log.exists():
        pending = pending.join(chunk_log.read(), pending.columns, "left_anti")
    batch_id_col = F.floor(F.datediff("chunk_from", F.lit(start)) / days_per_commit)
    pending = checkpoint(pending)
    pending_batch_ids = pending.agg(F.sort_array(F.collect_set(batch_id_col))).first()[
        0
    ]

    # The first run creates both tables even if there are no chunks to load.
    for batch_id in pending_batch_ids or ([] if chunk_log.exists() else [0]):
        batch_start = start + timedelta(days=batch_id * days_per_commit)
        batch_end = min(
            as_of, batch_start + timedelta(days=days_per_commit + CHUNK_DAYS)
        )
        chunks = pending.filter(batch_id_col == batch_id)
        batch_readings = readings.filter_usable(
            readings.filter_date_range(tables["readings"], batch_start, batch_end)
        )
        loaded = history.upsert(
            backfill.assign_days_to_chunks(
                chunks, daily.aggregate_daily_pollution(batch_readings, radius_index)
            )
        )
        chunk_log.upsert(backfill.compute_chunk_totals(chunks, loaded))
    return chunk_log.read()
