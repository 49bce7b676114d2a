"""Streaming jobs over stored pages: id collection, raw row extraction and fetch lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.dates import seconds_between
from doorstep.functions.responses import is_valid_page
from doorstep.operators.collection import sightings
from doorstep.operators.extraction import extract_responses
from doorstep.operators.geocoding import fill_missing_postcodes, build_postcode_lookup
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import first_per_key
from doorstep.schemas import FETCH_ORDER, RAW_COLUMNS, RUN_LISTING_KEY, text_schema
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_tables, stream_table
from doorstep.streaming.runner import (
    BatchCallback,
    run_available_now,
    deduplicate_across_batches,
    run_until_stopped,
    log_batch,
)
from doorstep.workspace import materialize, output_folder, table_folder

# A fetch more than this long after an id was seen is not attributed to that sighting.
_MAX_LAG_SECONDS = 24 * 60 * 60

_LISTING_KEY_SCHEMA = "run_id bigint, property_id string"
_FETCH_LAG_SCHEMA = f"{_LISTING_KEY_SCHEMA}, first_seen timestamp, fetched_at timestamp"


def stream_extract_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stop_file: str | None = None,
    on_batch: BatchCallback = log_batch,
) -> DataFrame:
    """Extract each valid detail response into ``raw``, or append its failure reason to ``failed``.

    Run until ``stop_file`` exists or, without one, until all available pages are processed. Each
    batch's counts of new responses are written to ``batches`` and passed to ``on_batch``.
    """
    folder = table_folder(spark, output_dir, "extract_raw")
    key_fields = "fetch_id bigint, run_id bigint"
    raw_table = StoredTable(
        spark, f"{folder}/raw", f"{key_fields}, {text_schema(RAW_COLUMNS)}"
    )
    failed_table = StoredTable(
        spark, f"{folder}/failed", f"{key_fields}, property_id string, reason string"
    )
    runs, geocode_responses = read_tables(
        spark, data_dir, "crawl_runs", "geocode_responses"
    )
    postcodes = materialize(build_postcode_lookup(geocode_responses))

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_responses = deduplicate_across_batches(
            batch_df, batch_id, f"{folder}/delivered", ["fetch_id"]
        )
        is_saved = F.isnull("reason")
        valid_df = new_responses.where(is_saved).select(
            "fetch_id", "run_id", *RAW_COLUMNS
        )
        rejected_df = new_responses.where(~is_saved).select(
            "fetch_id", *RUN_LISTING_KEY, "reason"
        )
        run_concurrently(
            spark,
            lambda: raw_table.append_batch(
                fill_missing_postcodes(valid_df, runs, postcodes, settings), batch_id
            ),
            lambda: failed_table.append_batch(rejected_df, batch_id),
        )
        return new_responses.select(F.count_if(is_saved), F.count_if(~is_saved)).toDF(
            "saved", "failed"
        )

    pages = stream_table(spark, data_dir, "detail_pages")
    run_until_stopped(
        extract_responses(pages, settings), folder, process_batch, stop_file, on_batch
    )
    return raw_table.read()


def stream_first_seen_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue each run's ids once in ``work_list`` and track first sightings in ``first_seen``."""
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "first_seen_ids")
    first_seen_table = _first_seen_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = materialize(first_seen_table.combine(batch_df))
        run_concurrently(
            spark,
            lambda: deduplicate_across_batches(
                earliest_df.select(*RUN_LISTING_KEY),
                batch_id,
                f"{folder}/work_list",
                list(RUN_LISTING_KEY),
            ),
            lambda: first_seen_table.add(earliest_df, batch_id),
        )

    ids = sightings(stream_table(spark, data_dir, "search_pages"))
    run_available_now(
        ids.select(*RUN_LISTING_KEY, *FETCH_ORDER),
        f"{folder}/checkpoint",
        process_batch,
    )
    return read_first_seen_ids(spark, output_dir)


def read_first_seen_ids(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the first sightings stored by ``stream_first_seen_ids``, one row per run and id."""
    return (
        _first_seen_table(spark, output_dir)
        .read()
        .toDF(*RUN_LISTING_KEY, "first_seen", "first_fetch_id")
    )


def read_work_list(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ids queued by ``stream_first_seen_ids``, without deduplicating them."""
    return BatchTable(
        spark, f"{output_dir}/first_seen_ids/work_list", _LISTING_KEY_SCHEMA
    ).read()


def _first_seen_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{output_dir}/first_seen_ids/first_seen",
        f"{_LISTING_KEY_SCHEMA}, fetched_at timestamp, fetch_id bigint",
        lambda df: first_per_key(df, RUN_LISTING_KEY, FETCH_ORDER),
    )


def stream_fetch_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each id's lag from first sighting to fetch in ``waits``; unmatched ids are the backlog.

    A stream-stream join cannot retract a match when a late search page changes the first sighting.
    Instead, both sides are written to the indexed ``events`` table. Each batch looks up the earlier
    events for its ids and recomputes their matches.
    """
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "fetch_lag")
    seen_ids = sightings(stream_table(spark, data_dir, "search_pages"))
    valid_pages = stream_table(spark, data_dir, "detail_pages").where(is_valid_page())
    event_stream = seen_ids.select(
        *RUN_LISTING_KEY, F.col("fetched_at").alias("first_seen")
    ).unionByName(
        valid_pages.select(*RUN_LISTING_KEY, "fetched_at"), allowMissingColumns=True
    )
    events_table = BatchTable(
        spark,
        f"{folder}/events",
        _FETCH_LAG_SCHEMA,
        _deduplicate_events,
        indexed_by=RUN_LISTING_KEY,
    )
    lag_table = _fetch_lag_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(_deduplicate_events(batch_df))
        run_concurrently(
            spark,
            lambda: events_table.add(new_events, batch_id),
            lambda: lag_table.add(
                _match_first_fetches(
                    new_events.unionByName(events_table.find(new_events, batch_id))
                ),
                batch_id,
            ),
        )

    run_available_now(event_stream, f"{folder}/checkpoint", process_batch)
    return read_fetch_lag(spark, output_dir)


def read_fetch_lag(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the fetch lag stored by ``stream_fetch_lag``, one row per run and id."""
    lag_df = _fetch_lag_table(spark, output_dir).read()
    return lag_df.withColumn(
        "wait_seconds", seconds_between("first_seen", "fetched_at")
    )


def _fetch_lag_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{output_dir}/fetch_lag/waits", _FETCH_LAG_SCHEMA, _get_earliest_matches
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Return each listing's earliest sighting and its distinct fetch times."""
    return events.groupBy(*RUN_LISTING_KEY, "fetched_at").agg(
        F.min("first_seen").alias("first_seen")
    )


def _match_first_fetches(events: DataFrame) -> DataFrame:
    """Left-join each listing's first sighting to its earliest fetch in the following 24 hours."""
    first_seen_df = materialize(
        events.where(F.isnotnull("first_seen"))
        .groupBy(*RUN_LISTING_KEY)
        .agg(F.min("first_seen").alias("first_seen"))
    )
    fetches = events.where(F.isnotnull("fetched_at")).drop("first_seen")
    first_fetches = (
        lookup_join(fetches, first_seen_df, RUN_LISTING_KEY)
        .where(seconds_between("first_seen", "fetched_at").between(0, _MAX_LAG_SECONDS))
        .groupBy(*RUN_LISTING_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    return first_seen_df.join(first_fetches, list(RUN_LISTING_KEY), "left")


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    """Return the first match per run and id by ``first_seen``, then ``fetched_at`` (nulls last)."""
    flagged_df = matches.withColumn("unmatched", F.isnull("fetched_at"))
    earliest_df = first_per_key(
        flagged_df, RUN_LISTING_KEY, ["first_seen", "unmatched", "fetched_at"]
    )
    return earliest_df.select(*RUN_LISTING_KEY, "first_seen", "fetched_at")
