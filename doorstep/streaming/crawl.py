"""Streaming collection, extraction and cleaning for a crawl in progress.

Search and detail pages arrive in any order, so each page is extracted and cleaned on arrival,
whether or not its id has been collected yet. Each batch updates three tables:

- ``ids``: per run and id, the listed and answered flags and the outcome of the first valid page
- ``rows``: that page's raw and clean row
- ``progress``: each run's counters

The first page is selected by minimum fetch order, so appending a late response is enough to replace
or retract a row. ``ids`` is written last, and readers load all tables as of its latest batch.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators import cleaning
from doorstep.operators.collection import sightings
from doorstep.operators.extraction import extract_responses
from doorstep.operators.geocoding import fill_missing_postcodes, build_postcode_lookup
from doorstep.operators.joins import lookup_join, bloom_semi_join
from doorstep.operators.latest import first_per_key
from doorstep.operators.run_requests import filter_by_run_action, get_run_ids_for_action
from doorstep.schemas import (
    CLEAN_COLUMNS,
    FETCH_ORDER,
    RAW_COLUMNS,
    RUN_LISTING_KEY,
    text_schema,
)
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.tables import read_tables, stream_table
from doorstep.streaming.runner import BatchCallback, run_until_stopped, log_batch
from doorstep.workspace import materialize, output_folder, stage, table_folder

log = logging.getLogger(__name__)

_COUNTERS = ("listed", "saved", "failed", "waiting")


class _CrawlTables(NamedTuple):
    ids: BatchTable
    rows: BatchTable
    progress: BatchTable


def live_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stop_file: str | None = None,
    on_batch: BatchCallback = log_batch,
) -> DataFrame:
    """Track each collected id through extraction and cleaning as search and detail pages arrive.

    Run until ``stop_file`` exists or, without one, until all available pages are processed. A
    batch's ``saved`` and ``failed`` are deltas to the totals, so a successful retry can make
    ``failed`` negative. Use ``LiveCrawl`` to read the results at any time.
    """
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "live_crawl")
    tables = _tables(spark, output_dir)
    runs, geocode_responses = read_tables(
        spark, data_dir, "crawl_runs", "geocode_responses"
    )
    postcodes = materialize(build_postcode_lookup(geocode_responses))

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        events = stage(batch_df)
        pages = stage(_clean_first_pages(events, runs, postcodes, settings))
        id_updates = materialize(
            filter_by_run_action("search", _build_id_updates(events, pages), runs)
        )
        old_state = tables.ids.find(id_updates, before=batch_id)
        new_state = materialize(_combine_ids(old_state.unionByName(id_updates)))
        deltas = materialize(
            _sum_counters(
                _to_counter_deltas(new_state, 1).union(
                    _to_counter_deltas(old_state, -1)
                )
            )
        )
        run_concurrently(
            spark,
            lambda: tables.rows.add(pages, batch_id),
            lambda: tables.progress.add(deltas, batch_id),
            lambda: _log_failed_runs(_find_failed_runs(new_state)),
        )
        tables.ids.add(id_updates, batch_id)
        return deltas.select(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS)
        )

    run_until_stopped(
        _read_event_stream(data_dir, runs, settings),
        folder,
        process_batch,
        stop_file,
        on_batch,
    )
    return LiveCrawl(spark, output_dir).states()


class LiveCrawl:
    """A snapshot of the ``live_crawl`` tables as of construction, safe to read while the job runs."""

    def __init__(self, spark: SparkSession, output_dir: str):
        tables = _tables(spark, output_dir)
        self.batch_id = tables.ids.newest_batch()
        ids, self._rows, self._progress = (
            table.read(self.batch_id) for table in tables
        )
        self._listed = ids.where("listed")

    def states(self) -> DataFrame:
        """Return each collected id with its state and clean columns.

        The state is ``clean``, ``dropped``, ``failed`` or ``waiting``.
        """
        state = (
            F.when(F.isnotnull("clean"), "clean")
            .when(_is_saved(), "dropped")
            .when(F.col("answered"), "failed")
            .otherwise("waiting")
        )
        return self._with_rows().select(
            "run_id",
            state.alias("state"),
            F.col("property_id").alias(CLEAN_COLUMNS[0]),
            *(f"clean.{name}" for name in CLEAN_COLUMNS[1:]),
        )

    def raw(self) -> DataFrame:
        """Return ``run_id`` and the raw columns for collected ids that have been saved."""
        return self._with_rows().where(F.isnotnull("raw")).select("run_id", "raw.*")

    def clean(self) -> DataFrame:
        """Return ``run_id`` and the clean columns for rows that passed cleaning."""
        return self._with_rows().where(F.isnotnull("clean")).select("run_id", "clean.*")

    def progress(self) -> DataFrame:
        """Return per-run counts of ``listed``, ``saved``, ``failed`` and ``waiting`` ids."""
        return self._progress

    def failed_runs(self) -> DataFrame:
        """Return runs with no clean rows because their key cannot obfuscate an ``offending_id``."""
        return _find_failed_runs(self._listed)

    def _with_rows(self) -> DataFrame:
        flagged_ids = lookup_join(self._listed, self.failed_runs(), ["run_id"], "left")
        joined_df = flagged_ids.join(self._rows, list(RUN_LISTING_KEY), "left")
        return joined_df.withColumn(
            "clean", F.when(F.isnull("offending_id"), F.col("clean"))
        )


def _tables(spark: SparkSession, output_dir: str) -> _CrawlTables:
    folder = f"{output_dir}/live_crawl"
    key_fields = "run_id bigint, property_id string"
    fetch_fields = "fetched_at timestamp, fetch_id bigint"
    first_page_type = f"struct<{fetch_fields}, saved boolean, fails_run boolean>"
    raw_type, clean_type = (
        f"struct<{text_schema(columns)}>" for columns in (RAW_COLUMNS, CLEAN_COLUMNS)
    )
    return _CrawlTables(
        BatchTable(
            spark,
            f"{folder}/ids",
            f"{key_fields}, listed boolean, answered boolean, first_page {first_page_type}",
            _combine_ids,
            indexed_by=RUN_LISTING_KEY,
        ),
        BatchTable(
            spark,
            f"{folder}/rows",
            f"{key_fields}, {fetch_fields}, raw {raw_type}, clean {clean_type}",
            _get_earliest_pages,
        ),
        BatchTable(
            spark,
            f"{folder}/progress",
            ", ".join(f"{name} bigint" for name in ("run_id", *_COUNTERS)),
            _sum_counters,
        ),
    )


def _read_event_stream(data_dir: str, runs: DataFrame, settings: Settings) -> DataFrame:
    """Return a single stream of ``listed``, ``answered`` and ``extracted`` (valid page) events."""
    search_run_ids = get_run_ids_for_action("search", runs)
    search_pages, detail_pages = (
        bloom_semi_join(
            stream_table(runs.sparkSession, data_dir, name), search_run_ids, ["run_id"]
        )
        for name in ("search_pages", "detail_pages")
    )
    listed_events = sightings(search_pages).select(
        *RUN_LISTING_KEY, F.lit("listed").alias("event")
    )
    answered_events = detail_pages.select(
        *RUN_LISTING_KEY, F.lit("answered").alias("event")
    )
    extracted_events = extract_responses(detail_pages, settings).withColumn(
        "event", F.lit("extracted")
    )
    return extracted_events.unionByName(
        listed_events.union(answered_events), allowMissingColumns=True
    )


def _clean_first_pages(
    events: DataFrame, runs: DataFrame, postcodes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the batch's first valid page per id, with nullable ``raw`` and ``clean`` structs."""
    pages = _get_earliest_pages(events.where("event = 'extracted'"))
    pages = fill_missing_postcodes(pages, runs, postcodes, settings)
    pages, row_settings = cleaning.join_row_settings(pages, runs, settings)
    is_saved = F.isnull("reason")
    return cleaning.add_filter_flags(pages, row_settings).select(
        *RUN_LISTING_KEY,
        *FETCH_ORDER,
        F.when(is_saved, F.struct(*RAW_COLUMNS)).alias("raw"),
        F.when(is_saved, cleaning.build_clean_struct(row_settings)).alias("clean"),
        (is_saved & cleaning.fails_obfuscation(row_settings)).alias("fails_run"),
    )


def _build_id_updates(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate the batch into one update per run and id, matching the ``ids`` table schema."""
    flags = ((F.col("event") == name).alias(name) for name in ("listed", "answered"))
    first_page = F.struct(*FETCH_ORDER, F.isnotnull("raw").alias("saved"), "fails_run")
    outcomes = pages.select(*RUN_LISTING_KEY, first_page.alias("first_page"))
    return _combine_ids(
        events.select(*RUN_LISTING_KEY, *flags).unionByName(outcomes, True)
    )


def _combine_ids(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*RUN_LISTING_KEY).agg(
        F.max("listed").alias("listed"),
        F.max("answered").alias("answered"),
        F.min("first_page").alias("first_page"),
    )


def _get_earliest_pages(pages: DataFrame) -> DataFrame:
    return first_per_key(pages, RUN_LISTING_KEY, FETCH_ORDER)


def _is_saved() -> Column:
    return F.col("first_page.saved").eqNullSafe(True)


def _to_counter_deltas(ids: DataFrame, sign: int) -> DataFrame:
    """Return one row per listed id, with ``sign`` in each applicable counter and 0 in the rest."""
    is_answered = F.col("answered")
    counter_flags = F.lit(True), _is_saved(), is_answered & ~_is_saved(), ~is_answered
    deltas = (flag.cast("bigint") * sign for flag in counter_flags)
    return ids.where("listed").select("run_id", *deltas).toDF("run_id", *_COUNTERS)


def _sum_counters(counts: DataFrame) -> DataFrame:
    return counts.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )


def _find_failed_runs(ids: DataFrame) -> DataFrame:
    offending_ids = ids.where(F.col("listed") & F.col("first_page.fails_run"))
    return offending_ids.groupBy("run_id").agg(
        F.min("property_id").alias("offending_id")
    )


def _log_failed_runs(failed_runs: DataFrame) -> None:
    for row in failed_runs.toLocalIterator():
        log.warning("Run %d gives no clean rows: its key cannot hide the id %s", *row)
