"""Streaming metrics over incoming responses.

The ``counted`` table records the keys already counted and is used to drop duplicate deliveries.
Each batch then adds its counts to ``counters`` exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.responses import has_status, is_blocked, is_valid_page
from doorstep.operators.triage import union_responses
from doorstep.sources.batch_tables import BatchTable
from doorstep.sources.tables import stream_table
from doorstep.streaming.runner import run_available_now, deduplicate_across_batches
from doorstep.workspace import output_folder, table_folder


def stream_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's responses and its requested, fetched and failed listings in ``counters``."""
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "run_progress")
    # Unpivot each response into (counter, item) rows so that each item counts once per counter.
    counter_items = F.stack(
        F.lit(3),
        *(F.lit("responses"), F.col("fetch_id").cast("string")),
        *(F.lit("requested"), F.col("property_id")),
        *(F.lit("fetched"), F.when(F.col("good"), F.col("property_id"))),
    )
    items = (
        stream_table(spark, data_dir, "detail_pages")
        .withColumn("good", is_valid_page())
        .select("run_id", "good", "fetched_at", counter_items.alias("counter", "item"))
        .where(F.isnotnull("item"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_items = deduplicate_across_batches(
            batch_df, batch_id, f"{folder}/counted", ["run_id", "counter", "item"]
        )
        counter = F.col("counter")
        counts = new_items.groupBy("run_id").agg(
            F.count_if(counter == "responses").alias("responses"),
            F.count_if((counter == "responses") & F.col("good")).alias(
                "good_responses"
            ),
            F.count_if(counter == "requested").alias("requested"),
            F.count_if(counter == "fetched").alias("fetched"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        _progress_table(spark, output_dir).add(counts, batch_id)

    run_available_now(items, f"{folder}/checkpoint", process_batch)
    return read_run_progress(spark, output_dir)


def read_run_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counters stored by ``stream_run_progress``, one row per run."""
    counters = _progress_table(spark, output_dir).read()
    failed_count = (F.col("requested") - F.col("fetched")).alias("failed")
    return counters.select(*counters.columns[:-2], failed_count, *counters.columns[-2:])


def _progress_table(spark: SparkSession, output_dir: str) -> BatchTable:
    counter_cols = ("responses", "good_responses", "requested", "fetched")

    def aggregate_counters(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in counter_cols),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    bigint_fields = ", ".join(f"{name} bigint" for name in ("run_id", *counter_cols))
    schema = f"{bigint_fields}, first_fetched_at timestamp, last_fetched_at timestamp"
    return BatchTable(
        spark, f"{output_dir}/run_progress/counters", schema, aggregate_counters
    )


def stream_blocked_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track blocked and failed responses per ten-minute sliding window in ``counters``."""
    output_dir = output_folder(spark, output_dir)
    folder = table_folder(spark, output_dir, "blocked_share")
    streams = (
        stream_table(spark, data_dir, name) for name in ("search_pages", "detail_pages")
    )
    responses = union_responses(*streams).select(
        F.unix_micros("fetched_at").alias("micros"),
        "page_kind",
        "fetch_id",
        "status",
        is_blocked().alias("is_blocked"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys = ["micros", "page_kind", "fetch_id"]
        new_responses = deduplicate_across_batches(
            batch_df, batch_id, f"{folder}/counted", keys
        )
        window = F.window(F.timestamp_micros("micros"), "10 minutes", "5 minutes")
        counts = new_responses.groupBy(window["start"].alias("window_start")).agg(
            F.count("*").alias("responses"),
            F.count_if("is_blocked").alias("blocked"),
            F.count_if(~F.col("is_blocked") & ~has_status(200)).alias("other_failures"),
        )
        _window_table(spark, output_dir).add(counts, batch_id)

    run_available_now(responses, f"{folder}/checkpoint", process_batch)
    return read_blocked_share(spark, output_dir)


def read_blocked_share(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counters stored by ``stream_blocked_share``, one row per window."""
    windows = _window_table(spark, output_dir).read()
    return windows.withColumn("blocked_share", F.col("blocked") / F.col("responses"))


def _window_table(spark: SparkSession, output_dir: str) -> BatchTable:
    def aggregate_counters(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").sum().toDF(*df.columns)

    schema = "window_start timestamp, responses bigint, blocked bigint, other_failures bigint"
    return BatchTable(
        spark, f"{output_dir}/blocked_share/counters", schema, aggregate_counters
    )
