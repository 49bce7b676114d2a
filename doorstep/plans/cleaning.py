"""Jobs that clean the raw archive and report on the effects of cleaning."""

from pyspark.sql import DataFrame, Observation, SparkSession

from doorstep.operators import cleaning, cleaning_reports
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.schemas import CLEAN_COLUMNS, ROW_KEY
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULTS, OBFUSCATION_SETTINGS, Settings
from doorstep.sources.csv_files import append_csv, read_csv
from doorstep.sources.derived_tables import overwrite_by_key
from doorstep.sources.folders import write_report
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import execution_folder, output_folder, table_folder


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the archive into CSV for the database, and report the row count after each filter.

    Runs in a single pass with no shuffle, collecting the counts as observed metrics. The result
    is read back from the CSV.
    """
    flagged = cleaning.add_filter_flags(
        read_table(spark, data_dir, "raw_listings"), settings
    )
    folder = execution_folder(spark, output_dir, "clean")
    funnel_metrics = Observation()
    observed = flagged.observe(funnel_metrics, *cleaning.funnel_counts())
    append_csv(cleaning.clean_checked(observed, settings), f"{folder}/clean")
    write_report(spark, folder, funnel_metrics.get)
    # The CSV does not distinguish nulls from empty strings.
    nullable_cols = ["lease_years_remaining"] + (
        ["property_id"] if settings.xor_key else []
    )
    reloaded = read_csv(spark, f"{folder}/clean", CLEAN_COLUMNS, lineSep="\n")
    return reloaded.fillna(
        "", [name for name in CLEAN_COLUMNS if name not in nullable_cols]
    )


def reclean_with_run_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean each archived run with its own settings, writing to ``clean`` and ``failed_runs``.

    Existing rows for the same runs are overwritten; rows for other runs are preserved.
    """
    raw, runs = read_tables(spark, data_dir, "raw_listings", "crawl_runs")
    folder = output_folder(spark, output_dir)
    listings, run_settings = cleaning.join_row_settings(raw, runs, settings)
    result = cleaning.clean_per_source(listings, "run_id", run_settings, "row_no")
    run_ids = raw.select("run_id").distinct()

    def overwrite_runs(table_name: str, new_rows: DataFrame) -> DataFrame:
        table_existed = StoredTable(spark, f"{folder}/{table_name}").exists()
        stored = overwrite_by_key(f"{folder}/{table_name}", run_ids, new_rows)
        return (
            lookup_join(stored, run_ids, ["run_id"], "left_semi")
            if table_existed
            else stored
        )

    clean, _ = run_concurrently(
        spark,
        lambda: overwrite_runs("clean", once_per(result.rows, ROW_KEY)),
        lambda: overwrite_runs("failed_runs", result.failed),
    )
    return clean


def clean_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows remaining after each filter for each run, using that run's settings."""
    raw, runs = read_tables(spark, data_dir, "raw_listings", "crawl_runs")
    return cleaning_reports.funnel_per_run(raw, runs, settings)


def clean_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine rejected rows in ``dropped_rows``, with every cleaning rule each row violates."""
    quarantine = StoredTable(spark, table_folder(spark, output_dir, "dropped_rows"))
    raw = read_table(spark, data_dir, "raw_listings")
    quarantine.replace(cleaning_reports.dropped_rows(raw, settings))
    return quarantine.read().select(
        *ROW_KEY, "property_id", "first_reason", "reasons", "parsed_price"
    )


def clean_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often cleaning defaults, infers or truncates a value, per estate agent."""
    return cleaning_reports.repairs_per_broker(
        read_table(spark, data_dir, "raw_listings")
    )


def obfuscate_ids(
    spark: SparkSession, data_dir: str, settings: Settings = OBFUSCATION_SETTINGS
) -> DataFrame:
    """Map listing ids to obfuscated ids using the XOR key, flagging invalid ids and collisions."""
    return cleaning_reports.build_id_mapping(
        read_table(spark, data_dir, "raw_listings"), settings.xor_key
    )


def min_price_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows, listings and runs that each candidate minimum price would retain."""
    return cleaning_reports.sweep_min_price(
        read_table(spark, data_dir, "raw_listings"), settings
    )
