"""Jobs that report on crawl run health and the data quality of extracted fields."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import accounting, profiling
from doorstep.operators.ordering import OrderedGroups
from doorstep.sources.id_files import write_id_lists
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import execution_folder

_RUN_TABLES = ("search_pages", "id_file_lines", "detail_pages")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run: ids listed, rows saved, ids failed and duration."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return accounting.summarise_runs(runs, *read_tables(spark, data_dir, *_RUN_TABLES))


def unresolved_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List ids that produced no raw row, with the cause, and save them so the run can resume."""
    ids = accounting.unresolved(*read_tables(spark, data_dir, *_RUN_TABLES))
    ids_by_run = OrderedGroups.of(ids, ["run_id"], ["property_id"])
    folder = execution_folder(spark, output_dir, "unresolved")
    write_id_lists(ids_by_run.with_position("line_no").rows, folder, "line_no")
    return ids_by_run.rows


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's listings that were fetched on the first attempt, after retries or never."""
    return accounting.retries_per_run(read_table(spark, data_dir, "detail_pages"))


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (three or more consecutive unusable responses) that explain gaps in a run."""
    return accounting.find_outages(read_table(spark, data_dir, "detail_pages"))


def run_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of each run's first listing, to spot-check extraction."""
    return profiling.first_row_fields(read_table(spark, data_dir, "raw_listings"))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fill rate, cardinality and value length of each raw field in the archive."""
    return profiling.compute_fill_rates(read_table(spark, data_dir, "raw_listings"))


def field_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a field's fill rate drops sharply."""
    return profiling.detect_fill_rate_drift(read_table(spark, data_dir, "raw_listings"))
