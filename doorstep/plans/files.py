"""Jobs that validate, load, clean and export raw CSV files.

Files are read from ``csv_path`` if given, otherwise from the ``raw_files`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.cleaning import clean_per_source
from doorstep.operators.latest import once_per
from doorstep.operators.raw_files import audit_files, split_records
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS, ROW_KEY
from doorstep.session import run_concurrently
from doorstep.settings import OBFUSCATION_SETTINGS, Settings
from doorstep.sources.csv_files import (
    append_csv,
    read_csv,
    write_partitioned_csv,
    write_partition_headers,
    write_single_csv,
)
from doorstep.sources.damaged_csv import SPLIT_BYTES, read_csv_splits
from doorstep.sources.tables import read_table
from doorstep.workspace import execution_folder, materialize, stage, write_and_reload


def _read_saved_files(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    if csv_path:
        return read_csv_splits(spark, csv_path)
    return read_table(spark, data_dir, "raw_files")


def audit_raw_files(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Validate each saved file's header and records before loading, and flag duplicate files."""
    return audit_files(_read_saved_files(spark, data_dir, csv_path))


def read_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load valid records into ``raw``, and rejected files and bad records into ``quarantine``."""
    records = materialize(split_records(_read_saved_files(spark, data_dir, csv_path)))
    folder = execution_folder(spark, output_dir, "load")
    valid_records = records.where(F.isnull("problem")).select("file_id", *RAW_COLUMNS)
    invalid_records = records.where(F.isnotnull("problem")).drop(*RAW_COLUMNS)
    raw, _ = run_concurrently(
        spark,
        lambda: write_and_reload(valid_records, f"{folder}/raw"),
        lambda: invalid_records.write.parquet(f"{folder}/quarantine"),
    )
    return raw


def index_large_raw_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load one raw CSV file of any size in parallel, with each record's number and byte offset.

    If ``csv_path`` is omitted, the archive is first written to a single ``raw_listings.csv`` file.
    Valid records go to ``records/sound=true``. Bad records go to ``records/sound=false`` and keep
    their number and offset. Raises ``ValueError`` if the file lacks the raw header.
    """
    folder = execution_folder(spark, output_dir, "index")
    if not csv_path:
        csv_path = f"{folder}/raw_listings.csv"
        raw = read_table(spark, data_dir, "raw_listings")
        write_single_csv(
            once_per(raw, ROW_KEY), RAW_COLUMNS, ROW_KEY, *csv_path.rsplit("/", 1)
        )
    splits = read_csv_splits(spark, csv_path, piece_bytes, with_offsets=True)
    records = split_records(splits).withColumn("sound", F.isnull("problem"))
    records = write_and_reload(records, f"{folder}/records", "sound")
    if not records.where(
        ~F.col("sound") & (F.col("problem") != "bad_record")
    ).isEmpty():
        raise ValueError(
            f"{csv_path} does not begin with the {len(RAW_COLUMNS)} raw column names"
        )
    return records.where("sound").select("record_no", "byte_offset", *RAW_COLUMNS)


def clean_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = OBFUSCATION_SETTINGS,
    csv_path: str | None = None,
) -> DataFrame:
    """Convert saved raw files to clean CSV with obfuscated ids, without reading any pages.

    Writes ``clean/file_id=N`` for each file that can be cleaned, and a ``report`` on every file.
    """
    files = _read_saved_files(spark, data_dir, csv_path)
    folder = execution_folder(spark, output_dir, "clean")
    records = stage(split_records(files).drop("bad_text"))
    clean, failed = clean_per_source(
        records.where(F.isnull("problem")), "file_id", settings, "record_no"
    )
    report, _ = run_concurrently(
        spark,
        lambda: write_and_reload(
            _build_report(files, records, failed, clean), f"{folder}/report"
        ),
        lambda: write_partitioned_csv(
            clean, f"{folder}/clean", CLEAN_COLUMNS, "file_id", "record_no"
        ),
    )
    empty_outputs = report.where(
        (F.col("outcome") == "done") & (F.col("clean_rows") == 0)
    )
    write_partition_headers(empty_outputs, f"{folder}/clean", CLEAN_COLUMNS, "file_id")
    return clean.drop("record_no")


def _build_report(
    files: DataFrame, records: DataFrame, failed: DataFrame, clean: DataFrame
) -> DataFrame:
    is_bad_record = F.col("problem") == "bad_record"
    errors_by_file = records.groupBy("file_id").agg(
        F.max(F.when(~is_bad_record, F.col("problem"))).alias("refusal"),
        F.count_if(is_bad_record).alias("bad_records"),
    )
    outcome = F.coalesce(
        "refusal", F.when(F.isnotnull("offending_id"), "bad_id").otherwise("done")
    )
    return (
        files.select("file_id", "file_name")
        .distinct()
        .join(errors_by_file, "file_id", "left")
        .join(failed, "file_id", "left")
        .join(
            clean.groupBy("file_id").agg(F.count("*").alias("clean_rows")),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "file_name",
            outcome.alias("outcome"),
            "offending_id",
            "bad_records",
            "clean_rows",
        )
        .fillna(0, ["bad_records", "clean_rows"])
    )


def export_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append_from: str = "2025-07",
) -> DataFrame:
    """Export the archive as CSV in two batches, and return the rows read back from the files.

    Rows scraped from ``append_from`` onwards are appended, leaving the first batch unchanged.
    """
    raw = read_table(spark, data_dir, "raw_listings")
    folder = execution_folder(spark, output_dir, "export")
    is_before_cutoff = F.col("scrape_timestamp") < append_from
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        append_csv(
            raw.where(batch_filter).transform(once_per, ROW_KEY).select(*RAW_COLUMNS),
            folder,
        )
    return read_csv(spark, folder, RAW_COLUMNS)
