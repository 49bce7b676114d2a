"""Jobs that replay crawls end to end from stored pages: id collection, extraction and cleaning.

Each execution writes one folder, labelled ``full``, ``test`` or ``resume``, containing:

- ``ids/run_id=N``: the id list as text, for runs that collected any ids
- ``raw/run_id=N`` and ``clean/run_id=N``: CSV files, header-only if there are no rows
- ``report``: each run's counts and outcome, and the rejected requests
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.cleaning import (
    add_filter_flags,
    build_clean_struct,
    fails_obfuscation,
    join_row_settings,
)
from doorstep.operators.collection import (
    limit_first_occurrences,
    get_first_occurrences_for_action,
    sort_by_occurrence,
    occurrence_sort_key,
)
from doorstep.operators.extraction import extract_work_list_entries
from doorstep.operators.geocoding import build_postcode_lookup
from doorstep.operators.id_lists import parse_listed_ids
from doorstep.operators.joins import lookup_join
from doorstep.operators.run_requests import filter_by_run_action, validate_requests
from doorstep.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RUN_LISTING_KEY
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULTS, Settings
from doorstep.sources import run_files
from doorstep.sources.csv_files import write_partitioned_csv, write_partition_headers
from doorstep.sources.id_files import read_id_lists, write_id_lists
from doorstep.sources.tables import read_table, read_tables
from doorstep.workspace import execution_folder, stage, write_and_reload


class _StageOutputs(NamedTuple):
    """The output of each pipeline stage. Rows keep their work list position in ``place``."""

    work: DataFrame
    raw: DataFrame
    clean: DataFrame
    report: DataFrame


def validate_run_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Accepts or rejects each request, and resolves its action, key, minimum price and label."""
    return validate_requests(read_table(spark, data_dir, "crawl_runs"), settings)


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Runs all three stages for every accepted search, using each run's own settings."""
    runs, pages = read_tables(spark, data_dir, "crawl_runs", "search_pages")
    folder = execution_folder(spark, output_dir, "full")
    # The outputs only need the ids in order, so use a sort key; row numbers would cost two shuffles.
    ids = get_first_occurrences_for_action("search", pages, runs).withColumn(
        "place", occurrence_sort_key()
    )
    outputs = _process_work_lists({"search": ids}, runs, data_dir, settings, folder)
    return _write_outputs(outputs, folder, with_ids=True).drop("place")


def trial_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Runs extraction and cleaning for the first 50 ids of each test run."""
    runs, pages = read_tables(spark, data_dir, "crawl_runs", "search_pages")
    folder = execution_folder(spark, output_dir, "test")
    outputs = _process_work_lists(
        {"test": _build_test_work_lists(pages, runs)}, runs, data_dir, settings, folder
    )
    return _write_outputs(outputs, folder, with_ids=True).withColumnRenamed(
        "place", "position"
    )


def resume_from_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    id_lists: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Extracts and cleans one row per line of each resume run's id file, skipping id collection.

    Lines are read from ``id_file_lines``, or from ``id_lists`` if set: a folder of saved lists or
    a plain id file. For a plain file, ``run_id`` selects the run whose pages and settings are used.
    """
    runs = read_table(spark, data_dir, "crawl_runs")
    if id_lists:
        lines = read_id_lists(spark, id_lists, run_id)
        ids_file_override = F.when(F.col("run_id") == F.lit(run_id), id_lists)
        runs = runs.withColumn("ids_file", F.coalesce(ids_file_override, "ids_file"))
    else:
        lines = read_table(spark, data_dir, "id_file_lines")
    folder = execution_folder(spark, output_dir, "resume")
    outputs = _process_work_lists(
        {"resume": _build_resume_work_lists(lines, runs)},
        runs,
        data_dir,
        settings,
        folder,
    )
    return _write_outputs(outputs, folder, with_ids=False).withColumnRenamed(
        "place", "line_no"
    )


def deliver_run_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Exports each run's ids, raw and clean rows as single files named by mode and start time.

    Files are written to ``output/run_id=N`` and read back to build the manifest. Resume runs start
    from plain files in ``id_files``. The ``report`` lists runs that failed or produced no output.
    """
    runs, pages, lines = read_tables(
        spark, data_dir, "crawl_runs", "search_pages", "id_file_lines"
    )
    folder = execution_folder(spark, output_dir, "delivery")
    resume_lines = filter_by_run_action("resume", lines, runs).withColumnRenamed(
        "line_no", "place"
    )
    resume_lines = resume_lines.withColumn("text", F.concat("line_text", F.lit("\n")))
    run_files.write_by_run(
        resume_lines.withColumn("name", F.lit("ids.txt")), f"{folder}/id_files"
    )
    work_lists = {
        "search": _build_search_work_lists(pages, runs),
        "test": _build_test_work_lists(pages, runs),
        "resume": _build_resume_work_lists(
            read_id_lists(spark, f"{folder}/id_files"), runs
        ),
    }
    outputs = _process_work_lists(work_lists, runs, data_dir, settings, folder)
    runs_with_ids = outputs.report.where("listed > 0")
    deliver = partial(run_files.deliver, folder=f"{folder}/output")
    run_concurrently(
        spark,
        lambda: deliver("ids", outputs.work, runs_with_ids.where("action != 'resume'")),
        lambda: deliver("raw", outputs.raw, runs_with_ids),
        lambda: deliver(
            "clean", outputs.clean, runs_with_ids.where("outcome != 'bad_id'")
        ),
    )
    return run_files.build_delivery_manifest(spark, f"{folder}/output")


def _build_search_work_lists(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    first_occurrences = get_first_occurrences_for_action("search", search_pages, runs)
    return sort_by_occurrence(first_occurrences).with_position("place").rows


def _build_test_work_lists(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    first_occurrences = get_first_occurrences_for_action("test", search_pages, runs)
    return limit_first_occurrences(first_occurrences).withColumnRenamed(
        "position", "place"
    )


def _build_resume_work_lists(lines: DataFrame, runs: DataFrame) -> DataFrame:
    return parse_listed_ids(
        filter_by_run_action("resume", lines, runs)
    ).withColumnRenamed("line_no", "place")


def _process_work_lists(
    work_lists: dict[str, DataFrame],
    runs: DataFrame,
    data_dir: str,
    settings: Settings,
    folder: str,
) -> _StageOutputs:
    """Extracts and cleans each action's work lists, and writes the ``report`` to ``folder``.

    Run settings are joined while the entries are still narrow, then carried through to the raw
    rows. Each row is cleaned once, during extraction, and staged in both raw and clean form. A run
    produces no clean rows if any of its ids cannot be obfuscated with its key.
    """
    pages, geocode_responses = read_tables(
        runs.sparkSession, data_dir, "detail_pages", "geocode_responses"
    )
    entries = (ids.select(*RUN_LISTING_KEY, "place") for ids in work_lists.values())
    work_items, row_settings = join_row_settings(
        reduce(DataFrame.union, entries), runs, settings
    )
    work_items = stage(work_items)
    is_full_run = list(work_lists) == ["search"]
    extracted = extract_work_list_entries(
        work_items,
        pages,
        runs,
        build_postcode_lookup(geocode_responses),
        settings,
        is_full_run,
    )
    staged_rows = stage(
        add_filter_flags(extracted, row_settings).select(
            "run_id",
            "place",
            *RAW_COLUMNS,
            build_clean_struct(row_settings).alias("clean"),
            F.when(fails_obfuscation(row_settings), F.col("property_id")).alias(
                "offending_id"
            ),
        )
    )
    report = write_and_reload(
        _build_report(list(work_lists), runs, work_items, staged_rows),
        f"{folder}/report",
    )
    failed_runs = report.where("outcome = 'bad_id'").select("run_id")
    clean_rows = lookup_join(
        staged_rows.where(_has_clean_row()), failed_runs, ["run_id"], "left_anti"
    )
    raw_rows = staged_rows.drop("clean", "offending_id")
    return _StageOutputs(
        work_items, raw_rows, clean_rows.select("run_id", "place", "clean.*"), report
    )


def _has_clean_row() -> Column:
    """Checks for a clean row. Each has a price, so the scan only needs to read that field."""
    return F.isnotnull("clean.price")


def _write_outputs(outputs: _StageOutputs, folder: str, with_ids: bool) -> DataFrame:
    """Writes the ids, raw rows and clean rows of every run, and returns the clean rows."""
    spark, (work_items, raw_rows, clean_rows, report) = (
        outputs.work.sparkSession,
        outputs,
    )
    outcome = F.col("outcome")
    runs_without_raw = report.where(outcome == "nothing_saved")
    runs_without_clean = report.where(
        outcome.isin("nothing_saved", "done") & (F.col("clean") == 0)
    )

    def write_dataset(
        name: str, columns: tuple[str, ...], df: DataFrame, empty_runs: DataFrame
    ) -> None:
        write_partitioned_csv(df, f"{folder}/{name}", columns, "run_id", "place")
        write_partition_headers(empty_runs, f"{folder}/{name}", columns, "run_id")

    write_actions = [
        partial(write_dataset, "raw", RAW_COLUMNS, raw_rows, runs_without_raw),
        partial(write_dataset, "clean", CLEAN_COLUMNS, clean_rows, runs_without_clean),
    ]
    if with_ids:
        write_actions.append(
            partial(write_id_lists, work_items, f"{folder}/ids", "place")
        )
    run_concurrently(spark, *write_actions)
    return clean_rows


def _build_report(
    actions: list[str], runs: DataFrame, work_items: DataFrame, staged_rows: DataFrame
) -> DataFrame:
    """Returns per-stage row counts and the outcome for runs matching ``actions`` or rejected."""
    saved_rows = staged_rows.select(
        "run_id", _has_clean_row().alias("kept"), "offending_id"
    )
    entries = saved_rows.unionByName(
        work_items.select("run_id"), allowMissingColumns=True
    )
    count_exprs = {
        "listed": F.count_if(F.isnull("kept")),
        "saved": F.count("kept"),
        "clean": F.count_if("kept"),
    }
    counts = entries.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("offending_id").alias("offending_id"),
    )
    counts = counts.withColumn(
        "clean", F.when(F.isnull("offending_id"), F.col("clean"))
    )
    outcome = (
        F.when(F.isnull("action"), F.col("verdict"))
        .when(F.col("listed") == 0, "no_ids")
        .when(F.col("saved") == 0, "nothing_saved")
        .when(F.isnotnull("offending_id"), "bad_id")
        .otherwise("done")
    )
    return (
        validate_requests(runs)
        .where(F.isnull("action") | F.col("action").isin(actions))
        .join(counts, "run_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "run_id",
            "action",
            "output_label",
            outcome.alias("outcome"),
            *count_exprs,
            (F.col("listed") - F.col("saved")).alias("failed"),
            "offending_id",
        )
    )
