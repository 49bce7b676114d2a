"""Build work lists from saved id files. Duplicates and non-id lines are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.numbers import floor_div, ceil_div, is_digits
from doorstep.functions.text import trim
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordering import OrderedGroups
from doorstep.schemas import RUN_LISTING_KEY


def parse_listed_ids(id_lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank lines as ``property_id``."""
    entries = id_lines.select(
        "run_id", "line_no", trim("line_text").alias("property_id")
    )
    return entries.where(F.col("property_id") != "")


def _with_list_position(entries: DataFrame) -> DataFrame:
    return (
        OrderedGroups.of(entries, ["run_id"], ["line_no"])
        .with_position("position")
        .rows
    )


def build_work_lists(id_lines: DataFrame) -> DataFrame:
    """Return each entry with its position and flags for duplicate and numeric ids."""
    entries = parse_listed_ids(id_lines)
    first_lines = entries.groupBy(*RUN_LISTING_KEY).agg(
        F.min("line_no").alias("first_line_no")
    )
    return lookup_join(
        _with_list_position(entries), first_lines, RUN_LISTING_KEY
    ).select(
        "run_id",
        "line_no",
        "property_id",
        "position",
        (F.col("line_no") > F.col("first_line_no")).alias("is_repeat"),
        is_digits("property_id").alias("is_digits"),
    )


def assign_batches(id_lines: DataFrame, num_fetchers: int = 25) -> DataFrame:
    """Split each list into at most ``num_fetchers`` equal batches; the last may be smaller."""
    entries = parse_listed_ids(id_lines)
    batch_sizes = entries.groupBy("run_id").agg(
        ceil_div(F.count("*"), num_fetchers).alias("batch_size")
    )
    batch_no = floor_div(F.col("position") - 1, F.col("batch_size")) + 1
    return lookup_join(_with_list_position(entries), batch_sizes, ["run_id"]).select(
        "run_id", batch_no.cast("int").alias("batch_no"), "line_no", "property_id"
    )


def build_contiguous_batches(id_lines: DataFrame, num_fetchers: int = 25) -> DataFrame:
    """Aggregate ``assign_batches`` output to one row per batch. Each batch must fit in memory."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("line_no", "property_id")))
    return (
        assign_batches(id_lines, num_fetchers)
        .groupBy("run_id", "batch_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("id_count"),
            sorted_entries["property_id"].alias("property_ids"),
        )
    )
