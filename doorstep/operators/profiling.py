"""Profile the completeness of raw fields to detect when a page layout change breaks extraction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.dates import parse_date_prefix, week_start
from doorstep.functions.text import null_to_empty
from doorstep.operators.latest import first_per_key
from doorstep.schemas import RAW_COLUMNS, ROW_KEY


def _explode_raw_values() -> Column:
    return F.posexplode(F.array(*RAW_COLUMNS)).alias("at", "value")


def _field_name(index: Column) -> Column:
    return F.split(F.lit(" ".join(RAW_COLUMNS)), " ")[index].alias("field_name")


def _build_field_expressions(template: str) -> list[str]:
    """Build one SQL expression per raw column, substituting the column name for ``{0}``."""
    return [template.format(name) for name in RAW_COLUMNS]


def _build_field_array(template: str) -> Column:
    return F.expr(f"array({', '.join(_build_field_expressions(template))})")


def _truncate_value(value: Column, max_chars: int = 120) -> Column:
    truncated = F.concat(F.substring(value, 1, max_chars), F.lit("..."))
    return (
        F.when(F.length(value) > max_chars, truncated).otherwise(value).alias("shown")
    )


def first_row_fields(raw_df: DataFrame) -> DataFrame:
    """Return every field of each run's first row, truncating long values."""
    first_rows_df = first_per_key(raw_df, ["run_id"], ["row_no"])
    value = null_to_empty("value")
    return first_rows_df.select("run_id", _explode_raw_values()).select(
        "run_id",
        _field_name(F.col("at")),
        (F.col("at") + 1).alias("field_no"),
        _truncate_value(value),
        F.length(value).cast("bigint").alias("chars"),
    )


def build_page_report(pages_df: DataFrame) -> DataFrame:
    """Report each page's extracted fields, or the key elements found if extraction failed."""

    def build_map(columns: dict[str, Column]) -> Column:
        return F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))

    fields = {
        name: null_to_empty(name) for name in RAW_COLUMNS if name != "scrape_timestamp"
    }
    flag_cols = ("has_listing_block", "has_description")
    diagnostics = {name: F.when(F.col(name), "FOUND") for name in flag_cols}
    diagnostics |= {name: F.col(name) for name in ("heading", "address")}
    is_extracted = F.isnull("reason").alias("extracted")
    entries = F.explode(
        F.when(is_extracted, build_map(fields)).otherwise(build_map(diagnostics))
    )
    report_df = pages_df.select(
        "fetch_id", "property_id", is_extracted, entries.alias("field_name", "shown")
    )
    return report_df.withColumn(
        "shown", _truncate_value(F.coalesce("shown", F.lit("NOT FOUND")))
    )


def compute_fill_rates(raw_df: DataFrame) -> DataFrame:
    """Compute the fill rate, distinct value count and length statistics for each field.

    Rows are deduplicated only when computing lengths, as duplicates don't affect distinct counts.
    """
    lengths_df = raw_df.selectExpr(
        *ROW_KEY, *_build_field_expressions("nullif(length({0}), 0) AS {0}")
    ).distinct()
    stats = _build_field_array(
        "struct(count({0}) AS filled, bigint(max({0})) AS longest, avg({0}) AS mean_length)"
    )
    field_stats_df = lengths_df.agg(
        F.count("*").alias("raw_rows"), stats.alias("fields")
    ).select("raw_rows", F.posexplode("fields").alias("at", "field"))
    values_df = raw_df.select(_explode_raw_values())
    distinct_counts_df = (
        values_df.where(F.col("value") != "").distinct().groupBy("at").count()
    )
    return field_stats_df.join(distinct_counts_df, "at", "left").select(
        _field_name(F.col("at")),
        "raw_rows",
        "field.filled",
        F.try_divide("field.filled", "raw_rows").alias("fill_rate"),
        F.coalesce("count", F.lit(0)).alias("distinct_values"),
        "field.longest",
        "field.mean_length",
    )


def detect_fill_rate_drift(raw_df: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Compute weekly fill rates per field and set ``alert`` when below half the trailing rate."""
    flags_df = (
        raw_df.withColumn(
            "week_start", week_start(parse_date_prefix("scrape_timestamp"))
        )
        .selectExpr(
            *ROW_KEY, "week_start", *_build_field_expressions("{0} != '' AS {0}")
        )
        .where(F.isnotnull("week_start"))
        .distinct()
    )
    weekly_counts_df = (
        flags_df.groupBy("week_start")
        .agg(
            F.count("*").alias("raw_rows"),
            _build_field_array("count_if({0})").alias("fields"),
        )
        .select("week_start", "raw_rows", F.posexplode("fields").alias("at", "filled"))
    )
    field_window = Window.partitionBy("at").orderBy(F.unix_date("week_start"))
    lookback_window = field_window.rangeBetween(-7 * lookback_weeks, -1)
    rates_df = weekly_counts_df.select(
        "week_start",
        _field_name(F.col("at")),
        "raw_rows",
        "filled",
        (F.col("filled") / F.col("raw_rows")).alias("fill_rate"),
        (
            F.sum("filled").over(lookback_window)
            / F.sum("raw_rows").over(lookback_window)
        ).alias("earlier_rate"),
    )
    is_below_threshold = F.col("fill_rate") < F.col("earlier_rate") / 2
    return rates_df.withColumn("alert", F.coalesce(is_below_threshold, F.lit(False)))
