"""Validate run requests and resolve their actions and settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.dates import format_utc
from doorstep.functions.price_ranges import breakpoint_array
from doorstep.functions.text import is_non_empty, empty_to_null
from doorstep.operators.joins import lookup_join
from doorstep.settings import DEFAULTS, Settings


def resolve_run_setting(name: str, defaults: Settings) -> Column:
    """Return a run's setting or its default. For ``xor_key``, ``xor_key_flag`` overrides both."""
    default = getattr(defaults, name)
    if name == "xor_key":
        return F.coalesce("xor_key_flag", name, F.lit(default))
    if name == "price_breakpoints":
        return F.coalesce(name, breakpoint_array(default))
    if isinstance(default, tuple):
        return F.coalesce(name, F.lit(list(default)))
    return F.coalesce(name, F.lit(default))


def with_run_settings(
    df: DataFrame, runs: DataFrame, defaults: Settings, *names: str
) -> DataFrame:
    """Add the named run settings as columns. Rows with an unknown ``run_id`` get the defaults."""
    joined = lookup_join(
        df, runs.select("run_id", "xor_key_flag", *names), ["run_id"], "left"
    )
    settings = {name: resolve_run_setting(name, defaults) for name in names}
    return joined.withColumns(settings).drop("xor_key_flag")


def validate_requests(runs: DataFrame, defaults: Settings = DEFAULTS) -> DataFrame:
    """Return each request's verdict, action, effective key and minimum price, and output label."""
    url = empty_to_null("search_url")
    is_resume = is_non_empty("ids_file")
    verdict = (
        F.when(url.isNull() & ~is_resume, "no_input")
        .when(~url.startswith("https://"), "not_https")
        .when(~F.get(F.split(url, "//"), 1).contains("."), "bad_host")
        .otherwise("accepted")
    )
    action = (
        F.when(is_resume, "resume").when(F.col("test_mode"), "test").otherwise("search")
    )
    mode = F.when(F.col("test_mode"), "test").otherwise("full")
    return runs.withColumn("verdict", verdict).select(
        "run_id",
        "verdict",
        F.when(F.col("verdict") == "accepted", action).alias("action"),
        resolve_run_setting("xor_key", defaults).alias("effective_key"),
        resolve_run_setting("min_price", defaults).alias("effective_min_price"),
        F.concat_ws("_", mode, format_utc("started_at", "yyyy-MM-dd_HH-mm-ss")).alias(
            "output_label"
        ),
    )


def get_run_ids_for_action(action: str, runs: DataFrame) -> DataFrame:
    """Return the ids of accepted runs with the given action: ``search``, ``test`` or ``resume``."""
    return validate_requests(runs).where(F.col("action") == action).select("run_id")


def filter_by_run_action(action: str, df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter ``df`` to accepted runs with the given action. May shuffle, so keep ``df`` narrow."""
    return lookup_join(df, get_run_ids_for_action(action, runs), ["run_id"]).select(
        df.columns
    )
