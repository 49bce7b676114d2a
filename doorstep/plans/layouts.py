"""Jobs that handle site layout changes: detecting unknown pages and relearning field selectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import page_fields
from doorstep.functions.field_rules import Rule, extract_with_rules
from doorstep.functions.responses import is_valid_page
from doorstep.operators import layouts, relearning
from doorstep.operators.extraction import with_fields
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import once_per
from doorstep.session import apply_default_options
from doorstep.sources.folders import read_json, write_json, write_report
from doorstep.sources.tables import read_tables
from doorstep.workspace import execution_folder, stage, write_and_reload

# Raw columns extracted by HTML class or id, which break when the site renames those.
RELEARNED_FIELDS = (
    "tenure",
    "council_tax_band",
    "features_json",
    "property_description",
    "broker_name",
    "broker_phone",
)

# At the default partition size, tasks would parse for minutes and a straggler would stall the job.
_RELEARNING_OPTIONS = {"spark.sql.files.maxPartitionBytes": str(16 * 2**20)}


def suspect_page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group responses by page layout, and flag block pages whose text triage does not recognise."""
    return layouts.classify_layouts(
        *read_tables(spark, data_dir, "search_pages", "detail_pages")
    )


def relearn_page_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Learn extraction rules for six fields from the archive, and apply them to every listing page.

    Returns one row per field for each response that yields a raw row, with the ``selector`` that
    matched. The rules are saved to ``rules.json``, which can be edited and passed as
    ``rules_file``. Listings whose id ends in 0 or 5 are held out from training. ``report.json``
    gives their per-field agreement with the built-in extraction and with the archive. The archive
    is the only remaining baseline once the built-in extraction stops finding values.
    """
    responses, raw = read_tables(spark, data_dir, "detail_pages", "raw_listings")
    apply_default_options(spark, _RELEARNING_OPTIONS)
    pages = with_fields(responses.where(is_valid_page()), page_fields.verdict()).where(
        F.isnull("reason")
    )
    pages = stage(pages.select("fetch_id", "property_id", "html"))
    folder = execution_folder(spark, output_dir, "relearned")
    if not rules_file:
        known_values = relearning.get_known_values(
            raw.where(~_is_held_out()), RELEARNED_FIELDS
        )
        learned_rules, rules_file = (
            relearning.learn_rules(pages, known_values),
            f"{folder}/rules.json",
        )
        write_json(
            spark, rules_file, {"rules": [rule._asdict() for rule in learned_rules]}
        )
    rules = [Rule(**rule_dict) for rule_dict in read_json(spark, rules_file)["rules"]]

    fields = extract_with_rules(F.col("html"), RELEARNED_FIELDS, rules).alias("fields")
    deduplicated = once_per(
        pages.select("fetch_id", "property_id", fields), ["fetch_id"]
    )
    field_values = deduplicated.select(
        "*", F.inline("fields"), _is_held_out().alias("held_out")
    ).select("fetch_id", "property_id", "field_name", "held_out", "value", "selector")
    field_values = write_and_reload(field_values, f"{folder}/values")
    write_report(
        spark,
        folder,
        _evaluate_held_out(field_values.where("held_out"), responses, raw),
    )
    return field_values


def _is_held_out() -> Column:
    return F.right("property_id", F.lit(1)).isin("0", "5")


def _evaluate_held_out(
    field_values: DataFrame, responses: DataFrame, raw: DataFrame
) -> dict:
    def compare_with(baseline: DataFrame, join_key: str) -> dict:
        map_args = (arg for field in RELEARNED_FIELDS for arg in (F.lit(field), field))
        baseline_values = baseline.select(
            join_key, F.create_map(*map_args).alias("values")
        )
        joined = lookup_join(
            field_values, once_per(baseline_values, [join_key]), [join_key]
        )
        expected = F.col("values")[F.col("field_name")]
        return relearning.compute_agreement_metrics(
            joined.withColumn("expected", expected), "expected"
        )

    extracted = with_fields(
        responses.where(_is_held_out()),
        page_fields.texts(),
        page_fields.labelled_facts(),
        page_fields.features(),
        page_fields.broker(),
    )
    archived = relearning.get_known_values(raw.where(_is_held_out()), RELEARNED_FIELDS)
    return {
        "against_extraction": compare_with(extracted, "fetch_id"),
        "against_archive": compare_with(
            archived.select("property_id", "known.*"), "property_id"
        ),
    }
