"""Learn field extraction rules for detail pages, using archived values as ground truth.

Listings are fetched repeatedly, so most pages still contain known values after a layout change.
Each such page generates candidate rules that would extract those values. The candidates supported
by the most listings are evaluated on all of those pages, and a decision list is built per field:
the most reliable rule first, then the most reliable on pages it does not match, and so on.
No class, id or label is hard-coded. Only per-rule counts are collected to the Spark driver.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from doorstep.functions.field_rules import (
    Rule,
    generate_candidate_rules,
    evaluate_rules,
)
from doorstep.functions.proportions import wilson_interval
from doorstep.operators.joins import lookup_join, bloom_semi_join
from doorstep.operators.latest import newest_stated
from doorstep.workspace import materialize, stage

# Minimum support for a rule, since a single listing's value can match anywhere by chance.
_MIN_LISTINGS = 2

# Values change between crawls, so even a correct rule has imperfect precision. A fallback rule
# must reach at least this fraction of the precision of its field's first rule.
_RELATIVE_PRECISION = 0.6


def get_known_values(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a ``known`` struct per listing with each field's latest non-blank value, or null."""
    return raw_df.groupBy("property_id").agg(
        F.struct(*map(newest_stated, fields)).alias("known")
    )


def learn_rules(
    pages_df: DataFrame, known_df: DataFrame, max_candidates_per_field: int = 256
) -> list[Rule]:
    """Learn rules for the fields from ``get_known_values``, in priority order within each field.

    Trains on all rows of ``pages_df`` (property_id, html) for known listings. Support is counted
    per listing, so duplicate pages and listings fetched in every run cannot bias the result.
    Pages are counted before they are read, so stage ``pages_df`` first if it is costly to compute.
    """
    # Pages compress so well that Spark would underestimate their size and broadcast them.
    page_counts_df = pages_df.groupBy("property_id").agg(F.count("*").alias("pages"))
    listings_df = known_df.join(page_counts_df.hint("merge"), "property_id").hint(
        "merge"
    )
    examples_df = lookup_join(
        bloom_semi_join(pages_df, known_df, ["property_id"]),
        listings_df,
        ["property_id"],
    )
    examples_df = examples_df.select("property_id", "html", "known", "pages")
    examples_df = stage(examples_df.sortWithinPartitions("property_id"))
    candidates = _select_candidate_rules(examples_df, max_candidates_per_field)
    if not candidates:
        return []
    evaluations = evaluate_rules(F.col("html"), F.col("known"), candidates).alias(
        "trials"
    )
    outcomes_df = examples_df.select("property_id", evaluations).select(
        "property_id", F.inline("trials")
    )
    outcome_counts_df = (
        outcomes_df.distinct().groupBy("field", "fired", "right").count()
    )
    return _build_decision_lists(materialize(outcome_counts_df), candidates)


def _select_candidate_rules(
    examples_df: DataFrame, max_candidates_per_field: int
) -> list[Rule]:
    candidates_df = generate_candidate_rules(examples_df).select(
        "rule.*", "property_id", "listings"
    )
    listing_count = (
        F.when(F.isnull("property_id"), F.sum("listings"))
        .otherwise(1)
        .alias("listings")
    )
    deduplicated_df = candidates_df.groupBy(*Rule._fields, "property_id").agg(
        listing_count
    )
    support_df = deduplicated_df.groupBy(*Rule._fields).agg(
        F.sum("listings").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("count"), *Rule._fields)
    )
    ranked_df = support_df.where(F.col("count") >= _MIN_LISTINGS).withColumn(
        "place", rank
    )
    top_rules_df = ranked_df.where(F.col("place") <= max_candidates_per_field).select(
        *Rule._fields
    )
    return sorted(
        (Rule(*row) for row in top_rules_df.collect()), key=_rule_fragility_key
    )


def _rule_fragility_key(rule: Rule) -> tuple:
    """Return a sort key that breaks ties between equally reliable rules.

    Named anchors survive layout changes better than positional ones, as do shorter paths.
    """
    return (
        rule.anchor[0].isalpha(),
        len(rule.steps.split()),
        len(rule.prefix + rule.suffix),
        rule,
    )


def _build_decision_lists(outcomes_df: DataFrame, candidates: list[Rule]) -> list[Rule]:
    """Greedily add one rule per field on each pass, until no field has a qualifying rule left."""
    selected_ids, min_precision = [], defaultdict(float)
    while True:
        best_by_field = {}
        for stats in _rank_rules(outcomes_df, selected_ids):
            precision = stats.hits / stats.tries
            if (
                stats.field not in best_by_field
                and precision >= min_precision[stats.field]
            ):
                best_by_field[stats.field] = stats.rule
                if not selected_ids:
                    min_precision[stats.field] = _RELATIVE_PRECISION * precision
        if not best_by_field:
            return sorted(
                (candidates[rule_id] for rule_id in selected_ids),
                key=lambda rule: rule.field,
            )
        selected_ids += best_by_field.values()


def _rank_rules(outcomes_df: DataFrame, selected_ids: list[int]) -> list[Row]:
    """Return each rule's ``hits`` and ``tries`` where no selected rule matches, best first.

    Rules that are not significantly less precise than another (by Wilson interval) come first,
    ordered by precision-weighted hits. This prevents a narrow rule that scores well by chance from
    outranking a general one.
    """
    uncovered_df = outcomes_df.where(
        ~F.arrays_overlap("fired", F.lit(selected_ids).cast("array<int>"))
    )
    hits = F.sum(F.when(F.array_contains("right", F.col("rule")), F.col("count")))
    rule_stats_df = (
        uncovered_df.withColumn("rule", F.explode("fired"))
        .groupBy("field", "rule")
        .agg(hits.alias("hits"), F.sum("count").alias("tries"))
    )
    lower_bound, upper_bound = wilson_interval(F.col("hits"), F.col("tries"))
    is_dominated = upper_bound < F.max(lower_bound).over(Window.partitionBy("field"))
    scored_df = rule_stats_df.where(F.col("hits") >= _MIN_LISTINGS).withColumn(
        "outdone", is_dominated
    )
    return sorted(
        scored_df.collect(), key=lambda r: (r.outdone, -r.hits**2 / r.tries, r.rule)
    )


def compute_agreement_metrics(
    extracted_df: DataFrame, expected_col: str
) -> dict[str, dict]:
    """Compare ``value`` with ``expected_col`` for each ``field_name``, ignoring whitespace.

    ``recall`` is the fraction of expected values extracted correctly, and ``precision`` is the
    fraction of extracted values that are correct. Each is None when its denominator is zero.
    """
    actual, expected = (
        F.regexp_replace(name, r"(?U)\s+", "") for name in ("value", expected_col)
    )
    correct_count = F.count_if((actual != "") & (actual == expected))
    expected_count = F.count_if(expected != "")
    metrics = F.struct(
        expected_count.alias("values"),
        F.try_divide(correct_count, expected_count).alias("recall"),
        F.try_divide(correct_count, F.count_if(actual != "")).alias("precision"),
    )
    metric_rows = extracted_df.groupBy("field_name").agg(metrics).collect()
    return {
        field: field_metrics.asDict() for field, field_metrics in sorted(metric_rows)
    }
