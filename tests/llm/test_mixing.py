import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorstep.llm import jobs, mixing
from tests.llm.support import documents, read_table_rows, reference_targets

SCHEMA = "doc_id long, source string, text string"
DOCS_PER_SOURCE = {"B": 3, "a": 3000, "b": 300, "z": 40, "é": 500, None: 200}


def make_rows():
    rng = random.Random(0)
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (n, s, "w\t" * int(rng.lognormvariate(3.5, 1) + 1))
        for n, s in enumerate(sources)
    ]
    return [
        *rows,
        (-1, "b", None),
        (-2, "b", " \n"),
        (-3, "~only empty", ""),
        (-4, "b", "x y"),
    ]


def assert_valid_mix(plan, docs):
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in docs}
    source_by_id = {doc_id: source for doc_id, source, _ in docs}
    by_source = defaultdict(list)
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(sizes.items())
    for row in plan:
        by_source[source_by_id[row.doc_id]].append(row)
    totals = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(totals).items():
        source_rows = by_source[source]
        assert all(r.source_size == totals[source] for r in source_rows)
        assert all(r.target == pytest.approx(target) for r in source_rows)
        assert all(
            abs(r.copies - target / totals[source]) < 1 for r in source_rows if r.size
        )
        assert abs(sum(r.copies * r.size for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )


@pytest.fixture(scope="module")
def docs(spark):
    rows = make_rows()
    return documents(spark, [*rows, *rows[:50], (None, "a", "no id")], SCHEMA)


@pytest.fixture(scope="module")
def weights(docs):
    return mixing.assign_cyclic_weights(docs, (5, 2, 1))


@pytest.fixture(scope="module")
def mix(docs, weights):
    return mixing.sample_mix(docs, weights)


@pytest.fixture(scope="module")
def plan(mix):
    return mix.plan()


def test_source_totals_are_within_one_document_of_capped_targets(plan):
    rows = plan.collect()
    assert_valid_mix(rows, make_rows())
    assert {row.copies for row in rows if row.source == "B"} == {3}
    assert {row.copies for row in rows if row.size == 0} == {0}


def reference_pareto_sample(sizes, fraction):
    """Return the ids Pareto-sampled from each size stratum of ``{doc_id: size}``, longest first."""
    strata = defaultdict(dict)
    deficit = 0
    sampled_ids = set()
    for doc_id, size in sizes.items():
        strata[math.floor(2 * math.log(size) / math.log(2))][doc_id] = size
    for _, members in sorted(strata.items(), reverse=True):
        total, mean = sum(members.values()), sum(members.values()) / len(members)
        expected_size = (
            fraction * mean
            + (1 - fraction) * sum(n * n for n in members.values()) / total
        )
        count = min(
            max(math.floor((deficit + fraction * total) / expected_size + 0.5), 0),
            len(members),
        )
        deficit += fraction * total - count * expected_size

        def odds_ratio(doc_id):
            seed = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
            uniform = (xxh64_intdigest(bytes(4), seed) >> 11) / 2**53
            share = count / len(members)
            inclusion = share + share * (1 - share) * (members[doc_id] / mean - 1)
            return uniform / (1 - uniform) * (1 - inclusion) / inclusion

        sampled_ids.update(sorted(members, key=odds_ratio)[:count] if count else ())
    return sampled_ids


def test_sampled_documents_match_reference_pareto_sample(plan):
    rows = [row for row in plan.collect() if row.size]
    for source in DOCS_PER_SOURCE:
        source_rows = [row for row in rows if row.source == source]
        full_copies, fraction = divmod(
            source_rows[0].target / source_rows[0].source_size, 1
        )
        sampled_ids = reference_pareto_sample(
            {row.doc_id: row.size for row in source_rows}, fraction
        )
        assert all(
            row.copies == full_copies + (row.doc_id in sampled_ids)
            for row in source_rows
        )


def test_rank_ties_prefer_smaller_ids_and_long_texts_are_fully_counted(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_pareto_rank", lambda seed: F.col("size") * 0.0)
    rows = [(n, "a", "w " * 500_000) for n in (8, 3, 5, 9)]
    docs = documents(spark, rows, SCHEMA)
    plan = mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, [1]), share=0.5
    ).plan()
    sampled_sizes = {row.doc_id: row.copies * row.size for row in plan.collect()}
    assert sampled_sizes == {3: 500_000, 5: 500_000, 8: 0, 9: 0}


def test_mix_does_not_depend_on_partitioning(docs, weights, plan):
    repartitioned_plan = mixing.sample_mix(docs.repartition(5), weights).plan()
    assert set(repartitioned_plan.collect()) == set(plan.collect())


def test_applying_plan_replicates_full_rows(docs, mix, plan):
    mixed_df = mix.rows()
    originals = {row.doc_id: row for row in docs.collect()}
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter({originals[row.doc_id]: row.copies for row in plan.collect()})
    assert Counter(mixed_df.collect()) == expected


def test_duplicate_id_with_different_texts_resolves_to_planned_row(spark):
    rows = [(1, "a", "w " * size) for size in range(1, 9)] + [(2, "a", "x y")]
    docs = documents(spark, rows, SCHEMA)
    mix = mixing.sample_mix(docs, mixing.assign_cyclic_weights(docs, [1]), share=2)
    actual = [(row.doc_id, len(row.text.split())) for row in mix.rows().collect()]
    assert sorted(actual) == sorted(
        2 * [(row.doc_id, row.size) for row in mix.plan().collect()]
    )


def test_strata_table_has_one_row_per_stratum_not_per_document(mix):
    sizes = [(source, len((text or "").split())) for _, source, text in make_rows()]
    strata = {(source, (size * size).bit_length()) for source, size in sizes}
    assert mix.strata.count() == len(strata) < len(sizes) / 40


@pytest.mark.parametrize(
    "share, weights, targets",
    [
        (1, {"a": 100, "b": 10, "c": 1}, {"a": 3, "b": 30, "c": 278, "d": 0}),
        (5, {"a": 100, "b": 10, "c": 1}, {"a": 3, "b": 30, "c": 300, "d": 0}),
        (1, {"a": 0, "elsewhere": 4}, dict.fromkeys("abcd", 0)),
    ],
)
def test_excess_is_redistributed_to_weighted_sources_only(
    spark, share, weights, targets
):
    sizes = {"a": 1, "b": 10, "c": 100, "d": 200}
    docs = documents(
        spark, [(size, source, "w " * size) for source, size in sizes.items()], SCHEMA
    )
    weights = spark.createDataFrame(list(weights.items()), "source string, weight long")
    plan = mixing.sample_mix(docs, weights, share).plan()
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)


def test_words_are_split_on_ascii_whitespace_only(spark):
    rows = [(code, "a", f"x{chr(code)}y") for code in range(0x3001)]
    two_word_df = mixing._with_sizes(documents(spark, rows, SCHEMA)).where("size = 2")
    assert {chr(row.doc_id) for row in two_word_df.collect()} == set(" \t\n\v\f\r")


def test_pareto_ranks_give_expected_unequal_inclusion_probabilities(spark):
    size = F.lit([60, 80, 120, 140])[F.col("id") % 4]
    units_df = spark.range(80_000).select(
        F.col("id").alias("doc_id"),
        F.floor(F.col("id") / 4).alias("draw"),
        size.alias("size"),
    )
    units_df = units_df.selectExpr(
        "*", "2 AS sample_size", "4 AS members", "100 AS mean_size"
    )
    rank = F.row_number().over(
        Window.partitionBy("draw").orderBy(mixing._pareto_rank(seed=3))
    )
    rates_df = (
        units_df.withColumn("drawn", (rank <= 2).cast("int"))
        .groupBy("size")
        .avg("drawn")
    )
    expected = {60: 0.4, 80: 0.45, 120: 0.55, 140: 0.6}
    assert dict(rates_df.collect()) == pytest.approx(expected, abs=0.015)


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    plan = jobs.source_mix(spark, sample_dir).collect()
    assert_valid_mix(plan, docs)
    assert all(row.taken == row.copies * row.size for row in plan)
