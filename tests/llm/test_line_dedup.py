import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs, line_dedup
from doorstep.llm.line_dedup import DedupRule
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import LARGE_DATA_CONF, options, get_physical_plan

NOTICE = "All rights reserved by the owners of this made-up site."


def normalize_line(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def reference_dedup(rows, rule=DedupRule()):
    """Yield (doc_id, deduplicated text, n_lines, n_dropped) for each row."""
    occurrences = defaultdict(lambda: defaultdict(list))
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[normalize_line(line)][doc_id].append(position)

    def should_keep(doc_id, position, key):
        if len(key) < rule.min_chars or len(occurrences[key]) < rule.min_documents:
            return True
        max_id = max(
            occurrences[key], key=lambda candidate: (candidate is not None, candidate)
        )
        return doc_id == max_id and (
            rule.keep_repeats or position == min(occurrences[key][max_id])
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if should_keep(doc_id, i, normalize_line(line))
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def deduplicate_lines(docs, rule=DedupRule()):
    return line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs, rule))


def make_edge_case_rows():
    rng = random.Random(1)
    lines = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f"\xa0{NOTICE}",
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        "",
    ]
    lines += [generate_text(seed, 12) for seed in range(150)]
    rows = [
        (n, "\n".join(rng.choices(lines[: 7 + n], k=n % 9))) for n in range(-3, 600)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 1000)
    rows += [
        (2000 + n % 4, "Held by five rows, but by only four documents")
        for n in range(5)
    ]
    long_text = "\n".join([NOTICE, "own"] * 20_000)
    return [
        *rows,
        *rows[:20],
        (None, NOTICE),
        (None, f"x\n{NOTICE}"),
        (7, NOTICE),
        (-9, long_text),
    ]


@pytest.mark.parametrize("rule", [DedupRule(), DedupRule(0, 2, keep_repeats=False)])
def test_edge_cases_across_partitions_match_reference(spark, rule):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["key", "keep", "n_lines"], F.lit("a"))
    )
    with options(spark, LARGE_DATA_CONF):
        result = deduplicate_lines(docs, rule).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    )
    assert actual == Counter(reference_dedup(rows, rule))
    assert {(row.key, row.keep, row.rank) for row in result} == {("a", "a", "own rank")}


def test_bitmaps_run_length_encode_kept_lines(spark):
    rows = [(n, f"{NOTICE}\na\nb\n{NOTICE}\n{NOTICE}\nc") for n in range(1, 5)]
    bitmaps = line_dedup.build_keep_bitmaps(
        documents(spark, [*rows, (0, NOTICE), (9, None)])
    )
    runs = {row.doc_id: (row.n_lines, row.keep) for row in bitmaps.collect()}
    assert [runs[n] for n in (0, 3, 4, 9)] == [
        (1, []),
        (6, [(1, 2), (5, 1)]),
        (6, [(0, 6)]),
        (1, [(0, 1)]),
    ]


def test_skewed_line_is_balanced_by_single_range_shuffle(spark):
    text = F.format_string(
        f"{NOTICE}\nA line long enough to count, with the number %d", "id"
    )
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    with options(spark, LARGE_DATA_CONF):
        occurrences = line_dedup.sorted_occurrences(line_dedup.hash_lines(docs, 40))
        partition_counts = (
            occurrences.groupBy(F.spark_partition_id()).agg(F.count("first")).collect()
        )
    assert max(count for _, count in partition_counts) < 10_000
    assert re.findall(
        r"Exchange (\w+)partitioning", get_physical_plan(occurrences)
    ) == ["range"]
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(occurrences) + get_physical_plan(deduplicate_lines(docs)),
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_sample_matches_reference(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in reference_dedup(rows)
    ]
    assert any(row[2] for row in expected)
    assert sorted(jobs.deduplicated_lines(spark, sample_dir).collect()) == sorted(
        expected
    )
