import hashlib
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from doorstep.llm import jobs
from doorstep.session import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    reference_targets,
)

# A test card number that no bank issues.
CARD = "4111111111111111"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "!! ")
        for n in range(120)
    }
    labels = [{"doc_id": n, "quality": int(n % 4 > 0)} for n in range(80)]
    long_text = generate_text(500, 3000)
    texts |= {
        200: texts[1],
        201: long_text,
        202: f"{long_text} More.",
        203: f"{generate_text(501)} {CARD}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    docs = [
        {
            "doc_id": n,
            "text": text,
            "source": ("b", None, "a")[n % 3],
            "copies": "own",
            "row": 1,
        }
        for n, text in texts.items()
    ]
    docs += [docs[2], docs[3] | {"doc_id": None}]
    pq.write_table(pa.Table.from_pylist(docs), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")

    result_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    (run_dir,) = (data_dir / "out").iterdir()
    tables = [pq.read_table(run_dir / name) for name, _ in corpus_pipeline.STAGES]
    assert result_df.count() == len(tables[-1])
    assert all(table.column_names == list(docs[0]) for table in tables[:-1])
    return [table.to_pylist() for table in tables]


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_quality_filter_drops_junk_and_keeps_clean_documents(stages):
    assert set(count_doc_ids(stages[0])) & set(range(120)) == {
        n for n in range(120) if n % 4
    }


def test_deduplication_keeps_one_row_per_group(stages):
    removed_ids = count_doc_ids(stages[0]) - count_doc_ids(stages[1])
    assert set(removed_ids) - {301, 302, 303} == {200, 202, 2, None}
    assert (
        set(count_doc_ids(stages[1]).values()) == {1}
        and count_doc_ids(stages[1])[2] == 1
    )


def test_pseudonymisation_changes_only_documents_with_pii(stages):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stages[1:3]
    )
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [203]
    assert CARD not in after[203]


def test_mixing_meets_source_targets(stages):
    def get_word_counts(rows, source):
        texts = (row["text"] or "" for row in rows if row["source"] == source)
        return [len(text.encode().split()) for text in texts]

    input_sizes = {
        source: get_word_counts(stages[2], source) for source in ("a", "b", None)
    }
    for source, target in reference_targets(
        {s: sum(sizes) for s, sizes in input_sizes.items()}
    ).items():
        assert (
            abs(sum(get_word_counts(stages[3], source)) - target)
            <= max(input_sizes[source]) / 2
        )
    assert sum(get_word_counts(stages[3], "a")) == 3 * sum(input_sizes["a"])
    assert all(row in stages[2] for row in stages[3])


def test_every_copy_is_encoded_from_its_pseudonymised_text(stages, library):
    texts = {row["doc_id"]: row["text"] for row in stages[3]}
    assert count_doc_ids(stages[4]) == count_doc_ids(stages[3]) and 203 in texts
    for row in stages[4]:
        assert row["ids"] == reference_token_ids(library, texts[row["doc_id"]])
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs_to_run = [
        corpus_pipeline.run,
        jobs.quality_scores,
        jobs.token_counts,
        jobs.stored_tokens,
        jobs.source_mix,
        jobs.simhash_groups,
        jobs.embedding_groups,
        jobs.pseudonymised_texts,
        jobs.bpe_round_trip,
        jobs.page_main_texts,
        jobs.nearest_vectors,
    ]

    def collect_job_rows(job):
        return job(spark, str(tmp_path)).collect()

    assert not any(
        run_concurrently(
            spark, *(partial(collect_job_rows, job) for job in jobs_to_run)
        )
    )
