from collections import Counter

import pytest

from doorstep.llm import jobs
from doorstep.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)


@pytest.mark.parametrize("max_common", [0, 20])
def test_edge_case_counts_match_reference_for_any_max_common(
    spark, vocabulary, library, max_common
):
    distinct_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1)),
        (50, generate_text(2)),
        (None, "no id"),
    ]
    docs = documents(spark, distinct_rows + [(50, generate_text(1))] * 2 + [(0, None)])
    expected = [
        (n, len((t or "").encode()), len(reference_token_ids(library, t)))
        for n, t in distinct_rows
    ]
    assert Counter(count_tokens(docs, vocabulary, max_common).collect()) == Counter(
        expected
    )


def test_counts_match_reference_on_sample_data(spark, sample_dir, library):
    def make_expected_row(doc):
        n_tokens = len(reference_token_ids(library, doc["text"]))
        return doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 1024

    result = jobs.token_counts(spark, sample_dir).collect()
    assert sorted(result) == sorted(
        map(make_expected_row, read_table_rows(sample_dir, "documents"))
    )
