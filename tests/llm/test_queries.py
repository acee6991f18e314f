"""Test that every query handles empty tables and tables containing only edge-case rows."""

import pytest

from spendloom.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import make_df, run_cases_concurrently

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.quality_grades,
    queries.token_counts,
    queries.language_predictions,
    queries.simhash_groups,
    queries.balanced_shards,
    queries.repeated_passages,
    queries.personal_data,
    queries.tokenizer_alignment,
]
OTHER_QUERIES = [
    queries.packed_pieces,
    queries.nearest_neighbours,
    queries.top_collocations,
]
CASES = [
    (query, scenario)
    for query in PER_DOCUMENT_QUERIES + OTHER_QUERIES
    for scenario in ("odd", "empty")
]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    documents = [
        (i or None, text, "en" if i % 2 else None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [(3, 1, 1), (99, 0, 0), (5, None, None), (None, 1, 0)]
    # Deliberately malformed: these bytes are not valid UTF-8.
    malformed_df = spark.sql(
        "SELECT 99L, repeat(string(unhex('61FFC3C3C3C3C320E282')), 60), 'en'"
    )
    tables = {
        "documents": make_corpus(spark, documents, "lang string").union(malformed_df),
        "labels": make_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": spark.sql(
            "FROM VALUES (1L, 'one'), (NULL, 'same'), (2, NULL) t(item_id, text)"
        ),
        "embeddings": spark.sql(
            "FROM VALUES (0L, array(1F)), (1, array(1F)), (20, NULL) t(vec_id, embedding)"
        ),
    }
    root = tmp_path_factory.mktemp("odd")
    for name, df in tables.items():
        duplicated_df = with_conflicting_columns(
            df.union(df), "score", "held_out", "label", "n_words"
        ).coalesce(2)
        duplicated_df.write.parquet(f"{root}/odd/{name}.parquet")
        duplicated_df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")

    def check_query(query, scenario):
        result = query(spark.newSession(), f"{root}/{scenario}").toArrow()
        if scenario == "empty":
            assert not len(result)
        elif query in PER_DOCUMENT_QUERIES:
            assert len(result) == 2 * (len(EDGE_CASE_TEXTS) + 1)
        else:
            assert len(result)
        assert {name for name in result.column_names if result[name].null_count} <= {
            "doc_id",
            "grown_shard",
        }

    yield from run_cases_concurrently(request, check_query)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_handles_empty_and_edge_case_inputs(checks, case):
    checks[case].result()
