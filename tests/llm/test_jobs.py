"""Tests that run every corpus job on empty and all-null tables."""

import pytest

from neighborframe.llm import jobs
from neighborframe.operators.small import create_local_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
ROWS_PER_NULL_ROW = {
    jobs.section_token_counts: 3,
    jobs.near_duplicate_groups: 1,
    jobs.secret_spans: 1,
    jobs.archived_captures: 1,
    jobs.benchmark_contamination: 1,
    jobs.document_shards: 1,
    jobs.language_model_scores: 1,
    jobs.domain_mixing_rates: 1,
    jobs.embedding_neighbors: 0,
    jobs.toxicity_scores: 1,
}


@pytest.fixture(scope="module", params=[0, 1])
def null_tables(spark, tmp_path_factory, request):
    folder = tmp_path_factory.mktemp("nulls")
    for name, schema in TABLE_SCHEMAS.items():
        create_local_df(spark, [()] * request.param, schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder), request.param


@pytest.mark.parametrize("job", ROWS_PER_NULL_ROW)
def test_job_handles_empty_and_all_null_tables(spark, null_tables, job):
    folder, row_count = null_tables
    assert len(job(spark, folder).collect()) == row_count * ROWS_PER_NULL_ROW[job]
