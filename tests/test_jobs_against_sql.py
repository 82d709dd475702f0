"""Compare every job that can be expressed in SQL with its reference query."""

import pytest

from neighborframe.catalog import JOBS
from tests.odd_tables import make_minimal_tables, write_tables
from tests.statements import STATEMENTS, assert_matches_sql

EXPORT_JOBS = [name for name in STATEMENTS if name.startswith(("red_", "white_"))]


def check(spark, job_name, input_dir):
    assert_matches_sql(
        JOBS[job_name](spark, input_dir).toArrow(), STATEMENTS[job_name], input_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", EXPORT_JOBS)
def test_matches_sql_on_sample_exports(spark, data_dir, name):
    check(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backward_feature_elimination",
        "knn_join",
        "learned_feature_weights",
        "local_outlier_factor",
        "select_tune_evaluate",
        "support_vector_regression",
        "tree_ensemble_regression",
    ],
)
def test_single_sample_returns_no_rows(spark, tmp_path, name):
    assert (
        JOBS[name](spark, write_tables(tmp_path, make_minimal_tables(1))).collect()
        == []
    )
