"""End-to-end CLI tests, from text exports to output files."""

import re

import pytest

from neighborframe.catalog import JOBS
from neighborframe.cli import main
from neighborframe.plans import exports, exports_sql
from neighborframe.plans.common_sql import VALID_ASSAYS
from neighborframe.plans.scoring_sql import CONSENSUS_GRADES, FEED_BATCH_SCORING
from tests.helpers import read_report_lines
from tests.odd_tables import make_edge_case_tables
from tests.statements import assert_matches_sql, run_sql


@pytest.fixture
def export(tmp_path):
    """Return a function that writes a wine color's edge-case lines to a CSV file."""

    def write_export(color):
        path = tmp_path / f"{color}.csv"
        lines = [line for _, line in sorted(make_edge_case_tables()[f"{color}_lines"])]
        path.write_text("\n".join(lines), encoding="utf-8")
        return path

    return write_export


def run(command, output):
    assert main([*command.split(), "--output", output.path]) == 0


def extract_metric_values(lines):
    """Return the numbers in a report that have four decimal places."""
    return [
        float(text) for line in lines for text in re.findall(r"-?\d+\.\d{4}\b", line)
    ]


def test_ingest_twice_then_locate_and_export_table(
    spark, export, odd_dir, output, capsys
):
    for _ in range(2):
        run(f"ingest --red {export('red')} --white {export('white')} --show 0", output)
    table_path = f"{output.path}/vectors"
    run(f"export {table_path}", output / "plain")
    assert main(["locate", table_path]) == 0
    # Exclude line_no because lines are renumbered when read from a text file.
    expected_sql = f"SELECT * EXCLUDE (line_no) FROM ({exports_sql.LINES_INGEST})"
    for path in (capsys.readouterr().out.splitlines()[-1], f"{output.path}/plain"):
        assert_matches_sql(
            spark.read.parquet(path).drop("line_no").toArrow(), expected_sql, odd_dir
        )


def test_curve_writes_tuning_curve_table(spark, export, odd_dir, output):
    run(f"curve {export('white')} --features 1 4 5", output)
    actual = (output / "tuning_curve").read().toArrow()
    assert_matches_sql(actual, exports_sql.WHITE_TUNING_CURVE, odd_dir)


def test_evaluate_writes_metric_and_prediction_reports(spark, export, odd_dir, output):
    run(f"evaluate {export('white')} --features 1 4 5 --k 40", output)
    (expected,) = run_sql(exports_sql.WHITE_HOLDOUT_EVALUATION, odd_dir).to_pylist()
    metrics = dict(line.split(": ") for line in read_report_lines(output / "metrics"))
    assert list(metrics) == list(expected)
    assert list(map(float, metrics.values())) == pytest.approx(
        list(expected.values()), abs=6e-5
    )
    report_rows = exports.white_prediction_report(spark, odd_dir).collect()
    assert sorted(read_report_lines(output / "predictions")) == sorted(
        row.line for row in report_rows
    )
    assert sum(row.test_rows for row in report_rows) == expected["test_rows"]


def test_metric_report_matches_holdout_evaluation(spark, odd_dir):
    (expected,) = run_sql(exports_sql.RED_HOLDOUT_EVALUATION, odd_dir).to_pylist()
    report = sorted(exports.red_metric_report(spark, odd_dir).collect())
    assert {row.metric: row.value for row in report} == pytest.approx(expected)
    assert report[0].line == f"test_rows: {expected['test_rows']}"
    assert report[3].line == f"rmse: {expected['rmse']:.4f}"


def test_predict_reports_scaled_features(tmp_path, output):
    (tmp_path / "tiny.csv").write_text("a,b,y\n0,0,5\n4,2,6\n8,2,6\n2,1,9\n")
    run(
        f"predict {tmp_path}/tiny.csv --separator , --label 2 --k 3 --fraction 0.75",
        output,
    )
    assert read_report_lines(output / "predictions") == [
        "Predicted Quality: 5.67 | Features: 0.25, 0.5"
    ]


def test_importance_report(export, odd_dir, output):
    run(f"importance {export('red')}", output)
    expected = run_sql(exports_sql.RED_FEATURE_IMPORTANCE, odd_dir).sort_by(
        "dropped_feature"
    )
    baseline, *ablations = expected.to_pylist()
    lines = read_report_lines(output / "importance")
    assert lines[0].startswith("all features") and lines[-1].startswith(
        "without feature 10"
    )
    expected_values = [
        baseline["rmse"],
        *(row[name] for row in ablations for name in ("rmse", "delta")),
    ]
    assert extract_metric_values(lines) == pytest.approx(expected_values, abs=6e-5)


def test_sweep_report_ends_with_best_k(export, odd_dir, output):
    run(f"sweep {export('red')} --drop 3 8", output)
    curve = run_sql(exports_sql.RED_K_SWEEP, odd_dir).sort_by("k").to_pylist()
    (best,) = [row for row in curve if row["is_best"]]
    lines = read_report_lines(output / "sweep")
    assert lines[-1].startswith(f"best k = {best['k']}:")
    assert extract_metric_values(lines) == pytest.approx(
        [row["rmse"] for row in [*curve, best]], abs=6e-5
    )


def test_scoring_feed_with_saved_models_is_idempotent(odd_dir, output):
    run(f"fit-colors {odd_dir}/panel_wines.parquet", output / "models")
    for _ in range(2):
        run(
            f"score-colors {odd_dir}/assay_feed.parquet --model {output.path}/models",
            output,
        )
    assert_matches_sql(
        (output / "predictions").read().toArrow(), FEED_BATCH_SCORING, odd_dir
    )
    unscored_sql = (
        f"SELECT assay_id, status FROM ({FEED_BATCH_SCORING}) WHERE status != 'scored'"
    )
    quarantined_df = (output / "quarantine").read().select("assay_id", "status")
    assert_matches_sql(quarantined_df.toArrow(), unscored_sql, odd_dir)


def test_model_from_study_command_scores_every_valid_assay(odd_dir, output):
    run(f"study {odd_dir}/wine_samples.parquet --k-range 4 4", output)
    run(f"score {odd_dir}/assay_feed.parquet --model {output.path}/model", output)
    scored_df = (
        (output / "predictions")
        .read()
        .selectExpr("assay_id", "size(neighbor_ids) AS k")
    )
    assert_matches_sql(
        scored_df.toArrow(),
        f"SELECT id AS assay_id, 4 AS k FROM {VALID_ASSAYS}",
        odd_dir,
    )


def test_run_writes_result_of_named_job(odd_dir, output):
    run(f"run consensus_grades --tables {odd_dir}", output)
    assert_matches_sql((output / "result").read().toArrow(), CONSENSUS_GRADES, odd_dir)


def test_strict_validation_failure_prints_error_and_exits_nonzero(
    spark, export, capsys
):
    assert main(["validate", "--red", str(export("red")), "--strict"]) == 1
    assert re.search(r"red export, line \d+: field \d+", capsys.readouterr().err)


def test_jobs_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
