"""Tests that run jobs on tiny synthetic tables with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest
from pytest import approx

from neighborframe.catalog import JOBS
from tests.odd_tables import HEADER, write_tables

JANUARY = datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC)
FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)

# (prediction, actual) pairs. An actual of 6.5 is positive; a positive and a negative tie at 6.0.
SCORES = [(7.0, 8.0), (6.0, 6.5), (6.0, 6.0), (5.5, 4.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and returns its sorted rows."""

    def run_job(name, **tables):
        return sorted(
            map(tuple, JOBS[name](spark, write_tables(tmp_path, tables)).collect())
        )

    return run_job


def about(rows):
    return [approx(row) for row in rows]


def vector(*leading_features):
    return [*map(float, leading_features), *[0.0] * (11 - len(leading_features))]


def make_samples(*rows):
    """Build red wine samples with ids starting at 0 from ``(*leading_features, quality)`` rows."""
    return [
        (n, 1, "red", JANUARY, *vector(*row[:-1]), row[-1])
        for n, row in enumerate(rows)
    ]


def make_score_log(scores):
    """Build a score log for one model, with the first row duplicated."""
    rows = [(n, "m", n, JANUARY, *score) for n, score in enumerate(scores)]
    return rows + rows[:1]


def test_ranking_quality(run):
    # Of four pairs, three are concordant and one is tied. The positives have precisions 1 and 2/3.
    assert run("ranking_quality", score_log=make_score_log(SCORES)) == about(
        [("m", 2, 2, 3.5 / 4, 5 / 6)]
    )


def test_threshold_sweep(run):
    # The highest and lowest thresholds both have an F1 of 2/3; the tie goes to the lowest.
    scores = [(2.0, 6.5), (1.0, 6.4), (0.0, 5.0), (-0.0, 7.0)]
    assert run("threshold_sweep", score_log=make_score_log(scores)) == about(
        [
            ("m", 0.0, 2, 2, 0, 1 / 2, 1.0, 2 / 3, True),
            ("m", 1.0, 1, 1, 1, 1 / 2, 1 / 2, 1 / 2, False),
            ("m", 2.0, 1, 0, 1, 1.0, 1 / 2, 2 / 3, False),
        ]
    )


def test_calibration_deciles(run):
    # The four rows fall in deciles 1, 3, 6 and 8, so the tied predictions are split by id.
    assert run("calibration_deciles", score_log=make_score_log(SCORES)) == [
        ("m", 1, 1, 5.5, 5.5, 5.5, 4.0, 1.5),
        ("m", 3, 1, 6.0, 6.0, 6.0, 6.5, 0.5),
        ("m", 6, 1, 6.0, 6.0, 6.0, 6.0, 0.0),
        ("m", 8, 1, 7.0, 7.0, 7.0, 8.0, 1.0),
    ]


def test_paired_model_comparison(run):
    scores = [
        (9, "a", 1, JANUARY, 0.0, 6.0),
        (1, "a", 1, FEBRUARY, 9.0, 6.0),
        (2, "a", 1, FEBRUARY, 5.0, 6.0),
        (3, "a", 1, FEBRUARY, None, 6.0),
        (4, "B", 1, JANUARY, 7.0, 6.0),
        (5, "a", 2, JANUARY, 8.0, 5.0),
        (6, "B", 2, JANUARY, 6.0, 5.0),
        (7, "B", 3, JANUARY, 0.0, 5.0),
    ]
    # Score 2 is the latest valid score of "a" for query 1 and ties with "B". "B" sorts before "a".
    expected = [("B", "a", 2, 1.0, math.sqrt(5), 1, 0, 1)]
    assert run("paired_model_comparison", score_log=scores) == about(expected)


def test_tolerance_confusion_matrix(run):
    # 6.5 is classified as 7 and 5.0 as 5 until the tolerance covers the respective error.
    assert run(
        "tolerance_confusion_matrix", score_log=make_score_log([(6.5, 6.0), (5.0, 6.0)])
    ) == [
        *(
            ("m", tolerance, 6, predicted, 1, 0.5)
            for tolerance in (0, 0.25)
            for predicted in (5, 7)
        ),
        ("m", 0.5, 6, 5, 1, 0.5),
        ("m", 0.5, 6, 6, 1, 0.5),
        ("m", 1.0, 6, 6, 2, 1.0),
    ]


def test_consensus_grades(run):
    # Taster 1 regrades with the same timestamp; taster 2's later, out-of-range 11 is ignored.
    tastings = [
        (1, JANUARY, 2),
        (1, JANUARY, 6),
        (2, JANUARY, 7),
        (2, FEBRUARY, 11),
        (3, JANUARY, 0),
    ]
    grades = [(n, 1, *grade) for n, grade in enumerate([*tastings, (4, JANUARY, 10)])]
    insufficient_grades = [(10 + n, 2, *grade) for n, grade in enumerate(tastings[:4])]
    assert run("consensus_grades", taster_grades=grades + insufficient_grades) == [
        (1, 4, 6.5, 0, 10)
    ]


def test_feature_drift(run):
    # The baseline has one row each in bins 0 and 9. January's 1.0 is on the lower edge of bin 1;
    # February's 99 is clipped to bin 9.
    timestamp_by_value = {1: JANUARY, 99: FEBRUARY}
    feed = [
        (value, 1, "red", ts, ts, vector(value), None)
        for value, ts in timestamp_by_value.items()
    ]
    rows = run(
        "feature_drift",
        wine_samples=make_samples((0, 5.0), (10, 5.0)),
        assay_feed=feed * 2,
    )

    def psi_term(month_count, baseline_count):
        month_share = (month_count + 0.5) / 6
        baseline_share = (baseline_count + 0.5) / 7
        return (month_share - baseline_share) * math.log(month_share / baseline_share)

    assert len(rows) == 22
    assert rows[0] == (
        date(2024, 1, 1),
        0,
        1,
        approx(psi_term(1, 0) + 2 * psi_term(0, 1) + 7 * psi_term(0, 0)),
    )
    assert rows[11] == (
        date(2024, 2, 1),
        0,
        1,
        approx(psi_term(1, 1) + psi_term(0, 1) + 8 * psi_term(0, 0)),
    )


def test_feature_correlations(run):
    wines = make_samples((0, 1, 5.0), (1, 1, 6.0), (5, 4, None), (2, math.nan, 4.0))
    correlations = {
        row[:3]: row[3:] for row in run("feature_correlations", wine_samples=wines)
    }
    # The Spearman ranks are 1, 2, 3 and 1.5, 1.5, 3.
    assert correlations["red", 0, 1] == approx(
        (3, 9 / math.sqrt(14 * 6), math.sqrt(3) / 2)
    )
    assert correlations["red", 0, 11] == approx((3, -0.5, -0.5))
    assert correlations["red", 1, 11] == (2, None, None) and correlations[
        "white", 0, 1
    ] == (0, None, None)


def test_feature_sensitivity(run):
    # At the midpoint both groups are equidistant, so the tie goes to the ten lowest ids.
    rows = run(
        "feature_sensitivity",
        wine_samples=make_samples(*[(0, 4.0)] * 10, *[(1, 7.0)] * 10),
    )
    assert rows[:11] == [
        (0, level, 4.0 if level <= 5 else 7.0, 3.0, 1.0) for level in range(11)
    ]
    assert {row[2:] for row in rows[11:]} == {(4.0, 0.0, 0.0)} and len(rows) == 121


def test_permutation_importance(run):
    # Each test row's neighbors are nine identical training rows and one from the other group.
    # Permuting the feature reverses that ratio.
    wines = make_samples(*[(0, 0.0), (1, 10.0)] * 10)
    expected = [
        (0, 1.0, 9.0, 8.0),
        *((feature, 1.0, 1.0, 0.0) for feature in range(1, 11)),
    ]
    assert run("permutation_importance", wine_samples=wines) == about(expected)


def test_local_outlier_factor(run):
    # The points 0, 1/4 and 1 have mean reachability distances of 7/8, 1 and 7/8. The duplicate of 0
    # does not count as a fourth point.
    rows = run(
        "local_outlier_factor",
        wine_samples=make_samples((0, 5), (1, 5), (4, None), (0, 5)),
    )
    assert rows == about(
        [(0, 1, 15 / 16), (1, 0.75, 8 / 7), (2, 1, 15 / 16), (3, 1, 15 / 16)]
    )


def test_neighbor_distance_outliers(run):
    rows = run(
        "neighbor_distance_outliers",
        wine_samples=make_samples((1, 5), (2, None), (0, 5)),
    )
    assert rows == [(0, 0.5, False), (1, 0.75, True), (2, 0.75, False)]


def test_grade_propagation(run):
    # The ten ungraded duplicates neighbor each other and one sample graded 8, so starting from the
    # mean of 3, each iteration closes a tenth of the gap. The last sample has ten graded neighbors.
    wines = make_samples(*[(0, None)] * 10, (0, 8.0), *[(1, 2.5)] * 10, (1, None))
    expected = [*((n, 1, 8 - 5 * 0.9**20) for n in range(10)), (21, 10, 2.5)]
    assert run("grade_propagation", wine_samples=wines) == about(expected)


def test_prediction_intervals(run):
    # All vectors tie, so the ten lowest ids predict 5. The ninth smallest of nine errors is 1.5.
    qualities = [*[5.0] * 10, *[9.0] * 62, *[5.5] * 8, 3.5, 6.5, 7.0, *[5.0] * 7]
    rows = run(
        "prediction_intervals", wine_samples=make_samples(*((0, y) for y in qualities))
    )
    assert rows[:2] == [(81, 6.5, 5.0, 3.5, 6.5, True), (82, 7.0, 5.0, 3.5, 6.5, False)]


def test_neighbor_vote_classifier(run):
    # Classes 5 and 7 have two votes each. The nearest neighbor breaks the tie: its 6.5 rounds to 7.
    wines = make_samples((2, 5.0), (3, 4.5), (1, 6.5), (4, 7.0), (0, 10.5))
    assert run("neighbor_vote_classifier", wine_samples=wines) == [(4, 10, 7, 2, 0.5)]


@pytest.mark.parametrize(
    ("place", "expected"), [(0, (0, (4 * 3 + 6 + 9) / 6)), (4, (2, 7.5))]
)
def test_distance_weighted_predictions(run, place, expected):
    wines = make_samples((1, 3.0), (4, 6.0), (4, 9.0), (place, 5.0))
    assert run("distance_weighted_predictions", wine_samples=wines) == about(
        [(3, 5.0, *expected)]
    )


def test_holdout_evaluation_with_single_test_row_has_zero_variance(run):
    (row,) = run(
        "red_holdout_evaluation", red_lines=[(0, HEADER), (1, ";".join("7" * 12))]
    )
    assert row == (
        1,
        None,
        None,
        None,
        0.0,
        None,
        None,
        0,
        0,
        0,
        0,
        None,
        0.0,
        0.0,
        0.0,
    )
