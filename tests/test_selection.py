"""Compare stepwise selection and grid search with brute force, including resuming after a failure."""

from unittest import mock

import numpy as np
import pytest
from pytest import approx
from neighborframe.plans import grid, selection
from neighborframe.plans.grid_sql import CONFIG_GRID_EVALUATION
from neighborframe.sources.records import read_graded
from neighborframe.wine import ALL_FEATURES, WIDTH
from tests import brute_force
from tests.statements import assert_matches_sql


class SimulatedFailure(Exception):
    pass


def spy_on_calls(module, name, stop_after=None):
    """Record calls to a function, optionally raising after ``stop_after`` successful calls."""
    side_effects = (
        None if stop_after is None else [mock.DEFAULT] * stop_after + [SimulatedFailure]
    )
    return mock.patch.object(
        module, name, wraps=getattr(module, name), side_effect=side_effects
    )


@pytest.fixture(scope="module")
def archive(odd_dir):
    _, points, labels = brute_force.read_samples(odd_dir)
    return brute_force.scale(points), labels


def best_move(dataset, selected, candidates):
    subsets = {f: sorted(selected ^ {f}) for f in candidates}
    trials = [
        (f, subset, brute_force.subset_rmse(*dataset, subset))
        for f, subset in subsets.items()
    ]
    return min(trials, key=lambda step: (round(step[2], 9), step[0]))


def assert_steps(result, steps, first):
    expected = [
        (n, f, selected, approx(rmse))
        for n, (f, selected, rmse) in enumerate(steps, first)
    ]
    assert [tuple(row) for row in sorted(result.collect())] == expected


def test_backward_elimination_resumes_after_failure(spark, odd_dir, archive, output):
    steps = [
        (None, list(ALL_FEATURES), brute_force.subset_rmse(*archive, ALL_FEATURES))
    ]
    while len(selected := set(steps[-1][1])) > 1:
        step = best_move(archive, selected, selected)
        if round(step[2], 9) > round(steps[-1][2], 9):
            break
        steps.append(step)
    with spy_on_calls(selection, "subset_errors", stop_after=2), pytest.raises(
        SimulatedFailure
    ):
        selection.backward_feature_elimination(spark, odd_dir, output.path)
    with spy_on_calls(selection, "subset_errors") as search_spy:
        for _ in range(2):
            result = selection.backward_feature_elimination(spark, odd_dir, output.path)
            assert_steps(result, steps, first=0)
    assert search_spy.call_count == len(steps) + 1 - 2
    other_input_df = read_graded(spark, odd_dir).filter("label > 3")
    with pytest.raises(ValueError, match="holds results for"):
        selection.run_backward_elimination(other_input_df, WIDTH, 10, output)


def test_forward_selection_matches_brute_force(spark, odd_dir, archive):
    steps = [best_move(archive, set(), ALL_FEATURES)]
    while remaining := set(ALL_FEATURES) - (selected := set(steps[-1][1])):
        step = best_move(archive, selected, remaining)
        if round(step[2], 9) >= round(steps[-1][2], 9):
            break
        steps.append(step)
    assert_steps(selection.forward_feature_selection(spark, odd_dir), steps, first=1)


def test_grid_search_skips_completed_configs_on_resume(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(grid, "CONFIGS_PER_SEARCH", 9)
    with spy_on_calls(grid, "_evaluate_chunk", stop_after=1), pytest.raises(
        SimulatedFailure
    ):
        grid.config_grid_evaluation(spark, odd_dir, output.path)
    with spy_on_calls(grid, "_evaluate_chunk") as evaluate_spy:
        result = grid.config_grid_evaluation(spark, odd_dir, output.path)
    assert [len(call.args[0]) for call in evaluate_spy.call_args_list] == [6]
    assert_matches_sql(result.toArrow(), CONFIG_GRID_EVALUATION, odd_dir)
