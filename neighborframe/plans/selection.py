"""Feature selection and tuning jobs. Each stage is persisted so an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from neighborframe.functions.vectors import exclude_positions
from neighborframe.models.neighbor import NeighborModel
from neighborframe.operators.holdout import Holdout
from neighborframe.operators.importance import (
    helpful_features,
    leave_one_feature_out,
    subset_errors,
)
from neighborframe.operators.labeling import fingerprint
from neighborframe.operators.small import create_local_df
from neighborframe.operators.tuning import DECIMALS, k_sweep
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.records import read_graded
from neighborframe.wine import DEFAULT_K, K_RANGE, WIDTH

__all__ = [
    "backward_feature_elimination",
    "forward_feature_selection",
    "select_tune_evaluate",
]

_STUDY = "kept_features array<int>, best_k int, baseline_rmse double, rmse double, mae double"


class SelectionStep(NamedTuple):
    """One stepwise selection step: the feature added or removed, the resulting subset and RMSE."""

    feature: int | None
    kept: Sequence[int]
    rmse: float

    @property
    def score(self) -> float:
        return round(self.rmse, DECIMALS)


CandidateMoves = Mapping[int | None, Sequence[int]]


def run_backward_elimination(
    rows: DataFrame, width: int, k: int, output: Folder
) -> DataFrame:
    """Iteratively remove the least useful feature until doing so would increase the RMSE."""

    def get_removal_candidates(last_step: SelectionStep | None) -> CandidateMoves:
        if last_step is None:
            return {None: range(width)}
        return {
            f: exclude_positions(last_step.kept, [f])
            for f in last_step.kept
            if len(last_step.kept) > 1
        }

    steps = _run_stepwise_search(
        rows,
        width,
        k,
        output / "backward",
        get_removal_candidates,
        lambda new, old: new <= old,
    )
    schema = "round_no int, removed_feature int, kept_features array<int>, rmse double"
    return create_local_df(
        rows.sparkSession, [(n, *step) for n, step in enumerate(steps)], schema
    )


def run_forward_selection(
    rows: DataFrame, width: int, k: int, output: Folder
) -> DataFrame:
    """Iteratively add the most useful feature as long as doing so reduces the RMSE."""

    def get_addition_candidates(last_step: SelectionStep | None) -> CandidateMoves:
        selected = last_step.kept if last_step else ()
        return {
            f: sorted([*selected, f]) for f in exclude_positions(range(width), selected)
        }

    steps = _run_stepwise_search(
        rows,
        width,
        k,
        output / "forward",
        get_addition_candidates,
        lambda new, old: new < old,
    )
    schema = "round_no int, added_feature int, kept_features array<int>, rmse double"
    return create_local_df(
        rows.sparkSession, [(n, *step) for n, step in enumerate(steps, 1)], schema
    )


def select_features_and_tune(
    rows: DataFrame, width: int, k: int, ks: Sequence[int], output: Folder
) -> DataFrame:
    """Select the features that reduce the error at ``k``, tune k on them, and save the model.

    Writes ``importance``, ``tuning_curve`` and ``model``. The reported error is measured on the
    same holdout set used for selection and tuning, so it is somewhat optimistic.
    """
    output.claim(input=fingerprint(rows), k=k, ks=list(ks))
    holdout = Holdout.split(rows, width)
    if not holdout.train_rows:
        return create_local_df(output.spark, [], _STUDY)
    importance = (output / "importance").read_or_compute(
        lambda: leave_one_feature_out(holdout.index, holdout.test, k)
    )
    baseline_rmse, selected_features = helpful_features(importance).first()
    reduced_holdout = holdout.with_features(selected_features)
    tuning_curve = (output / "tuning_curve").read_or_compute(
        lambda: k_sweep(reduced_holdout, ks)
    )
    best = tuning_curve.filter("is_best").first()
    NeighborModel(
        selected_features, holdout.ranges, best.k, reduced_holdout.train
    ).save(output / "model", number=0)
    return create_local_df(
        output.spark,
        [(selected_features, best.k, baseline_rmse, best.rmse, best.mae)],
        _STUDY,
    )


def backward_feature_elimination(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start with all features and remove them one at a time while the RMSE does not increase.

    Returns one row per step, starting with the full model. The last row holds the selected
    features.
    """
    folder = resolve_output_folder(spark, output)
    return run_backward_elimination(
        read_graded(spark, data_dir), WIDTH, DEFAULT_K, folder
    )


def forward_feature_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start with no features and add them one at a time while the RMSE decreases.

    Returns one row per step. This tends to select fewer features than backward elimination, so
    fewer laboratory tests are needed.
    """
    folder = resolve_output_folder(spark, output)
    return run_forward_selection(read_graded(spark, data_dir), WIDTH, DEFAULT_K, folder)


def select_tune_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select features and tune k on the graded archive, then evaluate and save the model.

    Returns one row with the selected features, the best k, the resulting error metrics and the
    RMSE of the untuned baseline.
    """
    folder = resolve_output_folder(spark, output)
    return select_features_and_tune(
        read_graded(spark, data_dir), WIDTH, DEFAULT_K, K_RANGE, folder
    )


def _run_stepwise_search(
    rows: DataFrame,
    width: int,
    k: int,
    folder: Folder,
    get_candidates: Callable[[SelectionStep | None], CandidateMoves],
    should_accept: Callable[[float, float], bool],
) -> list[SelectionStep]:
    """Greedily apply the best candidate while ``should_accept(new_score, old_score)`` is true.

    All candidates for a step are evaluated in a single neighbor search.
    """
    folder.claim(input=fingerprint(rows), k=k)
    steps = [
        SelectionStep(**version.settings) for version in (folder / "steps").versions()
    ]
    if (folder / "finished").versions():
        return steps
    holdout = Holdout.split(rows, width)
    while holdout.train_rows and (
        candidates := get_candidates(steps[-1] if steps else None)
    ):
        features, subsets = zip(*candidates.items())
        subset_rmses = subset_errors(holdout.index, holdout.test, subsets, k).collect()
        candidate_steps = [
            SelectionStep(features[i], list(subsets[i]), rmse)
            for i, rmse in sorted(subset_rmses)
        ]
        best_step = min(candidate_steps, key=lambda step: step.score)
        if steps and not should_accept(best_step.score, steps[-1].score):
            break
        (folder / "steps").write(settings=best_step._asdict(), number=len(steps))
        steps.append(best_step)
    (folder / "finished").write(settings={"steps": len(steps)})
    return steps
