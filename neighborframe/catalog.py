"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from neighborframe.plans import (
    archive,
    comparisons,
    exports,
    features,
    feed,
    grid,
    holdouts,
    rivals,
    score_log,
    scoring,
    selection,
    similarity,
    validation,
)
from neighborframe.streaming import ingest, monitoring, refresh, training
from neighborframe.streaming import scoring as live_scoring

_MODULES = (
    exports,
    holdouts,
    validation,
    comparisons,
    grid,
    features,
    selection,
    rivals,
    similarity,
    feed,
    scoring,
    archive,
    score_log,
    ingest,
    monitoring,
    live_scoring,
    refresh,
    training,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
