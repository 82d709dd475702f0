"""Sampling rates that bring a corpus of soft-classified documents to a target domain mix.

A document with ``t`` tokens, posterior ``p`` and rate ``r`` adds ``r * t * p[d]`` expected tokens
to domain ``d``. Accelerated projected gradient descent (Beck and Teboulle, 2009) minimizes the
squared errors between these totals and their targets, each divided by the domain's available
tokens. Rates stay in a DataFrame; each step is one aggregation that returns a total per domain.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    signum,
    struct,
    xxhash64,
)

from neighborframe.llm.documents import text_key
from neighborframe.llm.domains import DomainClassifier
from neighborframe.operators.keyed import null_safe_join
from neighborframe.sources.shared import checkpoint_df

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixConfig:
    """Target domain mix and solver settings.

    The token budget is ``budget`` times the corpus's token count, allocated in proportion to
    ``weights``. Sampling rates are capped at ``max_rate``.

    Missing weights default to 0. The weight of a domain unknown to the classifier is redistributed
    to the others; if no known domain has a positive weight, the corpus keeps its original
    proportions. Fitting stops when the largest error or the largest change in the domain totals is
    within ``tolerance`` times the token budget, or after ``steps`` iterations.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= x < math.inf
            for x in (*self.weights.values(), self.budget, self.max_rate)
        ):
            raise ValueError(
                "weights, budget and max_rate must be finite and not negative"
            )

    def targets(
        self, domains: Sequence[str], available: Sequence[float]
    ) -> list[float]:
        weights = [self.weights.get(domain, 0) for domain in domains]
        weights = weights if any(weights) else available
        return [
            self.budget * sum(available) * weight / (sum(weights) or 1)
            for weight in weights
        ]


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig
) -> DataFrame:
    """Compute ``posterior``, most likely ``domain``, ``rate`` and ``copies`` per distinct document.

    The other columns come from ``DomainClassifier.posteriors``. ``copies`` is the rate after
    hash-based stochastic rounding, so it is unbiased and deterministic. Infeasible targets are
    approximated as closely as possible.

    Duplicate rows collapse into one row weighted by ``repeats``, and a null id is treated like any
    other id. A document with no tokens keeps the uniform rate ``budget``, as do all documents if
    the classifier has no domains. Ties between domains go to the first by name. Long texts are not
    truncated. Empty input gives an empty result, and extra input columns are ignored.
    """
    posteriors = checkpoint_df(classifier.posteriors(docs))
    rates = fit_rates(posteriors, classifier.domains, config)
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    top_domain_index = (
        array_position("posterior", array_max("posterior")).cast("int") - 1
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64("doc_id", "text_key", lit(config.seed)), 11)
        / 2.0**53
    )
    return rates.select(
        "doc_id",
        "text_key",
        "repeats",
        "tokens",
        map_from_arrays(domain_names, "posterior").alias("posterior"),
        get(domain_names, top_domain_index).alias("domain"),
        "rate",
        floor(col("rate") + uniform_draw).alias("copies"),
    )


def resample(
    docs: DataFrame, classifier: DomainClassifier, config: MixConfig
) -> DataFrame:
    """Repeat each full row of ``docs`` by its ``copies`` from ``compute_mixing_rates``."""
    copies = compute_mixing_rates(docs, classifier, config).select(
        "doc_id", "text_key", "copies"
    )
    keyed_rows = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("row")
    )
    sampled = null_safe_join(
        keyed_rows, copies.filter("copies > 0"), ["doc_id", "text_key"]
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_rates(df: DataFrame, domains: Sequence[str], config: MixConfig) -> DataFrame:
    """Fit a ``rate`` column from ``repeats``, ``tokens`` and ``posterior``, starting uniform."""
    available = _expected_tokens(df.withColumn("rate", lit(1.0)), len(domains))
    targets = config.targets(domains, available)
    initial_rate = float(min(config.budget, config.max_rate))
    abs_tolerance = config.tolerance * sum(targets)
    df = df.withColumns({"rate": lit(initial_rate), "previous": lit(initial_rate)})
    totals = prev_totals = [initial_rate * tokens for tokens in available]
    for step in range(config.steps):
        if _max_abs_diff(totals, targets) <= abs_tolerance:
            break
        # Totals are linear in the rates, so the look-ahead totals need no extra pass over the data.
        # With rates weighted by token count and errors normalized by each domain's available
        # tokens, a step size of 1 never overshoots.
        momentum = step / (step + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        residuals = [
            (a - t) / max(tokens, 1.0)
            for a, t, tokens in zip(lookahead, targets, available)
        ]
        gradient = sum(
            col("posterior")[i] * residual for i, residual in enumerate(residuals)
        )
        updated_rate = col("rate") + momentum * (col("rate") - col("previous"))
        updated_rate -= gradient * signum("tokens")
        projected_rate = least(
            greatest(updated_rate, lit(0.0)), lit(float(config.max_rate))
        )
        df = df.withColumns({"previous": col("rate"), "rate": projected_rate})
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            df = checkpoint_df(df)
        prev_prev_totals, prev_totals, totals = (
            prev_totals,
            totals,
            _expected_tokens(df, len(domains)),
        )
        if (
            max(
                _max_abs_diff(totals, prev_totals),
                _max_abs_diff(totals, prev_prev_totals),
            )
            <= abs_tolerance
        ):
            break
    return df.drop("previous")


def _expected_tokens(df: DataFrame, num_domains: int) -> list[float]:
    sum_exprs = (
        f"coalesce(sum(rate * repeats * tokens * posterior[{i}]), 0d)"
        for i in range(num_domains)
    )
    return list(df.selectExpr(*sum_exprs).first()) if num_domains else []


def _max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
    return max((abs(a - b) for a, b in zip(left, right)), default=0.0)
