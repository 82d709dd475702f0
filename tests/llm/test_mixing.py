"""Tests for domain posteriors and the sampling rates fitted to a target mix."""

import numpy as np
import pytest
from pytest import approx

from neighborframe.llm import jobs
from neighborframe.llm.domains import DomainClassifier
from neighborframe.llm.mixing import (
    MixConfig,
    fit_rates,
    compute_mixing_rates,
    resample,
)
from neighborframe.operators.small import create_local_df
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, domain string"
SOFT_LABEL_SCHEMA = "repeats bigint, tokens bigint, posterior array<double>"


def test_job_meets_target_mix_and_classifies_languages(spark, medium_data_dir):
    docs = {
        row.doc_id: row
        for row in read_table(spark, medium_data_dir, "documents").collect()
    }
    rows = jobs.domain_mixing_rates(spark, medium_data_dir).collect()
    assert {r.doc_id: r.tokens for r in rows} == {
        i: len(d.text.split()) for i, d in docs.items()
    }
    total_tokens = sum(row.tokens for row in rows)
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.tokens * row.posterior[domain] for row in rows
        )
        assert expected_tokens / total_tokens == approx(weight, abs=0.002)
    language_rows = [row for row in rows if row.domain != jobs.LOW_QUALITY]
    assert (
        np.mean([row.domain == docs[row.doc_id].lang for row in language_rows]) > 0.95
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == approx(
        sum(row.rate for row in rows), rel=0.05
    )


def test_rates_match_analytical_solution(spark):
    # 0.8 a + 0.3 b = 1.4 and 0.2 a + 0.7 b = 0.6 give a = 1.6 and b = 0.4.
    posteriors_df = create_local_df(
        spark, [(1, 100, [0.8, 0.2]), (2, 50, [0.3, 0.7])], SOFT_LABEL_SCHEMA
    )
    rates_df = fit_rates(
        posteriors_df, ["a", "b"], MixConfig({"a": 7, "b": 3, "unknown": 5})
    )
    assert [row.rate for row in sorted(rates_df.collect())] == approx(
        [1.6, 0.4], abs=0.005
    )


def test_infeasible_target_clamps_rates_to_bounds(spark):
    posteriors_df = create_local_df(
        spark, [(1, 100, [0.8, 0.2]), (2, 50, [0.1, 0.9])], SOFT_LABEL_SCHEMA
    )
    rates_df = fit_rates(posteriors_df, ["a", "b"], MixConfig({"a": 1}, max_rate=1.5))
    assert [row.rate for row in sorted(rates_df.collect())] == [1.5, 0.0]


def test_handles_mixed_domain_and_edge_case_documents(spark):
    generator = TextGenerator(1)
    north_syllables = ["ka", "lo"]
    south_syllables = ["zu", "fi"]
    rows = [
        (n, generator.prose(30, north_syllables if n % 2 else south_syllables))
        for n in range(40)
    ]
    labels = [(n, "north" if n % 2 else "south") for n in range(40)] + [
        (None, "x"),
        (1, None),
    ]
    rows += [(-1, None), (-2, " \n"), (None, "ka\tlo"), (-3, "ka zu"), (-3, "ka zu")]
    rows.append((-4, generator.prose(100_000, north_syllables)))
    docs = documents(spark, rows)
    classifier = DomainClassifier.fit(
        docs, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    config = MixConfig({"north": 99, "south": 1}, budget=2)
    rates_by_id = {
        row.doc_id: row
        for row in compute_mixing_rates(docs, classifier, config).collect()
    }
    assert (
        rates_by_id[-1].posterior
        == rates_by_id[-2].posterior
        == {"north": 0.5, "south": 0.5}
    )
    assert (rates_by_id[-1].domain, rates_by_id[-1].rate) == ("north", 2)
    assert (
        0.2 < rates_by_id[-3].posterior["north"] < 0.8 and rates_by_id[-3].repeats == 2
    )
    assert [rates_by_id[i].tokens for i in (-1, -2, None, -3, -4)] == [
        0,
        0,
        2,
        2,
        100_000,
    ]
    resampled_df = resample(docs, classifier, config)
    assert resampled_df.columns == docs.columns
    expected = [row for row in rows for _ in range(rates_by_id[row[0]].copies)]
    assert collect_sorted_tuples(resampled_df, "doc_id", "text") == sort_rows(expected)


def test_rates_are_uniform_without_labels(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    classifier = DomainClassifier.fit(docs, create_local_df(spark, [], LABEL_SCHEMA))
    rates_df = compute_mixing_rates(docs, classifier, MixConfig({"a": 1}, budget=0.5))
    assert collect_sorted_tuples(rates_df, "domain", "rate") == [(None, 0.5)] * 2


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixConfig({"a": -1})
