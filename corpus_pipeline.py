"""Pipeline that turns raw documents into a shard manifest for training.

Toxic documents, near duplicates and copies of benchmark items are filtered out. The remaining
documents are downsampled to the target domain mix and assigned to shards. Each stage takes the
session, the previous stage's output, and the folder with the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from neighborframe.llm.cli import main
from neighborframe.llm.decontamination import drop_contaminated
from neighborframe.llm.jobs import DOMAIN_WEIGHTS, fit_domain_classifier, shard_manifest
from neighborframe.llm.mixing import MixConfig, resample
from neighborframe.llm.near_duplicates import drop_near_duplicates
from neighborframe.llm.toxicity import drop_toxic
from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.tables import read_table

# Cap the sampling rate at 1, because upsampling would undo deduplication.
MIX = MixConfig(DOMAIN_WEIGHTS, budget=0.75, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    Null text is scored as empty, and a null language uses the default threshold. Duplicate rows are
    kept or dropped together. Nothing is dropped if there are no toxic labels. All columns are kept.
    """
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents that share 80% of their five-word shingles.

    Rows with blank or null text or a null id are retained. Duplicate rows are reduced to one. All
    columns are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Each row is checked by its text, regardless of id. Rows with null text are retained. All columns
    are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 75% of the tokens so that the domain mix matches the target weights.

    Blank and null texts are sampled at the uniform rate, as are all texts if none is labeled.
    Duplicate rows are kept or dropped together. All columns are kept.
    """
    return resample(
        docs, fit_domain_classifier(docs, read_table(spark, sf_dir, "labels")), MIX
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a unique (shard, slot) pair, including duplicates and rows with nulls."""
    return shard_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("mixing", mix_domains),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty manifest.

    Each stage's result is written as Parquet under ``output``, or in the cluster's shared folder,
    and read back by the next stage. Rerunning with the same ``output`` resumes after the last
    completed stage.
    """
    folder = resolve_output_folder(spark, output)
    folder.claim(tables=sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).read_or_compute(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs=[run]))
