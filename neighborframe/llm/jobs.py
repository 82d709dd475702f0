"""Jobs that run the corpus operators with production settings on the tables in a data folder.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    transform,
    when,
)

from neighborframe.llm.capture_index import build_capture_index
from neighborframe.llm.decontamination import flag_contamination
from neighborframe.llm.documents import fold
from neighborframe.llm.domains import DomainClassifier
from neighborframe.llm.language_model import LanguageModel
from neighborframe.llm.markov import RandomnessModel, generate_training_samples
from neighborframe.llm.minhash import MinHash
from neighborframe.llm.mixing import MixConfig, compute_mixing_rates
from neighborframe.llm.near_duplicates import find_near_duplicates
from neighborframe.llm.secret_scan import CANDIDATES, RULES, scan_secrets
from neighborframe.llm.sharding import assign_shards, build_shared_line_links
from neighborframe.llm.subwords import Vocabulary
from neighborframe.llm.token_counts import count_tokens, lead_body_footer_sections
from neighborframe.llm.toxicity import DEFAULT_THRESHOLD, toxicity
from neighborframe.llm.vector_search import nearest_by_inner_product
from neighborframe.llm.warc import read_archives, write_archives
from neighborframe.sources.folders import resolve_output_folder
from neighborframe.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 8
LOW_QUALITY = "low_quality"
# Target token shares: high-quality documents by language, plus a small low-quality share.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.10, LOW_QUALITY: 0.04}


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens in its first sentence, its body and its last line."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, lead_body_footer_sections(), Vocabulary.read(VOCABULARY_FILE)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their three-word shingles."""
    minhash = MinHash(shingle_words=3, percent=85, bands=40, band_rows=8)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), minhash)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of rule matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, RandomnessModel.fit(generate_training_samples(docs)))
    counts = (
        f"bigint(size(filter(spans, s -> s.kind = '{r.kind}'))) AS n_{r.kind}"
        for r in RULES
    )
    rule_spans = F.filter("spans", lambda span: span.kind != CANDIDATES.kind)
    return scanned.select(
        "doc_id",
        *map(expr, counts),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and build the capture index."""
    with (resolve_output_folder(spark, output) / "archives").new_version() as version:
        archives = write_archives(
            read_table(spark, data_dir, "pages"), f"{version.path}/warc"
        )
        archives.write.parquet(f"{version.path}/list")
    return build_capture_index(read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "date",
        "index_position",
        "capture_number",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a copy of a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, items)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to eight shards of nearly equal size in bytes."""
    return shard_manifest(read_table(spark, data_dir, "documents"))


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Assign shards, co-locating identical texts and, where possible, documents that share lines.

    ``law`` records the sharding strategy, which is to balance bytes. Assignments can't be derived
    from ids alone, so ``grown_shard`` is null.
    """
    sharded = assign_shards(docs, build_shared_line_links(docs), NUM_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = expr("int(null) AS grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(7).eqNullSafe(2)
    scores = LanguageModel.fit(
        docs.filter(~held_out), Vocabulary.read(VOCABULARY_FILE)
    ).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give the target domain mix at the same size."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return compute_mixing_rates(
        docs, fit_domain_classifier(docs, labels), MixConfig(DOMAIN_WEIGHTS)
    ).drop("text_key")


def fit_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a domain classifier on the labeled documents.

    A document's domain is its language if its quality is positive, or ``LOW_QUALITY`` if it is 0.
    """
    labeled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") > 0, col("lang")
    )
    return DomainClassifier.fit(docs, labeled.select("doc_id", domain.alias("domain")))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id id", "embedding vector"
    )
    neighbors = nearest_by_inner_product(vectors, vectors.filter("id % 20 = 0"), k=20)
    return neighbors.selectExpr("query_id", "rank", "id AS vec_id", "score", "hamming")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, training on the labels from four of five folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = fold(5).eqNullSafe(0)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return toxicity(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


JOBS = (
    section_token_counts,
    near_duplicate_groups,
    secret_spans,
    archived_captures,
    benchmark_contamination,
    document_shards,
    language_model_scores,
    domain_mixing_rates,
    embedding_neighbors,
    toxicity_scores,
)
