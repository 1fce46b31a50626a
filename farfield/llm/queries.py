"""Predefined reports over the corpus tables in a data directory. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.byte_network import ByteNetwork
from farfield.llm.corpus import (
    holdout_fold,
    read_corpus_table,
    repartition_if_small,
    text_or_empty,
)
from farfield.llm.decontamination import contamination_report
from farfield.llm.jaccard import jaccard_components
from farfield.llm.language_model import score_documents
from farfield.llm.mixing import Mixture, plan_mix, prose_quality
from farfield.llm.quality import fit_quality_model, quality_score
from farfield.llm.repeats import remove_repeats
from farfield.llm.secret_scan import GENERIC_RULES, find_secrets
from farfield.llm.sharding import assign_shards
from farfield.llm.token_counts import count_tokens
from farfield.llm.vector_search import VectorIndex

MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_epochs=2)
REPEAT_BYTES = 50
QUERY_ID_MODULUS = 50
NEIGHBORS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
LANGUAGE_MODEL_FOLDS = 7
LANGUAGE_MODEL_TEST_FOLD = 2
NUM_SHARDS = 8
QUALITY_FOLDS, QUALITY_TEST_FOLD = 5, 0
QUALITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = plan_mix(_read_documents(spark, data_dir), MIXTURE, prose_quality())
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 50-byte substring deduplication removes from each document, with a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_read_documents(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of each document's generic findings, plus the spans of all its findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a test item from ``benchmark``, along with its best match."""
    return contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).nearest(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), NEIGHBORS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. The default tokenizer is in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six of seven folds."""
    return score_documents(
        _read_documents(spark, data_dir),
        holdout_fold(LANGUAGE_MODEL_FOLDS) == LANGUAGE_MODEL_TEST_FOLD,
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by bytes. Adding a shard would move every boundary."""
    assignments = assign_shards(
        _read_documents(spark, data_dir),
        NUM_SHARDS,
        text_crc32=F.crc32(text_or_empty().cast("binary")),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and whether it was held out from training."""
    score = quality_score(quality_model(spark, data_dir))
    held_out = holdout_fold(QUALITY_FOLDS) == QUALITY_TEST_FOLD
    scored = repartition_if_small(_read_documents(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on four of five folds of the ``labels`` table."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        holdout_fold(QUALITY_FOLDS) != QUALITY_TEST_FOLD
    )
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
