"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and preserves its schema; the last stage adds
``shard`` and ``slot``. Every stage treats null text as empty, passes through extra columns and nulls
in other columns, processes text without truncation, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from farfield.llm.corpus import read_corpus_table, repartition_if_small
from farfield.llm.decontamination import decontaminate
from farfield.llm.jaccard import drop_near_duplicates
from farfield.llm.mixing import mix_sources, prose_quality
from farfield.llm.quality import quality_score
from farfield.llm.queries import QUALITY_THRESHOLD, MIXTURE, NUM_SHARDS, quality_model
from farfield.llm.sharding import shard_documents, write_shards
from farfield.plans.staging import scratch_folder
from farfield.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality, scoring each row independently with a model trained on the labelled data in ``sf_dir``."""
    return repartition_if_small(docs).filter(
        quality_score(quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Drops null ids and deduplicates by id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a ``benchmark`` item. Drops null ids and deduplicates by id."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct id zero, one or two times to match the target source weights."""
    return mix_sources(docs, MIXTURE, prose_quality())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including rows with duplicate or null ids."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.folder), args.output)


if __name__ == "__main__":
    main()
