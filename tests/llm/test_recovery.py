"""Tests that results are unchanged after all shuffle files are lost, as happens on executor failure."""

import random

import pytest

from farfield.llm.jaccard import jaccard_components
from farfield.llm.language_model import score_documents
from farfield.llm.mixing import Mixture, plan_mix
from farfield.llm.repeats import remove_repeats
from farfield.llm.sharding import shard_documents
from tests.llm.support import create_documents_df, replace_random_words, generate_text

OPERATORS = {
    "mixing": lambda docs: plan_mix(docs, Mixture((3, 1), volume=1.5, max_epochs=2)),
    "repeats": remove_repeats,
    "jaccard": lambda docs: jaccard_components(docs).repartition("component_id"),
    "language_model": score_documents,
    "sharding": lambda docs: shard_documents(docs, 4),
}


def simulate_shuffle_loss(spark):
    """Unregister all map outputs, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_persisted_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_shuffle_loss_using_only_shared_storage(spark, name):
    rng = random.Random(22)
    rdd_ids_before = get_persisted_rdd_ids(spark)
    texts = [generate_text(rng, 80) for _ in range(40)]
    texts += texts[:10] + [replace_random_words(rng, text, 1) for text in texts[5:15]]
    result_df = OPERATORS[name](
        create_documents_df(spark, texts, sources=["web", "books"] * 30)
    )
    expected = sorted(result_df.collect())
    simulate_shuffle_loss(spark)
    assert sorted(result_df.collect()) == expected and len(expected) == len(texts)
    assert get_persisted_rdd_ids(spark) <= rdd_ids_before
