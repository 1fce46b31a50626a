"""Tests for language model scores against a reference implementation and on held-out texts."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from farfield.llm import lookups
from farfield.llm.arrays import make_records
from farfield.llm.language_model import NGRAM_COUNT_DTYPE, score_documents
from farfield.llm.suffix_tree import PRIOR_WEIGHT
from farfield.plans.staging import STEP_SETTINGS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows, shuffles

END_TOKEN = ""


class ReferenceTreeModel:
    """Reference implementation of the suffix tree model using dictionaries and recursion."""

    def __init__(self, texts, depth, min_count):
        self.depth = depth
        self.counts = Counter()
        self.listed = defaultdict(dict)
        for tokens in ([END_TOKEN, *words_of(text), END_TOKEN] for text in texts):
            for stop in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:stop])
                    for start in range(max(0, stop - depth - 1), stop)
                )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.listed[ngram[:-1]][ngram[-1]] = count
        self.probability = cache(self.probability)
        self.nodes = {
            context[start:]
            for context in self.listed
            if self.diverges(context)
            for start in range(len(context))
        }

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.total + len(self.words) + 1)
        backoff_prob = self.probability(context[1:], word)
        next_word_counts = self.listed[context]
        if word in next_word_counts:
            return (next_word_counts[word] + PRIOR_WEIGHT * backoff_prob) / (
                self.counts[context] + PRIOR_WEIGHT
            )
        residual_mass, parent_residual_mass = (
            1 - sum(self.probability(node, next_word) for next_word in next_word_counts)
            for node in (context, context[1:])
        )
        return backoff_prob * residual_mass / parent_residual_mass

    def diverges(self, context):
        context_count = self.counts[context]
        next_word_counts = self.listed[context]
        outcomes = [
            (count, self.probability(context[1:], word))
            for word, count in next_word_counts.items()
        ]
        outcomes.append(
            (
                context_count - sum(next_word_counts.values()),
                1 - sum(prob for _, prob in outcomes),
            )
        )
        divergence = sum(
            count * math.log(count / context_count / prob)
            for count, prob in outcomes
            if count
        )
        return divergence > len(next_word_counts) * math.log(self.total + 1) / 2

    def row(self, text):
        """Return the expected ``n_tokens, n_known, train_tokens, base_score, score`` for the text."""
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        base_score = 0
        score = 0
        for i in range(1, len(tokens)):
            suffixes = (tokens[start:i] for start in range(max(0, i - self.depth), i))
            base_score += math.log10(self.probability((), tokens[i]))
            score += math.log10(
                self.probability(
                    next(filter(self.nodes.__contains__, suffixes), ()), tokens[i]
                )
            )
        return (
            len(tokens) - 1,
            sum(self.counts[token,] > 0 for token in tokens[1:]),
            self.total,
            base_score,
            score,
        )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, monkeypatch
):
    """The word after "of the" depends on the word before the phrase, so predicting it needs a three-word context."""
    monkeypatch.setattr(lookups, "FAN_OUT", 7)
    rng = random.Random(13)
    phrases = ["Top of the hill", "end of the day", "rest of the world"]
    texts = [
        " ".join(f"{rng.choice(phrases)} {generate_text(rng, 3)}" for _ in range(8))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    actual = collect_sorted_rows(
        score_documents(docs, F.when(F.col("doc_id") < 40, True))
    )
    reference = ReferenceTreeModel(texts[40:], 3, 3)
    assert actual == [
        pytest.approx((doc_id, doc_id < 40, *reference.row(text)), rel=1e-6)
        for doc_id, text in enumerate(texts)
    ]
    assert ("top", "of", "the") in reference.nodes and len(reference.nodes) < len(
        reference.listed
    )
    assert all(score > base_score + 15 for *_, base_score, score in actual[:40])


def test_learns_phrase_seen_three_times_among_millions_of_tokens(spark):
    # Synthetic filler pushes the phrase's frequency below one per million tokens.
    texts = ["a quiet harbour town"] * 4 + ["x " * 100_000] * 32
    actual = collect_sorted_rows(
        score_documents(create_documents_df(spark, texts), F.col("doc_id") == 0)
    )
    reference = ReferenceTreeModel(texts[1:], 3, 3)
    assert ("a", "quiet") in reference.listed and ("quiet",) in reference.nodes
    assert actual[0] == pytest.approx((0, True, *reference.row(texts[0])), rel=1e-6)


@pytest.mark.parametrize(("depth", "min_count"), [(3, 3), (4, 2)])
def test_most_shuffle_files_are_cleaned_up_before_scoring(spark, depth, min_count):
    rng = random.Random(5)
    texts = [generate_text(rng, 300) for _ in range(300)]
    texts += texts[:10] * 3
    conf_before = [spark.conf.get(key) for key in STEP_SETTINGS]
    files_before = list_shuffle_files(spark)
    with shuffles(spark) as shuffle_metrics:
        scores_df = score_documents(
            create_documents_df(spark, texts), F.col("doc_id") < 20, depth, min_count
        )
        actual = sorted(map(tuple, scores_df.collect()))
    assert (
        0
        < sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < shuffle_metrics.bytes / 2
    )
    assert [spark.conf.get(key) for key in STEP_SETTINGS] == conf_before
    reference = ReferenceTreeModel(texts[20:], depth, min_count)
    assert actual == [
        pytest.approx((doc_id, doc_id < 20, *reference.row(text)), rel=1e-6)
        for doc_id, text in enumerate(texts)
    ]


def test_handles_empty_training_set_null_and_duplicate_ids_and_empty_input(spark):
    docs = create_documents_df(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    assert collect_sorted_rows(score_documents(docs, F.lit(True))) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert collect_sorted_rows(score_documents(docs)) == [
        pytest.approx((1, False, 3, 3, 3, *[3 * math.log10(2 / 7)] * 2))
    ]
    assert collect_sorted_rows(score_documents(create_documents_df(spark, []))) == []


def test_compressed_ngram_counts_round_trip_and_are_smaller_than_raw_keys():
    keys = np.sort(np.random.default_rng(3).integers(0, 2**64, 300_000, np.uint64))
    ngram_counts = make_records(
        NGRAM_COUNT_DTYPE, key=keys, count=np.append(2**40, keys[1:] % 3), owner=70_000
    )
    network = lookups.Network.between(40, 4, compressed=True)
    messages = network.parcels(5, keys, ngram_counts)
    assert np.array_equal(network.replies_in(messages, NGRAM_COUNT_DTYPE), ngram_counts)
    assert messages["records"].nbytes < keys.nbytes
