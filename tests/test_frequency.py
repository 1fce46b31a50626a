"""Test frequency counting and sampling on small, known inputs."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farfield.operators import frequency, reservoir, sequences, sticky, summaries
from farfield.parameters import Support
from farfield.plans.staging import create_literal_df
from farfield.sources.sinks import overwrite_partitions
from tests.support import create_elements_df, collect_sorted_rows, shuffles

ITEMS = [7, 3, 7, 5, 7, 3, 9, 7, 3, -1, 5, 5]


def test_frequent_items_counts_first_n_with_inclusive_threshold(spark):
    prefix_df = frequency.first_n(create_elements_df(spark, ITEMS), 10)
    assert collect_sorted_rows(frequency.frequent_items(prefix_df, 0.3)) == [
        (3, 3, 0.3),
        (7, 4, 0.4),
    ]
    assert collect_sorted_rows(
        frequency.frequent_items(prefix_df, 0.3, n=12), "item"
    ) == [(7,)]


def test_threshold_uses_floating_point_multiplication(spark):
    elements_df = create_elements_df(spark, [1] * 7 + [2] * 8 + list(range(100, 185)))
    assert collect_sorted_rows(frequency.frequent_items(elements_df, 0.07), "item") == [
        (2,)
    ]


def test_estimated_item_absent_from_input_is_false_positive(spark):
    estimates_df = create_literal_df(spark, [(7,), (4,)], "item bigint")
    counts_df = frequency.item_counts(create_elements_df(spark, ITEMS))
    assert collect_sorted_rows(
        frequency.label_estimates(estimates_df, counts_df, 3)
    ) == [(4, 0, False), (7, 4, True)]


@pytest.mark.parametrize("rate", [0.05, 1.0])
def test_sticky_counts_match_sequential_run_with_same_random_draws(spark, rate):
    elements_df = create_elements_df(spark, [i * i % 37 for i in range(400)])
    expected = {}
    for seq, item, draw in collect_sorted_rows(
        elements_df.withColumn("draw", sticky.sticky_draw(3))
    ):
        if item in expected or draw < rate:
            expected.setdefault(item, [seq, 0])[1] += 1
    counts_df = sticky.sticky_counts(
        frequency.count_elements(elements_df.union(elements_df.limit(90))), rate, seed=3
    )
    assert collect_sorted_rows(counts_df.drop("true_freq")) == sorted(
        (item, *entry) for item, entry in expected.items()
    )


def test_bottom_k_sampling_is_uniform(spark):
    trials_df = spark.range(20 * 2000).select(
        F.col("id").alias("seq"), F.expr("id div 20 AS trial")
    )
    sample_counts = Counter(
        seq % 20
        for seq, _ in collect_sorted_rows(
            reservoir.sample_bottom_k(trials_df, 5, by=["trial"])
        )
    )
    assert sample_counts.total() == 10_000
    assert all(
        abs(sample_counts[position] - 500) <= 4 * math.sqrt(2000 * 0.25 * 0.75)
        for position in range(20)
    )


def test_sample_is_deterministic_per_seed_despite_duplicates(spark):
    elements_df = create_elements_df(spark, range(300))
    skewed_df = elements_df.union(
        spark.range(30_000).select(F.lit(5), F.lit(5))
    ).repartition(3)
    sample = collect_sorted_rows(reservoir.reservoir_sample(elements_df, 40, seed=1))
    assert len(sample) == 40
    assert (
        collect_sorted_rows(reservoir.reservoir_sample(skewed_df, 40, seed=1)) == sample
    )
    assert (
        collect_sorted_rows(reservoir.reservoir_sample(elements_df, 40, seed=2))
        != sample
    )
    assert collect_sorted_rows(
        reservoir.reservoir_sample(skewed_df, 2000)
    ) == collect_sorted_rows(elements_df)
    group_key = F.nullif(F.least(F.col("seq") % 10, F.lit(2)), F.lit(2))
    expected = collect_sorted_rows(
        reservoir.sample_bottom_k(
            elements_df.withColumn("part", group_key), 40, by=["part"]
        ),
        "seq",
    )
    assert (
        collect_sorted_rows(
            reservoir.reservoir_samples(
                skewed_df.withColumn("part", group_key), 40, ["part"]
            ),
            "seq",
        )
        == expected
    )


def test_reprocessing_a_day_overwrites_only_its_bounded_summary(spark, tmp_path):
    def write_daily_summary(day, items):
        summary_df = summaries.summarize_periods(
            create_elements_df(spark, items).withColumn("day", F.lit(day)), 9, ["day"]
        )
        return overwrite_partitions(summary_df, str(tmp_path), "summaries", ["day"])

    write_daily_summary(1, [1] * 50 + list(range(100, 150)))
    write_daily_summary(2, [2] * 100)
    write_daily_summary(3, range(100))
    stored_df = write_daily_summary(2, [1] * 40 + [3] * 60)
    assert collect_sorted_rows(
        stored_df.select("day", "elements", F.size("items"))
    ) == [(1, 100, 1), (2, 100, 2), (3, 100, 0)]
    assert collect_sorted_rows(
        summaries.frequent_from_summaries(stored_df, 0.25, 0.1)
    ) == [(1, 90, 300), (3, 60, 300)]
    with pytest.raises(ValueError, match="too coarse"):
        summaries.frequent_from_summaries(stored_df, 0.25, 0.01)


@pytest.mark.parametrize(
    "settings",
    [
        (0, 0.1, 0.1),
        (1.5, 0.1, 0.1),
        (0.2, 0.2, 0.1),
        (0.2, 0, 0.1),
        (0.2, 0.1, 1),
        (math.nan, 0.1, 0.1),
    ],
)
def test_support_rejects_invalid_parameters(settings):
    with pytest.raises(ValueError, match="must be"):
        Support(*settings)


def test_counts_overlapping_sequences_of_any_length(spark):
    items = [*range(100, 111), 1, *[7] * 6, 2, *range(100, 111), *ITEMS]
    counts = Counter(
        tuple(items[start:stop])
        for stop in range(len(items) + 1)
        for start in range(stop)
    )
    expected = [
        (list(ngram), freq, freq / counts[ngram[:-1]])
        for ngram, freq in counts.items()
        if min(len(ngram), freq) > 1
    ]
    assert collect_sorted_rows(
        sequences.frequent_sequences(create_elements_df(spark, items), 0.01)
    ) == sorted(expected)


def test_count_since_admission_shuffles_occurrences_once_across_trials(spark):
    counted_elements = frequency.count_elements(
        spark.range(6000).selectExpr("id % 3000 AS seq", "7L AS item")
    )
    admissions_df = spark.range(100).selectExpr(
        "id AS trial", "7L AS item", "id * 30 AS admitted_seq"
    )
    with shuffles(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            sticky.count_since_admission(admissions_df, counted_elements),
            "trial",
            "est_freq",
            "true_freq",
        )
    assert actual == [(trial, 3000 - 30 * trial, 3000) for trial in range(100)]
    assert shuffle_metrics.rows < 10_000
