"""Test the accuracy guarantees of the sampling and sketch-based item analyses against exact counts."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from farfield.queries import frequent, streams
from farfield.queries.frequent_sql import ELEMENTS
from farfield.queries.streams_sql import ITEM_STREAM_INGEST

PHI, EPSILON = 0.02, 0.01
EXPECTED_SAMPLE_SIZE = math.log(1 / (0.0001 * PHI)) / EPSILON


@pytest.fixture
def arrivals(dataset):
    return dataset.rows(f"SELECT seq, stream_id, item FROM {ELEMENTS} ORDER BY seq")


@pytest.fixture
def lines(dataset):
    return dataset.rows(f"{ITEM_STREAM_INGEST} ORDER BY seq")


def count_items(elements):
    return Counter(element[-1] for element in elements)


def get_frequent_items(counts, threshold):
    return {item for item, count in counts.items() if count >= threshold}


def assert_uniform_sample(sample, population, sample_size, tolerance):
    assert len(set(sample)) == len(sample) == min(sample_size, len(population))
    assert set(sample) <= set(population)
    for column in (1, -1):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in population).items():
            assert (
                abs(sample_counts[value] / len(sample) - count / len(population))
                <= tolerance
            )
    population_seqs = [row[0] for row in population]
    for rank, seq in enumerate(sorted(row[0] for row in sample), 1):
        assert (
            abs(
                rank / len(sample)
                - bisect_right(population_seqs, seq) / len(population)
            )
            <= tolerance
        )


def expected_entries(counts, sample_size):
    rate = min(1, sample_size / max(counts.total(), 1))
    return sum(1 - (1 - rate) ** count for count in counts.values())


def assert_valid_sticky_sample(table, elements):
    admission_seqs = {item: seq for item, seq, _ in table}
    estimates = Counter({item: estimate for item, _, estimate in table})
    counts = count_items(elements)
    assert set(admission_seqs.items()) <= {
        (element[-1], element[0]) for element in elements
    }
    assert estimates == count_items(
        row for row in elements if row[0] >= admission_seqs.get(row[-1], math.inf)
    )
    assert all(
        count - estimates[item] <= EPSILON * len(elements)
        for item, count in counts.items()
    )
    assert abs(
        len(table) - expected_entries(counts, EXPECTED_SAMPLE_SIZE)
    ) <= 5 * math.sqrt(EXPECTED_SAMPLE_SIZE)


def assert_bounded_undercounts(report, counts):
    n = counts.total()
    assert (
        get_frequent_items(counts, n * 0.005)
        <= {row[0] for row in report}
        <= get_frequent_items(counts, n * 0.004)
    )
    assert all(
        0 <= counts[item] - estimate <= n * 0.001 and total == n
        for item, estimate, total in report
    )


@pytest.mark.runs(
    [frequent.reservoir_sample, frequent.reservoir_merge, streams.stream_reservoir]
)
def test_batch_merged_and_streaming_reservoirs_return_same_uniform_sample(
    rows_from, arrivals
):
    sample = rows_from(frequent.reservoir_sample)
    assert_uniform_sample(sample, arrivals, 1000, 0.08)
    assert rows_from(frequent.reservoir_merge) == sample
    assert rows_from(streams.stream_reservoir) == sample


@pytest.mark.runs([frequent.reservoir_per_stream])
def test_each_stream_is_sampled_uniformly(rows_from, arrivals):
    elements_by_stream = defaultdict(list)
    samples = defaultdict(list)
    for element in arrivals:
        elements_by_stream[element[1]].append(element)
    for *element, stream_length in rows_from(frequent.reservoir_per_stream):
        assert stream_length == len(elements_by_stream[element[1]])
        samples[element[1]].append(tuple(element))
    for stream_id, population in elements_by_stream.items():
        assert_uniform_sample(samples[stream_id], population, 200, 0.2)


@pytest.mark.runs([frequent.reservoir_frequent_items])
def test_reservoir_estimates_are_labelled_with_true_counts(rows_from, arrivals):
    counts = count_items(arrivals)
    n = len(arrivals)
    size = min(500, len(arrivals))
    report = rows_from(frequent.reservoir_frequent_items)
    assert all(
        (true_freq, label) == (counts[item], counts[item] >= n * 0.002)
        for item, _, true_freq, label in report
    )
    sample_counts = Counter({row[0]: row[1] for row in report})
    assert sample_counts.total() == size
    for item, count in counts.items():
        assert (
            abs(sample_counts[item] - size * count / n)
            <= 4 * math.sqrt(size * count / n) + 5
        )


@pytest.mark.runs([frequent.sticky_counts, frequent.sticky_frequent_items])
def test_sticky_sampling_counts_from_admission_and_filters_by_threshold(
    rows_from, arrivals
):
    counts, n = count_items(arrivals), len(arrivals)
    table = rows_from(frequent.sticky_counts)
    assert_valid_sticky_sample(table, arrivals)
    assert rows_from(frequent.sticky_frequent_items) == [
        (item, estimate, counts[item], counts[item] >= n * PHI)
        for item, _, estimate in table
        if estimate >= (PHI - EPSILON) * n
    ]


@pytest.mark.runs([streams.stream_sticky])
def test_streaming_sticky_sampling_counts_from_admission(rows_from, lines):
    assert_valid_sticky_sample(rows_from(streams.stream_sticky), lines)


@pytest.mark.runs([frequent.sticky_epsilon_sweep])
def test_sticky_epsilon_sweep_matches_expected_sizes_and_error_bounds(
    rows_from, arrivals
):
    counts, n = count_items(arrivals), len(arrivals)
    sweep = rows_from(frequent.sticky_epsilon_sweep)
    assert [row[0] for row in sweep] == [0.001, 0.002, 0.005, 0.01, 0.015]
    for (
        epsilon,
        rate,
        expected_size,
        table_size,
        reported,
        false_positives,
        false_negatives,
    ) in sweep:
        sample_size = EXPECTED_SAMPLE_SIZE * EPSILON / epsilon
        assert rate == pytest.approx(min(1, sample_size / max(n, 1)))
        assert expected_size == pytest.approx(expected_entries(counts, sample_size))
        assert abs(table_size - expected_size) <= 5 * math.sqrt(sample_size)
        assert (false_negatives, reported - false_positives) == (
            0,
            len(get_frequent_items(counts, n * PHI)),
        )
        assert reported <= len(get_frequent_items(counts, (PHI - epsilon) * n))


@pytest.mark.runs([frequent.label_estimates, frequent.frequent_methods_summary])
def test_method_summary_aggregates_labelled_items(rows_from, arrivals):
    counts, n = count_items(arrivals), len(arrivals)
    expected = get_frequent_items(counts, n * PHI)
    reports = defaultdict(set)
    for method, item, true_freq, is_frequent in rows_from(frequent.label_estimates):
        assert (true_freq, is_frequent) == (counts[item], item in expected)
        reports[method].add(item)
    assert (
        expected
        == reports["exact"]
        <= reports["sticky"]
        <= get_frequent_items(counts, (PHI - EPSILON) * n)
    )

    summary = rows_from(frequent.frequent_methods_summary)
    sizes = {}
    for method, total, true_frequent, size, *metrics in summary:
        reported, sizes[method] = reports[method], size
        assert (total, true_frequent) == (n, len(expected))
        assert metrics == [
            len(reported),
            len(reported - expected),
            len(expected - reported),
        ]
    assert sizes.pop("sticky") <= 1.2 * EXPECTED_SAMPLE_SIZE
    assert sizes == {"exact": len(counts), "reservoir": min(50, n)}


@pytest.mark.runs([streams.frequent_items_stream_job])
def test_stream_job_reports_on_first_80_percent_of_input(rows_from, lines):
    n = len(lines) * 4 // 5
    counts = count_items(lines[:n])
    reports = defaultdict(set)
    sizes = Counter()
    expected = get_frequent_items(counts, n * PHI)
    for method, item, is_frequent, size, total in rows_from(
        streams.frequent_items_stream_job
    ):
        assert (is_frequent, total) == (item in expected, n)
        reports[method].add(item)
        sizes[method] = size
    assert (
        expected
        == reports["exact"]
        <= reports["sticky"]
        <= get_frequent_items(counts, (PHI - EPSILON) * n)
    )
    assert reports["reservoir"] <= set(counts) and len(reports["reservoir"]) <= 50
    assert (sizes["exact"], sizes["reservoir"]) == (len(counts), min(50, n)) and sizes[
        "sticky"
    ] <= 1.2 * EXPECTED_SAMPLE_SIZE


@pytest.mark.runs([frequent.sampler_detection_rates])
def test_detection_rates_match_theoretical_probabilities(rows_from, arrivals):
    counts, n = count_items(arrivals), len(arrivals)
    rates = rows_from(frequent.sampler_detection_rates)
    assert {row[0] for row in rates} == get_frequent_items(counts, n * 0.005)
    for item, true_freq, is_frequent, reservoir_hits, sticky_hits in rates:
        assert (true_freq, is_frequent) == (counts[item], counts[item] >= n * PHI)
        reservoir_prob = 1 - math.prod(
            max(0, n - true_freq - i) / (n - i) for i in range(min(50, n))
        )
        admission_trials = max(0, true_freq - math.ceil((PHI - EPSILON) * n) + 1)
        sticky_prob = (
            1
            - (1 - min(1, math.log(1 / (0.1 * PHI)) / EPSILON / n)) ** admission_trials
        )
        assert abs(reservoir_hits - 100 * reservoir_prob) <= 20
        assert abs(sticky_hits - 100 * sticky_prob) <= (20 if admission_trials else 0)


@pytest.mark.runs([frequent.daily_frequency_summary_merge])
def test_merged_daily_summaries_undercount_within_bounds(rows_from, arrivals):
    report = rows_from(frequent.daily_frequency_summary_merge)
    assert_bounded_undercounts(report, count_items(arrivals))


@pytest.mark.runs([streams.stream_frequent_unknown_length])
def test_streaming_counters_undercount_within_bounds(rows_from, lines):
    assert_bounded_undercounts(
        rows_from(streams.stream_frequent_unknown_length), count_items(lines)
    )


@pytest.mark.runs([frequent.approx_distinct_items])
def test_approx_distinct_counts_are_within_tolerance(rows_from, arrivals):
    expected = Counter(
        ("stream", stream_id) for stream_id, _ in {element[1:] for element in arrivals}
    )
    expected["all", None] = len(count_items(arrivals))
    estimates = {row[:2]: row[2] for row in rows_from(frequent.approx_distinct_items)}
    assert estimates == pytest.approx(dict(expected), rel=0.03, abs=1)


@pytest.mark.runs([streams.bare_text_stream_job])
def test_text_stream_job_sections_match_numbered_input(rows_from, lines):
    elements = list(enumerate((item for _, item in lines), 1))
    sections = defaultdict(list)
    for section, *row in rows_from(streams.bare_text_stream_job):
        sections[section].append(tuple(row))
    assert sections["element"] == [(*element, None) for element in elements]
    assert_uniform_sample(
        [row[:2] for row in sections["reservoir"]], elements, 1000, 0.08
    )
    assert_valid_sticky_sample(
        [(item, ordinal, freq) for ordinal, item, freq in sections["sticky"]], elements
    )

    seqs_by_block_item = defaultdict(list)
    seqs_by_item = defaultdict(list)
    for ordinal, item in elements:
        seqs_by_block_item[(ordinal - 1) // 1000, item].append(ordinal)
        seqs_by_item[item].append(ordinal)
    threshold = math.ceil(len(elements) * 0.02)
    assert sections["block"] == [
        (seqs[0], item, len(seqs))
        for (_, item), seqs in seqs_by_block_item.items()
        if len(seqs) >= 20
    ]
    assert sections["alert"] == sorted(
        (seqs[threshold - 1], key, None)
        for key, seqs in seqs_by_item.items()
        if len(seqs) >= threshold
    )
