"""Tests that source mixing meets its targets, favors high-quality documents and is reproducible."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farfield.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_mix_targets(sizes, weights, volume, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_mix_plan(plan, texts, sources):
    """Validate plan rows of ``doc_id, source, size, source_size, target, copies`` for the weights 3, 1, 2."""
    assert [row[:3] for row in plan] == [
        (doc_id, sources[doc_id], len(words_of(text)))
        for doc_id, text in enumerate(texts)
    ]
    by_source = defaultdict(list)
    for row in sorted(plan, key=lambda row: (row[1] is None, row[1])):
        by_source[row[1]].append(row[2:])
    totals = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    targets = reference_mix_targets(
        totals, {source: (3, 1, 2)[i % 3] for i, source in enumerate(totals)}, 1.5, 2
    )
    for source, rows in by_source.items():
        sizes, source_sizes, actual_targets, copies = zip(*rows, strict=True)
        assert set(source_sizes) == {totals[source]} and list(set(actual_targets)) == [
            pytest.approx(targets[source])
        ]
        assert (
            abs(math.sumprod(sizes, copies) - targets[source]) <= max(sizes) / 2 + 1e-6
        )
        assert max(copies) <= min(2, min(copies) + 1)


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(14)
    texts = (
        [generate_text(rng, rng.randint(1, 300)) for _ in range(600)]
        + EDGE_CASE_TEXTS * 2
        + [None]
    )
    frequencies = {"hot": 30, "Z": 1, "a": 20, "": 5, "ｚ": 9, "🙂": 2, None: 8}
    sources = [
        *rng.choices(list(frequencies), list(frequencies.values()), k=len(texts) - 1),
        "mute",
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts, sources=sources))
    mixture = Mixture((3, 1, 2), 1.5, 2)
    plan = collect_sorted_rows(plan_mix(docs, mixture))
    assert_valid_mix_plan(plan, texts, sources)
    mixed_df = mix_sources(docs.repartition(5), mixture)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text")) == {
        (row[0], texts[row[0]]): row[5] for row in plan if row[5]
    }


def test_samples_documents_in_proportion_to_quality(spark):
    quality = F.array(*map(F.lit, (4.0, 1.0, None, math.nan, 0.0, -1.0)))[
        F.col("doc_id") % 6
    ]
    plan_df = plan_mix(
        create_documents_df(spark, ["word"] * 24_000),
        Mixture({"web": 1}, volume=0.03),
        quality,
    )
    sample_counts = Counter(
        doc_id % 6
        for doc_id, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        if copies
    )
    assert sample_counts.total() == 720 and sample_counts[4] == sample_counts[5] == 0
    assert all(
        2.9 < sample_counts[0] / sample_counts[baseline_group] < 5.2
        for baseline_group in (1, 2, 3)
    )


def test_handles_null_and_unlisted_sources_null_and_duplicate_ids_and_empty_input(
    spark,
):
    docs = create_documents_df(
        spark,
        ["a b"] * 5,
        ids=[1, 1, None, 2, 3],
        sources=["web", "web", "web", None, "other"],
    )
    plan_df = plan_mix(docs, Mixture({"web": 5, None: 1}, volume=9, max_epochs=3))
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 6, 3),
        (3, 0, 0),
    ]
    assert (
        collect_sorted_rows(plan_mix(create_documents_df(spark, []), Mixture([1])))
        == []
    )


@pytest.mark.parametrize(
    "settings", [([],), ([-1],), ([math.nan],), ([1], -0.5), ([1], 1.0, 0)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        Mixture(*settings)
