"""Test that shards are optimally balanced for the row order, colocate identical texts and preserve all rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farfield.llm import sharding
from farfield.llm.sharding import (
    assign_shards,
    minimax_boundaries,
    shard_documents,
    write_shards,
)
from farfield.plans import joins
from farfield.plans.staging import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


def compute_min_shard_capacity(sizes, num_shards):
    """Return the minimum size of the largest shard, using dynamic programming over all contiguous splits."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = np.array(
            [
                np.maximum(min_capacity[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return min_capacity[-1]


def assert_valid_shards(rows, num_shards):
    """Assert that ``text, shard, slot`` rows form a valid shard assignment.

    Slots must be contiguous, each group of identical texts must share a shard, and shard sizes
    may differ from the mean by at most the size of the largest group.
    """
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    group_sizes = Counter()
    for text, shard, slot in rows:
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
        shard_sizes[shard] += len((text or "").encode()) + 1
        group_sizes[text or ""] += len((text or "").encode()) + 1
    assert set(slots_by_shard) == set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert all(
        abs(size - shard_sizes.total() / num_shards) <= max(group_sizes.values())
        for size in shard_sizes.values()
    )


@pytest.mark.parametrize(
    ("shards", "giant", "stretches"),
    [(1, 1, 16), (3, 1, 16), (8, 1, 24), (8, 30_000, 16), (40, 900, 10**4)],
)
def test_boundaries_minimize_capacity_at_any_summary_granularity(
    spark, monkeypatch, shards, giant, stretches
):
    monkeypatch.setattr(sharding, "STRETCHES_PER_PASS", stretches)
    sizes = np.insert(np.random.default_rng(shards).integers(1, 200, 600), 250, giant)
    boundaries = minimax_boundaries(
        create_literal_df(spark, list(zip(np.cumsum(sizes).tolist())), "end bigint"),
        shards,
    )
    shard_sizes = np.diff([0, *boundaries, sizes.sum()])
    assert set(boundaries) <= set(np.cumsum(sizes)) and len(shard_sizes) == shards
    assert shard_sizes.min() > 0 and shard_sizes.max() == compute_min_shard_capacity(
        sizes, shards
    )


def test_every_row_is_assigned_a_slot_and_written(spark, tmp_path):
    rng = random.Random(15)
    texts = (
        [generate_text(rng, rng.randint(1, 400)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["one of many copies"] * 300
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, texts, ids=[*range(len(texts) - 200), *[7, None] * 100]
        )
    )
    write_shards(shard_documents(docs_df, 5), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        stored_df, "doc_id", "text", "size"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "size")
    assert_valid_shards(collect_sorted_rows(stored_df, "text", "shard", "slot"), 5)
    assignment_columns = ["doc_id", "shard", "slot"]
    assert collect_sorted_rows(
        assign_shards(docs_df.repartition(3), 5), *assignment_columns
    ) == collect_sorted_rows(stored_df, *assignment_columns)


def test_skewed_duplicates_use_salted_join_with_same_result(spark, monkeypatch):
    texts = [f"text {doc_id}" for doc_id in range(200)] + ["flood"] * 150
    ids = [*range(200), *[None] * 100, *[7] * 50]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    columns = ["doc_id", "text", "row.kept", "shard", "slot"]
    expected = collect_sorted_rows(shard_documents(docs_df, 3), *columns)
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    salted_df = shard_documents(docs_df, 3)
    assert re.search(r"Join.* \[identity#\d+, _lane#", get_executed_plan(salted_df))
    assert collect_sorted_rows(salted_df, *columns) == expected and len(
        expected
    ) == len(texts)


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    assert collect_sorted_rows(
        assign_shards(create_documents_df(spark, [None, ""]), 8)
    ) == [(0, 1, 0, 0), (1, 1, 0, 1)]
    assert collect_sorted_rows(assign_shards(create_documents_df(spark, []), 8)) == []
