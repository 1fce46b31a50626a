"""Tests for near-duplicate clustering and signature trees against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pytest

from farfield.llm import jaccard, lookups
from farfield.llm.arrays import lengths_to_offsets
from farfield.llm.jaccard import jaccard_components
from farfield.llm.signature_tree import (
    TokenSets,
    similar_pairs_between,
    similar_pairs_within,
)
from farfield.plans import staging
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import label_connected_components, collect_sorted_rows


def build_adjacency_matrix(sets, threshold):
    return np.array(
        [[bool(a) and len(a & b) >= threshold * len(a | b) for b in sets] for a in sets]
    )


def brute_force_components(texts, shingle_size, threshold):
    """Return the expected ``doc_id, n_shingles, component_id, n_links`` rows, with IDs starting at 0."""
    shingle_sets = [
        {
            hash(tuple(words[i : i + shingle_size]))
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    adjacency = build_adjacency_matrix(shingle_sets, threshold) | np.eye(
        len(shingle_sets), dtype=bool
    )
    components = label_connected_components(adjacency)
    return [
        (doc_id, len(shingles), components[doc_id], adjacency[doc_id].sum() - 1)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_signature_tree_pairs_match_brute_force(threshold):
    def to_token_sets(sets):
        sizes = np.array(list(map(len, sets)))
        return TokenSets(
            np.array([token for tokens in sets for token in tokens], np.uint64),
            lengths_to_offsets(sizes),
            sizes,
        )

    def collect_pairs(batches):
        return sorted(pair for pairs in batches for pair in pairs.tolist())

    rng = random.Random(4)
    range_starts = rng.choices(range(0, 200, 20), k=300)
    sets = [
        set(rng.sample(range(start, start + 8), rng.randint(1, 8)))
        for start in range_starts
    ]
    adjacency = build_adjacency_matrix(sets, threshold)
    assert (
        collect_pairs(similar_pairs_within(to_token_sets(sets), threshold))
        == np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    assert (
        collect_pairs(
            similar_pairs_between(
                to_token_sets(sets[:7]), to_token_sets(sets), threshold
            )
        )
        == np.argwhere(adjacency[:7]).tolist()
    )


@pytest.mark.parametrize(
    ("size", "threshold", "tile", "as_if_large"),
    [(4, "0.85", 1 << 17, False), (5, "0.8", 700, False), (1, "0.6", 300, True)],
)
def test_components_match_brute_force(
    spark, monkeypatch, size, threshold, tile, as_if_large
):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    if as_if_large:
        monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(lookups, "FAN_OUT", 7)
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    footer = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS * 2, "Two Words", "two\twords", "ÉTÉ", "été"]
    texts += [" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 7)]
    # Pairs with similarity exactly at and just below each threshold.
    texts += [
        " ".join(f"{overlap}{i}" for i in range(n + size - 1))
        for overlap in (59, 60, 79, 80, 84, 85)
        for n in (overlap, 100)
    ]
    texts += [f"{generate_text(rng, rng.randint(3, 25))} {footer}" for _ in range(60)]
    for base_text in (generate_text(rng, rng.randint(60, 200)) for _ in range(12)):
        texts += [
            replace_random_words(rng, base_text, rng.randrange(5))
            for _ in range(rng.randint(2, 25))
        ]
    rng.shuffle(texts)
    result_df = jaccard_components(
        with_conflicting_columns(create_documents_df(spark, texts)),
        size,
        float(threshold),
        count_links=True,
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        texts, size, Fraction(threshold)
    )


def test_large_near_duplicate_cluster_probes_about_one_tile_per_set(spark, monkeypatch):
    probe_counts = []
    original_visit_groups = jaccard.visit_groups

    def spy_visit_groups(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_visit_groups(probes_df, *args)

    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 5000)
    monkeypatch.setattr(jaccard, "visit_groups", spy_visit_groups)
    rng = random.Random(5)
    base_text = generate_text(rng, 200)
    result_df = jaccard_components(
        create_documents_df(
            spark, [replace_random_words(rng, base_text, 1) for _ in range(1500)]
        )
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(probe_counts) <= 2 * 1500


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    result_df = jaccard_components(
        create_documents_df(spark, ["same"] * 4, ids=[None, -5, -5, 2**63 - 1])
    )
    assert collect_sorted_rows(result_df) == [(-5, 1, -5), (2**63 - 1, 1, -5)]
    assert collect_sorted_rows(jaccard_components(create_documents_df(spark, []))) == []
