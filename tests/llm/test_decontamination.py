"""Tests that decontamination detects edited benchmark items without flagging clean documents."""

import random

import numpy as np
import pytest

from farfield.llm.alignment import GAP, MATCH, MISMATCH, align
from farfield.llm.decontamination import (
    MatchThreshold,
    benchmark_matches,
    contamination_report,
    decontaminate,
)
from farfield.plans import staging
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_benchmark_df(spark, rows):
    return staging.create_literal_df(spark, list(rows), "item_id bigint, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        match_score = MATCH if item[i] == passage[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    return scores.max()


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(8)
    items = rng.integers(1, 6, (40, 12))
    passages = rng.integers(0, 6, (40, 30))
    for item, passage, score, start, end in zip(
        items, passages, *align(items, passages), strict=True
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("broadcast_rows", [0, 10**5])
def test_flags_exact_and_edited_copies_but_not_short_or_scrambled_fragments(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(9)
    items = [
        f"which of the following {generate_text(rng, rng.randint(20, 60))}"
        for _ in range(40)
    ]
    item_words = [item.split() for item in items]
    leaks = [
        items[0],
        items[1].upper().replace(" ", ", “\n"),
        replace_random_words(rng, items[2], len(item_words[2]) // 5),
        " ".join(word for i, word in enumerate(item_words[3]) if i % 6),
        " ".join(
            word if i % 5 else f"well {word}" for i, word in enumerate(item_words[4])
        ),
        " ".join(item_words[5][-14:]),
    ]
    negatives = [" ".join(words[:6]) for words in item_words] + [
        " ".join(rng.sample(words, len(words))) for words in item_words
    ]
    texts = [
        f"{generate_text(rng, 70)} {snippet} {generate_text(rng, 70)}"
        for snippet in leaks + negatives
    ]
    texts += EDGE_CASE_TEXTS + [items[6]] * 300
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    benchmark_df = create_benchmark_df(spark, enumerate([*items, None, "", "ab"]))
    report = collect_sorted_rows(
        contamination_report(docs, with_conflicting_columns(benchmark_df))
    )

    expected = [
        *range(len(leaks)),
        *[None] * len(negatives + EDGE_CASE_TEXTS),
        *[6] * 300,
    ]
    assert [row[4] for row in report] == expected
    assert all(
        contaminated == n_items == (item_id is not None)
        for _, contaminated, n_items, _, item_id, _, _ in report
    )
    assert [row[3] == 1 for row in report[:6]] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert texts[0].encode()[slice(*report[0][5:])].decode() == items[0]


def test_matches_edited_copy_to_all_variants_and_ignores_template_only_overlap(spark):
    rng = random.Random(20)
    prefix = generate_text(rng, 20)
    suffix = generate_text(rng, 20)
    instruction = generate_text(rng, 15)
    variants = [f"{prefix} {i} {suffix}" for i in range(200)]
    tasks = [f"{instruction} {generate_text(rng, 40)}" for _ in range(40)]
    texts = [
        variants[77],
        replace_random_words(rng, f"{prefix} many {suffix}", 3),
        f"{instruction} {generate_text(rng, 40)}",
    ]
    matches = collect_sorted_rows(
        benchmark_matches(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, enumerate(variants + tasks)),
        )
    )
    assert {row[0] for row in matches} == {0, 1} and (0, 77, 1.0) in [
        row[:3] for row in matches
    ]
    assert [row[:2] for row in matches] == [
        (doc_id, item_id) for doc_id in (0, 1) for item_id in range(len(variants))
    ]


@pytest.mark.parametrize(
    ("holders", "own_words", "broadcast_rows"), [(17, 70, 10**5), (150, 10, 0)]
)
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, holders, own_words, broadcast_rows
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    # The benchmark items and the edited excerpt are synthetic.
    rng = random.Random(23)
    passage = generate_text(rng, 60)
    benchmark_df = create_benchmark_df(
        spark,
        enumerate(f"{passage} {generate_text(rng, own_words)}" for _ in range(holders)),
    )
    docs = create_documents_df(
        spark,
        [
            f"before {passage} after",
            replace_random_words(rng, passage[40:-40], 4),
            generate_text(rng, 60),
        ],
    )
    report = collect_sorted_rows(contamination_report(docs, benchmark_df))
    assert [row[:3] for row in report] == [
        (0, True, holders),
        (1, True, holders),
        (2, False, 0),
    ]
    assert report[0][3:] == (
        60 / (60 + own_words),
        holders - 1,
        7,
        7 + len(passage.encode()),
    )
    assert collect_sorted_rows(decontaminate(docs, benchmark_df), "doc_id") == [(2,)]


def test_shared_instruction_matches_only_with_item_words_or_when_configured(spark):
    # Synthetic data. Every other word of the quoted task is replaced, so only the instruction has seed matches.
    rng = random.Random(24)
    instruction = generate_text(rng, 15)
    tasks = [generate_text(rng, 40) for _ in range(20)]
    edited_task = " ".join(
        word if i % 2 else "gone" for i, word in enumerate(tasks[5].split())
    )
    docs = create_documents_df(spark, [instruction, f"{instruction} {edited_task}"])
    benchmark_df = create_benchmark_df(
        spark, enumerate(f"{instruction} {task}" for task in tasks)
    )
    assert collect_sorted_rows(
        benchmark_matches(docs, benchmark_df), "doc_id", "item_id"
    ) == [(1, 5)]
    assert benchmark_matches(
        docs, benchmark_df, MatchThreshold(instruction_words=0)
    ).count() == 2 * len(tasks)


def test_handles_null_and_duplicate_ids_duplicate_items_and_empty_input(spark):
    first = "one two three four"
    second = "five six seven"
    docs = create_documents_df(
        spark, [first, first, first, f"{second} {first} {second}"], ids=[None, 1, 1, 2]
    )
    benchmark_df = create_benchmark_df(
        spark, [(9, first), (7, first.title()), (7, first), (None, second)]
    )
    assert collect_sorted_rows(
        benchmark_matches(docs, benchmark_df), "doc_id", "item_id"
    ) == [(1, 7), (2, 7), (2, None)]
    assert (
        collect_sorted_rows(
            contamination_report(docs, create_benchmark_df(spark, [])), "contaminated"
        )
        == [(False,)] * 2
    )
    assert (
        collect_sorted_rows(
            contamination_report(create_documents_df(spark, []), benchmark_df)
        )
        == []
    )
