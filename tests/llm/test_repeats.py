"""Tests for substring deduplication and the run-length index against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from farfield.llm import lookups, repeats
from farfield.llm.repeats import remove_repeats
from farfield.llm.run_index import RunIndex, StringBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_remove_repeats(texts, min_length):
    """Return the expected ``doc_id, n_bytes, spans, kept`` rows, with IDs starting at 0."""
    seen, rows = set(), []
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        windows, removal_mask = [
            text[i : i + min_length] for i in range(len(text) - min_length + 1)
        ], bytearray(len(text))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + min_length] = b"x" * min_length
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return rows


@pytest.mark.parametrize("alphabet", [[7], [0, 255], [1, 2, 3, 254]])
def test_matching_statistics_equal_longest_substring_match_lengths(alphabet):
    rng = np.random.default_rng(len(alphabet))

    def random_strings(symbols, collections):
        shape = (len(collections), 24)
        return StringBatch(
            rng.choice(symbols, shape).astype(np.uint8),
            rng.integers(1, 25, shape[0]),
            collections,
        )

    indexed = random_strings(alphabet, np.arange(40) // 4)
    patterns = random_strings(alphabet * 9 + [9], rng.integers(0, 10, 120))
    statistics = RunIndex(indexed).matching_statistics(patterns)
    for pattern, length, collection, match_lengths in zip(
        *vars(patterns).values(), statistics, strict=True
    ):
        texts = [
            bytes(indexed.matrix[i, : indexed.lengths[i]])
            for i in range(4 * collection, 4 * collection + 4)
        ]
        for start in range(length):
            substrings = (
                bytes(pattern[start:stop]) for stop in range(start, length + 1)
            )
            assert match_lengths[start] == max(
                len(substring)
                for substring in substrings
                if any(substring in text for text in texts)
            )


def test_duplicates_add_few_runs_to_the_index():
    def count_runs(num_copies):
        matrix = np.tile(
            np.frombuffer(generate_text(random.Random(2), 50).encode(), np.uint8),
            (num_copies, 1),
        )
        return len(
            RunIndex(
                StringBatch(
                    matrix,
                    np.full(num_copies, matrix.shape[1]),
                    np.zeros(num_copies, np.int64),
                )
            ).heads
        )

    assert count_runs(50) <= count_runs(1) + 3


@pytest.mark.parametrize(("length", "fan_out"), [(8, 1000), (50, 7), (301, 1000)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, fan_out):
    monkeypatch.setattr(lookups, "FAN_OUT", fan_out)
    rng = random.Random(length)
    passage = generate_text(rng, 90)
    boilerplate = generate_text(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(rng, passage, i % 4) for i in range(30)),
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage[:size]}{generate_text(rng, 9)}"
        for size in range(40, 60)
    ]
    texts += [f"{boilerplate} {generate_text(rng, 6)}" for _ in range(1500)]
    texts += [passage[::-1] * 2, "0123456789" * 5, "0123456789" * 5]
    rng.shuffle(texts)
    result_df = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, texts)).repartition(3),
        length,
    )
    assert collect_sorted_rows(result_df) == brute_force_remove_repeats(texts, length)


def test_fragments_at_end_of_boilerplate_do_not_create_hot_keys():
    rng = random.Random(3)
    finder = repeats._RepeatFinder(50)
    boilerplate = generate_text(rng, 12)
    block = pa.table(
        {
            "doc_id": range(6000),
            "text": [f"{boilerplate} {generate_text(rng, 9)}" for _ in range(6000)],
        }
    )
    keys, _ = finder.send_fragments(
        block, repeats._classify_anchors(finder.report_anchors(block)[1])
    )
    assert np.unique(keys, return_counts=True)[1].max() < 1500


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    text = "x" * 60
    result_df = remove_repeats(
        create_documents_df(spark, [text] * 4, ids=[None, -5, -5, 2**63 - 1])
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (-5, text.encode()),
        (2**63 - 1, b""),
    ]
    assert collect_sorted_rows(remove_repeats(create_documents_df(spark, []))) == []
