"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from farfield.llm import blocks, lookups
from farfield.llm.arrays import factorize, make_records, stable_argsort
from farfield.llm.corpus import deduplicate_documents, select_id_and_text
from farfield.llm.words import lower_case_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_executed_plan, collect_sorted_rows


def test_argsort_is_stable_even_when_keys_differ_only_in_low_bits():
    base_keys = np.random.default_rng(0).integers(0, 40, 5000).astype(np.uint64)
    for keys in (
        base_keys,
        base_keys + np.uint64(2**63),
        base_keys << 58,
        base_keys[:0],
    ):
        assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        "Eightlet eightlet eightlet\x00 12345678abcdefgh abcdefgh12345678",
        generate_text(random.Random(1), 500),
    ]
    actual = lower_case_words(pa.array(["sliced off", *texts])[1:])
    expected_words = list(map(words_of, texts))
    assert np.diff(actual.bounds).tolist() == list(map(len, expected_words))
    all_words = sum(expected_words, [])
    assert (
        len(set(zip(all_words, actual.hashes, strict=True)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_deduplicates_by_id_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, ["b", "a", "a", None, "c", "lost", "d"], ids=[1, 1, 1, 2, 2, None, 3]
        )
    )
    deduplicated_df = deduplicate_documents(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (2, None),
        (3, "d"),
    ]


@pytest.mark.parametrize("fan_out", [5, 1000])
def test_lookup_counts_exactly_limits_key_skew_and_shuffles_texts_once(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(lookups, "FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    request_dtype = np.dtype([("word", "<u4"), ("count", "<i8")])

    def build_requests(block):
        word_hashes, counts = np.unique(
            lower_case_words(block["text"]).hashes, return_counts=True
        )
        return word_hashes, make_records(request_dtype, word=word_hashes, count=counts)

    def merge_counts(high_bits, requests):
        word_hashes, codes = factorize(high_bits | requests["word"])
        if np.bincount(codes).max() > fan_out:
            raise OverflowError("one key floods a group")
        return (
            make_records(
                request_dtype,
                word=word_hashes,
                count=np.bincount(codes, requests["count"]),
            ),
            codes,
        )

    docs = select_id_and_text(
        create_documents_df(spark, [f"hot warm{i % 50} cold{i}" for i in range(2000)])
    )
    counted_blocks = blocks.Blocks.of(docs).look_up(
        lookups.Lookup(
            build_requests,
            merge_counts,
            itemgetter("count"),
            request_dtype,
            request_dtype["count"],
        )
    )
    result_df = counted_blocks.map(
        lambda block, counts: pa.table(
            {"count": counts.repeat(build_requests(block)[1]["count"])}
        ),
        "count long",
    )
    assert Counter(collect_sorted_rows(result_df)) == {
        (1,): 2000,
        (40,): 2000,
        (2000,): 2000,
    }
    assert get_executed_plan(result_df).count("LocalTableScan") == 1
