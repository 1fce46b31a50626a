"""Test the built-in reports on a data directory against brute-force references."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farfield.llm import queries
from farfield.llm.secret_scan import GENERIC_RULES, Rule
from tests.llm import test_jaccard, test_repeats, test_secret_scan
from tests.llm.test_language_model import ReferenceTreeModel
from tests.llm.test_mixing import assert_valid_mix_plan
from tests.llm.test_sharding import assert_valid_shards
from tests.llm.test_vector_search import assert_valid_neighbors
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def read_column(folder, table_name, column_name):
    """Return a column's values ordered by the table's zero-based IDs."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(folder):
    return read_column(folder, "documents", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_source_mix(spark, folder, texts):
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", "taken"]
    plan = collect_sorted_rows(queries.source_mix(spark, folder), *columns)
    assert_valid_mix_plan(
        [row[:-1] for row in plan], texts, read_column(folder, "documents", "source")
    )
    assert all(taken == size * copies for _, _, size, _, _, copies, taken in plan)


def test_repeated_passages(spark, folder, texts):
    assert collect_sorted_rows(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_repeats.brute_force_remove_repeats(
            texts, 50
        )
    ]


def test_secret_findings(spark, folder, texts):
    def format_findings(secrets):
        return ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)

    rules = [
        GENERIC_RULES[0],
        Rule("access", "AKIA[A-Z0-9]+", min_length=18),
        Rule("hex", "[0-9a-f]+", min_length=16),
    ]
    for text, row in zip(
        texts, collect_sorted_rows(queries.secret_findings(spark, folder)), strict=True
    ):
        generic = format_findings(test_secret_scan.brute_force_scan(text, rules))
        assert row[1:5] == (
            *(generic.count(rule.kind) for rule in rules),
            hashlib.sha256(generic.encode()).hexdigest(),
        )
        assert row[5] == format_findings(test_secret_scan.brute_force_scan(text))


def test_benchmark_contamination(spark, folder, texts):
    items = read_column(folder, "benchmark", "text")
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, folder), "doc_id", "n_items"
    )
    assert actual == [
        (doc_id, sum(item in text for item in items))
        for doc_id, text in enumerate(texts)
    ]


def test_nearest_embeddings(spark, folder):
    matrix = np.array(read_column(folder, "embeddings", "embedding"))
    assert_valid_neighbors(
        collect_sorted_rows(queries.nearest_embeddings(spark, folder)),
        matrix,
        every=50,
        k=5,
    )


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )
    expected = [
        (doc_id, len(tokens), len(tokens) > 1024)
        for doc_id, tokens in enumerate(map(tokenizer.encode, texts))
    ]
    assert (
        collect_sorted_rows(
            queries.token_counts(spark, folder), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )


def test_near_duplicate_classes(spark, folder, texts):
    expected = [row[:3] for row in test_jaccard.brute_force_components(texts, 4, 0.85)]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, folder)) == expected
    )


def test_language_model_scores(spark, folder, texts):
    reference = ReferenceTreeModel(
        [text for doc_id, text in enumerate(texts) if assign_fold(doc_id, 7) != 2],
        depth=3,
        min_count=3,
    )
    expected = [
        pytest.approx(
            (doc_id, assign_fold(doc_id, 7) == 2, *reference.row(text)), rel=1e-9
        )
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(queries.language_model_scores(spark, folder)) == expected


def test_shard_assignment(spark, folder, texts):
    actual = collect_sorted_rows(queries.shard_assignment(spark, folder))
    encoded = enumerate(text.encode() for text in texts)
    assert [row[:3] for row in actual] == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    ]
    assert {(row[3], row[6]) for row in actual} == {("bytes", None)}
    assert_valid_shards([(texts[row[0]], *row[4:6]) for row in actual], 8)


def test_quality_scores_are_accurate_on_held_out_labels(spark, folder):
    larger_folder = str(Path(folder).with_name("sf0.01"))
    labels = dict(
        zip(
            read_column(larger_folder, "labels", "doc_id"),
            read_column(larger_folder, "labels", "quality"),
            strict=True,
        )
    )
    actual = collect_sorted_rows(queries.quality_scores(spark, larger_folder))
    assert all(
        (held_out, predicted) == (assign_fold(doc_id, 5) == 0, score >= 0.3)
        for doc_id, held_out, score, predicted in actual
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95
