"""End-to-end and per-stage edge-case tests for the corpus pipeline."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_valid_shards
from tests.support import collect_sorted_rows

NUM_CLEAN_DOCS = 120


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    Clean documents come first, followed by low-quality, duplicate, near-duplicate and contaminated ones.
    Source "a" has three times the mixing weight of "b".
    """
    rng = random.Random(18)
    corpus_dir = tmp_path_factory.mktemp("raw corpus")
    clean_texts = [generate_text(rng, 150) for _ in range(NUM_CLEAN_DOCS)]
    items = [generate_text(rng, 30) for _ in range(10)]
    low_quality_texts = [
        generate_text(rng, 100).upper().replace(" ", "!! ") for _ in range(40)
    ]
    texts = (
        clean_texts
        + low_quality_texts
        + clean_texts[:9]
        + [replace_random_words(rng, text, 1) for text in clean_texts[5:25]]
    )
    texts += [
        f"{generate_text(rng, 60)} {replace_random_words(rng, item, 3)}"
        for item in items
    ]
    ids = range(len(texts))
    sources = ["ab"[doc_id % 2] for doc_id in range(len(texts))]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": sources,
            "source": sources,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": ids[: NUM_CLEAN_DOCS + 20],
            "quality": [1] * NUM_CLEAN_DOCS + [0] * 20,
        },
        "benchmark": {"item_id": ids[: len(items)], "text": items},
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def test_shards_contain_exactly_the_clean_original_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert Counter(collect_sorted_rows(result_df, "doc_id")) == {
        (doc_id,): 2 - doc_id % 2 for doc_id in range(NUM_CLEAN_DOCS)
    }
    assert_valid_shards(collect_sorted_rows(result_df, "text", "shard", "slot"), 8)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    ids = [-1, -1, None, *range(len(EDGE_CASE_TEXTS))]
    docs = create_documents_df(
        spark,
        [generate_text(random.Random(19), 100)] * 3 + EDGE_CASE_TEXTS,
        ids,
        sources=[None] * len(ids),
    )
    docs = with_conflicting_columns(docs)
    result_df = stage(spark, docs, folder)
    assert result_df.drop("shard", "slot").dtypes == docs.drop("shard").dtypes

    output_rows, input_rows = (
        collect_sorted_rows(df, "doc_id", "text", "source", "row.kept")
        for df in (result_df, docs)
    )
    assert set(output_rows) <= set(input_rows)
    id_counts = Counter(row[0] for row in output_rows)
    is_row_level = name in ("quality", "sharding")
    assert id_counts[None] == is_row_level and id_counts[-1] in (
        (1, 2) if name == "mixing" else (1 + is_row_level,)
    )
    assert name == "quality" or all(
        id_counts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))
    )
    assert stage(spark, docs.limit(0), folder).isEmpty()
