"""Tests for the byte-level quality classifier: numerical correctness and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from farfield.llm import byte_network
from farfield.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
)
from farfield.llm.quality import (
    fit_quality_model,
    load_quality_model,
    quality_score,
    save_quality_model,
)
from farfield.plans.staging import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id bigint, quality int")


def scores(docs, model):
    return [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", quality_score(model)))
    ]


@pytest.mark.parametrize("length", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [bytes(chunk) for chunk in chunk_texts(pa.array([text]))[0]]
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(16)
    labels = np.array([0.0, 1.0, 1.0])
    texts = pa.array([rng.bytes(CHUNK_BYTES + 100) for _ in labels])
    untrained = byte_network.train(*chunk_texts(texts), labels, steps=0, seed=0)
    network = ByteNetwork(*(rng.normal(0, 0.3, weights.shape) for weights in untrained))

    def compute_loss(name, delta):
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in network.gradient(chunk_texts(texts)[0], labels)._asdict().items():
        delta = rng.normal(0, 1e-7, np.shape(grad))
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * np.sum(grad * delta), rel=1e-4
        )


def test_rejects_held_out_low_quality_text_even_with_clean_prefix(spark):
    rng = random.Random(17)
    # Deliberately corrupted synthetic texts.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [generate_text(rng, rng.randint(10, 200)) for _ in range(500)]
    texts = [
        text if doc_id % 4 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_documents_df(
        spark,
        [
            *texts,
            f"{generate_text(rng, 700)} {generate_text(rng, 9000).upper()}",
            *EDGE_CASE_TEXTS,
        ],
    )
    labels_df = create_labels_df(
        spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300))
    )
    model = fit_quality_model(
        with_conflicting_columns(docs), labels_df, sample_texts=200, steps=100
    )
    actual = scores(with_conflicting_columns(docs), model)
    assert [score > 0.5 for score in actual[300:501]] == [
        doc_id % 4 > 0 for doc_id in range(300, 501)
    ]
    assert all(0 <= score <= 1 for score in actual) and actual[501] == actual[502]
    retrained_model = fit_quality_model(
        docs.repartition(3), labels_df, sample_texts=200, steps=100
    )
    assert scores(docs.repartition(3), retrained_model) == actual


def test_scores_fall_back_to_class_prior_when_a_class_is_missing(spark):
    docs = create_documents_df(
        spark, ["a", "a", "b", "c", None, "d"], ids=[1, 1, 2, 3, 4, None]
    )
    dirty_labels_df = create_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (4, 1), (None, 0), (9, 0)],
    )
    assert scores(docs, fit_quality_model(docs, dirty_labels_df)) == pytest.approx(
        [3 / 4] * 6
    )
    untrained = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        scores(docs, untrained) == [0.5] * 6
        and scores(create_documents_df(spark, []), untrained) == []
    )


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    texts = [generate_text(random.Random(21), 80), "### " * 80]
    model = byte_network.train(
        *chunk_texts(pa.array(texts)), np.array([1.0, 0.0]), steps=20, seed=0
    )
    save_quality_model(spark, model, str(tmp_path / "model"))
    actual = scores(
        create_documents_df(spark, texts),
        load_quality_model(spark, str(tmp_path / "model")),
    )
    assert (
        actual == model.probabilities(pa.array(texts)).tolist()
        and actual[0] > actual[1]
    )
