"""Test token counts against the ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from farfield.llm.token_counts import count_tokens, single_token_strings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\ufeff",
        "\x00",
    ),
    *(
        "the",
        "Unseenword",
        "'s",
        "'",
        "ll",
        "2024",
        "…",
        "é",
        "漢",
        "🙂",
        "<|endoftext|>",
        "<|endof",
        "<",
        "!?",
    ),
]


@pytest.fixture(scope="module")
def file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_counts_match_tokenizers_library(spark, file):
    rng = random.Random(12)
    tokenizer = Tokenizer.from_file(file)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in enumerate(t or "" for t in texts)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(
                with_conflicting_columns(create_documents_df(spark, texts)), file
            )
        )
        == expected
    )


def test_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert single_token_strings(tokenizer) == ["a", "ab", "b", "bc", "c"]
    assert collect_sorted_rows(
        count_tokens(
            create_documents_df(spark, ["abc", "ab"]), str(tmp_path / "tiny.json")
        )
    ) == [(0, 3, 2), (1, 2, 1)]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, file):
    docs_df = create_documents_df(spark, ["the", "the", None], ids=[1, 1, None])
    assert collect_sorted_rows(count_tokens(docs_df, file)) == [
        (1, 3, 1),
        (1, 3, 1),
        (None, 0, 0),
    ]
    assert collect_sorted_rows(count_tokens(create_documents_df(spark, []), file)) == []


def test_rejects_tokenizer_that_normalizes_input(spark, file):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            str(Path(file).with_name("word_bpe_49k.json")),
        )
