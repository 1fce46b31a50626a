"""Helpers for building small test corpora. All texts generated here are synthetic."""

import random
import re

from pyspark.sql import functions as F

from farfield.plans.staging import create_literal_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tú", "sha", "vo", "ne", "pri", "da", "öl", "ix"]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "nul\x00byte nul\x00\x00byte",
    "É 漢字 🙂\u00a0x\x85y",
    "z" * 70_000,
    "ab " * 30_000,
]
# Column names that could collide with the ones operators create.
CONFLICTING_COLUMNS = [
    "block",
    "key",
    "size",
    "row",
    "score",
    "count",
    "copies",
    "shard",
    "component_id",
    "held_out",
    "_range",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def create_documents_df(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit("kept"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )
