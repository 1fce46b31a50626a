"""Score texts with a probabilistic suffix tree learned from exact counts over all training documents.

The counts and tree nodes grow with the corpus, so they stay distributed. Each block of texts is tokenized
once. It looks up its n-gram counts one length at a time, then checks which frequent n-grams are tree nodes.
Requests take five times the space of their counts, so each length's requests are freed before the next lookup.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.llm.arrays import (
    lengths_to_offsets,
    factorize,
    lookup_indices,
    make_records,
    row_sums,
    stable_argsort,
)
from farfield.llm.blocks import Blocks
from farfield.llm.compression import compress_records, decompress_records
from farfield.llm.corpus import deduplicate_documents, select_id_and_text
from farfield.llm.lookups import Lookup
from farfield.llm.suffix_tree import (
    CONTINUATIONS_SCHEMA,
    BlockSubtree,
    NGrams,
    candidate_ngrams,
    retained_nodes,
    tokenize_texts,
)
from farfield.parameters import check_count
from farfield.plans.staging import materialize_step

SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
# One dictionary-encoded row per block: ``words`` holds its distinct words, and ``tokens`` each token's word id.
TOKENIZED_SCHEMA = "block bigint, doc_id array<bigint>, held_out array<boolean>, n_tokens array<bigint>, words binary, tokens binary"
KEY_DTYPE = np.dtype([("key", "<u8")])
WORD_ID_DTYPE = np.dtype("<u4")
# ``owner`` is the first block containing an n-gram. Only that block adds the n-gram to its context's sums.
NGRAM_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), ("owner", "<i4")])
TOTAL_DTYPE = np.dtype([("count", "<i8"), ("owner", "<i4")])
LOG_ESCAPE_DTYPE = np.dtype("<f8")


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = 3, min_count: int = 3
) -> DataFrame:
    """Train on the documents that are not ``held_out``, and return the log10 probability of every document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is appended; a
    null or empty text has only that token. ``base_score`` uses only the root (unigrams), with add-one smoothing
    and one extra count shared by all unknown words. ``score`` uses contexts of up to ``depth`` tokens. An n-gram
    is frequent if it occurs at least ``min_count`` times, regardless of corpus size. Also returns
    ``doc_id, held_out, n_tokens, train_tokens`` and ``n_known``, the number of in-vocabulary tokens.

    A null ``held_out`` is treated as false. Without training texts, all scores are 0. Duplicate texts
    are counted separately. See ``deduplicate_documents`` for how null and duplicate ids are handled.
    """
    check_count("depth", depth)
    check_count("min_count", min_count, minimum=1)
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    docs = deduplicate_documents(select_id_and_text(docs, held_out.alias("held_out")))

    def build_count_lookup(least: int) -> Lookup:
        return Lookup(
            partial(_emit_ngram_counts, min_count),
            _sum_ngram_counts,
            partial(_mask_rare_totals, least),
            NGRAM_COUNT_DTYPE,
            TOTAL_DTYPE,
        )

    # The root needs the counts of rare words too.
    blocks = (
        Blocks.of(docs, compressed=True)
        .condense(_tokenize, TOKENIZED_SCHEMA)
        .look_up(build_count_lookup(1), store=True)
    )
    owned_counts = blocks.map(_count_owned_words, "tokens bigint, words bigint")
    train_tokens, vocab_size = (
        count or 0
        for count in owned_counts.agg(F.sum("tokens"), F.sum("words")).first()
    )
    for _ in range(depth):
        blocks = blocks.look_up(build_count_lookup(min_count), store=True)

    def build_subtree(block: pa.Table, totals: Sequence[np.ndarray]) -> BlockSubtree:
        counts = [level["count"] for level in totals]
        return BlockSubtree(
            _words(block),
            counts,
            (counts[0] + 1) / (train_tokens + vocab_size + 1),
            min_count,
        )

    def emit_continuations(block: pa.Table, *totals: np.ndarray) -> pa.Table:
        subtree = build_subtree(block, totals)
        block_id = block["block"][0].as_py()
        return pa.concat_tables(
            subtree.followers(level, totals[level]["owner"] == block_id)
            for level in range(1, depth + 1)
        )

    def request_contexts(
        block: pa.Table, *totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = [level["count"] for level in totals[:depth]]
        keys = np.sort(
            _frequent_keys(
                candidate_ngrams(_words(block), counts, min_count), counts, min_count
            )
        )
        return keys, make_records(KEY_DTYPE, key=keys)

    def score_block(block: pa.Table, *responses: np.ndarray) -> pa.Table:
        *totals, flat_log_escapes = responses
        subtree = build_subtree(block, totals)
        offsets = lengths_to_offsets(_get_document_values(block, "n_tokens"))
        log_escapes = _scatter_by_length(
            flat_log_escapes, subtree.grams, subtree.counts[:depth], min_count
        )
        return pa.table(
            {
                **{
                    name: _get_document_values(block, name)
                    for name in ("doc_id", "held_out", "n_tokens")
                },
                "n_known": row_sums(
                    (subtree.counts[0] > 0)[subtree.grams[0].ending], offsets
                ),
                "train_tokens": np.full(len(offsets) - 1, train_tokens),
                "base_score": row_sums(subtree.log_probabilities(), offsets),
                "score": row_sums(subtree.log_probabilities(log_escapes), offsets),
            }
        )

    # Prune using the per-parameter penalty of the Bayesian information criterion (BIC).
    nodes = materialize_step(
        retained_nodes(
            blocks.map(emit_continuations, CONTINUATIONS_SCHEMA),
            math.log(train_tokens + 1) / 2,
        )
    )
    return blocks.look_up(
        Lookup(
            request_contexts,
            _distinct_keys,
            _lookup_log_escapes,
            KEY_DTYPE,
            LOG_ESCAPE_DTYPE,
        ),
        nodes,
    ).map(score_block, SCHEMA)


def _tokenize(block: pa.Table) -> pa.Table:
    """Tokenize a block into one ``TOKENIZED_SCHEMA`` row. Frequent words get the smallest ids, which compress best."""
    tokens, offsets = tokenize_texts(block["text"])
    keys, codes = factorize(tokens)
    frequency_order = stable_argsort(len(tokens) - np.bincount(codes))
    per_document = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": np.diff(offsets),
    }
    encoded = {
        "words": make_records(KEY_DTYPE, key=keys[frequency_order]),
        "tokens": stable_argsort(frequency_order).astype(WORD_ID_DTYPE)[codes],
    }
    return pa.table(
        {"block": block["block"][:1]}
        | {name: [np.asarray(values)] for name, values in per_document.items()}
        | {
            name: compress_records(values, lengths_to_offsets([len(values)]))
            for name, values in encoded.items()
        }
    )


def _words(block: pa.Table) -> NGrams:
    keys, codes = factorize(decompress_records(block["words"], KEY_DTYPE)[0]["key"])
    return NGrams(keys, codes[decompress_records(block["tokens"], WORD_ID_DTYPE)[0]])


def _get_document_values(block: pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


def _count_owned_words(block: pa.Table, words: np.ndarray) -> pa.Table:
    counts = words["count"][words["owner"] == block["block"][0].as_py()]
    return pa.table({"tokens": [counts.sum()], "words": [np.count_nonzero(counts)]})


def _emit_ngram_counts(
    min_count: int, block: pa.Table, *shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    *_, ngrams = candidate_ngrams(
        _words(block), [level["count"] for level in shorter], min_count
    )
    train_mask = np.repeat(
        ~_get_document_values(block, "held_out"),
        _get_document_values(block, "n_tokens"),
    ) & (ngrams.ending >= 0)
    counts = np.bincount(ngrams.ending[train_mask], minlength=len(ngrams.keys))
    return ngrams.keys, make_records(
        NGRAM_COUNT_DTYPE,
        key=ngrams.keys,
        count=counts,
        owner=block["block"][0].as_py(),
    )


def _sum_ngram_counts(
    _: np.ndarray, reports: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, codes = factorize(reports["key"].copy())
    owners = np.full(len(keys), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(owners, codes, reports["owner"].copy())
    return (
        make_records(
            NGRAM_COUNT_DTYPE,
            key=keys,
            count=np.bincount(codes, reports["count"]),
            owner=owners,
        ),
        codes,
    )


def _mask_rare_totals(least: int, reports: np.ndarray) -> np.ndarray:
    """Zero out the totals of n-grams with a count below ``least``. Zeros take almost no space in a shuffle."""
    is_frequent = reports["count"] >= least
    return make_records(
        TOTAL_DTYPE,
        count=reports["count"] * is_frequent,
        owner=reports["owner"] * is_frequent,
    )


def _frequent_keys(
    ngrams: Iterable[NGrams], counts: Sequence[np.ndarray], min_count: int
) -> np.ndarray:
    """Return the keys of n-grams frequent enough to be tree nodes, ordered by n-gram length."""
    return np.concatenate(
        [
            level.keys[level_counts >= min_count]
            for level_counts, level in zip(counts, ngrams)
        ]
    )


def _scatter_by_length(
    responses: np.ndarray,
    ngrams: Iterable[NGrams],
    counts: Sequence[np.ndarray],
    min_count: int,
) -> list[np.ndarray]:
    """Scatter ``responses`` for the sorted ``_frequent_keys`` into one array per length, with NaN for rare n-grams."""
    is_frequent = np.concatenate([level_counts >= min_count for level_counts in counts])
    values = np.full(len(is_frequent), np.nan)
    values[
        np.flatnonzero(is_frequent)[
            stable_argsort(_frequent_keys(ngrams, counts, min_count))
        ]
    ] = responses
    return np.split(
        values, np.cumsum([len(level_counts) for level_counts in counts])[:-1]
    )


def _distinct_keys(
    _: np.ndarray, requests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, codes = factorize(requests["key"])
    return make_records(KEY_DTYPE, key=keys), codes


def _lookup_log_escapes(reports: np.ndarray, nodes: pa.Table) -> np.ndarray:
    node_indices = lookup_indices(
        reports["key"].astype(np.int64), nodes["key"].to_numpy()
    )
    return np.append(nodes["log_escape"].to_numpy(), np.nan)[node_indices]
