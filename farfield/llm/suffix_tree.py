"""A distributed, word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

An n-gram has a context (all tokens but the last) and a suffix (all but the first). Each node is a context
that stores its frequent continuations and backs off to its parent for all other tokens. A block of texts
loads only the branches it traverses. Contexts are selected as nodes using aggregates over all blocks.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.llm.arrays import GOLDEN_GAMMA, ArrowColumn, factorize, mix64
from farfield.llm.words import lower_case_words

# End-of-text token. As a context, it also marks the start of a text.
END_TOKEN = np.uint64(0)
# Pseudocount given to the parent's distribution when smoothing a node's distribution.
PRIOR_WEIGHT = 8.0
MIN_PROBABILITY_MASS = 1e-15
# Partial sums over a context's frequent continuations. ``path`` holds its key and those of its ancestors.
CONTINUATIONS_SCHEMA = "path array<bigint>, seen bigint, listed bigint, count bigint, inherited double, divergence double"


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a block, indexed in the order of their 64-bit ``keys``.

    Per token, ``ending`` indexes the n-gram ending there and ``before`` its frequent context, or -1 if absent.
    Per n-gram, ``context`` and ``suffix`` are indices into the (n-1)-grams.
    """

    keys: np.ndarray
    ending: np.ndarray
    before: np.ndarray | None = None
    context: np.ndarray | None = None
    suffix: np.ndarray | None = None


def tokenize_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by ``END_TOKEN``, as a ragged array."""
    words = lower_case_words(texts)
    return np.insert(
        words.hashes, words.bounds[1:], END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def candidate_ngrams(
    words: NGrams, counts: Sequence[np.ndarray], min_count: int
) -> Iterator[NGrams]:
    """Yield the unigrams, then for each length n in ``counts``, the (n+1)-grams with a frequent context and suffix.

    No other n-gram can be frequent (the Apriori property).
    """
    yield (ngrams := words)
    tokens = words.keys[words.ending]
    text_starts = np.flatnonzero(np.roll(tokens == END_TOKEN, 1))
    for length, ngram_counts in enumerate(counts, 1):
        frequent_ids = np.append(
            np.arange(1, len(ngram_counts) + 1) * (ngram_counts >= min_count) - 1, -1
        )[ngrams.ending]
        context_ids = np.roll(frequent_ids, 1)
        if length > 1:
            # Contexts must not cross text boundaries.
            context_ids[text_starts] = -1
        positions = np.flatnonzero((context_ids >= 0) & (frequent_ids >= 0))
        keys, codes = factorize(
            mix64(
                mix64(ngrams.keys + GOLDEN_GAMMA)[context_ids[positions]]
                + tokens[positions]
            )
        )
        ngram_ids = np.full(len(tokens), -1)
        sample_positions = np.empty(len(keys), np.int64)
        ngram_ids[positions], sample_positions[codes] = codes, positions
        yield (
            ngrams := NGrams(
                keys,
                ngram_ids,
                context_ids,
                context_ids[sample_positions],
                frequent_ids[sample_positions],
            )
        )


class BlockSubtree:
    """The subtree traversed by one block, built from the corpus ``counts`` of its ``candidate_ngrams``.

    ``root`` holds the unigram probabilities of the block's words.
    """

    def __init__(
        self,
        words: NGrams,
        counts: Sequence[np.ndarray],
        root: np.ndarray,
        min_count: int,
    ):
        self.grams = list(
            islice(candidate_ngrams(words, counts, min_count), len(counts))
        )
        self.counts, self.probabilities = counts, [root]
        self._listed = [ngram_counts >= min_count for ngram_counts in counts]
        for ngrams, context_counts, ngram_counts in zip(
            self.grams[1:], counts, counts[1:]
        ):
            parent_probs = self.probabilities[-1][ngrams.suffix]
            self.probabilities.append(
                (ngram_counts + PRIOR_WEIGHT * parent_probs)
                / (context_counts[ngrams.context] + PRIOR_WEIGHT)
            )

    def followers(self, depth: int, ngram_mask: np.ndarray) -> pa.Table:
        """Aggregate the frequent n-grams in ``ngram_mask`` by their ``depth``-token context, as ``CONTINUATIONS_SCHEMA``."""
        ngrams = self.grams[depth]
        indices = np.flatnonzero(ngram_mask & self._listed[depth])
        contexts, codes = factorize(ngrams.context[indices])
        counts = self.counts[depth][indices]
        context_counts = self.counts[depth - 1][contexts]
        parent_probs = self.probabilities[depth - 1][ngrams.suffix[indices]]
        path = []
        for lower_order in reversed(self.grams[:depth]):
            path.append(lower_order.keys[contexts].view(np.int64))
            contexts = (
                contexts if lower_order.suffix is None else lower_order.suffix[contexts]
            )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.bincount(codes, values).astype(values.dtype)

        return pa.table(
            {
                "path": pa.ListArray.from_arrays(
                    np.arange(len(context_counts) + 1) * depth,
                    np.column_stack(path).ravel(),
                ),
                "seen": context_counts,
                "listed": np.bincount(codes),
                "count": sum_by_context(counts),
                "inherited": sum_by_context(parent_probs),
                "divergence": sum_by_context(
                    counts * np.log(counts / (context_counts[codes] * parent_probs))
                ),
            }
        )

    def log_probabilities(self, log_escapes: Sequence[np.ndarray] = ()) -> np.ndarray:
        """Return the log10 probability of each token given its longest matching context in the tree.

        ``log_escapes`` holds, per length, the log backoff weight of each n-gram that is a node and NaN otherwise.
        """
        log_probs = np.log10(self.probabilities[0])[self.grams[0].ending]
        for depth, log_escape in enumerate(log_escapes, 1):
            ngrams = self.grams[depth]
            positions = np.flatnonzero(
                np.append(~np.isnan(log_escape), False)[ngrams.before]
            )
            log_probs[positions] += log_escape[ngrams.before[positions]]
            positions = positions[
                np.append(self._listed[depth], False)[ngrams.ending[positions]]
            ]
            log_probs[positions] = np.log10(
                self.probabilities[depth][ngrams.ending[positions]]
            )
        return log_probs


def retained_nodes(continuations: DataFrame, cost_per_token: float) -> DataFrame:
    """Return each node's ``key`` and log backoff weight ``log_escape``. ``continuations`` must cover each n-gram once.

    A context is retained if its count times its Kullback-Leibler divergence from its parent exceeds
    ``cost_per_token`` per frequent continuation, or if it is a suffix of a longer retained context.
    """
    sums = (
        F.sum(name).alias(name)
        for name in ("listed", "count", "inherited", "divergence")
    )
    context_count = F.col("seen")
    backoff_count = context_count - F.col("count")
    parent_backoff_mass = F.greatest(
        1 - F.col("inherited"), F.lit(MIN_PROBABILITY_MASS)
    )
    divergence = F.col("divergence") + backoff_count * F.log(
        F.greatest(backoff_count, F.lit(1)) / (context_count * parent_backoff_mass)
    )
    contexts = (
        continuations.groupBy("path", "seen")
        .agg(*sums)
        .select(
            "path",
            (divergence > cost_per_token * F.col("listed")).alias("diverges"),
            F.log10(
                (backoff_count / parent_backoff_mass + PRIOR_WEIGHT)
                / (context_count + PRIOR_WEIGHT)
            ).alias("log_escape"),
        )
    )
    path_keys = F.when(F.col("diverges"), F.col("path")).otherwise(
        F.slice("path", 1, 1)
    )
    exploded_paths = contexts.select(
        "diverges", "log_escape", F.posexplode(path_keys).alias("steps", "key")
    )
    node_log_escape = F.max(F.when(F.col("steps") == 0, F.col("log_escape")))
    nodes = exploded_paths.groupBy("key").agg(
        F.bool_or("diverges").alias("retained"), node_log_escape.alias("log_escape")
    )
    return nodes.filter("retained").drop("retained")
