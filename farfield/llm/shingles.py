"""Build deduplicated, prefix-filtered shingle sets for an exact Jaccard similarity join.

Shingles are sorted by ascending document frequency. Two sets can only be similar if they share one
of their first few shingles, the *prefix* (Chaudhuri et al., 2006). Most sets have no prefix shingle
that occurs elsewhere and are pruned, as are all but the first copy of a duplicated set.
"""

from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.llm.arrays import (
    lengths_to_offsets,
    factorize,
    is_run_start,
    make_records,
    row_sums,
    mix64,
    to_binary,
    ragged_indices,
)
from farfield.llm.blocks import Blocks
from farfield.llm.lookups import Lookup
from farfield.llm.words import lower_case_words, ngram_hashes

SCHEMA = "doc_id bigint, n_shingles bigint, original bigint, locality bigint, shared binary, prefix array<bigint>"
SET_DIGEST_DTYPE = np.dtype([("digest", "<u8"), ("doc_id", "<i8")])
# Shingles in the same bucket that collide on these 32 bits are counted together. This only affects
# their sort order; overlaps are computed on the full 64-bit hashes.
SHINGLE_FREQUENCY_DTYPE = np.dtype([("shingle", "<u4"), ("commonness", "u1")])
STEPS_PER_DOUBLING = 6


def shingle_sets(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with ``n_shingles`` and ``original``, the lowest ID with the same set.

    Originals that are join candidates also get their ``shared`` shingles, the subset of those in their
    ``prefix``, and the minimum shared hash as a ``locality`` key that similar sets tend to have in common.
    """
    shingler = _Shingler(size, threshold)
    original_lookup = Lookup(
        shingler.report_sets,
        _min_doc_id_per_digest,
        itemgetter("doc_id"),
        SET_DIGEST_DTYPE,
        SET_DIGEST_DTYPE["doc_id"],
    )
    frequency_lookup = Lookup(
        shingler.report_shingles,
        _merge_shingle_frequencies,
        itemgetter("commonness"),
        SHINGLE_FREQUENCY_DTYPE,
        SHINGLE_FREQUENCY_DTYPE["commonness"],
    )
    return (
        Blocks.of(docs)
        .look_up(original_lookup)
        .look_up(frequency_lookup)
        .map(shingler.cut_sets, SCHEMA)
    )


@dataclass(frozen=True)
class _Shingler:
    size: int
    threshold: Fraction

    def report_sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, codes, digests = _hash_sets(block, *self._sets(block))
        first_rows = np.unique(codes, return_index=True)[1]
        return keys, make_records(
            SET_DIGEST_DTYPE,
            digest=digests[first_rows],
            doc_id=block["doc_id"].to_numpy()[first_rows],
        )

    def report_shingles(
        self, block: pa.Table, min_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, _, shingles, _, codes = self._original_sets(block, min_doc_ids)
        return shingles, make_records(
            SHINGLE_FREQUENCY_DTYPE,
            shingle=shingles,
            commonness=_log_document_frequency(np.bincount(codes)),
        )

    def cut_sets(
        self, block: pa.Table, min_doc_ids: np.ndarray, log_frequencies: np.ndarray
    ) -> pa.Table:
        sizes, original_ids, shingles, rows, codes = self._original_sets(
            block, min_doc_ids
        )
        is_shared = log_frequencies[codes] > 0
        shared_counts = np.bincount(rows[is_shared], minlength=len(sizes))
        min_overlap = np.maximum(
            -(-sizes * self.threshold.numerator // self.threshold.denominator), 1
        )
        prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
        shared_counts[prefix_lengths == 0] = 0

        keep_mask = is_shared & (prefix_lengths > 0)[rows]
        rows, codes = rows[keep_mask], codes[keep_mask]
        sorted_shingles = shingles.view(np.int64)[
            codes[np.lexsort((log_frequencies[codes], rows))]
        ]
        locality = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(locality, rows, sorted_shingles)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "original": original_ids,
                "locality": pa.array(locality, mask=prefix_lengths == 0),
                "shared": to_binary(sorted_shingles, lengths_to_offsets(shared_counts)),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths),
                    sorted_shingles[
                        ragged_indices(shared_counts)[1] < prefix_lengths[rows]
                    ],
                ),
            }
        )

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingles and distinct (row, shingle index) pairs, all in ascending order."""
        hashes, bounds = ngram_hashes(lower_case_words(block["text"]), self.size)
        shingles, codes = factorize(hashes)
        pairs = np.sort(
            np.repeat(np.arange(block.num_rows) << 32, np.diff(bounds)) | codes
        )
        pairs = pairs[is_run_start(pairs)]
        return shingles, pairs >> 32, pairs & 0xFFFFFFFF

    def _original_sets(
        self, block: pa.Table, min_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's set size and original ID, then :meth:`_sets` of the originals. Empty sets are never duplicates."""
        shingles, rows, codes = self._sets(block)
        doc_ids = block["doc_id"].to_numpy()
        sizes = np.bincount(rows, minlength=block.num_rows)
        original_ids = np.where(
            sizes > 0, min_doc_ids[_hash_sets(block, shingles, rows, codes)[1]], doc_ids
        )
        is_original = (original_ids == doc_ids)[rows]
        rows = rows[is_original]
        codes = codes[is_original]
        is_used = np.bincount(codes, minlength=len(shingles)) > 0
        return (
            sizes,
            original_ids,
            shingles[is_used],
            rows,
            (np.cumsum(is_used) - 1)[codes],
        )


def _hash_sets(
    block: pa.Table, shingles: np.ndarray, rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct set hashes used as partition keys, each row's index into them, and a second hash per row."""
    members = shingles[codes]
    bounds = np.searchsorted(rows, np.arange(block.num_rows + 1))
    return *factorize(row_sums(members, bounds)), row_sums(mix64(members), bounds)


def _min_doc_id_per_digest(
    _: np.ndarray, holdings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    digests, codes = factorize(holdings["digest"])
    min_doc_ids = np.full(len(digests), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, holdings["doc_id"])
    return make_records(SET_DIGEST_DTYPE, digest=digests, doc_id=min_doc_ids), codes


def _merge_shingle_frequencies(
    upper_halves: np.ndarray, tallies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shingles, codes = factorize(upper_halves | tallies["shingle"])
    doc_counts = np.bincount(codes, np.exp2(tallies["commonness"] / STEPS_PER_DOUBLING))
    return (
        make_records(
            SHINGLE_FREQUENCY_DTYPE,
            shingle=shingles,
            commonness=_log_document_frequency(doc_counts),
        ),
        codes,
    )


def _log_document_frequency(doc_counts: np.ndarray) -> np.ndarray:
    """Quantize the log document frequency to fit in one byte. Only a count of 1 maps to 0."""
    return np.minimum(np.rint(STEPS_PER_DOUBLING * np.log2(doc_counts)), 255)
