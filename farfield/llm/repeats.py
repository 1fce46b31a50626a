"""Remove substrings that already occur in an earlier document, using run-length indexes.

A corpus-wide index would not fit in one task, so the text is partitioned by content. A *window* is a substring
of the minimum match length, and its *anchor* (minimizer) is the smallest hash among its substrings of about half
that length. Consecutive windows with the same anchor form a *fragment*. Equal windows have equal anchors, so:

1. Blocks look up which anchors occur more than once. Other fragments cannot match and are not shuffled.
2. Fragments with a shared anchor are shuffled to the same bucket. Each is streamed against run-length indexes
   of those from earlier documents, and its matching statistics identify which of its windows occur there.
3. The match bitmaps are returned to the blocks, which remove the matched spans.

A hot anchor with many distinct fragments, such as the end of a common line, would cause skew, so each of its
windows is routed separately by its own hash. These hashes are only used for routing; matching compares bytes.
Only the first of a group of identical documents is indexed, since the others add no new substrings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    factorize,
    from_binary,
    is_run_start,
    make_records,
    row_sums,
    mix64,
    slices_by_weight,
    stable_argsort,
    to_binary,
    ragged_indices,
)
from farfield.llm.blocks import Blocks
from farfield.llm.corpus import deduplicate_documents, select_id_and_text
from farfield.llm.lookups import Lookup
from farfield.llm.run_index import RunIndex, StringBatch
from farfield.parameters import check_count
from farfield.plans.staging import materialize

SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
HASH_BATCH_SIZE = 1 << 15
INDEX_BATCH_SIZE = 1 << 18

# Each sketch holds a "seen twice" flag and a Flajolet-Martin bitmap of the anchor's
# distinct fragments. The bitmap saturates at roughly 500 distinct fragments.
ANCHOR_SKETCH_DTYPE = np.dtype([("anchor", "<u4"), ("sketch", "<u2")])
SEEN_TWICE, FULL_BITMAP = 0x8000, 0x01FF
UNIQUE, SHARED, CROWDED = range(3)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id, n_bytes``, the maximal removed ``spans`` as UTF-8 offsets, and the ``kept`` bytes; a span
    may split a multi-byte character. Matches use the original input and never cross document boundaries.
    Repeats within a single document are ignored, and nothing is removed from null, empty or short texts. Among
    identical texts, the lowest id keeps its copy. For null and duplicate ids, see ``deduplicate_documents``.
    """
    check_count("min_bytes", min_bytes, minimum=8)
    finder = _RepeatFinder(min_bytes)
    docs = deduplicate_documents(select_id_and_text(docs))
    duplicates = _find_exact_duplicates(docs).filter(F.col("n_bytes") >= min_bytes)
    anchor_lookup = Lookup(
        finder.report_anchors,
        _merge_anchor_sketches,
        _classify_anchors,
        ANCHOR_SKETCH_DTYPE,
        np.dtype(np.uint8),
    )
    match_lookup = Lookup(
        finder.send_fragments,
        _merge_fragments,
        finder.match_fragments,
        finder.request,
        finder.marks,
    )
    blocks = (
        Blocks.of(docs).without(duplicates).look_up(anchor_lookup).look_up(match_lookup)
    )
    fully_removed = duplicates.selectExpr(
        "doc_id", "n_bytes", "array(struct(0L AS start, n_bytes AS end))", "X''"
    )
    return blocks.map(finder.cut_texts, SCHEMA).union(fully_removed)


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes`` for documents whose text equals that of a document with a smaller id."""
    size = F.octet_length("text").cast("bigint")
    digest = F.unhex(F.sha2("text", 256))
    digests = materialize(
        docs.select("doc_id", size.alias("n_bytes"), digest.alias("digest"))
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return materialize(
        digests.drop("digest").join(canonical_ids, "doc_id", "left_anti")
    )


class _Fragments(NamedTuple):
    """The routing key, document row, start offset and window count of each fragment in a block."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> "_Fragments":
        return self._make(column[selection] for column in self)

    def split(self, max_windows: np.ndarray) -> "_Fragments":
        """Split each fragment into chunks of at most ``max_windows`` windows."""
        parents, chunk_indices = ragged_indices(-(-self.windows // max_windows))
        keys, rows, starts, windows = self.take(parents)
        offsets = chunk_indices * max_windows[parents]
        return self._make(
            [
                keys,
                rows,
                starts + offsets,
                np.minimum(windows - offsets, max_windows[parents]),
            ]
        )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of substring deduplication, for windows of ``length`` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.length // 16 * 8)

    @property
    def max_windows(self) -> int:
        return self.length - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.length + self.max_windows - 1

    @property
    def fragment(self) -> np.dtype:
        count_dtype = np.min_scalar_type(self.max_windows)
        return np.dtype(
            [("key", "<u4"), ("windows", count_dtype), ("text", "u1", (self.width,))]
        )

    @property
    def request(self) -> np.dtype:
        return np.dtype([("fragment", f"V{self.fragment.itemsize}"), ("doc_id", ">i8")])

    @property
    def marks(self) -> np.dtype:
        return np.dtype([("bits", "u1", (-(-self.max_windows // 8),))])

    def report_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(block["text"])
        fragments = self._fragments(data, offsets)
        byte_pairs = data[:-1].astype(np.uint32) * 257 + data[1:]
        prefix_sums = np.pad(
            np.cumsum(byte_pairs * byte_pairs, dtype=np.uint32), (1, 0)
        )
        checksums = (
            prefix_sums[fragments.starts + fragments.windows + self.length - 2]
            - prefix_sums[fragments.starts]
        )
        hashes = mix64(checksums.astype(np.uint64))
        anchors, inverse = factorize(fragments.keys)
        sketches = _merge_sketches(
            inverse, (hashes & -hashes & FULL_BITMAP).astype(np.uint16)
        )
        return anchors, make_records(
            ANCHOR_SKETCH_DTYPE, anchor=anchors, sketch=sketches
        )

    def send_fragments(
        self, block: pa.Table, anchor_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        fragments, records, representatives, _ = self._shared_fragments(
            block, anchor_classes
        )
        doc_ids = block["doc_id"].to_numpy()[fragments.rows[representatives]]
        payloads = records.view(self.request["fragment"])[representatives]
        return fragments.keys[representatives], make_records(
            self.request, fragment=payloads, doc_id=doc_ids
        )

    def match_fragments(self, requests: np.ndarray) -> np.ndarray:
        """Return a bitmap per fragment of the windows that also occur in a fragment of an earlier document."""
        doc_ids = requests["doc_id"].astype(np.int64)
        codes, first_indices, min_doc_ids = _factorize_with_min_doc_id(
            requests["fragment"], doc_ids
        )
        distinct = requests["fragment"][first_indices].view(self.fragment)
        order = np.lexsort((min_doc_ids, distinct["key"]))
        queries, inverse = factorize(
            2 * stable_argsort(order)[codes] + (doc_ids > min_doc_ids[codes])
        )
        distinct = distinct[order]
        min_doc_ids = min_doc_ids[order]

        # Fragments are now sorted by key, then minimum doc id. Within a key, a fragment's first document is matched
        # against fragments of earlier documents, and its later documents against all up to and including itself.
        positions = np.arange(len(distinct))
        key_start = np.maximum.accumulate(positions * is_run_start(distinct["key"]))
        doc_start = np.maximum.accumulate(
            positions * is_run_start(distinct["key"], min_doc_ids)
        )
        fragment_indices, is_later_doc = np.divmod(queries, 2)
        stops = np.where(
            is_later_doc, fragment_indices + 1, doc_start[fragment_indices]
        )
        is_match = self._match_ranges(
            distinct, fragment_indices, key_start[fragment_indices], stops
        )
        return make_records(self.marks, bits=np.packbits(is_match, axis=1)[inverse])

    def cut_texts(
        self, block: pa.Table, anchor_classes: np.ndarray, match_bitmaps: np.ndarray
    ) -> pa.Table:
        data, offsets = from_binary(block["text"])
        fragments, _, _, inverse = self._shared_fragments(block, anchor_classes)
        is_match = np.unpackbits(
            match_bitmaps["bits"][inverse], axis=1, count=self.max_windows
        ).view(bool)
        fragment_indices, edges = np.nonzero(
            np.diff(is_match, axis=1, prepend=False, append=False)
        )
        edges += fragments.starts[fragment_indices]
        runs = 2 * stable_argsort(edges[::2])
        rows = fragments.rows[fragment_indices[runs]]
        starts = edges[runs]
        ends = edges[runs + 1] + self.length - 1
        is_span_start = is_run_start(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary(
                    retained_bytes,
                    offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets)),
                ),
            }
        )

    def _fragments(self, data: np.ndarray, offsets: np.ndarray) -> _Fragments:
        byte_ngrams = sliding_uint64(data.tobytes() + bytes(self.length))
        stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[stops] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(data), HASH_BATCH_SIZE):
            stop = min(start + HASH_BATCH_SIZE, len(data))
            window_anchors = self._anchors(byte_ngrams[start : stop + self.length - 8])
            is_boundary[start:stop] |= is_run_start(window_anchors)
            anchors.append(window_anchors[is_boundary[start:stop]])
        boundaries = np.flatnonzero(is_boundary)
        rows = ragged_indices(np.diff(np.searchsorted(boundaries, offsets)))[0]
        fragments = _Fragments(
            mix64(np.concatenate(anchors)), rows, boundaries[:-1], np.diff(boundaries)
        )
        fragments = fragments.take(fragments.starts < stops[rows])
        return fragments.split(np.full(len(fragments.keys), self.max_windows))

    def _anchors(self, byte_ngrams: np.ndarray) -> np.ndarray:
        """Compute the anchor of every window fully covered by the given 8-byte n-grams."""
        hashes = ngram_hashes = mix64(byte_ngrams.copy())
        for offset in range(8, self.anchor_bytes, 8):
            hashes = hashes[:-8] * GOLDEN_GAMMA + ngram_hashes[offset:]
        covered = 1
        while step := min(covered, self.max_windows - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _shared_fragments(
        self, block: pa.Table, anchor_classes: np.ndarray
    ) -> tuple[_Fragments, np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate fragments, their packed records and the result of :func:`_select_representatives`."""
        data, offsets = from_binary(block["text"])
        fragments = self._fragments(data, offsets)
        anchor_classes = anchor_classes[factorize(fragments.keys)[1]]
        skewed = fragments.take(anchor_classes == CROWDED)
        skewed = skewed.split(np.ones_like(skewed.windows))
        byte_ngrams = sliding_uint64(data.tobytes())
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            skewed.keys[:] = mix64(skewed.keys + byte_ngrams[skewed.starts + offset])
        fragments = _Fragments(
            *map(
                np.concatenate,
                zip(fragments.take(anchor_classes == SHARED), skewed, strict=True),
            )
        )
        fragments = fragments.take(stable_argsort(fragments.keys))

        texts = sliding_window_view(np.pad(data, (0, self.width)), self.width)[
            fragments.starts
        ]
        texts *= np.tri(self.width + 1, self.width, -1, np.uint8)[
            fragments.windows + self.length - 1
        ]
        records = make_records(
            self.fragment, key=fragments.keys, windows=fragments.windows, text=texts
        )
        return fragments, records, *_select_representatives(records, fragments.rows)

    def _match_ranges(
        self,
        distinct: np.ndarray,
        fragment_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """For each query, flag the windows of ``distinct[fragment_indices]`` that occur in ``distinct[start:stop]``."""
        texts = distinct["text"]
        lengths = distinct["windows"].astype(np.int64) + self.length - 1
        queries, nodes, node_stops, node_sizes = _fenwick_nodes(starts, stops)
        is_match = np.zeros((len(fragment_indices), self.max_windows), bool)
        for batch in slices_by_weight(node_sizes * self.width, INDEX_BATCH_SIZE):
            collections, reverse_offsets = ragged_indices(node_sizes[batch])
            members = node_stops[batch][collections] - 1 - reverse_offsets
            index = RunIndex(StringBatch(texts[members], lengths[members], collections))
            probes = slice(*np.searchsorted(nodes, [batch.start, batch.stop]))
            patterns = fragment_indices[queries[probes]]
            probed_nodes = nodes[probes] - batch.start
            match_lengths = index.matching_statistics(
                StringBatch(texts[patterns], lengths[patterns], probed_nodes)
            )
            probe_indices, window_indices = np.nonzero(
                match_lengths[:, : self.max_windows] >= self.length
            )
            is_match[queries[probes][probe_indices], window_indices] = True
        return is_match


def _fenwick_nodes(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decompose each range into Fenwick tree nodes of power-of-two size, shared by ranges with the same start.

    Returns paired range and node indices sorted by node, followed by each node's stop and size.
    """
    sizes = stops - starts
    ranges, bits = np.nonzero(
        sizes[:, None] >> np.arange(int(sizes.max(initial=0)).bit_length()) & 1
    )
    node_stops, nodes = factorize(starts[ranges] + (sizes[ranges] >> bits << bits))
    node_sizes = np.empty_like(node_stops)
    node_sizes[nodes] = 1 << bits
    order = stable_argsort(nodes)
    return ranges[order], nodes[order], node_stops, node_sizes


def _factorize_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode records in order of first occurrence, returning the codes and each code's first index."""
    values = pa.Array.from_buffers(
        pa.binary(records.itemsize),
        len(records),
        [None, pa.py_buffer(records.tobytes())],
    )
    codes = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


def _factorize_with_min_doc_id(
    records: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the result of :func:`_factorize_records` plus the minimum doc id of each distinct record."""
    codes, first_indices = _factorize_records(records)
    min_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, first_indices, min_doc_ids


def _select_representatives(
    records: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the fragments to shuffle, and each input fragment's index into that selection.

    Identical fragments have at most two representatives: one for their first document and one for all later ones.
    """
    codes, _, min_doc_ids = _factorize_with_min_doc_id(records, doc_ids)
    inverse, representatives = _factorize_records(
        2 * codes + (doc_ids > min_doc_ids[codes])
    )
    return representatives, inverse


def _merge_fragments(
    _: np.ndarray, requests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    representatives, inverse = _select_representatives(
        requests["fragment"], requests["doc_id"].astype(np.int64)
    )
    return requests[representatives], inverse


def _merge_sketches(group_indices: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    merged = (np.bincount(group_indices) > 1) * np.uint16(SEEN_TWICE)
    np.bitwise_or.at(merged, group_indices, sketches)
    return merged


def _merge_anchor_sketches(
    upper_halves: np.ndarray, sightings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    anchors, inverse = factorize(upper_halves | sightings["anchor"])
    return (
        make_records(
            ANCHOR_SKETCH_DTYPE,
            anchor=anchors,
            sketch=_merge_sketches(inverse, sightings["sketch"].copy()),
        ),
        inverse,
    )


def _classify_anchors(sightings: np.ndarray) -> np.ndarray:
    sketches = sightings["sketch"]
    return np.select(
        [sketches & FULL_BITMAP == FULL_BITMAP, sketches >= SEEN_TWICE],
        [CROWDED, SHARED],
        UNIQUE,
    )
