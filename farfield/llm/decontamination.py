"""Detect benchmark items in training documents, including edited copies.

Documents are joined to items on rare n-gram seeds. The passage around each seed is then aligned with the
item word by word, so substitutions, deletions and insertions lower the score but do not hide a copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.llm.alignment import MATCH, align
from farfield.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    is_run_start,
    make_records,
    to_binary,
    ragged_indices,
)
from farfield.llm.corpus import (
    deduplicate_documents,
    select_id_and_text,
    repartition_if_small,
    exclude_documents,
)
from farfield.llm.seeds import (
    SEED_WORDS,
    benchmark_items,
    normalized_words,
    select_rare_seeds,
    find_seed_hits,
    with_common_ngrams,
)
from farfield.llm.words import split_batches_by_text_size
from farfield.parameters import check_count, check_share
from farfield.plans.staging import broadcast_if_small, materialize, hint_join_strategy

# A word of a passage, with its UTF-8 offsets in the document.
WORD_DTYPE = np.dtype([("hash", "<i8"), ("start", "<i4"), ("end", "<i4")])
PASSAGE_BATCH_SIZE = 2_048
ALIGNMENT_BATCH_CELLS = 1 << 16
# Text covering at least this fraction of an item counts as content, no matter how many other items contain it.
CONTENT_FRACTION = 0.5
# Sentinel for a word that must not match. 0 is already used to pad passages.
MASKED_WORD = 1


@dataclass(frozen=True)
class MatchThreshold:
    """How much of an item a passage must match, measured in words after edit penalties.

    The threshold is the fraction ``share`` of the item's length, clamped between ``few_words``
    and ``many_words``, and never more than the item's length.

    A passage that matches only an item's instruction is ignored. An instruction is a span of fewer
    than ``instruction_words`` words (0 to disable) shared by at least ``instruction_items`` items, in an
    item that is mostly unique. Longer shared text, such as a reading passage, counts for all its items.
    """

    share: float = 0.5
    few_words: int = 8
    many_words: int = 13
    instruction_words: int = 20
    instruction_items: int = 17

    def __post_init__(self) -> None:
        check_share("share", self.share)
        check_count("few_words", self.few_words, minimum=1)
        check_count("many_words", self.many_words, minimum=self.few_words)
        check_count("instruction_words", self.instruction_words, minimum=0)
        check_count("instruction_items", self.instruction_items, minimum=2)

    def words_needed(self, item_length: Column) -> Column:
        return F.least(
            item_length,
            F.lit(self.many_words),
            F.greatest(item_length * self.share, F.lit(self.few_words)),
        )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: MatchThreshold = MatchThreshold()
) -> DataFrame:
    """Return ``doc_id, item_id, score, start, end`` for the best passage of each matching document-item pair.

    ``benchmark`` must have ``item_id, text``. A complete copy scores 1, ignoring case and punctuation.
    Offsets are in UTF-8 bytes. Items with identical words are deduplicated and reported under their lowest id
    (null if they have none). Null and empty texts, and items shorter than three words, never match.
    A passage shared by several items is reported for each of them.
    See ``deduplicate_documents`` for how null and duplicate document ids are handled.
    """
    texts = repartition_if_small(deduplicate_documents(select_id_and_text(docs)))
    items = materialize(benchmark_items(benchmark))
    hits = find_seed_hits(texts, select_rare_seeds(items, texts))

    # Seeds whose implied item starts fall in the same item-length bucket share a passage, with room for insertions.
    item_length = F.col("length")
    bucket_start = (
        F.floor((F.col("position") - F.col("offset")) / item_length) * item_length
    )
    span = F.struct(
        "item",
        (bucket_start - item_length).alias("first"),
        (bucket_start + 3 * item_length).alias("stop"),
    )
    spans = materialize(hits.select("doc_id", span.alias("stretch")).distinct())
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list("stretch").alias("stretches")
    )
    passages = texts.join(hint_join_strategy(spans_by_doc, spans.count()), "doc_id")
    passages = materialize(
        passages.mapInArrow(
            _extract_passages, "doc_id bigint, item bigint, passage binary"
        )
    )

    total_item_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    items = with_common_ngrams(items, threshold.instruction_items).drop("grams")
    pairs = passages.join(hint_join_strategy(items, total_item_words), "item")
    schema = "doc_id bigint, item_id bigint, length bigint, matched double, start bigint, end bigint"
    aligned = pairs.mapInArrow(
        partial(_align_pairs, threshold.instruction_words), schema
    )
    aligned = aligned.filter(F.col("matched") >= threshold.words_needed(item_length))
    best_match = F.max(
        F.struct((F.col("matched") / item_length).alias("score"), "start", "end")
    )
    return (
        aligned.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, threshold: MatchThreshold = MatchThreshold()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items``, and best match (``score, item_id, start, end``).

    Ties are broken by the highest item id. Uncontaminated documents score 0.
    """
    docs = deduplicate_documents(docs)
    best_match = F.max(F.struct("score", "item_id", "start", "end")).alias("best")
    matches_by_doc = (
        benchmark_matches(docs, benchmark, threshold)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(matches_by_doc), "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("best.score", F.lit(0.0)).alias("score"),
            "best.item_id",
            "best.start",
            "best.end",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, threshold: MatchThreshold = MatchThreshold()
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    docs = deduplicate_documents(docs)
    return exclude_documents(docs, benchmark_matches(docs, benchmark, threshold))


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        words = normalized_words(batch["text"])
        text_offsets = from_binary(batch["text"])[1]
        spans = batch["stretches"].flatten()
        span_rows = ragged_indices(batch["stretches"].value_lengths().to_numpy())[0]
        for offset in range(0, len(spans), PASSAGE_BATCH_SIZE):
            span_batch, rows = (
                spans[offset : offset + PASSAGE_BATCH_SIZE],
                span_rows[offset : offset + PASSAGE_BATCH_SIZE],
            )
            doc_start, doc_stop = words.bounds[rows], words.bounds[rows + 1]
            start, stop = (
                np.clip(
                    doc_start + span_batch.field(name).to_numpy(), doc_start, doc_stop
                )
                for name in ("first", "stop")
            )
            passage_indices, positions = ragged_indices(stop - start)
            word_indices = start[passage_indices] + positions
            base_offsets = text_offsets[rows[passage_indices]]
            byte_starts = words.starts[word_indices] - base_offsets
            byte_ends = words.ends[word_indices] - base_offsets
            passage_words = make_records(
                WORD_DTYPE,
                hash=words.hashes[word_indices],
                start=byte_starts,
                end=byte_ends,
            )
            columns = [
                batch["doc_id"].take(rows),
                span_batch.field("item"),
                to_binary(passage_words, lengths_to_offsets(stop - start)),
            ]
            yield pa.record_batch(columns, ["doc_id", "item", "passage"])


def _align_pairs(
    instruction_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item_lengths = batch["words"].value_lengths().to_numpy()
        for item_length in np.unique(item_lengths).tolist():
            rows = np.flatnonzero(item_lengths == item_length)
            batch_size = max(1, ALIGNMENT_BATCH_CELLS // (4 * item_length))
            for offset in range(0, len(rows), batch_size):
                yield _align_equal_lengths(
                    batch.take(rows[offset : offset + batch_size]),
                    item_length,
                    instruction_words,
                )


def _align_equal_lengths(
    pairs: pa.RecordBatch, item_length: int, instruction_words: int
) -> pa.RecordBatch:
    words, offsets = from_binary(pairs["passage"], WORD_DTYPE)
    passages = np.zeros((pairs.num_rows, np.diff(offsets).max()), np.int64)
    passages[ragged_indices(np.diff(offsets))] = words["hash"]
    items = pairs["words"].flatten().to_numpy().reshape(-1, item_length)
    scores, start, stop = align(items, passages)

    # A partial match must still score at least as much as one seed when the item's instructions are masked.
    is_instruction = _instruction_mask(pairs["common"], item_length, instruction_words)
    is_content = np.ones(len(items), bool)
    recheck_rows = np.flatnonzero(
        is_instruction.any(axis=1) & (scores < CONTENT_FRACTION * item_length * MATCH)
    )
    if len(recheck_rows):
        masked_scores = align(
            np.where(is_instruction, MASKED_WORD, items)[recheck_rows],
            passages[recheck_rows],
        )[0]
        is_content[recheck_rows] = masked_scores >= SEED_WORDS * MATCH
    return pa.record_batch(
        {
            "doc_id": pairs["doc_id"],
            "item_id": pairs["item_id"],
            "length": np.full(pairs.num_rows, item_length),
            "matched": scores / MATCH,
            "start": words["start"]
            .take(offsets[:-1] + start, mode="clip")
            .astype(np.int64),
            "end": words["end"][offsets[:-1] + stop - 1].astype(np.int64),
        }
    ).filter(is_content)


def _instruction_mask(
    common_positions: pa.ListArray, item_length: int, instruction_words: int
) -> np.ndarray:
    """Return a boolean mask, indexed by item and word, of the words that belong to an instruction."""
    # The extra column prevents a run from continuing into the next item.
    is_shared = np.zeros((len(common_positions), item_length + 1), bool)
    rows = ragged_indices(common_positions.value_lengths().fill_null(0).to_numpy())[0]
    is_shared[
        rows[:, None],
        common_positions.flatten().to_numpy()[:, None] + np.arange(SEED_WORDS),
    ] = True
    run_ids = np.cumsum(is_run_start(is_shared.ravel()))
    is_short = (np.bincount(run_ids)[run_ids] < instruction_words).reshape(
        is_shared.shape
    )
    is_mostly_unique = (
        is_shared.sum(axis=1, keepdims=True) < CONTENT_FRACTION * item_length
    )
    return (is_shared & is_short & is_mostly_unique)[:, :-1]
