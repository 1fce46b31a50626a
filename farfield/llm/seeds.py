"""Select rare n-grams from benchmark items as seeds and find their occurrences in training documents.

Documents are never exploded into all their words or n-grams. A fixed-size bitmap prefilters the
candidates and a regular join removes false positives, so benchmarks of any size are supported.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.llm.arrays import ArrowColumn, from_binary
from farfield.llm.words import (
    SPACE,
    Words,
    split_on_spaces,
    ngram_hashes,
    split_batches_by_text_size,
)
from farfield.plans.staging import (
    broadcast_if_nonempty,
    materialize,
    materialize_and_count,
    hint_join_strategy,
)

SEED_WORDS = 3
RARE_BITS = 27
# In each window of this many consecutive n-grams, the rarest is a seed even if it falls short of RARE_BITS.
SEED_SPACING = 4
# Seeds with more occurrences in the items than this are salted to spread the skewed join across tasks.
OCCURRENCES_PER_SALT_BUCKET = 64
# Pseudocount added to the corpus word total, so that a small corpus does not make a word look common.
PRIOR_WORDS = 100_000
BITMAP_FILTER_BITS = 26


def _normalize_char(character: str) -> bytes:
    """Lowercase an alphanumeric character and replace any other with spaces, preserving the UTF-8 byte length."""
    size = len(character.encode())
    lower = character.lower().encode()
    if not character.isalnum():
        return b" " * size
    return lower if len(lower) == size else character.encode()


NORMALIZED_ASCII = b"".join(_normalize_char(chr(code)) for code in range(0x80)) + bytes(
    range(0x80, 0x100)
)
# Lookup table for two-byte UTF-8 characters, which include accented Latin, Greek and Cyrillic.
NORMALIZED_TWO_BYTE_CHARS = np.array(
    [list(_normalize_char(chr(code))) for code in range(0x80, 0x800)], np.uint8
)


def normalized_words(texts: ArrowColumn) -> Words:
    """Tokenize texts into words, ignoring case and punctuation and preserving byte offsets."""
    data, bounds = from_binary(texts)
    normalized = np.frombuffer(bytearray(data).translate(NORMALIZED_ASCII), np.uint8)
    lead_offsets = np.flatnonzero(normalized[:-1] >= 0xC2)
    first = normalized[lead_offsets].astype(np.int64)
    second = normalized[lead_offsets + 1]
    is_two_byte = first < 0xE0
    is_punctuation = (first == 0xE2) & (second == 0x80)
    normalized[lead_offsets[is_two_byte, None] + [0, 1]] = NORMALIZED_TWO_BYTE_CHARS[
        ((first & 0x1F) << 6 | second & 0x3F)[is_two_byte] - 0x80
    ]
    normalized.put(lead_offsets[is_punctuation, None] + [0, 1, 2], SPACE, mode="clip")
    return split_on_spaces(normalized.tobytes(), bounds)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item, item_id, words, grams`` for each distinct word sequence long enough to contain a seed."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = normalized_words(batch["text"])
            ragged_arrays = (words.hashes, words.bounds), ngram_hashes(
                words, SEED_WORDS
            )
            list_arrays = (
                pa.ListArray.from_arrays(bounds, hashes.view(np.int64))
                for hashes, bounds in ragged_arrays
            )
            yield pa.record_batch(
                [batch["item_id"], *list_arrays], ["item_id", "words", "grams"]
            )

    texts = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = texts.mapInArrow(
        hash_batches, "item_id bigint, words array<bigint>, grams array<bigint>"
    )
    items = (
        items.filter(F.size("words") >= SEED_WORDS)
        .groupBy("words", "grams")
        .agg(F.min("item_id").alias("item_id"))
    )
    return items.withColumn("item", F.xxhash64("words"))


def with_common_ngrams(items: DataFrame, min_items: int) -> DataFrame:
    """Add ``common``: the offsets of the item's n-grams that occur in at least ``min_items`` items, or null if none do."""
    ngrams = items.select("item", F.posexplode("grams").alias("offset", "gram"))
    common_ngrams = (
        ngrams.groupBy("gram")
        .agg(F.count_distinct("item").alias("holders"))
        .filter(F.col("holders") >= min_items)
    )
    offsets = (
        ngrams.join(common_ngrams, "gram", "left_semi")
        .groupBy("item")
        .agg(F.collect_list("offset").alias("common"))
    )
    return items.join(offsets, "item", "left")


def select_rare_seeds(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``seed, item, length, offset`` for the n-grams used to search for each item.

    Rarity is estimated from the corpus counts of an n-gram's words, not of the n-gram itself, because
    contamination inflates an item's n-gram counts. Every item has a seed, so no complete copy is missed.
    Seeds are selected independently per item, so a shared seed maps to every item that selected it.
    """
    words = items.select(
        "item",
        F.size("words").alias("length"),
        F.posexplode(F.arrays_zip("words", "grams")),
    )
    words = words.selectExpr(
        "item", "length", "pos AS offset", "col.words AS word", "col.grams AS seed"
    )
    counts = materialize(_word_counts(texts, _BitmapFilter(words.select("word"))))
    total = (counts.agg(F.sum("count")).first()[0] or 0) + PRIOR_WORDS
    surprisal = F.log2(total / (F.coalesce("count", F.lit(0)) + 1))

    offset_window = Window.partitionBy("item").orderBy("offset")
    rarity_window = Window.partitionBy("item").orderBy(F.desc("bits"), "offset")
    ngrams = (
        words.join(counts, "word", "left")
        .withColumn(
            "bits", F.sum(surprisal).over(offset_window.rowsBetween(0, SEED_WORDS - 1))
        )
        .filter(F.col("seed").isNotNull())
        .withColumn(
            "most_ahead",
            F.max("bits").over(offset_window.rowsBetween(0, SEED_SPACING - 1)),
        )
    )
    min_bits = F.least(
        F.min("most_ahead").over(offset_window.rowsBetween(1 - SEED_SPACING, 0)),
        F.lit(RARE_BITS),
    )
    is_seed = (F.col("bits") >= min_bits) | (F.row_number().over(rarity_window) == 1)
    return (
        ngrams.withColumn("is_seed", is_seed)
        .filter("is_seed")
        .select("seed", "item", "length", "offset")
    )


def find_seed_hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join ``seeds`` to the ``doc_id`` and word ``position`` of each occurrence in ``texts``."""
    seeds, n_seeds = materialize_and_count(seeds)
    seed_filter = _BitmapFilter(seeds.select("seed"))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            ngrams, bounds = ngram_hashes(normalized_words(batch["text"]), SEED_WORDS)
            indices = np.flatnonzero(seed_filter.admits(ngrams))
            rows = np.searchsorted(bounds, indices, "right") - 1
            columns = [
                batch["doc_id"].take(rows),
                indices - bounds[rows],
                ngrams[indices].view(np.int64),
            ]
            yield pa.record_batch(columns, ["doc_id", "position", "seed"])

    candidates = texts.mapInArrow(
        find_candidates, "doc_id bigint, position bigint, seed bigint"
    )
    bucket_counts = seeds.groupBy("seed").agg(
        F.ceil(F.count("*") / OCCURRENCES_PER_SALT_BUCKET).alias("lanes")
    )
    if (
        hot_keys := broadcast_if_nonempty(bucket_counts.filter(F.col("lanes") > 1))
    ) is None:
        return candidates.join(hint_join_strategy(seeds, n_seeds), "seed")
    n_salt_buckets = F.coalesce("lanes", F.lit(1))
    seeds = seeds.join(hot_keys, "seed", "left").withColumn(
        "lane", F.pmod(F.xxhash64("item", "offset"), n_salt_buckets)
    )
    candidates = candidates.join(hot_keys, "seed", "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    return candidates.join(hint_join_strategy(seeds, n_seeds), ["seed", "lane"]).drop(
        "lane", "lanes"
    )


class _BitmapFilter:
    """An 8 MB broadcast bitmap over a single column of hashes, with few false positives and no false negatives."""

    def __init__(self, hashes: DataFrame):
        bit_idx = F.shiftrightunsigned(hashes.columns[0], 64 - BITMAP_FILTER_BITS)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_idx % 64).cast("int")
        )
        bitmap_words = (
            hashes.groupBy(F.shiftright(bit_idx, 6).alias("at"))
            .agg(F.bit_or(bit).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (BITMAP_FILTER_BITS - 6), "<i8")
        bitmap[bitmap_words["at"].to_numpy()] = bitmap_words["bits"].to_numpy()
        self._bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> (64 - BITMAP_FILTER_BITS)).view(np.int64)
        return (
            self._bitmap.value[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)


def _word_counts(texts: DataFrame, word_filter: _BitmapFilter) -> DataFrame:
    """Return corpus-wide ``word, count`` for words that pass ``word_filter``. All others are counted under hash 0."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            hashes = normalized_words(batch["text"]).hashes
            words, counts = np.unique(
                hashes * word_filter.admits(hashes), return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    counts = texts.select("text").mapInArrow(count_words, "word bigint, count bigint")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))
