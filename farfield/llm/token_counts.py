"""Count tokens for a byte-level BPE tokenizer, skipping BPE merges for pre-tokens known to be a single token."""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farfield.llm.arrays import from_binary, row_sums, to_binary
from farfield.llm.corpus import select_id_and_text, repartition_if_small
from farfield.llm.words import SPACE, text_slices

COUNT_BATCH_BYTES = 16 << 20
SPLIT_BATCH_BYTES = 1 << 20
# UTF-8 lead bytes of all possible whitespace characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row, with counts matching the ``tokenizers`` library.

    No special tokens are added, and no padding or truncation is applied. A special token in the text
    counts as one token. Null or empty text has zero tokens. Null and duplicate ids are preserved.
    ``tokenizer_file`` is read only on the driver; tasks receive the vocabulary, whose size is
    independent of the corpus.
    """
    counter = TokenCounter.from_file(tokenizer_file)

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    counter.count(texts[rows])
                    for rows in text_slices(texts, COUNT_BATCH_BYTES)
                ]
            )
        )

    n_bytes = F.octet_length("text").cast("bigint")
    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens("text").alias("n_tokens")
    )


def single_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary entries that BPE encodes as one token. Vocabulary membership does not guarantee this."""
    tokenize = tokenizer.model.tokenize
    return sorted(
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(token)) == 1
    )


@dataclass(frozen=True)
class TokenCounter:
    tokenizer: Tokenizer
    whole: pa.Array
    special: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if not _splits_on_whitespace(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            tokenizer,
            pa.array(single_token_strings(tokenizer), pa.string()),
            tuple(special_tokens),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        Each distinct word is pre-tokenized once, and BPE runs at most once per distinct pre-token.
        """
        words, offsets = self._words(texts)
        words = words.dictionary_encode()
        chunks = [
            self._pre_tokens(words.dictionary[rows])
            for rows in text_slices(words.dictionary, SPLIT_BATCH_BYTES)
        ]
        pre_tokens_by_word = pa.chunked_array(
            chunks, pa.list_(pa.string())
        ).combine_chunks()
        pre_tokens = pre_tokens_by_word.flatten().dictionary_encode(
            null_encoding="encode"
        )

        distinct = pre_tokens.dictionary
        tokenize = self.tokenizer.model.tokenize
        needs_bpe = pc.invert(
            pc.or_(pc.is_in(distinct, self.whole), distinct.is_null())
        )
        counts = np.ones(len(distinct), np.int64)
        counts[np.asarray(needs_bpe)] = [
            len(tokenize(piece)) for piece in distinct.filter(needs_bpe).to_pylist()
        ]
        tokens_per_word = row_sums(
            counts[pre_tokens.indices.to_numpy()], pre_tokens_by_word.offsets.to_numpy()
        )
        return row_sums(tokens_per_word[words.indices.to_numpy()], offsets)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each space that is guaranteed to start a pre-token.

        A space qualifies if the next byte cannot start whitespace or a special token.
        """
        data, offsets = from_binary(texts)
        is_ambiguous = np.zeros(256, bool)
        is_ambiguous[
            WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self.special]
        ] = True
        space_indices = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[~is_ambiguous[data[1:][space_indices]]]] = (
            is_boundary[offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _pre_tokens(self, words: pa.Array) -> pa.Array:
        """Return the pre-tokens of each word, with a null for each special token."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        special_token_pattern = re.compile(
            "|".join(map(re.escape, self.special)) or "(?!)"
        )

        def pre_tokenize(word: bytes) -> list[str | None]:
            parts = special_token_pattern.split(word.decode(errors="replace"))
            return [piece for part in parts for piece, _ in split(part)] + [None] * (
                len(parts) - 1
            )

        return pa.array(
            [pre_tokenize(word) for word in words.to_pylist()], pa.list_(pa.string())
        )


def _splits_on_whitespace(config: dict) -> bool:
    """Check that words can be tokenized independently: tokenization is deterministic and never spans a space."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    needs_context = (
        t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
        for t in config["added_tokens"]
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["dropout"]
            or config["normalizer"]
            or any(needs_context)
        )
    )
