"""Scan for credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the trigram posting lists
gives the candidate documents for each rule, and the regex runs only on those candidates.
A rule with no required trigrams runs on every document.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.llm.corpus import select_id_and_text, repartition_if_small
from farfield.llm.trigrams import ANY_TEXT, Query, trigram_query
from farfield.plans.staging import broadcast_if_small

PIECE_BYTES = 1 << 14
MASK_BITS = 64


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length``
    are filtered out afterwards. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"\w+", self.kind)
            or not self.pattern
            or self.group < 0
            or self.min_length < 1
        ):
            raise ValueError(
                f"a rule needs a one-word kind, a pattern, a group from 0 and a length from 1: {self}"
            )


# Generic patterns common to many credential types.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented formats of specific credential types.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per row: ``kind, start, end`` structs sorted by start, then rule.

    Offsets are in code points and ends are exclusive. Findings from different rules may overlap.
    Null or empty text has no findings. Rows with null or duplicate IDs each get their own findings.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    texts = repartition_if_small(select_id_and_text(docs)).withColumn(
        "key", F.coalesce("doc_id", F.xxhash64("text"))
    )
    queries = {
        f"rule_{rule_idx}": trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != ANY_TEXT
    }
    if indexed_queries:
        texts = texts.join(
            broadcast_if_small(_find_candidates(texts, indexed_queries)), "key", "left"
        )

    rule_findings = (
        F.when(
            F.col(name) if name in indexed_queries else F.lit(True),
            _match_rule(rule, rule_idx),
        )
        for rule_idx, (name, rule) in enumerate(zip(queries, rules, strict=True))
    )
    sorted_findings = F.sort_array(F.flatten(F.array_compact(F.array(*rule_findings))))
    output_fields = ("kind", "start", "end")
    secrets = F.transform(
        sorted_findings,
        lambda span: F.struct(*(span[name].alias(name) for name in output_fields)),
    )
    return texts.select("doc_id", secrets.alias("secrets"))


def trigram_postings(texts: DataFrame) -> DataFrame:
    """Return a ``trigram, key`` posting for every byte trigram of each lowercased ``text``.

    Texts are sliced as bytes because indexing a string by character is O(n). They are also split
    into chunks to bound the size of the position arrays.
    """
    lowercased = texts.select("key", F.lower("text").cast("binary").alias("bytes"))
    starts = F.sequence(F.lit(1), F.length("bytes") + 1, F.lit(PIECE_BYTES))
    chunk_array = F.transform(
        starts, lambda start: F.substring("bytes", start, F.lit(PIECE_BYTES + 2))
    )
    chunks = lowercased.select("key", F.explode_outer(chunk_array).alias("piece"))
    positions = chunks.withColumn(
        "at",
        F.explode_outer(
            F.sequence(F.lit(1), F.greatest(F.length("piece") - 2, F.lit(1)))
        ),
    )
    return positions.select(
        F.substring("piece", "at", F.lit(3)).cast("string").alias("trigram"), "key"
    )


def _find_candidates(texts: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the keys that satisfy any query, with one Boolean column per query.

    Postings are filtered to the trigrams used by the queries and aggregated into a few bitmasks
    per key before the shuffle. The queries are then evaluated against the bitmasks.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigram_idx = (F.array_position(F.lit(query_trigrams), F.col("trigram")) - 1).cast(
        "int"
    )
    postings = (
        trigram_postings(texts)
        .filter(F.col("trigram").isin(query_trigrams))
        .select("key", trigram_idx.alias("number"))
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("number") % MASK_BITS
    )
    masks = (
        F.bit_or(
            F.when(F.floor(F.col("number") / MASK_BITS) == mask_idx, bit).otherwise(0)
        ).alias(f"mask_{mask_idx}")
        for mask_idx in range((len(query_trigrams) - 1) // MASK_BITS + 1)
    )

    def has_trigram(trigram: str) -> Column:
        mask_idx, bit_idx = divmod(query_trigrams.index(trigram), MASK_BITS)
        return F.bit_get(f"mask_{mask_idx}", F.lit(bit_idx)) == 1

    predicates = (
        query.evaluate(has_trigram).alias(name) for name, query in queries.items()
    )
    return (
        postings.groupBy("key")
        .agg(*masks)
        .select("key", *predicates)
        .filter(F.array_contains(F.array(*queries), True))
    )


def _match_rule(rule: Rule, number: int) -> Column:
    """Return one rule's findings, or null. Spark exposes no match offsets, so they come from cumulative lengths."""
    pattern = F.lit(rule.pattern)

    def build_findings(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern, -1), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(number).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        captures = (
            F.regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        valid_spans = F.zip_with(
            spans,
            captures,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

    return _bind_once(F.regexp_extract_all("text", pattern, 0), build_findings)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan (1986). Appending to an array in ``aggregate`` would be quadratic."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return _bind_once(values, scan)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark does not reuse subexpressions across lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
