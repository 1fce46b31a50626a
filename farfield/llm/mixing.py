"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document is assigned an exponential random key divided by its quality, and the lowest keys are selected.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import uniform
from farfield.llm.corpus import (
    deduplicate_documents,
    repartition_if_small,
    text_or_empty,
)
from farfield.llm.words import WORD_PATTERN
from farfield.parameters import DEFAULT_SEED, check_seed
from farfield.plans.joins import null_safe_join
from farfield.plans.ordering import add_exclusive_prefix_sums
from farfield.plans.staging import broadcast_if_small, materialize

MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned cyclically
    to the sources in code point order, nulls last. The total target is ``volume`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its size, with any shortfall redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                f"weights must be given, finite and not negative, got {self.weights!r}"
            )
        if not (0 <= self.volume < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                f"volume must be at least 0 and max_epochs above 0, got {self.volume}, {self.max_epochs}"
            )
        check_seed(self.seed)

    def weight(self, source: Column, source_index: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return F.lit([float(weight) for weight in self.weights])[
                source_index % len(self.weights)
            ]
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


def prose_quality() -> Column:
    """Return a cheap quality heuristic: near 1 for prose, dropping sharply with the fraction of digits and symbols."""
    text = text_or_empty()
    return F.pow(
        1 - F.regexp_count(text, F.lit(r"[!-@\[-`{-~]")) / (F.octet_length(text) + 1), 8
    )


def plan_mix(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Compute each document's copy count, returning ``doc_id, source, size, source_size, target, copies``.

    Sizes are word counts. Documents are never split, so a source misses its target by at most half of
    its longest document. Null is treated as a separate source. Null or empty text has size 0. Null or
    NaN quality defaults to 1, and non-positive quality ranks last. Ties are broken by ``doc_id``, and
    duplicate texts are sampled independently. For null and duplicate ids, see ``deduplicate_documents``.
    """
    quality = (
        F.lit(1.0)
        if quality is None
        else F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    )
    key = -F.log1p(-uniform(mixture.seed, "mix", "doc_id")) / F.greatest(
        quality, F.lit(MIN_QUALITY)
    )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    keyed_docs = repartition_if_small(deduplicate_documents(docs)).select(
        "doc_id", "source", size.alias("size"), key.alias("key")
    )
    keyed_docs = materialize(keyed_docs)

    with_offsets = add_exclusive_prefix_sums(
        keyed_docs, [F.asc_nulls_last("source"), "key", "doc_id"], before=F.col("size")
    )
    with_targets = null_safe_join(
        with_offsets,
        broadcast_if_small(_source_targets(keyed_docs, mixture)),
        ["source"],
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    midpoint = F.col("before") - F.col("source_start") + F.col("size") / 2
    copies = epochs + (midpoint < F.col("target") - epochs * F.col("source_size")).cast(
        "bigint"
    )
    return with_targets.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return the sampled documents with all their columns, each repeated as specified by :func:`plan_mix`."""
    docs = deduplicate_documents(docs)
    copy_counts = (
        plan_mix(docs, mixture, quality)
        .filter(F.col("copies") > 0)
        .select("doc_id", "copies")
    )
    sampled_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_targets(keyed_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``source, source_size, source_start, target``, where each target is ``min(cap, scale * weight)``.

    Sources reach their caps in order of ``cap / weight``. Assuming the first k are capped gives a lower
    bound on the common scale that is exact for the correct k, so the scale is the maximum over all k.
    """
    sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = add_exclusive_prefix_sums(
        sizes,
        [F.asc_nulls_last("source")],
        number=F.lit(1),
        source_start=F.col("source_size"),
    )
    sources = sources.withColumn(
        "weight", mixture.weight(F.col("source"), F.col("number"))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    total_words, total_cap = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, cap))
    ).first()

    last_capped_first = [F.desc(cap / weight), "number"]
    ranked = add_exclusive_prefix_sums(
        sources.filter(weight > 0), last_capped_first, free_caps=cap, free_weight=weight
    )
    remaining_budget = mixture.volume * (total_words or 0) - (
        (total_cap or 0.0) - F.col("free_caps") - cap
    )
    scale = (
        ranked.agg(F.max(remaining_budget / (F.col("free_weight") + weight))).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        "source_start",
        F.least(cap, scale * weight).alias("target"),
    )
