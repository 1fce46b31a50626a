"""Fixed-size uniform sampling using the bottom-k method.

Each row gets a pseudorandom value derived from its key, and the rows with the lowest values form the sample.
This has the same distribution as classic reservoir sampling, and samples merge by taking the bottom k again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import uniform
from farfield.parameters import DEFAULT_SEED, check_count
from farfield.plans.joins import null_safe_join
from farfield.plans.ordering import top_rows
from farfield.plans.staging import broadcast_if_small, materialize

WIDENING_FACTOR = 8


def reservoir_draw(seed: int, key: str = "seq") -> Column:
    return uniform(seed, "reservoir", key)


def oversample_size(sample_size: int) -> int:
    """Return the expected size a Bernoulli sample needs to reach ``sample_size`` rows with high probability."""
    return 2 * sample_size + 64


def sample_bottom_k(
    df: DataFrame,
    sample_size: int,
    seed: int = DEFAULT_SEED,
    key: str = "seq",
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly from each group in a single pass. Keys must be unique.

    Applying this to a union of samples with the same seed and at least this size gives
    exactly the same result as sampling their combined inputs.
    """
    check_count("size", sample_size, 1)
    return top_rows(df, [reservoir_draw(seed, key), key], sample_size, by).drop("rank")


def reservoir_sample(
    df: DataFrame,
    sample_size: int,
    seed: int = DEFAULT_SEED,
    key: str = "seq",
    population: int | None = None,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly, or all if there are fewer, deduplicating by ``key``.

    Rows are filtered by their random value during the scan, so the full table is never shuffled. If too few
    pass, the threshold is raised and the scan is repeated. Passing ``population`` avoids a count.
    """
    check_count("size", sample_size, 1)
    population = df.count() if population is None else population
    expected_rows = oversample_size(sample_size)
    while True:
        candidates = df.filter(
            reservoir_draw(seed, key) * population < expected_rows
        ).dropDuplicates([key])
        sample = materialize(sample_bottom_k(candidates, sample_size, seed, key))
        if expected_rows >= population or sample.count() == sample_size:
            return sample
        expected_rows *= WIDENING_FACTOR


def reservoir_samples(
    df: DataFrame,
    sample_size: int,
    by: Sequence[str],
    seed: int = DEFAULT_SEED,
    populations: DataFrame | None = None,
) -> DataFrame:
    """Sample every group at once like :func:`reservoir_sample`, adding the group's ``population`` to each row.

    ``populations`` provides that value per group and defaults to each group's row count.
    """
    check_count("size", sample_size, 1)
    if populations is None:
        populations = df.groupBy(*by).agg(F.count("*").alias("population"))
    populations = broadcast_if_small(populations)
    expected_rows = oversample_size(sample_size)
    while True:
        candidates = null_safe_join(df, populations, by).filter(
            reservoir_draw(seed) * F.col("population") < expected_rows
        )
        samples = materialize(
            sample_bottom_k(
                candidates.dropDuplicates(["seq"]), sample_size, seed, by=by
            )
        )
        is_prefiltered = F.col("population") > expected_rows
        if (
            samples.filter(is_prefiltered).count()
            == sample_size * populations.filter(is_prefiltered).count()
        ):
            return samples
        expected_rows *= WIDENING_FACTOR
