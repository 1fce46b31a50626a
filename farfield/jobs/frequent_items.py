"""Compare three methods for finding frequent items in a prefix of a text stream."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.parameters import DEFAULT_SEED, Support
from farfield.sources.sinks import write_result
from farfield.sources.streams import Replay, get_source_session
from farfield.streaming.samplers import FrequencyMethodComparison

RESULT_SCHEMA = (
    "method string, item bigint, is_frequent boolean, structure_size bigint, n bigint"
)


def find_frequent_items(
    source: DataFrame | Replay,
    output: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Report frequent items in the first ``n`` elements of ``source``, a stream from ``read_item_stream``.

    Without the trigger interval ``every``, the job also stops when the available input is exhausted. Reruns
    resume from ``state``, which defaults to ``output/state``. Invalid lines are written to ``output/rejected``.
    ``output/report`` has one JSON line per method: the parameters, the processed element count, the data structure
    size, and the reported items in ascending order, marked ``+`` for true positives and ``-`` for false positives.

    Returns ``method, item, is_frequent, structure_size, n`` for every reported item.
    """
    support = Support(phi, epsilon, delta)
    job = FrequencyMethodComparison(
        get_source_session(source), state or f"{output}/state", n, support, seed
    )
    items, methods = job.run(source, every)
    write_result(job.state.read("rejected"), output, "rejected")

    marked_item = F.struct(
        "item", F.when(F.col("is_frequent"), "+").otherwise("-").alias("mark")
    )
    item_lists = items.groupBy("method").agg(
        F.sort_array(F.collect_list(marked_item)).alias("items")
    )
    settings = asdict(support) | {"seed": seed, "elements_seen": job.seen}
    report = methods.withColumns(
        {name: F.lit(value) for name, value in settings.items()}
    ).join(item_lists, "method", "left")
    report = (
        report.withColumn("items", F.coalesce("items", F.array()))
        .repartition(1)
        .sortWithinPartitions("method")
    )
    saved_items = write_result(report, output, "report", "json").select(
        "method", F.inline("items"), "structure_size", "n"
    )
    return saved_items.select(
        "method",
        "item",
        (F.col("mark") == "+").alias("is_frequent"),
        "structure_size",
        "n",
    )
