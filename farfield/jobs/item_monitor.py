"""Maintain the item table, reservoir sample, sticky sampling table, block reports and alerts for a raw text stream."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from farfield.jobs.reporting import RunRecord
from farfield.parameters import DEFAULT_SEED, Support
from farfield.sources.sinks import write_result
from farfield.sources.streams import Replay, get_source_session
from farfield.streaming.monitor import ItemMonitor

RESULT_SCHEMA = "section string, ordinal bigint, item bigint, freq bigint"
# Maps each result section to (source table, ordinal column, frequency expression).
SECTIONS = {
    "element": ("elements", "seq", "NULL"),
    "reservoir": ("reservoir", "seq", "NULL"),
    "sticky": ("sticky", "admitted_seq", "est_freq"),
    "block": ("blocks", "first_seq", "freq"),
    "alert": ("alerts", "alert_seq", "NULL"),
}


def monitor_items(
    source: DataFrame | Replay,
    output: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    sample_size: int,
    block_size: int,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Process up to ``n`` elements of ``source``, from ``read_item_stream``, or until the available input ends.

    Writes ``elements``, ``reservoir``, ``sticky``, ``blocks``, ``alerts``, ``rejected`` and ``run`` to
    ``output``. Reruns resume from ``state``, which defaults to ``output/state``.

    Returns ``section, ordinal, item, freq``, with rows for each ``element``, each element sampled into the
    ``reservoir``, each element that added an item to the ``sticky`` table, the first occurrence of each
    item that is frequent in its ``block``, and each occurrence that triggered an ``alert``.
    """
    spark = get_source_session(source)
    support = Support(phi, epsilon, delta)
    job = ItemMonitor(
        spark, state or f"{output}/state", n, support, sample_size, block_size, seed
    )
    run_record = RunRecord(
        n=n,
        **asdict(support),
        sample_size=sample_size,
        block_size=block_size,
        seed=seed,
    )
    with run_record.phase("stream"):
        views = job.run(source, every)
    saved_tables = {
        name: write_result(view, output, name) for name, view in views.items()
    }
    run_record.save(spark, output)
    sections = (
        saved_tables[table].selectExpr(
            f"'{section}' AS section",
            f"{ordinal} AS ordinal",
            "item",
            f"bigint({freq}) AS freq",
        )
        for section, (table, ordinal, freq) in SECTIONS.items()
    )
    return reduce(DataFrame.union, sections)
