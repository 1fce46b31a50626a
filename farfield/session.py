"""Spark session configuration used by the CLI."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat the same plans, so cache the generated code. Disable artifact
    # isolation to share it across streaming queries, which would otherwise each get their own class loader.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    # Distance joins are CPU-intensive, so even small partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "farfield", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults.

    Set the master, memory and ``spark.checkpoint.dir`` through ``spark-submit`` or ``settings``.
    """
    spark = (
        SparkSession.builder.appName(name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
