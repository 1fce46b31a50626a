"""State tables and counters for a streaming job, updated atomically by each batch.

Spark may pass a batch to ``foreachBatch`` more than once. Each batch therefore writes new Parquet
folders named by batch ID, which become visible only when its small progress record is published. A
batch that fails partway through is rewritten starting from the previous progress record.

Large tables are partitioned by a locality expression. A batch reads only the partitions it
needs, and only frequently written partitions are compacted.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farfield.parameters import check_count
from farfield.plans.staging import create_literal_df
from farfield.sources.files import Storage

INITIAL_LOAD = -1
COMPACT_AFTER = 16

# Maps each table partition to [first live batch ID, last live batch ID, number of batches that wrote to it].
Versions = dict[str, list[int]]


class Table(NamedTuple):
    """A state table definition. Writes must include every column in ``schema`` except the ``optional`` ones.

    Rows with the same ``keys`` resolve to the latest row, or to their sum if ``summed`` is set. Rows with equal
    values for the ``locality`` SQL expressions share a partition; those values must not change for a given key.
    """

    schema: str
    keys: tuple[str, ...] = ()
    summed: bool = False
    locality: str | None = None
    optional: tuple[str, ...] = ()


class JobState:
    """A job's committed state, stored under ``folder``. Resuming requires the same ``settings``.

    The partition count ``parts`` is fixed on the first run and defaults to the number of cores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table],
        settings: Mapping[str, Any],
        parts: int | None = None,
    ):
        parts = spark.sparkContext.defaultParallelism if parts is None else parts
        check_count("parts", parts, 1)
        self.folder = folder
        self.storage = Storage(spark, folder)
        self._spark = spark
        self._tables = tables
        self._schemas = {
            name: StructType.fromDDL(table.schema) for name, table in tables.items()
        }
        self._own_parts: dict[tuple[str, int], set[str]] = {}
        self._own_records: list[str] = []
        self._record = {
            "batch": None,
            "settings": dict(settings),
            "parts": parts,
            "counters": {},
            "versions": {},
        }
        if record_paths := self.storage.glob(f"{folder}/progress/*.json"):
            self._record = json.loads(self.storage.read_text(record_paths[-1]))
        if self._record["settings"] != settings:
            raise ValueError(
                f"{folder} was written with the settings {self._record['settings']}, not {settings}"
            )

    @property
    def counters(self) -> dict[str, Any]:
        """Small JSON values that are committed atomically with the tables."""
        return self._record["counters"]

    @property
    def batch_id(self) -> int | None:
        """The ID of the batch in progress, or of the last committed batch if none is in progress."""
        return self._record["batch"]

    def has_committed(self, batch_id: int) -> bool:
        return self.batch_id is not None and batch_id <= self.batch_id

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[None]:
        """Atomically commit the changes made in the ``with`` block. Each table may be written at most once in it."""
        previous_record = self._record
        path = f"{self.folder}/progress/{batch_id - INITIAL_LOAD:012d}.json"
        self._record = deepcopy(previous_record) | {"batch": batch_id}
        try:
            yield
            self.storage.publish_text(path, json.dumps(self._record))
        except BaseException:
            self._record = previous_record
            raise
        self._own_records.append(path)
        self._drop_superseded(previous_record)

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered by a semi join on all columns of ``matching``.

        The scan is pruned to the partitions that the rows of ``near`` map to. ``near`` defaults to ``matching``.
        """
        table, versions, near = (
            self._tables[name],
            self._versions(name),
            matching if near is None else near,
        )
        if near is not None and table.locality and versions:
            parts_to_scan = {
                str(row.part)
                for row in near.select(self._part(table)).distinct().collect()
            }
            versions = {
                part: version
                for part, version in versions.items()
                if part in parts_to_scan
            }
        rows = self._scan(name, versions)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if any(write_count > 1 for _, _, write_count in versions.values()):
            rows = _upsert(table, rows)
        return rows.filter(~F.col("is_removed")).select(*self._schemas[name].names)

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows, or upsert them if the table has keys. A row with ``is_removed`` set deletes its key.

        Frequently written partitions are compacted in the same write, which bounds read amplification.
        """
        table, versions = self._tables[name], self._versions(name)
        rows = self._conform(name, rows)
        path = self._batch_path(name, self.batch_id)
        parts_to_compact = {
            part: version
            for part, version in versions.items()
            if version[2] >= COMPACT_AFTER
        }
        if parts_to_compact and (table.keys or table.locality):
            merged = _upsert(
                table, self._scan(name, parts_to_compact).unionByName(rows)
            )
            rows = merged.filter(
                ~(F.col("is_removed") & F.col("part").isin(*map(int, parts_to_compact)))
            )
            versions = {
                part: version
                for part, version in versions.items()
                if part not in parts_to_compact
            }

        writer = (
            (rows.hint("rebalance", "part") if table.locality else rows)
            .drop("batch")
            .write.partitionBy("part")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        written_parts = {
            folder.rpartition("=")[2] for folder in self.storage.glob(f"{path}/part=*")
        }
        self._own_parts[name, self.batch_id] = written_parts
        for part in written_parts:
            first_batch, _, write_count = versions.get(part, [self.batch_id, None, 0])
            versions[part] = [first_batch, self.batch_id, write_count + 1]
        self._record["versions"][name] = versions

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return its contents read back from storage."""
        self._record["versions"].pop(name, None)
        self.add(name, rows)
        return self.read(name)

    def _versions(self, name: str) -> Versions:
        return self._record["versions"].get(name, {})

    def _part(self, table: Table) -> Column:
        part_expr = (
            f"int(pmod(xxhash64({table.locality}), {self._record['parts']}))"
            if table.locality
            else "0"
        )
        return F.expr(part_expr).alias("part")

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        table = self._tables[name]
        schema = self._schemas[name]
        input_cols = set(rows.columns)
        if missing_cols := set(schema.names) - input_cols - set(table.optional):
            raise ValueError(
                f"rows for the table {name} lack the columns {sorted(missing_cols)}"
            )
        typed_cols = (
            (F.col(f.name) if f.name in input_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
        is_removed = (
            F.col("is_removed").eqNullSafe(True)
            if "is_removed" in input_cols
            else F.lit(False)
        )
        conformed = rows.select(
            *typed_cols,
            is_removed.alias("is_removed"),
            F.lit(self.batch_id).alias("batch"),
        )
        return conformed.select("*", self._part(table))

    def _scan(self, name: str, versions: Versions) -> DataFrame:
        schema = (
            f"{self._tables[name].schema}, is_removed boolean, batch bigint, part int"
        )
        if not versions:
            return create_literal_df(self._spark, [], schema)
        base_path = f"{self.folder}/{name}"
        batch_ids = {
            batch_id for version in versions.values() for batch_id in version[:2]
        }
        path = (
            self._batch_path(name, min(batch_ids)) if len(batch_ids) == 1 else base_path
        )
        first_batch_entries = ", ".join(
            f"{part}, {first_batch}" for part, (first_batch, _, _) in versions.items()
        )
        is_current = f"part IN ({', '.join(versions)}) AND batch BETWEEN map({first_batch_entries})[part] AND {max(batch_ids)}"
        return (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(path)
            .filter(is_current)
        )

    def _batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/batch={batch_id}"

    def _drop_superseded(self, before: Mapping[str, Any]) -> None:
        """Delete superseded versions written by this instance, delayed by one commit so that readers can finish."""
        if len(self._own_records) > 2:
            self.storage.remove(self._own_records.pop(0))
        for name, batch_id in [
            key for key in self._own_parts if key[1] < self.batch_id
        ]:
            versions, parts = (
                before["versions"].get(name, {}),
                self._own_parts[name, batch_id],
            )
            superseded = {
                part
                for part in parts
                if part not in versions or batch_id < versions[part][0]
            }
            if superseded == parts:
                self.storage.remove(self._batch_path(name, batch_id))
                del self._own_parts[name, batch_id]
                continue
            for part in superseded:
                self.storage.remove(f"{self._batch_path(name, batch_id)}/part={part}")
            parts -= superseded


def _upsert(table: Table, rows: DataFrame) -> DataFrame:
    """Merge rows by key, taking the latest values or summing them for a ``summed`` table. No-op without keys."""
    if not table.keys:
        return rows

    def aggregate_column(name: str) -> Column:
        return (
            F.sum(name)
            if table.summed and name != "is_removed"
            else F.max_by(name, "batch")
        )

    value_cols = rows.drop("batch", "part", *table.keys).columns
    return rows.groupBy("part", *table.keys).agg(
        *(aggregate_column(name).alias(name) for name in value_cols)
    )
