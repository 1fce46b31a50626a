"""Run metadata written alongside a job's results: parameters and phase durations."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farfield.sources.sinks import write_result

log = logging.getLogger("farfield")


class RunRecord:
    def __init__(self, **parameters: object):
        self._fields = json.loads(json.dumps(parameters, default=str))

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Time a block of code. The block must trigger its own Spark actions, since DataFrames are lazy."""
        start_time = time.perf_counter()
        yield
        elapsed_seconds = self._fields[f"{name}_seconds"] = (
            time.perf_counter() - start_time
        )
        log.info("%s phase took %.3f s", name, elapsed_seconds)

    def save(self, spark: SparkSession, output: str, name: str = "run") -> None:
        """Write the record as one line of JSON to ``output/<name>``."""
        fields = [
            F.lit(value).alias(field)
            for field, value in self._fields.items()
            if value is not None
        ]
        write_result(
            spark.range(0, 1, numPartitions=1).select(*fields), output, name, "json"
        )
