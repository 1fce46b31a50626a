"""A persistable novelty detection model that flags vectors far from its training data."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators.assignment import with_nearest_center
from farfield.operators.kcenter import kcenter_centers
from farfield.plans.ordering import exact_percentile
from farfield.plans.staging import materialize
from farfield.sources.sinks import write_result

MODEL_TABLE_NAME = "novelty_model"


@dataclass(frozen=True)
class NoveltyModel:
    """Novelty detector defined by k-center ``centers`` and the ``threshold`` distance beyond which a row is novel."""

    centers: DataFrame
    threshold: float | None

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        k: int,
        buckets: int,
        percentile: int = 95,
        seed: int | None = None,
    ) -> Self:
        """Fit the centers and set the threshold to the given ``percentile`` of distances to the nearest center."""
        centers = kcenter_centers(training_df, k, buckets, seed)
        distances = materialize(
            with_nearest_center(training_df, centers).select("distance")
        )
        return cls(centers, exact_percentile(distances, "distance", percentile))

    def save(self, model_dir: str) -> None:
        write_result(
            self.centers.withColumn("threshold", F.lit(self.threshold).cast("double")),
            model_dir,
            MODEL_TABLE_NAME,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        model_df = spark.read.parquet(f"{model_dir}/{MODEL_TABLE_NAME}")
        first_row = model_df.select("threshold").first()
        return cls(
            model_df.drop("threshold"), first_row.threshold if first_row else None
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``center_id, distance, threshold, is_novel``. A model fitted on empty data returns no rows."""
        threshold = F.lit(self.threshold).cast("double")
        assigned = with_nearest_center(df, self.centers).withColumnRenamed(
            "center", "center_id"
        )
        scored = assigned.withColumns(
            {"threshold": threshold, "is_novel": F.col("distance") > threshold}
        )
        return scored.filter(threshold.isNotNull())
