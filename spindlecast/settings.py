"""Size thresholds that select an operator's direct or partitioned execution strategy.

These are regular Spark session settings. They only affect work distribution and never drop rows.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: keys with more rows than this are split across multiple tasks.
ROWS_PER_KEY = Limit("spark.spindlecast.rowsPerKey", 200_000)

# Maximum on-disk size of a broadcast lookup table.
BROADCAST_BYTES = Limit("spark.spindlecast.broadcastBytes", 16 * 2**20)

# Maximum number of support vectors to broadcast for scoring: 60 MB at 14 features.
BROADCAST_VECTORS = Limit("spark.spindlecast.broadcastVectors", 500_000)

# Maximum distinct vectors per SVM task: 45 MB at 14 features, plus 32 MB of kernel values.
SVM_VECTORS_PER_TASK = Limit("spark.spindlecast.svmVectorsPerTask", 400_000)

# Maximum distinct vectors per k-means task.
KMEANS_VECTORS_PER_TASK = Limit("spark.spindlecast.kmeansVectorsPerTask", 400_000)
