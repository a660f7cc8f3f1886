"""Read and write the backtest report, a headerless CSV of ``as_of,tp,positives,fp,negatives``."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.files import check_replaceable
from spindlecast.operators.metrics import COUNTS
from spindlecast.schema import to_ddl

_DAILY_COUNT_TYPES = {"as_of": "date", **dict.fromkeys(COUNTS, "bigint")}


def write_daily_counts(counts: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with a single CSV file, one row per day, sorted by date."""
    check_replaceable(counts.sparkSession, path)
    sorted_counts = (
        counts.select(*_DAILY_COUNT_TYPES).repartition(1).sortWithinPartitions("as_of")
    )
    sorted_counts.write.mode("overwrite").csv(
        path, header=False, dateFormat="yyyy-MM-dd"
    )


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=to_ddl(_DAILY_COUNT_TYPES), mode="FAILFAST")
