"""Streaming jobs that maintain daily counts and recompute them for late rows and failures."""

from abc import abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.operators.labels import drive_days, forward_labels, trailing_labels
from spindlecast.operators.metrics import sum_where, confusion_aggregates
from spindlecast.operators.prepare import build_dated_feature_table
from spindlecast.operators.windows import WEEK, days_around, is_in_dates
from spindlecast.plans.monitoring import Monitor
from spindlecast.schema import DRIVE_DAY_KEY, FAILED, HEALTHY, READING_TYPES, to_ddl
from spindlecast.sources.stored_table import StoredTable
from spindlecast.streaming.job import StreamJob
from spindlecast.workspace import materialize


class _DailyCounts(StreamJob):
    """Upserts each batch into a drive-day aggregate table, then recomputes the affected days.

    Each day's counts depend on the dates at offsets ``reach[0]`` through ``reach[1]`` from it.
    """

    counters: tuple[str, ...]
    counts_schema: str

    def __init__(self, spark: SparkSession, folder: str, reach: tuple[int, int]):
        super().__init__(spark, folder)
        self._reach = reach
        column_types = {
            column: READING_TYPES[column] for column in (*DRIVE_DAY_KEY, "failure")
        }
        schema = to_ddl(column_types | dict.fromkeys(self.counters, "bigint"))
        self._ledger = StoredTable(
            spark, f"{self.folder}/drive_days", schema, "reading_date"
        )
        self._counts = StoredTable(
            spark, f"{self.folder}/counts", self.counts_schema, "as_of"
        )

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch's ``failure`` flag and counters by drive and date."""

    @abstractmethod
    def count(self, drive_days_df: DataFrame, days: Collection[date]) -> DataFrame:
        """Compute the counts for the given days."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updated_days = self._ledger.upsert(
            materialize(self.summarize(batch)), self._add, str(batch_id)
        )
        start_offset, end_offset = self._reach
        affected_days = days_around(updated_days, -end_offset, -start_offset)
        if affected_days:
            drive_days_df = self._ledger.read(
                days_around(affected_days, start_offset, end_offset)
            )
            self._counts.overwrite_partitions(self.count(drive_days_df, affected_days))

    def result(self) -> DataFrame:
        return self._counts.read()

    def _add(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        totals = [F.sum(counter).alias(counter) for counter in self.counters]
        grouped = existing.unionByName(incoming).groupBy(*DRIVE_DAY_KEY)
        return grouped.agg(F.max("failure").alias("failure"), *totals)


class TrailingWindowCounts(_DailyCounts):
    """Maintains failed and healthy row counts for each day's training window by hardware model."""

    counters = ("readings",)
    counts_schema = "as_of date, model string, window_rows bigint, failed_rows bigint, healthy_rows bigint"

    def __init__(self, spark: SparkSession, folder: str, window: int = WEEK):
        super().__init__(spark, folder, reach=(-window, -1))
        self._window = window

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_dated_feature_table(stream)

    def summarize(self, batch: DataFrame) -> DataFrame:
        return drive_days(batch)

    def count(self, drive_days_df: DataFrame, days: Collection[date]) -> DataFrame:
        return (
            trailing_labels(drive_days_df, self._window, days)
            .groupBy("as_of", "model")
            .agg(
                F.sum("window_rows").alias("window_rows"),
                sum_where(F.col("label") == FAILED, "window_rows").alias("failed_rows"),
                sum_where(F.col("label") == HEALTHY, "window_rows").alias(
                    "healthy_rows"
                ),
            )
        )


class DetectionCounts(_DailyCounts):
    """Scores incoming readings and updates daily confusion counts as failures are reported."""

    counters = ("readings", "alarms")
    counts_schema = (
        "as_of date, tp bigint, positives bigint, fp bigint, negatives bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, monitor: Monitor):
        super().__init__(spark, folder, reach=(0, monitor.horizon))
        self._monitor = monitor

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_dated_feature_table(stream, self._monitor.features)

    def summarize(self, batch: DataFrame) -> DataFrame:
        scored = self._monitor.score(self._monitor.covered(batch))
        return drive_days(scored, F.sum("prediction").alias("alarms"))

    def count(self, drive_days_df: DataFrame, days: Collection[date]) -> DataFrame:
        return (
            forward_labels(drive_days_df, self._monitor.horizon)
            .filter(is_in_dates("reading_date", days))
            .groupBy(F.col("reading_date").alias("as_of"))
            .agg(*confusion_aggregates("readings", "alarms"))
        )

    def result(self) -> DataFrame:
        return super().result().filter("positives + negatives > 0")
