"""Streaming job that raises an alert for each incoming message with a predicted failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.operators.feed import received_on
from spindlecast.plans.monitoring import Monitor
from spindlecast.schema import DRIVE_DAY_KEY
from spindlecast.sources.stored_table import StoredTable
from spindlecast.streaming.job import StreamJob
from spindlecast.workspace import materialize


class FailureAlerts(StreamJob):
    """Appends one row to the ``alerts`` table for each message with a predicted failure.

    Redelivered messages keep their original ``received_at``, so deduplication only scans that
    day's partition. The same check makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, monitor: Monitor):
        super().__init__(spark, folder)
        self._monitor = monitor
        schema = (
            "message_id bigint, received_at timestamp, serial_number string, model string, "
            "reading_date date, decision double, received_on date"
        )
        self._table = StoredTable(spark, f"{self.folder}/alerts", schema, "received_on")

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = ["message_id", "received_at", *DRIVE_DAY_KEY, *self._monitor.features]
        return stream.select(*columns, received_on())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        alerts = materialize(self._monitor.score(batch).filter(F.col("decision") >= 0))
        existing = self._table.read(self._table.partitions_in(alerts))
        new_alerts = alerts.dropDuplicates(["message_id"]).join(
            existing, "message_id", "left_anti"
        )
        self._table.append(new_alerts)

    def result(self) -> DataFrame:
        return self._table.read().drop("received_on")
