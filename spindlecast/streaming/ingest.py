"""Streaming ingestion jobs for CSV files and feed messages."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.plans.ingest import ingested_table, write_csv_load
from spindlecast.plans.refresh import ReadingStore
from spindlecast.sources.csv_folder import load_lines
from spindlecast.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends valid rows from new CSV files to ``readings`` and malformed lines to ``quarantine``.

    Expects the stream returned by :func:`~spindlecast.sources.csv_folder.read_folder_lines`.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        paths = self.batch_path("readings", batch_id), self.batch_path(
            "quarantine", batch_id
        )
        write_csv_load(load_lines(batch), *paths)

    def result(self) -> DataFrame:
        return ingested_table(self.spark, f"{self.folder}/readings").read()


class FeedUpsert(StreamJob):
    """Upserts the latest message per drive and date, and quarantines messages with missing keys."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = ReadingStore(spark, f"{self.folder}/readings")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._store.merge(batch, self.batch_path("quarantine", batch_id))

    def result(self) -> DataFrame:
        return self._store.read()
