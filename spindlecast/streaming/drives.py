"""Streaming jobs that maintain per-drive outcomes, feature deltas and training examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.draws import uniform
from spindlecast.functions.vectors import vector
from spindlecast.operators.drives import summarize_drives
from spindlecast.operators.examples import SelectionConfig
from spindlecast.operators.labels import filter_labelled
from spindlecast.operators.ordering import top_k_per_key, add_row_numbers
from spindlecast.operators.prepare import build_feature_table, select_features
from spindlecast.plans.refresh import FeatureStore
from spindlecast.schema import (
    DRIVE,
    ERROR_FEATURES,
    FAILED,
    HOLDOUT_FEATURES,
    Features,
    feature_columns,
)
from spindlecast.sources.ledger import Ledger
from spindlecast.streaming.job import StreamJob
from spindlecast.workspace import materialize


class DriveOutcomes(StreamJob):
    """Maintains a table of all drives and their failure status. State is one row per drive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "serial_number string, model string, outcome string, readings bigint, "
            "last_date date, failure_date date"
        )
        self._table = Ledger(spark, f"{self.folder}/drives", schema, self._latest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summarize_drives(stream).drop("label", "first_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only commits state for evaluated batches, so materialize even if the add is skipped.
        self._table.add(materialize(batch), str(batch_id))

    def result(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return top_k_per_key(versions, DRIVE, [F.desc("readings")], 1).drop("rank")


class ReadingDeltas(StreamJob):
    """Maintains features and deltas. A late reading also updates the next reading's deltas."""

    def __init__(
        self, spark: SparkSession, folder: str, features: Features = ERROR_FEATURES
    ):
        super().__init__(spark, folder)
        self._store = FeatureStore(spark, f"{self.folder}/features", features)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_features(stream, self._store.features)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._store.add_readings(batch, str(batch_id))

    def result(self) -> DataFrame:
        return self._store.read()


class TrainingExamples(StreamJob):
    """Maintains training examples: sampled rows for healthy drives, latest rows for failed ones.

    A drive's label can change, so both sets are stored for every drive. The sample uses reservoir
    sampling: each incoming row gets a random sort key (``ticket``), and the rows with the smallest
    keys form a uniform sample of all rows seen so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Features = HOLDOUT_FEATURES,
        selection: SelectionConfig = SelectionConfig(),
    ):
        super().__init__(spark, folder)
        self._features = feature_columns(features)
        self._selection = selection
        row_type = "struct<reading_date: date, features: array<double>>"
        schema = (
            f"serial_number string, model string, label int, newest array<{row_type}>, "
            f"drawn array<struct<ticket: double, row: {row_type}>>"
        )
        self._table = Ledger(spark, f"{self.folder}/examples", schema, self._merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_feature_table(stream, self._features)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(self._merge(self._candidates(batch, batch_id)), str(batch_id))

    def result(self) -> DataFrame:
        rows = F.when(F.col("label") == FAILED, F.col("newest")).otherwise(
            F.col("drawn.row")
        )
        examples = filter_labelled(self._table.read()).select(
            *DRIVE, "label", F.posexplode(rows)
        )
        return examples.select(
            *DRIVE, (F.col("pos") + 1).alias("example_no"), "label", "col.*"
        )

    def _candidates(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's candidates for the latest and sampled sets, in the table's schema."""
        numbered = add_row_numbers(
            batch, DRIVE, ["reading_date", *self._features], largest=["failure"]
        )
        rows = numbered.select(
            *DRIVE,
            F.col("largest_failure").alias("label"),
            F.struct("reading_date", vector(self._features)).alias("row"),
            (F.col("key_rows") - F.col("seq")).alias("age"),
            uniform(f"batch {batch_id}", self._selection.seed, [*DRIVE, "seq"]).alias(
                "ticket"
            ),
        )
        latest_rows = rows.filter(F.col("age") < self._selection.failed_rows)
        sampled_rows = top_k_per_key(
            rows, DRIVE, ["ticket"], self._selection.healthy_rows
        )
        drive_cols = [*DRIVE, "label"]
        return latest_rows.select(
            *drive_cols, F.array("row").alias("newest")
        ).unionByName(
            sampled_rows.select(
                *drive_cols, F.array(F.struct("ticket", "row")).alias("drawn")
            ),
            allowMissingColumns=True,
        )

    def _merge(self, candidates: DataFrame) -> DataFrame:
        def collect_top_k(column: str, k: int, ascending: bool) -> Column:
            sorted_rows = F.sort_array(F.flatten(F.collect_list(column)), ascending)
            return F.slice(sorted_rows, 1, k).alias(column)

        return candidates.groupBy(*DRIVE).agg(
            F.max("label").alias("label"),
            collect_top_k("newest", self._selection.failed_rows, ascending=False),
            collect_top_k("drawn", self._selection.healthy_rows, ascending=True),
        )
