"""Select the readings used as training and test examples.

A failed drive contributes its latest rows, which capture the signs of failure. A healthy drive
contributes a few random rows to training, which downsamples that class, and all rows to testing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED
from spindlecast.functions.vectors import vector
from spindlecast.operators.drives import (
    TEST,
    TRAIN_SHARE,
    drive_split,
    with_drive_label,
)
from spindlecast.operators.history import latest_records
from spindlecast.operators.labels import filter_labelled
from spindlecast.operators.ordering import add_row_numbers
from spindlecast.operators.sampling import sample_rank
from spindlecast.schema import DRIVE, FAILED, HEALTHY, Features, feature_columns
from spindlecast.workspace import materialize


@dataclass(frozen=True)
class SelectionConfig:
    """Settings for the train/test split and the number of rows selected per drive."""

    train_share: float = TRAIN_SHARE
    healthy_rows: int = 4
    failed_rows: int = 10
    seed: int = SEED

    def split(self) -> Column:
        return drive_split(self.train_share, self.seed)


def number_examples(
    df: DataFrame, features: Features, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return all rows of labelled drives, with the drive's ``label`` and an ``example_no``.

    ``example_no`` is a 1-based index over the rows the drive would contribute to training, and null
    for other rows. The label, recency and sample rank are computed in a single pass per drive.
    """
    order_by = ["reading_date", *feature_columns(features)]
    numbered = add_row_numbers(df, DRIVE, order_by, largest=["failure"])
    labelled = filter_labelled(numbered.withColumnRenamed("largest_failure", "label"))
    healthy_rank = sample_rank(selection.healthy_rows, selection.seed)
    recency = F.col("key_rows") - F.col("seq") + 1
    failed_rank = F.when(recency <= selection.failed_rows, recency)
    example_no = F.when(F.col("label") == HEALTHY, healthy_rank).otherwise(failed_rank)
    return labelled.select(
        *df.columns, "label", example_no.cast("int").alias("example_no")
    )


def training_examples(
    df: DataFrame, features: Features, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return labelled training vectors from all drives, without a train/test split."""
    examples = number_examples(df, features, selection).filter(
        F.col("example_no").isNotNull()
    )
    features = vector(feature_columns(features))
    return examples.select(*DRIVE, "example_no", "label", "reading_date", features)


def mark_holdout(
    df: DataFrame, features: Features, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return all rows of labelled drives, with ``label``, ``split`` and a ``chosen`` flag."""
    split_df = number_examples(df, features, selection).withColumn(
        "split", selection.split()
    )
    is_healthy_test = (F.col("label") == HEALTHY) & (F.col("split") == TEST)
    is_chosen = is_healthy_test | F.col("example_no").isNotNull()
    return split_df.withColumn("chosen", is_chosen).drop("example_no", "failure")


def fleet_examples(
    df: DataFrame, features: Features, failed_rows: int = SelectionConfig.failed_rows
) -> DataFrame:
    """Return all rows of healthy drives and the latest rows of failed drives, with ``label``."""
    labelled = with_drive_label(df)
    healthy = labelled.filter(F.col("label") == HEALTHY)
    failed = latest_records(
        labelled.filter(F.col("label") == FAILED), features, failed_rows
    )
    return healthy.unionByName(failed.drop("recency"))


def pack_example_matrices(
    examples: DataFrame, by: Sequence[str], block_size: int = 1000
) -> DataFrame:
    """Pack each group's examples, healthy first, into blocks of ``labels`` and ``matrix``."""
    numbered = add_row_numbers(
        materialize(examples.select(*by, "label", "features")), by, ["label"]
    )
    block_no = F.expr(f"(seq - 1) div {block_size} + 1").cast("int")
    blocks = numbered.groupBy(*by, block_no.alias("block_no")).agg(
        F.sort_array(F.collect_list(F.struct("seq", "label", "features"))).alias(
            "block"
        )
    )
    return blocks.select(
        *by,
        "block_no",
        F.size("block").alias("examples"),
        F.col("block.label").alias("labels"),
        F.col("block.features").alias("matrix"),
    )
