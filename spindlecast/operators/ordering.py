"""Per-key window operations that handle key skew: top-k, running totals and row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.operators.copies import collapse_duplicates, expand_duplicates
from spindlecast.operators.joins import find_heavy_keys, null_safe_join, lookup_join
from spindlecast.settings import ROWS_PER_KEY
from spindlecast.workspace import materialize


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return each key's first ``k`` rows by ``order_by``, numbered from 1 in the column ``rank``.

    Spark also applies the limit map-side, so each task shuffles at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    max_key_rows: int,
) -> DataFrame:
    """Add ``<name>_before``, the exclusive running total per key, for each column in ``sum_cols``.

    ``order_by`` must be unique within a key, and no key may exceed ``max_key_rows`` rows. If that
    is too many for one task, the rows are range-partitioned and summed in parallel.
    """
    if max_key_rows <= ROWS_PER_KEY.get(df.sparkSession):
        return df.withColumns(
            {f"{name}_before": _before(name, keys, [order_by]) for name in sum_cols}
        )
    bucketed = df.repartitionByRange(*keys, order_by).withColumn(
        "lot", F.spark_partition_id()
    )
    return add_bucketed_running_totals(
        materialize(bucketed), keys, [order_by], sum_cols
    )


def add_bucketed_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`add_running_totals`, but ordered by the bucket column ``lot``, then ``order_by``.

    Each window partition holds either the rows of one bucket or one row per bucket of one key.
    """
    bucket_keys = [*keys, "lot"]
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = [
        _before(name, keys, ["lot"]).alias(f"{name}_before") for name in sum_cols
    ]
    totals = {
        f"{c}_before": F.col(f"{c}_before") + _before(c, bucket_keys, order_by)
        for c in sum_cols
    }
    return (
        lookup_join(df, bucket_totals.select(*bucket_keys, *offsets), bucket_keys)
        .withColumns(totals)
        .drop("lot")
    )


def _before(sum_col: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_frame = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(sum_col).over(running_frame) - F.col(sum_col)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    largest: Sequence[str] = (),
) -> DataFrame:
    """Number each key's rows by ``order_by`` ascending, breaking ties on the remaining columns.

    Adds ``seq``, the 1-based row number, and ``key_rows``, the key's row count. Each column in
    ``previous`` gets a ``previous_<name>`` with its lagged value, which is null in the first row.
    Each column in ``largest`` gets a ``largest_<name>`` with its per-key maximum.

    Regular keys use a single window. Heavy keys are range-partitioned and numbered in parallel.
    """
    order_by = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    heavy_keys = find_heavy_keys(df, keys)
    if heavy_keys is None:
        return _number_rows_by_window(df, keys, order_by, previous, largest)
    regular_df = _number_rows_by_window(
        null_safe_join(df, heavy_keys, keys, "left_anti"),
        keys,
        order_by,
        previous,
        largest,
    )
    heavy_df = _number_rows_by_range(
        null_safe_join(df, heavy_keys, keys, "left_semi"),
        keys,
        order_by,
        previous,
        largest,
    )
    return regular_df.unionByName(heavy_df)


def _number_rows_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    largest: Sequence[str],
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.row_number().over(key_window).cast("bigint").alias("seq"),
        F.count("*").over(full_frame).alias("key_rows"),
        *(
            F.lag(column).over(key_window).alias(f"previous_{column}")
            for column in previous
        ),
        *(
            F.max(column).over(full_frame).alias(f"largest_{column}")
            for column in largest
        ),
    )


def _number_rows_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    largest: Sequence[str],
) -> DataFrame:
    # Collapse duplicates because range partitioning cannot split identical rows. Materializing
    # fixes the partition boundaries, so the summaries below use the same ranges as the rows.
    partitioned = materialize(
        collapse_duplicates(df.select(*keys, F.struct(*order_by).alias("row")))
        .repartitionByRange(*keys, "row")
        .withColumn("range_no", F.spark_partition_id())
    )
    range_keys = [*keys, "range_no"]

    key_window = Window.partitionBy(*keys).orderBy("range_no")
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = partitioned.groupBy(*range_keys).agg(
        F.sum("weight").alias("range_rows"),
        F.max("row").alias("last_row"),
        *(F.max(F.col("row")[column]).alias(column) for column in largest),
    )
    range_offsets = summaries.select(
        *range_keys,
        (F.sum("range_rows").over(key_window) - F.col("range_rows")).alias(
            "rows_before"
        ),
        F.lag("last_row").over(key_window).alias("row_before"),
        F.sum("range_rows").over(full_frame).alias("key_rows"),
        *(
            F.max(column).over(full_frame).alias(f"largest_{column}")
            for column in largest
        ),
    )

    range_window = Window.partitionBy(*range_keys).orderBy("row")
    running_frame = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = lookup_join(partitioned, range_offsets, range_keys).withColumns(
        {
            "rows_before": F.col("rows_before")
            + F.sum("weight").over(running_frame)
            - F.col("weight"),
            "row_before": F.coalesce(F.lag("row").over(range_window), "row_before"),
        }
    )
    previous_row = F.when(F.col("copy_no") == 1, F.col("row_before")).otherwise(
        F.col("row")
    )
    return expand_duplicates(with_offsets).select(
        *keys,
        "row.*",
        (F.col("rows_before") + F.col("copy_no")).alias("seq"),
        "key_rows",
        *(previous_row[column].alias(f"previous_{column}") for column in previous),
        *(f"largest_{column}" for column in largest),
    )
