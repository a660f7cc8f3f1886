"""Score feature vectors with Gaussian-kernel classifiers.

A classifier is stored as rows of ``gamma``, ``intercept`` and ``support_vectors``, keyed by group::

    decision(x) = intercept + sum of coef * exp(-gamma * squared distance from x to features)

A large classifier spans multiple rows (blocks), each with the same gamma and intercept.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from spindlecast.functions.vectors import bounding_box
from spindlecast.numerics.arrays import distinct_rows, group_rows_by_key, to_matrix
from spindlecast.numerics.geometry import (
    UNDERFLOW_EXPONENT,
    Support,
    partition_points,
    kernel_sums,
    sort_support,
)
from spindlecast.operators.cells import (
    assign_cells,
    group_key,
    pack_cells,
    join_nearby_blocks,
)
from spindlecast.operators.joins import LookupTable, lookup_join
from spindlecast.operators.partitioning import repartition_and_group, repartition_sorted
from spindlecast.settings import BROADCAST_VECTORS, ROWS_PER_KEY, SVM_VECTORS_PER_TASK
from spindlecast.workspace import broadcast_value, materialize, with_row_ids

# Up to this many rows per distinct vector, scoring every row is cheaper than a dedup and join.
_LOW_DUPLICATION_FACTOR = 8

# Maximum number of nearby rows scored per batch. Bounds the memory used by intermediate copies.
_ROWS_PER_BATCH = 20_000


def score_svm(
    rows: DataFrame, classifiers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``decision`` and ``prediction`` columns computed from each row's ``features``.

    The prediction is 1 (failed) if the decision value is non-negative. Both are null if the row's
    group has no classifier. Group keys are matched with null-safe equality.
    """
    return Scorer(classifiers, by).score(rows)


def score_deduplicated(
    rows: DataFrame, classifiers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`score_svm`, but deduplicate the vectors first if most are duplicates."""
    keys = [*by, "features"]
    row_count, distinct_count = rows.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*keys))
    ).first()
    if row_count <= _LOW_DUPLICATION_FACTOR * distinct_count:
        return score_svm(rows, classifiers, by)
    vectors = repartition_for_scoring(rows.select(*keys).distinct(), by)
    return lookup_join(rows, score_svm(vectors, classifiers, by), keys)


def repartition_for_scoring(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition so each batch needs few classifiers and only a subset of their support vectors.

    Sorting by feature sum preserves locality, because nearby vectors have similar sums. The row
    hash acts as a salt, so a heavily duplicated vector can span multiple partitions.
    """
    feature_sum = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
    with_sort_keys = rows.withColumns(
        {"feature_sum": feature_sum, "row_hash": F.xxhash64(*rows.columns)}
    )
    return repartition_sorted(with_sort_keys, *by, "feature_sum", "row_hash").select(
        *rows.columns
    )


class Scorer:
    """Prepare classifiers once for scoring any number of DataFrames.

    If all classifiers together fit within the broadcast limit, they are broadcast to avoid
    shuffling the rows. If they only fit individually, each is cogrouped with the salted buckets of
    its group's rows. Larger classifiers use a spatial join. Pass ``size`` if an upper bound on the
    number of support vectors is already known.
    """

    def __init__(
        self, classifiers: DataFrame, by: Sequence[str] = (), size: int | None = None
    ):
        self._by = by
        self._blocks = classifiers.select(
            group_key(by), "gamma", "intercept", "support_vectors"
        )
        max_group_size = size
        broadcast_limit = BROADCAST_VECTORS.get(classifiers.sparkSession)
        if size is None:
            vector_count = F.sum(F.size("support_vectors") + 1).alias("vectors")
            max_group_size = size = self._blocks.agg(vector_count).first()[0] or 0
            if size > broadcast_limit:
                (max_group_size,) = (
                    self._blocks.groupBy("group")
                    .agg(vector_count)
                    .groupBy()
                    .max()
                    .first()
                )
        self._loaded = (
            _load_classifiers(self._blocks) if size <= broadcast_limit else None
        )
        self._decide = (
            _score_by_cogroup if max_group_size <= broadcast_limit else _decide_by_join
        )

    def add_decision(self, rows: DataFrame) -> DataFrame:
        keyed = rows.select(group_key(self._by), "features", F.struct("*").alias("row"))
        if self._loaded:
            return _score_by_broadcast(keyed, self._loaded).select("row.*", "decision")
        return self._decide(keyed, self._blocks).select("row.*", "decision")

    def score(self, rows: DataFrame) -> DataFrame:
        """See :func:`score_svm`."""
        return self.add_decision(rows).withColumn(
            "prediction", (F.col("decision") >= 0).cast("int")
        )


def _group_support_by_gamma(
    support_vectors: pa.Array, gammas: pa.Array
) -> list[Support]:
    """Merge the blocks' support vectors into one ``Support`` per distinct gamma."""
    terms = []
    for gamma in gammas.unique():
        flattened = pc.list_flatten(support_vectors.filter(pc.equal(gammas, gamma)))
        if len(flattened):
            vectors, coefs = (
                pc.struct_field(flattened, name) for name in ("features", "coef")
            )
            terms.append(
                sort_support(to_matrix(vectors), coefs.to_numpy(), gamma.as_py())
            )
    return terms


def _exponent_cutoff(coefs: np.ndarray, intercept: float) -> float:
    """Return the exponent beyond which the kernel sum is below the intercept's rounding error."""
    if not (intercept and coefs.any()):
        return UNDERFLOW_EXPONENT
    exponent = np.log(4 * np.abs(coefs).sum()) - np.log(np.spacing(abs(intercept)))
    return float(np.clip(exponent, 1, UNDERFLOW_EXPONENT))


def _compute_decisions(
    features: pa.Array, terms: Sequence[Support], intercept: float
) -> np.ndarray:
    matrix = to_matrix(features)
    decisions = np.empty(len(features))
    for indices in partition_points(matrix, _ROWS_PER_BATCH, np.arange(len(matrix))):
        points, inverse = distinct_rows(matrix[indices])
        sums = (
            kernel_sums(points, term, _exponent_cutoff(term[1], intercept))
            for term in terms
        )
        decisions[indices] = intercept + sum(sums, np.zeros(len(points)))[inverse]
    return decisions


def _load_classifiers(blocks: DataFrame) -> tuple[dict, dict]:
    """Collect the intercepts and support vectors to the driver, keyed by group."""
    table = blocks.toArrow().combine_chunks()
    intercepts, terms = {}, {}
    for key, indices in group_rows_by_key(table["group"].combine_chunks()):
        intercepts[key] = table["intercept"][indices[0]].as_py()
        terms[key] = _group_support_by_gamma(
            table["support_vectors"].take(indices), table["gamma"].take(indices)
        )
    return intercepts, terms


def _score_by_broadcast(rows: DataFrame, classifiers: tuple[dict, dict]) -> DataFrame:
    broadcast_classifiers = broadcast_value(rows.sparkSession, classifiers)

    @F.arrow_udf("double")
    def score_batch(groups: pa.Array, features: pa.Array) -> pa.Array:
        intercepts, terms = broadcast_classifiers.value
        decisions = np.full(len(groups), np.nan)
        for key, indices in group_rows_by_key(groups):
            if key in intercepts:
                decisions[indices] = _compute_decisions(
                    features.take(indices), terms[key], intercepts[key]
                )
        return pa.array(decisions, mask=np.isnan(decisions))

    return rows.withColumn("decision", score_batch("group", "features"))


def _score_by_cogroup(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    def score_bucket(bucket: pa.Table, classifier: pa.Table) -> pa.Table:
        decisions = pa.nulls(len(bucket), pa.float64())
        if len(bucket) and len(classifier):
            terms = _group_support_by_gamma(
                classifier["support_vectors"], classifier["gamma"]
            )
            features = pc.struct_field(bucket["row"], "features")
            decisions = pa.array(
                _compute_decisions(features, terms, classifier["intercept"][0].as_py())
            )
        return pa.table({"row": bucket["row"], "decision": decisions})

    rows = with_row_ids(rows.select("group", "row"), "row_id")
    num_buckets = F.ceil(F.count("*") / ROWS_PER_KEY.get(rows.sparkSession)).alias(
        "lots"
    )
    groups = (
        rows.groupBy("group")
        .agg(num_buckets)
        .withColumn("no", F.monotonically_increasing_id())
    )
    groups = LookupTable(groups, ["group"])
    group_id = F.col("no")
    salt = F.expr("pmod(xxhash64(row_id), lots)")
    all_salts = F.expr("sequence(0L, lots - 1)")
    salted_rows = groups.join(rows).select(
        group_id.alias("group_no"), salt.alias("lot"), "row"
    )
    replicated_blocks = groups.join(blocks, "inner").select(
        group_id.alias("group_no"),
        F.explode(all_salts).alias("lot"),
        *blocks.drop("group").columns,
    )
    num_tasks = 4 * (groups.rows.agg(F.sum("lots")).first()[0] or 0)
    salted_rows, replicated_blocks = (
        repartition_and_group(df, "group_no", "lot", tasks=num_tasks)
        for df in (salted_rows, replicated_blocks)
    )
    schema = StructType([rows.schema["row"]]).add("decision", DoubleType())
    return salted_rows.cogroup(replicated_blocks).applyInArrow(score_bucket, schema)


def _decide_by_join(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_block_sums(
        cells: pa.Array, support_vectors: pa.Array, gammas: pa.Array
    ) -> pa.Array:
        sums = [
            _compute_decisions(
                cell.values,
                _group_support_by_gamma(
                    support_vectors.slice(i, 1), gammas.slice(i, 1)
                ),
                0.0,
            )
            for i, cell in enumerate(cells)
        ]
        return pa.array(sums, pa.list_(pa.float64()))

    vectors = with_row_ids(rows.select("group", "features").distinct(), "row_id")
    capacity = SVM_VECTORS_PER_TASK.get(rows.sparkSession)
    cells = pack_cells(vectors, capacity)
    bounded_blocks = blocks.filter(F.size("support_vectors") > 0).select(
        "group",
        "gamma",
        F.col("support_vectors").alias("members"),
        bounding_box(F.col("support_vectors.features")).alias("box"),
        (UNDERFLOW_EXPONENT / F.col("gamma")).alias("reach"),
        F.col("support_vectors")[0]["features"].alias("features"),
    )
    indexed_blocks = assign_cells(bounded_blocks, capacity).withColumn(
        "block", F.col("seq") - 1
    )
    sums = (
        join_nearby_blocks(
            cells,
            materialize(
                indexed_blocks.select("block", *bounded_blocks.columns), bulky=True
            ),
        )
        .select(
            "points.row_id",
            compute_block_sums("points.features", "members", "gamma").alias("part"),
        )
        .select(F.inline(F.arrays_zip("row_id", "part")))
        .groupBy("row_id")
        .agg(F.sum("part").alias("kernel_sum"))
    )
    intercepts = blocks.groupBy("group").agg(F.max("intercept").alias("decision"))
    joined = lookup_join(vectors, intercepts, ["group"]).join(sums, "row_id", "left")
    decision = F.col("decision") + F.coalesce("kernel_sum", F.lit(0.0))
    decisions = joined.select("group", "features", decision.alias("decision"))
    return lookup_join(rows, decisions, ["group", "features"])
