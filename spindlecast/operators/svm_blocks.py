"""Solve the SVM dual by parallel block minimization, for groups too large for a single task.

The algorithm follows Hsieh, Si and Dhillon (2017). A state table holds each example's coefficient
and residual. Each pass partitions the active set into compact cells, whose boundaries shift between
passes. Each cell proposes its optimal update for a few trial intercepts. Two of those proposals are
interpolated to satisfy the equality constraint (coefficients sum to zero), and a line search picks
the step size along the resulting direction.

Shrinking deactivates examples whose gradient holds them at a bound. They are rechecked only once
the active set is much closer to its optimum. A group converges when all its examples meet the same
stopping criterion as a single-task fit. The number of passes is unbounded.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlecast.errors import ConvergenceError
from spindlecast.numerics.arrays import in_vector_order, to_matrix, to_vectors
from spindlecast.numerics.dual import MIN_BOUND_SLACK, TOLERANCE
from spindlecast.numerics.working_sets import LargeBlockSolver
from spindlecast.operators.cells import z_order_key
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.partitioning import max_tasks
from spindlecast.operators.scoring import Scorer
from spindlecast.workspace import materialize, scratch_path, scratch_scope, with_row_ids

log = logging.getLogger(__name__)

# Number of groups solved at once. Their search state, a few scalars each, is shipped with the job.
_GROUPS_PER_BATCH = 256

# Offsets of the trial intercepts from the current estimate, in units of the search width.
_INTERCEPT_OFFSETS = (-1.0, -0.25, 0.0, 0.25, 1.0)

# An example at a bound is deactivated only if its gradient toward that bound is at least this large.
_SHRINKING_MARGIN = 0.02

# Inactive examples are rechecked once the active set's optimality gap has dropped by this factor.
_PROGRESS_PER_CHECK = 50

# A fit is considered stalled after this many consecutive passes without improvement.
_PATIENCE = 30


@dataclass
class _InterceptSearch:
    """Intercept search range and convergence state for one group."""

    intercept: float = 0.0
    width: float = 1.0
    gap: float = math.inf
    idle_passes: int = 0

    def trials(self) -> np.ndarray:
        return self.intercept + self.width * np.array(_INTERCEPT_OFFSETS)

    def balance(self, totals: np.ndarray) -> np.ndarray:
        """Return weights that combine the trial updates into one that sums to zero.

        The weights are all zero if the trials do not bracket zero. Also adjusts the search range.
        """
        weights = np.zeros(len(totals))
        trials = self.trials()
        if totals[0] < 0 or totals[-1] > 0:
            self.intercept, self.width = (
                trials[0 if totals[0] < 0 else -1],
                4 * self.width,
            )
            return weights
        left = min(np.flatnonzero(totals >= 0)[-1], len(totals) - 2)
        decrease = totals[left] - totals[left + 1]
        weights[left + 1] = totals[left] / decrease if decrease else 0.5
        weights[left] = 1 - weights[left + 1]
        shift = weights @ trials - self.intercept
        self.intercept += shift
        self.width = max(4 * abs(shift), self.width / 3, TOLERANCE)
        return weights

    def step(self, slope: float, curvature: float) -> float:
        """Return the line search step size. Raise ``ConvergenceError`` if the fit has stalled."""
        step_size = (
            0.0 if slope <= 0 else 1.0 if slope >= curvature else slope / curvature
        )
        self.idle_passes = self.idle_passes + 1 if step_size * slope < 1e-14 else 0
        if self.idle_passes >= _PATIENCE:
            raise ConvergenceError(
                f"the SVM fit stalled with an optimality gap of {self.gap:.3g}"
            )
        return step_size


def solve_in_blocks(points: DataFrame, capacity: int) -> DataFrame:
    """Add ``coef`` and ``intercept`` to distinct rows of group, features, bound and gamma."""
    groups = with_row_ids(points.select("group").distinct(), "group_no")
    initial_values = {"coef": F.lit(0.0), "residual": F.signum("bound")}
    state = lookup_join(points, groups, ["group"]).withColumns(initial_values)
    group_ids = (row.group_no for row in groups.toLocalIterator())
    solved = [
        _solve(
            state.filter(F.col("group_no").isin(*batch_ids)),
            {gid: _InterceptSearch() for gid in batch_ids},
            capacity,
        )
        for batch_ids in batched(group_ids, _GROUPS_PER_BATCH)
    ]
    return reduce(DataFrame.unionByName, solved).select(
        *points.columns, "coef", "intercept"
    )


def _movable() -> tuple[Column, Column]:
    """Return predicates for whether a coefficient can increase and decrease within its bounds."""
    slack = MIN_BOUND_SLACK * F.least(F.abs("bound"), F.lit(1.0))
    lower = F.least("bound", F.lit(0.0))
    upper = F.greatest("bound", F.lit(0.0))
    return F.col("coef") < upper - slack, F.col("coef") > lower + slack


def _compute_optimality_gaps(state: DataFrame, *more: Column) -> dict[int, Row]:
    """Collect each group's ``gap`` (maximum KKT violation), ``intercept`` and ``more`` aggregates."""
    can_increase, can_decrease = _movable()
    residual = F.col("residual")
    max_residual = F.max(F.when(can_increase, residual))
    min_residual = F.min(F.when(can_decrease, residual))
    mean_free_residual = F.avg(F.when(can_increase & can_decrease, residual))
    group_stats = state.groupBy("group_no").agg(
        F.coalesce(max_residual - min_residual, F.lit(0.0)).alias("gap"),
        F.coalesce(
            mean_free_residual,
            (max_residual + min_residual) / 2,
            max_residual,
            min_residual,
        ).alias("intercept"),
        *more,
    )
    return {row.group_no: row for row in group_stats.collect()}


def _lookup_by_group(values: Mapping[int, float | np.ndarray]) -> Column:
    group_ids = F.lit(list(values)).cast("array<bigint>")
    lookup_map = F.map_from_arrays(
        group_ids, F.lit(np.array(list(values.values()), float).tolist())
    )
    return F.try_element_at(lookup_map, "group_no")


def _solve(
    state: DataFrame, searches: dict[int, _InterceptSearch], capacity: int
) -> DataFrame:
    spark, pass_counter = state.sparkSession, count(1)
    paths = cycle([scratch_path(spark), scratch_path(spark)])
    while True:
        group_stats = _compute_optimality_gaps(state)
        intercept = _lookup_by_group(
            {gid: row.intercept for gid, row in group_stats.items()}
        )
        searches = {
            gid: search
            for gid, search in searches.items()
            if group_stats[gid].gap >= TOLERANCE
        }
        if not searches:
            return state.withColumn("intercept", intercept)
        for gid, search in searches.items():
            search.gap = group_stats[gid].gap
        margin = _lookup_by_group(
            {gid: max(s.gap / 4, _SHRINKING_MARGIN) for gid, s in searches.items()}
        )
        (can_increase, can_decrease), gradient = (
            _movable(),
            F.col("residual") - intercept,
        )
        is_active = (
            (can_increase & (gradient > -margin)) | (can_decrease & (gradient < margin))
        ).eqNullSafe(True)
        with scratch_scope(spark):
            active_set = state.filter(is_active).withColumn("start", F.col("coef"))
            active_set = _improve(active_set, searches, capacity, pass_counter)
            updates = active_set.withColumn("move", F.col("coef") - F.col("start"))
            inactive_set = _build_update_scorer(updates).add_decision(
                state.filter(~is_active)
            )
            inactive_set = inactive_set.withColumn(
                "residual", F.expr("residual - nvl(decision, 0)")
            )
            next_state = inactive_set.select(*state.columns).unionByName(
                active_set.select(*state.columns)
            )
            state = materialize(next_state, next(paths))


def _build_update_scorer(updates: DataFrame, size: int | None = None) -> Scorer:
    """Build a scorer that computes how coefficient updates change each example's kernel sum."""
    support_vector = F.struct(F.col("move").alias("coef"), "features")
    blocks = (
        updates.filter(F.col("move") != 0)
        .groupBy("group_no", "cell", "gamma")
        .agg(F.sort_array(F.collect_list(support_vector)).alias("support_vectors"))
    )
    return Scorer(blocks.withColumn("intercept", F.lit(0.0)), ["group_no"], size)


def _improve(
    active_set: DataFrame,
    searches: dict[int, _InterceptSearch],
    capacity: int,
    pass_counter: Iterator[int],
) -> DataFrame:
    """Run passes until every group reaches its target gap, reusing two scratch tables."""
    spark = active_set.sparkSession
    row_count = active_set.count()
    target_gaps = {
        gid: max(s.gap / _PROGRESS_PER_CHECK, TOLERANCE) for gid, s in searches.items()
    }
    columns = active_set.columns
    proposals_path = scratch_path(spark)
    updates_path = scratch_path(spark)
    schema = StructType(
        [*active_set.schema, *StructType.fromDDL("cell bigint, moves array<double>")]
    )
    num_tasks = (
        1
        if row_count <= capacity
        else min(math.ceil(1.2 * row_count / capacity), max_tasks(active_set))
    )
    while True:
        pass_no = next(pass_counter)
        sorted_df = (
            active_set.withColumn("position", z_order_key(pass_no))
            .repartitionByRange(num_tasks, "group_no", "position")
            .sortWithinPartitions("group_no", "position")
        )
        proposals = sorted_df.select(*columns).mapInArrow(
            partial(_propose_updates, searches, capacity), schema
        )
        cell_id = F.col("cell") * num_tasks + F.spark_partition_id()
        proposals = materialize(proposals.withColumn("cell", cell_id), proposals_path)

        totals = F.array(
            *(F.sum(F.col("moves")[trial]) for trial in range(len(_INTERCEPT_OFFSETS)))
        )
        group_stats = _compute_optimality_gaps(proposals, totals.alias("totals"))
        for gid, search in searches.items():
            search.gap = group_stats[gid].gap
        log.info(
            "pass %d: %d examples, gap %.4f",
            pass_no,
            row_count,
            max(row.gap for row in group_stats.values()),
        )
        searches = {
            gid: search
            for gid, search in searches.items()
            if search.gap >= target_gaps[gid]
        }
        if not searches:
            return proposals
        trial_weights = {
            gid: search.balance(np.array(group_stats[gid].totals))
            for gid, search in searches.items()
        }
        with scratch_scope(spark):
            active_set = _apply_updates(
                proposals, trial_weights, searches, row_count, updates_path
            ).select(*columns)


def _apply_updates(
    proposals: DataFrame,
    trial_weights: Mapping[int, np.ndarray],
    searches: Mapping[int, _InterceptSearch],
    size: int,
    path: str,
) -> DataFrame:
    direction = sum(
        F.col("moves")[trial] * F.col("mix")[trial]
        for trial in range(len(_INTERCEPT_OFFSETS))
    )
    updates = proposals.withColumn("mix", _lookup_by_group(trial_weights)).withColumn(
        "move", direction
    )
    scored = _build_update_scorer(updates, size).add_decision(
        updates.drop("mix", "moves")
    )
    scored = materialize(scored.fillna(0, ["move", "decision"]), path)
    coef_delta = F.col("move")
    decision_delta = F.col("decision")
    line_search_terms = scored.groupBy("group_no").agg(
        F.sum(coef_delta * F.col("residual")), F.sum(coef_delta * decision_delta)
    )
    step_sizes = {
        gid: searches[gid].step(*terms) if gid in searches else 0
        for gid, *terms in line_search_terms.collect()
    }
    step_size = _lookup_by_group(step_sizes)
    return scored.withColumns(
        {
            "coef": F.col("coef") + step_size * coef_delta,
            "residual": F.col("residual") - step_size * decision_delta,
        }
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.Table]:
    """Split batches sorted by group into single-group blocks of at most ``capacity`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while len(batch):
            group_ids = batch["group_no"].to_numpy()
            if buffer and (
                buffered_rows == capacity
                or buffer[0]["group_no"][0].as_py() != group_ids[0]
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
            slice_size = min(
                capacity - buffered_rows,
                int(np.searchsorted(group_ids, group_ids[0], side="right")),
            )
            buffer.append(batch[:slice_size])
            batch = batch[slice_size:]
            buffered_rows = buffered_rows + slice_size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _propose_updates(
    searches: Mapping[int, _InterceptSearch],
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Solve each cell for every trial intercept and append the coefficient updates as ``moves``."""
    for cell_id, cell in enumerate(
        map(in_vector_order, _split_into_blocks(batches, capacity))
    ):
        updates = np.zeros((len(cell), len(_INTERCEPT_OFFSETS)))
        if search := searches.get(cell["group_no"][0].as_py()):
            bound, coef, residual = (
                cell[name].to_numpy() for name in ("bound", "coef", "residual")
            )
            gamma = cell["gamma"][0].as_py()
            solver = LargeBlockSolver(
                to_matrix(cell["features"]), gamma, bound, coef, residual
            )
            for trial, intercept in enumerate(search.trials()):
                solver.trade_at(intercept)
                updates[:, trial] = (
                    solver.solve(max(TOLERANCE / 4, search.gap / 100)) - coef
                )
        cell = cell.append_column("cell", pa.repeat(cell_id, len(cell)))
        yield from cell.append_column("moves", to_vectors(updates)).to_batches()
