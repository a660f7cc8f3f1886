"""Distances and Gaussian kernel sums that stay accurate for counters as large as 2^48."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# exp(-x) underflows to zero in double precision for every x above this.
UNDERFLOW_EXPONENT = 746.0

# Approximate number of distances computed per chunk, sized to fit in the CPU cache.
_DISTANCES_PER_CHUNK = 2**16

# Maximum number of neighbouring points evaluated against the same support vectors.
_PATCH_POINTS = 384

# A point with at most this many support vectors in range is compared with them directly.
_SMALL_VECTOR_COUNT = 48

# Above this exponent, exp(-x) loses precision and is much slower to compute.
_SUBNORMAL_EXPONENT = 700.0

# Maximum gamma * squared offset from the origin at which a matrix product is accurate enough.
_MAX_SQUARED_OFFSET = 1e5

# Up to this cutoff, repeated squaring computes kernel values faster than exp.
_COARSE_CUTOFF = 20.0

# Up to this cutoff, kernel values are accurate enough in single precision, which is faster still.
_SINGLE_PRECISION_CUTOFF = 15.0

# Support vectors, their coefficients, gamma, and the axis along which the vectors are sorted.
Support = tuple[np.ndarray, np.ndarray, float, int]


def z_order(points: np.ndarray, seed: int) -> np.ndarray:
    """Return a Z-order (Morton) sort key for each point, as one row of bytes.

    Points that are close in space are mostly close on the curve. The seed shifts the curve, which
    moves the discontinuities that separate neighbouring points.
    """
    num_points, num_dims = points.shape
    shift = np.random.default_rng(seed).integers(2**60, 2**61, num_dims)
    grid = np.clip(np.floor(points * 16), -(2**60), 2**60).astype(np.int64) + shift
    bits = np.unpackbits(
        grid.astype(">u8").view(np.uint8).reshape(num_points, num_dims, 8), axis=2
    )
    return np.packbits(
        bits.transpose(0, 2, 1).reshape(num_points, 64 * num_dims), axis=1
    )


def widest_axis(points: np.ndarray) -> int:
    """Return the axis with the largest spread, trimming both tails to ignore outliers."""
    sorted_coords = np.sort(points, axis=0)
    trim = len(points) // 5
    return int((sorted_coords[-1 - trim] - sorted_coords[trim]).argmax())


def split_on_widest_axis(
    points: np.ndarray, rows: np.ndarray, quantile: float = 0.5
) -> tuple[int, list[np.ndarray]]:
    """Split ``rows`` near ``quantile`` on their widest axis, returning the axis and both parts."""
    num_rows = len(rows)
    sample = np.sort(points[rows[:: num_rows // 256 + 1]], axis=0)
    trims = 0, len(sample) // 20, len(sample) // 5
    axis = int(np.lexsort([sample[-1 - trim] - sample[trim] for trim in trims])[-1])
    coords = points[rows, axis]
    order = np.argsort(coords, kind="stable")
    boundaries = np.append(np.flatnonzero(np.diff(coords[order])) + 1, num_rows)
    min_size = max(num_rows // 8, 1)
    split_idx = min(
        max(
            boundaries[np.abs(boundaries - int(quantile * num_rows)).argmin()], min_size
        ),
        num_rows - min_size,
    )
    return axis, np.split(rows[order], [split_idx])


def partition_points(
    points: np.ndarray,
    size: int,
    rows: np.ndarray,
    rng: np.random.Generator | None = None,
) -> Iterator[np.ndarray]:
    """Recursively split ``rows`` into spatial partitions of at most ``size`` points.

    Passing ``rng`` randomizes the splits, so repeated calls don't always separate the same neighbours.
    """
    if len(rows) > size:
        for child_rows in split_on_widest_axis(
            points, rows, rng.uniform(0.2, 0.8) if rng else 0.5
        )[1]:
            yield from partition_points(points, size, child_rows, rng)
    elif len(rows):
        yield np.sort(rows)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def squared_distances(
    points: np.ndarray, others: np.ndarray, max_squared_offset: float = 1e6
) -> np.ndarray:
    """Compute the pairwise squared distances between ``points`` and ``others``.

    A matrix product is fast but suffers catastrophic cancellation far from its origin, so points
    whose squared offset from the median exceeds ``max_squared_offset`` use direct differences.
    """
    origin = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    offsets = points - origin
    other_offsets = others - origin
    norms = squared_norms(offsets)
    left = np.column_stack([-2 * offsets, norms, np.ones(len(points))])
    right = np.column_stack(
        [other_offsets, np.ones(len(others)), squared_norms(other_offsets)]
    )
    distances = left @ right.T
    far_rows = np.flatnonzero(norms > max_squared_offset)
    distances[far_rows] = squared_norms(points[far_rows, None, :] - others)
    return distances


def rounded_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise squared distances, rounded to 24 bits so numerical error cannot break ties."""
    mantissas, exponents = np.frexp(squared_norms(points - others))
    return np.ldexp(mantissas.astype(np.float32).astype(np.float64), exponents)


def pair_distances(
    points: np.ndarray, rows: np.ndarray, centres: np.ndarray, centre_idx: np.ndarray
) -> np.ndarray:
    """Compute rounded squared distances from ``points[rows]`` to ``centres[centre_idx]`` in chunks."""
    distances = np.empty(len(rows))
    for start in range(
        0, len(rows), chunk_size := _DISTANCES_PER_CHUNK // points.shape[1] + 1
    ):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = rounded_distances(
            points[rows[chunk]], centres[centre_idx[chunk]]
        )
    return distances


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index by rounded distance, breaking ties by lowest index."""
    assignments = np.empty(len(points), dtype=int)
    for rows in _chunk_rows(np.arange(len(points)), len(centres)):
        approx_distances = squared_distances(points[rows], centres)
        is_candidate = (
            approx_distances
            <= approx_distances.min(axis=1, keepdims=True) * (1 + 1e-6) + 1e-7
        )
        row_idx, centre_idx = np.divmod(np.flatnonzero(is_candidate), len(centres))
        order = np.lexsort(
            [rounded_distances(points[rows[row_idx]], centres[centre_idx]), row_idx]
        )
        assignments[rows] = centre_idx[
            order[np.searchsorted(row_idx, np.arange(len(rows)))]
        ]
    return assignments


def pairs_within(
    points: np.ndarray, centres: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all (point, centre) index pairs within each point's squared radius ``reach``.

    The result may include a few false positives.
    """
    sample = centres[:: len(centres) // 16 + 1]
    origin = np.sort(sample, axis=0)[len(sample) // 2]
    offsets = points - origin
    centre_offsets = centres - origin
    norms, centre_norms = (
        squared_norms(vectors) * (1 - 1e-12) for vectors in (offsets, centre_offsets)
    )
    left = np.column_stack([offsets, norms - reach, np.ones(len(points))])
    right = np.column_stack(
        [-2 * centre_offsets, np.ones(len(centre_offsets)), centre_norms]
    )
    pairs = [
        np.flatnonzero(left[rows] @ right.T <= 0) + rows[0] * len(centres)
        for rows in _chunk_rows(np.arange(len(points)), len(centres))
    ]
    return np.divmod(np.concatenate(pairs), len(centres))


def sort_support(vectors: np.ndarray, coefs: np.ndarray, gamma: float) -> Support:
    """Prepare support vectors for :func:`kernel_sums` by sorting them along their widest axis."""
    axis = widest_axis(vectors)
    order = np.argsort(vectors[:, axis], kind="stable")
    return vectors[order], coefs[order], gamma, axis


def kernel_sums(
    points: np.ndarray, support: Support, cutoff: float = UNDERFLOW_EXPONENT
) -> np.ndarray:
    """Sum ``coef * exp(-gamma * squared distance)`` over the support vectors for each point.

    Vectors out of range on the sorted axis alone are pruned, as their kernel values would underflow.
    Points with few remaining candidates, typical of raw counters, are compared with those directly.
    Each kernel value has an absolute error of up to ``exp(-cutoff)``.
    """
    vectors, coefs, gamma, axis = support
    starts, ends = _support_index_range(
        support, points[:, axis], points[:, axis], cutoff
    )
    counts = ends - starts
    sums = PatchSet(points, gamma, np.flatnonzero(counts > _SMALL_VECTOR_COUNT)).sums(
        support, cutoff
    )
    sparse_rows = np.flatnonzero((counts <= _SMALL_VECTOR_COUNT) & (counts > 0))
    chunk_ids = np.cumsum(counts[sparse_rows]) * points.shape[1] // _DISTANCES_PER_CHUNK
    for rows in np.split(sparse_rows, np.flatnonzero(np.diff(chunk_ids)) + 1):
        offsets = np.cumsum(counts[rows]) - counts[rows]
        neighbours = np.arange(counts[rows].sum()) + np.repeat(
            starts[rows] - offsets, counts[rows]
        )
        distances = squared_norms(
            points[np.repeat(rows, counts[rows])] - vectors[neighbours]
        )
        sums[rows] = np.add.reduceat(
            decay(gamma * distances, cutoff) * coefs[neighbours], offsets
        )
    return sums


def _support_index_range(
    support: Support, low: np.ndarray, high: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end indices of the vectors in range of each interval on the sorted axis."""
    vectors, _, gamma, axis = support
    coords = np.ascontiguousarray(vectors[:, axis])
    radius = np.sqrt(cutoff / gamma)
    return np.searchsorted(coords, low - radius), np.searchsorted(
        coords, high + radius, side="right"
    )


class Patch:
    """Points centred on a shared origin, so their kernel values need only one matrix product.

    As in :func:`squared_distances`, the product is inaccurate far from the origin. For those points
    it deliberately underestimates distances and only selects candidate pairs to compute directly.
    """

    def __init__(self, points: np.ndarray, gamma: float):
        sample = points[:: len(points) // 16 + 1]
        self.points, self._gamma = points, gamma
        self._origin = np.sort(sample, axis=0)[len(sample) // 2]
        offsets = points - self._origin
        norms = gamma * squared_norms(offsets)
        self._far = norms > _MAX_SQUARED_OFFSET
        norms[self._far] *= 1 - 1e-12
        self._left = np.column_stack([offsets, norms, np.ones(len(points))])

    def kernel_row(self, i: int, cutoff: float) -> np.ndarray:
        """Compute the kernel values between point ``i`` and all points in the patch."""
        exponents = self._left[i] @ self._own_right
        if self._far[i]:
            neighbours = np.flatnonzero(exponents > -cutoff)
            exponents[neighbours] = -self._gamma * squared_norms(
                self.points[neighbours] - self.points[i]
            )
        return np.exp(np.maximum(exponents, -cutoff, out=exponents), out=exponents)

    def sums(self, vectors: np.ndarray, coefs: np.ndarray, cutoff: float) -> np.ndarray:
        """Compute each point's kernel sum over ``vectors`` in chunks."""
        right = self._right(vectors)
        sums = np.zeros(len(self.points))
        for is_far, rows in self._sides:
            left = np.ascontiguousarray(self._left[rows].T)
            partial_sums = np.zeros(len(rows))
            if not is_far and cutoff <= _SINGLE_PRECISION_CUTOFF:
                sums[rows] = _single_precision_sums(right, left, coefs)
                continue
            for start in range(
                0, len(vectors), chunk_size := _DISTANCES_PER_CHUNK // len(rows) + 1
            ):
                exponents = right[start : start + chunk_size] @ left
                chunk_coefs = coefs[start : start + chunk_size]
                in_range = exponents > -cutoff
                num_in_range = np.count_nonzero(in_range)
                if (
                    not is_far
                    and 12 * num_in_range > in_range.size
                    and cutoff <= _COARSE_CUTOFF
                ):
                    partial_sums += chunk_coefs @ _rough_exp(exponents, cutoff)
                elif not is_far and num_in_range == in_range.size:
                    partial_sums += chunk_coefs @ np.exp(exponents, out=exponents)
                elif (
                    not is_far
                    and 8 * num_in_range > in_range.size
                    and cutoff < _SUBNORMAL_EXPONENT
                ):
                    partial_sums += chunk_coefs @ np.exp(
                        exponents.clip(-cutoff, 1, exponents), out=exponents
                    )
                elif num_in_range:
                    pairs = np.flatnonzero(in_range)
                    vector_idx = pairs // len(rows)
                    row_idx = pairs - vector_idx * len(rows)
                    exponents = exponents.ravel()[pairs]
                    if is_far:
                        differences = (
                            self.points[rows[row_idx]] - vectors[start + vector_idx]
                        )
                        exponents = -self._gamma * squared_norms(differences)
                    partial_sums += np.bincount(
                        row_idx, np.exp(exponents) * chunk_coefs[vector_idx], len(rows)
                    )
            sums[rows] = partial_sums
        return sums

    @cached_property
    def _sides(self) -> list[tuple[bool, np.ndarray]]:
        return [
            (is_far, np.flatnonzero(self._far == is_far))
            for is_far in np.unique(self._far)
        ]

    @cached_property
    def _own_right(self) -> np.ndarray:
        return np.ascontiguousarray(self._right(self.points).T)

    def _right(self, vectors: np.ndarray) -> np.ndarray:
        offsets = vectors - self._origin
        right = np.empty((len(vectors), vectors.shape[1] + 2))
        right[:, -2], right[:, -1] = -1, -self._gamma * squared_norms(offsets)
        right[:, :-2] = np.multiply(offsets, 2 * self._gamma, out=offsets)
        return right


class PatchSet:
    """Partitions ``points[rows]`` into compact patches, each evaluated only against nearby vectors."""

    def __init__(self, points: np.ndarray, gamma: float, rows: np.ndarray):
        self.rows = list(partition_points(points, _PATCH_POINTS, rows))
        self.patches = [Patch(points[patch_rows], gamma) for patch_rows in self.rows]
        self._count, num_dims = points.shape
        corners = [
            (patch.points.min(axis=0), patch.points.max(axis=0))
            for patch in self.patches
        ]
        self._low, self._high = np.reshape(corners, (-1, 2, num_dims)).transpose(
            1, 0, 2
        )

    def sums(self, support: Support, cutoff: float | np.ndarray) -> np.ndarray:
        """Compute :func:`kernel_sums` for the selected rows, returning zero for all other rows.

        ``cutoff`` can be a scalar or one value per support vector.
        """
        (vectors, coefs, gamma, axis), low, high = support, self._low, self._high
        sums = np.zeros(self._count)
        cutoffs = np.broadcast_to(cutoff, len(vectors))
        if not self.patches:
            return sums
        starts, ends = _support_index_range(
            support, low[:, axis], high[:, axis], cutoffs.max()
        )
        gaps = np.maximum(low - vectors.max(axis=0), vectors.min(axis=0) - high).clip(0)
        squared_radii = cutoffs / gamma
        needs_float64 = cutoffs > _SINGLE_PRECISION_CUTOFF
        for i in np.flatnonzero(
            (starts < ends) & (squared_norms(gaps) <= squared_radii.max())
        ):
            candidates = slice(starts[i], ends[i])
            box_offsets = np.maximum(vectors[candidates], low[i])
            np.subtract(
                vectors[candidates],
                np.minimum(box_offsets, high[i], out=box_offsets),
                out=box_offsets,
            )
            neighbours = starts[i] + np.flatnonzero(
                squared_norms(box_offsets) <= squared_radii[candidates]
            )
            for subset in filter(
                len,
                (
                    neighbours[needs_float64[neighbours]],
                    neighbours[~needs_float64[neighbours]],
                ),
            ):
                partial_sums = self.patches[i].sums(
                    vectors[subset], coefs[subset], cutoffs[subset].max()
                )
                sums[self.rows[i]] += partial_sums
        return sums


def decay(exponents: np.ndarray, cutoff: float) -> np.ndarray:
    """Return ``exp(-exponents)``, or zero at and above ``cutoff`` to avoid the slow underflow path."""
    in_range = exponents < cutoff
    values = np.where(in_range, -exponents, 0.0)
    return np.multiply(np.exp(values, out=values), in_range, out=values)


def _single_precision_sums(
    right: np.ndarray, left: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Compute ``coefs @ exp(right @ left)`` in single precision.

    Only ``right @ left`` needs double precision, because it is prone to cancellation.
    """
    num_points = left.shape[1]
    left = left / np.log(2)
    coefs = coefs.astype(np.float32)
    chunk_size = min(_DISTANCES_PER_CHUNK // num_points + 1, len(right))
    sums = np.zeros(num_points)
    min_exponents = np.full(
        (chunk_size, num_points), -4 * _SINGLE_PRECISION_CUTOFF, np.float32
    )
    for start in range(0, len(right), chunk_size):
        values = (right[start : start + chunk_size] @ left).astype(np.float32)
        np.maximum(values, min_exponents[: len(values)], out=values)
        sums += coefs[start : start + chunk_size] @ np.exp2(values, out=values)
    return sums


def _rough_exp(exponents: np.ndarray, cutoff: float) -> np.ndarray:
    """Approximate ``exp(exponents)`` in place to within ``exp(-cutoff)``, for exponents <= 0.

    The error of ``(1 + x / n + (x / n)**2 / 2) ** n`` is less than ``1 / (4 * n**2)``.
    """
    num_squarings = max(int(cutoff / np.log(4)), 5)
    n = 2.0**num_squarings
    values = np.maximum(exponents, -2 * _COARSE_CUTOFF, out=exponents)
    values += n
    np.square(values, out=values)
    values *= 0.5 / n**2
    values += 0.5
    for _ in range(num_squarings):
        np.square(values, out=values)
    return values


def _chunk_rows(rows: np.ndarray, distances_per_row: int) -> list[np.ndarray]:
    chunk_size = max(_DISTANCES_PER_CHUNK // distances_per_row, 128)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
