"""The smoothed hinge loss of a linear classifier and its derivatives, summed over a batch."""

import numpy as np

# Examples per chunk, sized so that the working arrays fit in the CPU cache.
_CHUNK_ROWS = 1024


def hinge_sums(
    signed_features: np.ndarray,
    sample_weights: np.ndarray,
    coefs: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Compute the loss, smoothing gap, gradient and Hessian for each candidate model.

    A candidate is a row of ``coefs`` and the matching entry of ``widths``. The result has one flat
    row per candidate and can be summed across batches.

    Each row of ``signed_features`` is an example times its target (+1 or -1), weighted by
    ``sample_weights``. The hinge is smoothed over roughly the given width. The gap bounds how far
    the objective at the smoothed problem's minimizer can exceed the true minimum.
    """
    chunks = (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(sample_weights), _CHUNK_ROWS)
    )
    return sum(
        _chunk_hinge_sums(
            signed_features[rows], sample_weights[rows], coefs, widths[:, None]
        )
        for rows in chunks
    )


def _chunk_hinge_sums(
    signed_features: np.ndarray,
    sample_weights: np.ndarray,
    coefs: np.ndarray,
    width: np.ndarray,
) -> np.ndarray:
    violation = 1 - coefs @ signed_features.T
    loss = np.maximum(violation, 0) @ sample_weights
    gradient = -((sample_weights * (violation > 0)) @ signed_features)

    # Smoothing only affects examples near the hinge point.
    near_hinge = np.flatnonzero((np.abs(violation) < 30 * width).any(axis=0))
    signed_features = signed_features[near_hinge]
    sample_weights = sample_weights[near_hinge]
    violation = violation.take(near_hinge, axis=1)
    scaled_distance = np.abs(violation) / width
    decay = np.exp(-np.minimum(scaled_distance, 30)) * (scaled_distance < 30)
    sigmoid = decay / (1 + decay)
    loss += width[:, 0] * (np.log1p(decay) @ sample_weights)
    gap = width[:, 0] * ((scaled_distance * sigmoid) @ sample_weights)
    weighted_sigmoid = sample_weights * sigmoid
    gradient += (
        np.where(violation > 0, weighted_sigmoid, -weighted_sigmoid) @ signed_features
    )

    # Pairwise feature products are computed once and shared by all candidates.
    curvature = weighted_sigmoid * (1 - sigmoid) / width
    columns = np.ascontiguousarray(signed_features.T)
    hessian = np.empty((len(coefs), len(columns), len(columns)))
    for i, column in enumerate(columns):
        hessian[:, i, i:] = hessian[:, i:, i] = curvature @ (columns[i:] * column).T
    return np.column_stack([loss, gap, gradient, hessian.reshape(len(coefs), -1)])
