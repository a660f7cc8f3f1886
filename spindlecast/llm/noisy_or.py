"""Multiple-instance learning of sentence scores from document-level labels.

A sentence is toxic with probability ``sigmoid(BIAS + sum of its feature weights)``, and a document
is toxic if any of its sentences is. This is the noisy-OR model of Viola et al., "Multiple Instance
Boosting", 2005. A sentence with no features has zero probability, so length alone never makes a
document toxic. A *leak* term accounts for toxic labels that no sentence explains.
"""

import numpy as np

from spindlecast.llm.logistic import sigmoid

BIAS = -6.0

_STEPS = 400

# Regularization strength: scales the per-feature penalties relative to the label likelihood.
_PENALTY = 0.3


def compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard, ``-log P(not toxic)``. A document's hazard is their sum."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def chance(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit_noisy_or(
    labels: np.ndarray,
    sentence_to_doc: np.ndarray,
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    prices: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak hazard by penalized maximum likelihood.

    Feature ``feature_ids[i]`` occurs in sentence ``sentence_ids[i]``, and sentence ``j`` belongs to
    document ``sentence_to_doc[j]``.

    Each weight ``w`` has an elastic net penalty of ``w + w ** 2 / 2``, scaled by its factor in
    ``prices``. The L1 term drops uninformative features. The L2 term prevents a rare word that
    happens to occur in a few toxic documents from flagging a sentence on its own. The penalty warms
    up from zero so that no feature is suppressed too early. Optimization uses Adam with a learning
    rate that decays to zero.
    """
    weights, leak = np.zeros(len(prices)), 0.05
    momentum = np.zeros(len(prices))
    second_moment = np.zeros(len(prices))
    for step in range(1, _STEPS + 1):
        weight_sums = np.bincount(
            sentence_ids, weights[feature_ids], len(sentence_to_doc)
        )
        hazard = leak + np.bincount(
            sentence_to_doc, compute_hazards(weight_sums), len(labels)
        )
        label_prob_ratio = labels / chance(hazard)
        sentence_grads = (1 - label_prob_ratio)[sentence_to_doc] * sigmoid(
            BIAS + weight_sums
        )
        penalty_grad = _PENALTY * prices * (1 + weights) * min(1, 4 * step / _STEPS)
        gradient = penalty_grad + np.bincount(
            feature_ids, sentence_grads[sentence_ids], len(prices)
        )
        momentum += 0.2 * (gradient - momentum)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.5 * (1 - step / _STEPS)
        weights = np.maximum(
            weights - learning_rate * momentum / (np.sqrt(second_moment) + 0.1), 0
        )
        leak = (leak * label_prob_ratio.sum() + 0.5) / (len(labels) + 1)
    return weights, leak
