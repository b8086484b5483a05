"""Error-correcting output codes: assign each class a codeword, and decode predicted bits.

Codes follow Dietterich and Bakiri (1995). Decoding follows Escalera, Pujol and Radeva (2010).
"""

import numpy as np

MAX_BITS = 63

# Number of random codes to try when the exhaustive code would exceed ``MAX_BITS``.
_N_DRAWS = 200


def design_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one well-separated row of up to ``MAX_BITS`` per class.

    Up to seven classes use the exhaustive code, with one bit per binary split of the classes. For
    more, sample random codes with balanced splits and keep the one with the largest minimum
    Hamming distance.
    """
    n_splits = 2 ** max(n_classes - 1, 0) - 1
    if n_splits <= MAX_BITS:
        return 2 * (np.arange(1, n_splits + 1) >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_code = np.tile(np.arange(n_classes)[:, None] % 2 * 2 - 1, MAX_BITS)
    rng = np.random.default_rng(n_classes)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_N_DRAWS)),
        key=least_distance,
    )


def least_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance ``d``. The code corrects fewer than ``d / 2`` errors."""
    return int(_pairwise_hamming_distances(codewords).min())


def decode(
    margins: np.ndarray, codewords: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    """Convert each row of per-bit log-odds to class probabilities using loss-weighted decoding.

    The distance to a codeword is the mean logistic loss of its bits, each weighted by its
    ``accuracy`` on that class, and the nearest class is the most probable. Two codewords differ in
    only a fraction of their bits, so distances are divided by the mean fraction to restore the
    log-odds scale.
    """
    if len(codewords) < 2:
        return np.ones((len(margins), len(codewords)))
    weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    distances = sum(
        np.einsum(
            "rb,cb->rc", np.logaddexp(0, -sign * margins), weights * (codewords == sign)
        )
        for sign in (-1, 1)
    )
    scale = codewords.shape[1] / _pairwise_hamming_distances(codewords).mean()
    odds = np.exp(scale * (distances.min(axis=1, keepdims=True) - distances))
    return odds / odds.sum(axis=1, keepdims=True)


def _pairwise_hamming_distances(codewords: np.ndarray) -> np.ndarray:
    n_classes, n_bits = codewords.shape
    return (n_bits - codewords @ codewords.T)[np.triu_indices(n_classes, 1)] // 2
