"""Task-local weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from shelfcast.llm.arrays import GOLDEN_RATIO_64, mix64, chunk_ranges

_N_QUANTILES = 2**16
_KEYS_PER_BATCH = 2**14


def gamma_quantiles() -> np.ndarray:
    """Return evenly spaced Gamma(2, 1) quantiles, used to map 16 random bits to a variate."""
    grid = np.geomspace(1e-3, 20, 4096)
    levels = (np.arange(_N_QUANTILES) + 0.5) / _N_QUANTILES
    return np.interp(levels, 1 - (1 + grid) * np.exp(-grid), grid).astype(np.float32)


def compute_minhash_signatures(
    keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a signature of `n_samples` hashes per non-empty set of keys with positive weights.

    For each sample, a key's hash determines `r` and `c` from Gamma(2, 1) and a uniform `beta`. With
    `t = floor(ln(weight) / r + beta)`, the key that minimises `c / exp(r * (t - beta + 1))` is
    selected, together with its `t`.
    """
    gammas = gamma_quantiles()
    log_gammas = np.log(gammas)
    seeds = mix64(np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    signatures = np.empty((len(bounds) - 1, n_samples), np.uint64)
    for first, end in chunk_ranges(bounds, _KEYS_PER_BATCH):
        span = slice(bounds[first], bounds[end])
        batch_keys = keys[span]
        log_weights = np.log(weights[span]).astype(np.float32)
        starts = bounds[first:end] - bounds[first]
        sizes = np.diff(bounds[first : end + 1])
        for sample, seed in enumerate(seeds):
            bits = mix64(batch_keys + seed)
            draws = bits.view(np.uint16).reshape(-1, 4)
            r = gammas.take(draws[:, 0])
            beta = draws[:, 1] * np.float32(1 / _N_QUANTILES)
            t = np.floor(log_weights / r + beta)
            log_a = log_gammas.take(draws[:, 2]) - r * (t - beta + 1)
            minima = np.flatnonzero(
                log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes)
            )
            argmin = minima[np.searchsorted(minima, starts)]
            signatures[first:end, sample] = bits[argmin] + t[argmin].astype(
                np.int64
            ).view(np.uint64)
    return signatures


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples, salting by position to keep bands distinct."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    bands = salted.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    return bands.sum(axis=2).view(np.int64)
