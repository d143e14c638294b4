"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), and LSH banding.

For each sample and each shingle of weight w, draw r and c from Gamma(2, 1) and b from U(0, 1), then
compute the quantized log weight t = floor(ln w / r + b) and the score a = c / exp(r (t - b + 1)).
The shingle with the lowest score is selected. Two documents select the same (shingle, t) pair with
a probability equal to their weighted Jaccard similarity.

Here r, c and b are derived from three exponential variates x, y and z, as c = x + y,
r = ln(c / x) + z and b = z / r, which have exactly those distributions. The score simplifies to
x / exp(r t). Most shingles have weight 1, where t is 0 and the score is x, so they can be compared
using a single integer each.
"""

from collections.abc import Callable

import numpy as np

from crewledger.llm.batches import mix64
from crewledger.llm.shingles import Shingles

_DRAWS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def draw_samples(
    shingles: Shingles, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Return one signature per document, whose values identify the selected (shingle, t) pairs."""
    hash_seeds = np.random.default_rng(seed).integers(
        2**64, size=num_samples + 1, dtype=np.uint64
    )
    hashes = (mix64(shingles.hashes ^ hash_seeds[0]) >> np.uint64(32)).astype(np.uint32)
    multipliers = hash_seeds[1:, None].astype(np.uint32) | np.uint32(1)
    min_keys = np.full((num_samples, len(shingles.bounds) - 1), np.iinfo(np.uint64).max)

    def min_per_document(
        indices: np.ndarray, key_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents with shingles in ``indices`` and their minimum key per sample."""
        bounds = np.searchsorted(indices, shingles.bounds)
        selected_hashes = hashes[indices]
        doc_indices = np.flatnonzero(np.diff(bounds))
        chunk_size = -(-_DRAWS_PER_CHUNK // max(len(indices), 1))
        chunks = (
            multipliers[i : i + chunk_size] * selected_hashes
            for i in range(0, num_samples, chunk_size)
        )
        starts = bounds[doc_indices]
        return doc_indices, np.vstack(
            [np.minimum.reduceat(key_fn(chunk), starts, 1) for chunk in chunks]
        )

    doc_indices, min_draws = min_per_document(
        np.flatnonzero(weights == 1), lambda draws: draws
    )
    min_keys[:, doc_indices] = _pack_sample_keys(min_draws, np.float32(0))
    weighted_indices = np.flatnonzero(weights != 1)
    log_weights = np.log(weights[weighted_indices])
    doc_indices, weighted_keys = min_per_document(
        weighted_indices, lambda draws: _pack_sample_keys(draws, log_weights)
    )
    min_keys[:, doc_indices] = np.minimum(min_keys[:, doc_indices], weighted_keys)
    return min_keys.T.astype(np.uint32)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each document's signature into one LSH bucket per band."""
    buckets = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = mix64(buckets + band_row)
    return buckets.view(np.int64)


def _pack_sample_keys(draws: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each score into the high 32 bits of a key and its sample id into the low 32 bits.

    Positive floats sort in the same order as their bit patterns, so the keys sort by score.
    """
    rehashed = _mix32(_mix32(draws))
    x = _uniform_to_exponential(draws)
    y = _uniform_to_exponential(rehashed)
    z = _uniform_to_exponential(_mix32(rehashed))
    r = np.log(1 + y / x) + z
    t = np.floor((log_weights + z) / r) * (log_weights != 0)
    score_bits = (x * np.exp(-r * t)).view(np.uint32)
    sample_ids = draws + t.astype(np.int32).view(np.uint32) * _HASH_MULTIPLIER
    return score_bits.astype(np.uint64) << np.uint64(32) | sample_ids


def _mix32(draws: np.ndarray) -> np.ndarray:
    return (draws ^ (draws >> np.uint32(15))) * _HASH_MULTIPLIER


def _uniform_to_exponential(draws: np.ndarray) -> np.ndarray:
    """Map uniform integers to positive, finite exponential variates, preserving order."""
    return -np.log1p(
        (draws.astype(np.float32) + 0.5) * np.float32((2**-22 - 1) / 2**32)
    )
