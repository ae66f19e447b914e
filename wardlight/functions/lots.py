"""Hash-based sampling within tasks that is deterministic across runs, retries and partitionings."""

import numpy as np


def hash_ids(ids: np.ndarray, *seed: int) -> np.ndarray:
    """Hash each 64-bit id to a pseudo-random 64-bit value that depends only on the id and ``seed``."""
    offset, *multipliers = np.random.SeedSequence(seed).generate_state(4, np.uint64) | 1
    hashes = ids.view(np.uint64) + offset
    for multiplier in multipliers:
        hashes *= multiplier
        hashes ^= hashes >> 32
    return hashes


def sample_mask(hashes: np.ndarray, fraction: float, salt: int) -> np.ndarray:
    """Return a mask selecting about ``fraction`` of the rows. Each random 64-bit ``salt`` gives a different sample."""
    return (
        np.ones(len(hashes), bool)
        if fraction == 1
        else hashes * np.uint64(salt | 1) < int(fraction * 2**64)
    )


def sample_indices(
    hashes: np.ndarray, fraction: float, salt: int
) -> np.ndarray | slice:
    """Return an indexer for the rows selected by :func:`sample_mask`."""
    return (
        slice(None)
        if fraction == 1
        else np.flatnonzero(sample_mask(hashes, fraction, salt))
    )
