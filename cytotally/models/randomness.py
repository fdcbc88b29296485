"""Random numbers seeded per row rather than per task, so results are deterministic under retries and repartitioning."""

import math

import numpy as np

from cytotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_POISSON_CUMULATIVE = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CUMULATIVE, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def random_words(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` 64-bit words per 64-bit key by seeding SplitMix64 (Steele, Lea and Flood, 2014) with it."""
    words = keys.astype(np.uint64)[:, None] + np.arange(
        1, count + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> 27)) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> 31)


def random_uniforms(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform draws per key, strictly between 0 and 1."""
    return ((random_words(keys, count) >> 12) + 0.5) / 2**52


def random_normals(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` standard normal draws per key using the Box-Muller transform."""
    radius, angle = np.split(random_uniforms(keys, 2 * count), 2, axis=1)
    return np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)


def random_poissons(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` Poisson draws with mean 1 per key, each from 16 bits of a random word."""
    bits = random_words(keys, math.ceil(count / 4)).view(np.uint16)[:, :count]
    return _POISSON_QUANTILES[bits].astype(float)
