"""Deterministic pseudorandom draws computed by hashing a row's key.

A draw depends only on the key and a salt, so it is stable across reruns, task retries,
repartitioning and table growth. Different salts give independent draws.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(key: Column, salt: str) -> Column:
    """Return the MD5 hex digest of ``'<salt>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))


def hash32(key: Column, salt: str) -> Column:
    """Return the first 32 bits of the digest as an unsigned integer."""
    return F.conv(F.substring(digest(key, salt), 1, 8), 16, 10).cast("bigint")


def uniform(key: Column, salt: str) -> Column:
    """Draw uniformly from [0, 1)."""
    return hash32(key, salt) / float(2**32)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer from ``low`` (inclusive) to ``high`` (exclusive)."""
    return (F.floor(draw * (high - low)) + low).cast("int")


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a key of ``weights``, with probability proportional to its weight."""
    cum_weights = list(accumulate(weights.values()))
    if not cum_weights or cum_weights[-1] <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    return F.coalesce(
        *[
            F.when(draw < bound / cum_weights[-1], name)
            for name, bound in zip(weights, cum_weights)
        ]
    )


def bernoulli(key: Column, salt: str, probability: Column) -> Column:
    """Return true with the given probability."""
    return uniform(key, salt) < probability


def normal(key: Column, salt: str, mean: float = 0.0, stddev: float = 1.0) -> Column:
    """Draw from a normal distribution using the Box-Muller transform of two uniform draws."""
    radius = F.sqrt(-2.0 * F.log1p(-uniform(key, f"{salt}-radius")))
    angle = 2.0 * math.pi * uniform(key, f"{salt}-angle")
    return mean + stddev * radius * F.cos(angle)
