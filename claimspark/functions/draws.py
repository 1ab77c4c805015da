"""Deterministic random number generation.

``rand()`` depends on partitioning and row order, so its values can differ across task retries and clusters.
These values depend only on a hash of the seed, the draw name and the row key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

_UNIFORM_BITS = 52
_TAIL_TOLERANCE = 1e-14


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns from the row's ``key`` column. Draws with different names are independent."""

    key: str
    seed: int = DEFAULT_SEED

    def bits(self, name: str, *context_cols: str) -> Column:
        """Sample a uniform 64-bit integer for each combination of the key and ``context_cols``.

        The hash is one-to-one on an integer key, so rows with different keys never collide.
        """
        return xxhash64(lit(f"{self.seed}:{name}"), *context_cols, self.key)

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.bits(name), 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(name), lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{name} radius")))
        return mean + stddev * radius * cos(math.tau * self.uniform(f"{name} angle"))

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution by inverting its CDF. Intended for small means."""
        uniform_sample = self.uniform(name)
        count = 0
        pmf = cdf = math.exp(-mean)
        result = when(uniform_sample <= cdf, count)
        while count < mean or pmf > _TAIL_TOLERANCE:
            count += 1
            pmf *= mean / count
            cdf += pmf
            result = result.when(uniform_sample <= cdf, count)
        return result.otherwise(count)
