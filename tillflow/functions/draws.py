"""Deterministic random value generation.

`rand(seed)` depends on partitioning, so its output changes with cluster size and task retries. These expressions hash
the seed, a salt and the row's key columns instead, so a row gets the same value wherever it is computed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    pmod,
    substring,
    translate,
    when,
    xxhash64,
)


@dataclass(frozen=True)
class DeterministicRandom:
    """Random column expressions keyed by the `identity` columns. Different salts give independent values."""

    seed: int
    identity: tuple[str, ...]

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(xxhash64(lit(f"{self.seed}:{salt}"), *self.identity))

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a uniformly distributed integer in `[0, bound)`."""
        return pmod(self.bits(salt), lit(bound).cast("bigint"))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer in `[low, high]`."""
        return self.below(salt, high - low + 1) + low

    def weighted(self, salt: str, weights: Mapping[object, int]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        draw = self.below(salt, sum(weights.values()))
        thresholds = accumulate(weights.values())
        return coalesce(
            *(
                when(draw < bound, lit(value))
                for value, bound in zip(weights, thresholds)
            )
        )

    def distinct_below(self, salt: str, bound: int, count: int) -> Column:
        """Sample `count` integers in `[0, bound)` without replacement. Every prefix of the array is also uniform.

        Each value is drawn as a rank among the remaining integers, then adjusted for the previous ranks in reverse
        order (a Lehmer code). The expression doubles in size with each sample, so keep `count` small.
        """
        ranks = [self.below(f"{salt}:{i}", bound - i) for i in range(count)]
        samples = []
        for i, sample in enumerate(ranks):
            for prev_rank in reversed(ranks[:i]):
                sample = sample + (sample >= prev_rank).cast("bigint")
            samples.append(sample)
        return array(*samples).cast("array<bigint>")

    def uuid(self, salt: str) -> Column:
        """Return a lowercase version 4 UUID."""
        digest = md5(concat_ws(":", lit(f"{self.seed}:{salt}"), *self.identity))
        variant = translate(
            substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
        )
        return concat_ws(
            "-",
            substring(digest, 1, 8),
            substring(digest, 9, 4),
            concat(lit("4"), substring(digest, 14, 3)),
            concat(variant, substring(digest, 18, 3)),
            substring(digest, 21, 12),
        )
