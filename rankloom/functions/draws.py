"""Uniform random sources and noise expressions.

Every draw has a label, and draws with different labels are independent. Noise uses three labels:
``gate`` (whether a value is perturbed), ``sign`` and ``size``.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    equal_null,
    lit,
    md5,
    rand,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from rankloom.functions.values import as_column

_HEX_DIGITS = 13


class RandomSource:
    """Random number source whose ``uniform(label)`` returns a column uniformly distributed on [0, 1)."""

    def __init__(self, uniform: Callable[[str], Column]):
        self.uniform = uniform

    def below(self, label: str, p: Column | float) -> Column:
        """Return whether the draw for ``label`` is below ``p``."""
        return self.uniform(label) < p


class PortableRandomSource(RandomSource):
    """Keyed random source whose output can be reproduced outside Spark.

    A draw is the first 13 hex digits of the MD5 of ``seed|label|key``, divided by 2^52.
    """

    def __init__(self, seed: int, *key: Column | str):
        super().__init__(
            lambda label: conv(self._digits(label), 16, 10).cast("bigint")
            / 16.0**_HEX_DIGITS
        )
        self._seed = seed
        self._key = [as_column(key_col).cast("string") for key_col in key]

    def below(self, label: str, p: Column | float) -> Column:
        """Return whether the draw is below ``p``. Comparing hex digits is twice as fast as converting them."""
        if isinstance(p, Column) or p >= 1:
            return super().below(label, p)
        return self._digits(label) < f"{math.ceil(p * 16**_HEX_DIGITS):0{_HEX_DIGITS}x}"

    def _digits(self, label: str) -> Column:
        return substring(
            md5(concat_ws("|", lit(f"{self._seed}|{label}"), *self._key)),
            1,
            _HEX_DIGITS,
        )


def row_random_source(seed: int) -> RandomSource:
    """Create a random source that needs no key. Its output depends on partitioning and row order."""
    return RandomSource(
        lambda label: rand(random.Random(f"{seed}|{label}").getrandbits(62))
    )


def hashed_random_source(seed: int, *key: Column | str) -> RandomSource:
    """Create a fast random source that hashes the seed and key, so it is deterministic across task retries."""
    return RandomSource(
        lambda label: shiftrightunsigned(xxhash64(lit(f"{seed}|{label}"), *key), 11)
        / 2.0**53
    )


def generate_seed() -> int:
    """Generate a random seed that differs between runs."""
    return random.SystemRandom().getrandbits(62)


def signed_uniform(rng: RandomSource) -> Column:
    """Return a uniform random value between -1 and 1."""
    return rng.uniform("size") * when(rng.below("sign", 0.5), 1.0).otherwise(-1.0)


def unit_noise(p: Column | float, rng: RandomSource) -> Column:
    """Return unit-magnitude noise: uniform between -1 and 1 with probability ``p``, otherwise 0.

    ``value + unit_noise(p, rng) * m`` equals ``perturb(value, p, m, rng)``, so this column can be
    materialized once and reused to compare several magnitudes.
    """
    return when(rng.below("gate", p), signed_uniform(rng)).otherwise(0.0)


def perturb(
    value: Column, p: Column | float, m: Column | float, rng: RandomSource
) -> Column:
    """Add uniform noise between ``-m`` and ``m`` to ``value`` with probability ``p``."""
    return when(rng.below("gate", p), value + signed_uniform(rng) * m).otherwise(value)


def check_noise_settings(p: float, m: float) -> None:
    """Raise ``ValueError`` unless probability ``p`` is in [0, 1] and magnitude ``m`` is finite and non-negative."""
    if not 0 <= p <= 1:
        raise ValueError(f"the probability p must be from 0 to 1, not {p}")
    if not 0 <= m < math.inf:
        raise ValueError(f"the magnitude m must be finite and at least 0, not {m}")


def valid_noise_settings(p: Column, m: Column) -> Column:
    """Return a non-null boolean column that applies the same validation as :func:`check_noise_settings`."""
    return coalesce(p.between(0, 1) & (m >= 0) & (m < math.inf), lit(False))


def change_tag(original: Column | str, noisy: Column | str) -> Column:
    """Return ``=`` where the values are equal or both null, and ``!`` where they differ."""
    return when(equal_null(original, noisy), "=").otherwise("!")
