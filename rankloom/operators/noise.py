"""Additive noise: with probability ``p``, add a uniform random offset between ``-m`` and ``m`` to a value.

The noise has mean 0 and variance ``p * m**2 / 3``. Missing and infinite values are left unchanged. This
masks individual values but provides no formal privacy guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform

from rankloom.functions.draws import (
    PortableRandomSource,
    change_tag,
    check_noise_settings,
    generate_seed,
    hashed_random_source,
    perturb,
    row_random_source,
)
from rankloom.functions.values import as_double, finite_or_null, nan_to_null
from rankloom.operators.order import values_at
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize


def add_noise(
    df: DataFrame,
    col: str,
    p: float,
    m: float,
    seed: int | None = None,
    key: Sequence[str] = (),
    out: str = "noisy",
) -> DataFrame:
    """Add a noisy copy of a numeric column. Requires no shuffle and supports streaming DataFrames.

    With ``key``, which should uniquely identify a row, the noise depends only on the seed and key and can
    be reproduced on any cluster or outside Spark. Without ``key``, even a seeded result depends on the
    partitioning. If ``seed`` is omitted, a new one is generated for each call.
    """
    check_noise_settings(p, m)
    seed = generate_seed() if seed is None else seed
    rng = PortableRandomSource(seed, *key) if key else row_random_source(seed)
    return df.withColumn(out, perturb(as_double(df, col), p, m, rng))


def noise_audit(
    df: DataFrame, original: str, noisy: str, out: str = "tag"
) -> DataFrame:
    """Tag each row ``=`` if the noise left its value unchanged, or ``!`` if it changed."""
    return df.withColumn(out, change_tag(as_double(df, original), as_double(df, noisy)))


def add_noise_to_arrays(
    df: DataFrame,
    col: str,
    p: float,
    m: float,
    key: Sequence[str],
    seed: int | None = None,
    out: str = "noisy",
) -> DataFrame:
    """Add a noisy copy of a numeric array column, sampling noise independently for each ``key`` and element."""
    check_noise_settings(p, m)
    seed = generate_seed() if seed is None else seed

    def perturb_element(element, index):
        return perturb(
            nan_to_null(element.cast("double")),
            p,
            m,
            hashed_random_source(seed, *key, index),
        )

    return df.withColumn(out, transform(col, perturb_element))


def add_scaled_noise(
    df: DataFrame,
    cols: Sequence[str],
    p: float,
    iqr_fraction: float,
    key: Sequence[str],
    seed: int | None = None,
) -> DataFrame:
    """Perturb each column independently, with a magnitude of ``iqr_fraction`` times its interquartile range.

    Returns ``key..., column_name, original, m, noisy``, one row per input row and column. Non-finite
    values become null and are excluded from the quartiles.
    """
    check_noise_settings(p, iqr_fraction)
    seed = generate_seed() if seed is None else seed
    finite_df = df.select(
        *key, *[finite_or_null(as_double(df, name)).alias(name) for name in cols]
    )
    unpivoted = finite_df.unpivot(list(key), list(cols), "column_name", "original")
    quartiles = values_at(
        unpivoted, "original", {"q1": "n div 4", "q3": "3 * n div 4"}, ["column_name"]
    )
    magnitudes = materialize(
        quartiles.select("column_name", (expr("q3 - q1") * iqr_fraction).alias("m"))
    )
    noisy = perturb(
        F.col("original"),
        p,
        F.col("m"),
        hashed_random_source(seed, *key, "column_name"),
    )
    return join_lookup(unpivoted, magnitudes, ["column_name"]).withColumn(
        "noisy", noisy
    )
