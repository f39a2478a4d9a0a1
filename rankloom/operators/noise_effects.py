"""Measure how noise affects a column's statistics, to help choose settings before releasing data.

Functions that compare settings sample once per row from ``seed`` and ``key``, like a keyed
:func:`~rankloom.operators.noise.add_noise`, and reuse the same random numbers for every setting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, posexplode

from rankloom.functions.draws import (
    PortableRandomSource,
    check_noise_settings,
    perturb,
    signed_uniform,
    unit_noise,
)
from rankloom.functions.values import as_double, as_comparable, is_finite
from rankloom.operators.kendall import concordance_counts, pair_measure
from rankloom.operators.order import median
from rankloom.operators.ranks import average_rank, average_ranks
from rankloom.operators.significance import distribution_distance
from rankloom.operators.spearman import classic_rho
from rankloom.plans.blocks import Blocks, map_blocks
from rankloom.plans.joins import union_all
from rankloom.plans.workspace import materialize

_EXTRAPOLATED_TRIALS = 5


def summarize_changes(
    df: DataFrame, original: str, noisy: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize how many finite values changed and by how much.

    Returns ``by..., n, n_changed, mean_change, mean_squared_change, max_abs_change``. The last three are
    computed over all ``n`` rows and should converge to 0, ``p * m**2 / 3`` and ``m``.
    """
    changes = df.filter(is_finite(original)).select(
        *by, (F.col(noisy) - F.col(original)).alias("_change")
    )
    return changes.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr("count_if(_change != 0) AS n_changed"),
        expr("avg(_change) AS mean_change"),
        expr("avg(_change * _change) AS mean_squared_change"),
        expr("max(abs(_change)) AS max_abs_change"),
    )


def compute_rank_displacement(
    df: DataFrame, original: str, noisy: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize absolute rank changes within each group: ``by..., n, n_moved, mean_shift, max_shift``."""
    values = materialize(df.select(*by, original, noisy))
    ranked = average_ranks(values, {original: "_before", noisy: "_after"}, by)
    shifts = ranked.select(*by, expr("abs(_after - _before) AS _shift"))
    return shifts.groupBy(*by).agg(
        expr("count(_shift) AS n"),
        expr("count_if(_shift > 0) AS n_moved"),
        expr("avg(_shift) AS mean_shift"),
        expr("max(_shift) AS max_shift"),
    )


def measure_effect_on_distribution(
    df: DataFrame, original: str, noisy: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the original and noisy values: ``by..., n, distance``."""
    values = materialize(df.select(*by, original, noisy))
    unpivoted = values.select(
        *by, posexplode(array(original, noisy)).alias("_version", "_value")
    )
    distances = distribution_distance(unpivoted, "_value", expr("_version = 1"), by)
    return distances.select(*by, expr("n_first AS n"), "distance")


def effect_on_median(
    df: DataFrame,
    col: str,
    probabilities: Sequence[float],
    magnitudes: Sequence[float],
    seed: int,
    key: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact median before and after noise for each setting: ``by..., p, m, n, median, noisy_median``."""
    # Setting 0 is the no-noise baseline, which gives the original median.
    settings = [(0.0, 0.0), *product(map(float, probabilities), map(float, magnitudes))]
    for p, m in settings:
        check_noise_settings(p, m)
    rng = PortableRandomSource(seed, *key)
    columns = {
        "_value": as_double(df, col),
        "_gate": rng.uniform("gate"),
        "_size": signed_uniform(rng),
    }
    noise_inputs = materialize(df.withColumns(columns).select(*by, *columns))
    noisy_values_sql = ", ".join(
        f"if(_gate < {p}D, _value + _size * {m}D, _value)" for p, m in settings
    )
    noisy = noise_inputs.select(
        *by, expr(f"posexplode(array({noisy_values_sql})) AS (_setting, _value)")
    )
    median_by_setting = expr(
        "map_from_entries(collect_list(struct(_setting, median))) AS _medians"
    )
    medians = (
        median(noisy, "_value", [*by, "_setting"])
        .groupBy(*by, "n")
        .agg(median_by_setting)
    )
    structs_sql = ", ".join(
        f"struct({p}D AS p, {m}D AS m, n, _medians[0] AS median, _medians[{index}] AS noisy_median)"
        for index, (p, m) in enumerate(settings[1:], start=1)
    )
    return medians.select(*by, expr(f"inline(array({structs_sql}))"))


def measure_effect_on_correlation(
    df: DataFrame,
    x: str,
    y: str,
    p: float,
    magnitudes: Sequence[float],
    seed: int,
    key: Sequence[str],
) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau after adding noise of each magnitude to ``y``: ``m, n, rho, tau_a``."""
    for m in magnitudes:
        check_noise_settings(p, m)
    ranked = _materialize_ranks_and_noise(df, x, y, p, seed, key)
    counts = concordance_counts(
        _apply_magnitudes(ranked, magnitudes), "_rank", "_value", ["m"]
    )
    settings = df.sparkSession.range(1, numPartitions=1).select(
        _explode_magnitudes(magnitudes)
    )
    partials = union_all(
        [
            settings,
            _compute_rho_by_magnitude(ranked, magnitudes),
            counts.select("m", pair_measure("tau_a")),
        ]
    )
    return (
        partials.groupBy("m")
        .agg(*[F.max(name).alias(name) for name in ("n", "rho", "tau_a")])
        .fillna({"n": 0})
    )


def calibrate_magnitude(
    df: DataFrame,
    col: str,
    p: float,
    target: float,
    step: float,
    largest: float,
    seed: int,
    key: Sequence[str],
) -> DataFrame:
    """Find a noise magnitude one step before the rank correlation with the original drops below ``target``.

    Returns one row ``n, m, rho, rho_next``. ``m`` is a multiple of ``step``; ``rho`` and ``rho_next`` are
    the classic Spearman's rho at ``m`` and ``m + step``. ``rho`` meets the target, and ``rho_next`` is below
    it unless ``m`` is ``largest``. All three are null if there are fewer than two values.

    Each trial ranks the entire column. To limit the number of trials, the search evaluates two adjacent
    magnitudes at a time and extrapolates from them, falling back to bisection.
    """
    check_noise_settings(p, largest)
    if not (0 < step <= largest and -1 < target < 1):
        raise ValueError(
            "step must be above 0 and at most largest, and target between -1 and 1"
        )
    ranked = _materialize_ranks_and_noise(df, col, col, p, seed, key)
    [[n, quartiles]] = ranked.selectExpr(
        "count(*)", "percentile_approx(_value, array(0.25, 0.75), 100)"
    ).collect()

    def evaluate_rho(trials: Sequence[int]) -> dict[int, float]:
        rho_df = _compute_rho_by_magnitude(ranked, [steps * step for steps in trials])
        return {round(row.m / step): row.rho for row in rho_df.collect()}

    result = dict.fromkeys(["m", "rho", "rho_next"])
    if n >= 2:
        steps, rho = _find_crossing(
            evaluate_rho,
            target,
            math.floor(largest / step),
            (quartiles[1] - quartiles[0]) / step,
        )
        result = {"m": steps * step, "rho": rho[steps], "rho_next": rho[steps + 1]}
    return ranked.selectExpr("count(*) AS n").withColumns(
        {k: lit(v).cast("double") for k, v in result.items()}
    )


def recover_distribution(
    df: DataFrame,
    col: str,
    support: range,
    m: int,
    iterations: int,
    seed: int,
    key: Sequence[str],
) -> DataFrame:
    """Perturb all integer values within ``support`` and reconstruct their distribution from the noisy values alone.

    Returns ``col, true_share, estimated_share`` for each value in the support, showing how much of the
    distribution a release discloses. The estimate starts uniform. Each iteration allocates every noisy value
    to the support values within ``m`` of it, in proportion to the current estimate (Agrawal and Srikant, 2000).

    Noisy values between the same two integers have the same candidates, so a single aggregation reduces
    the input to a few histogram bins per support value, and the iterations run on those bins.
    """
    check_noise_settings(1, m)
    values = np.array(support)

    def estimate_distribution(bins: Blocks):
        frequencies = bins["rows"] / bins["rows"].sum()
        is_candidate = (values >= bins["ceiling"][:, None] - m) & (
            values <= bins["floor"][:, None] + m
        )
        estimated_shares = np.full(len(values), 1 / len(values))
        for _ in range(iterations):
            estimated_shares = estimated_shares * (
                (frequencies / (is_candidate @ estimated_shares)) @ is_candidate
            )
        true_shares = frequencies @ (values == bins["original"][:, None])
        return [], {
            col: values,
            "true_share": true_shares,
            "estimated_share": estimated_shares,
        }

    noisy = perturb(as_double(df, col), 1, m, PortableRandomSource(seed, *key))
    histogram = (
        df.filter(F.col(col).between(support[0], support[-1]))
        .select(F.col(col).alias("original"), noisy.alias("noisy"))
        .groupBy(
            "original", expr("floor(noisy) AS floor"), expr("ceil(noisy) AS ceiling")
        )
        .agg(expr("count(*) AS rows"))
    )
    schema = f"`{col}` int, true_share double, estimated_share double"
    return map_blocks(histogram, [], estimate_distribution, schema)


def _explode_magnitudes(magnitudes: Sequence[float]) -> Column:
    return explode(lit([float(m) for m in dict.fromkeys(magnitudes)])).alias("m")


def _materialize_ranks_and_noise(
    df: DataFrame, x: str, y: str, p: float, seed: int, key: Sequence[str]
) -> DataFrame:
    """Materialize the inputs reused for every magnitude: ``_rank`` of x, ``_value`` of y and its ``_unit`` noise."""
    noise = unit_noise(p, PortableRandomSource(seed, *key))
    inputs = df.select(
        as_comparable(df, x).alias("_rank"),
        as_double(df, y).alias("_value"),
        noise.alias("_unit"),
    )
    return materialize(
        average_rank(inputs.dropna(subset=["_rank", "_value"]), "_rank", out="_rank")
    )


def _apply_magnitudes(ranked: DataFrame, magnitudes: Sequence[float]) -> DataFrame:
    return ranked.select("*", _explode_magnitudes(magnitudes)).selectExpr(
        "m", "_rank", "_value + _unit * m AS _value"
    )


def _compute_rho_by_magnitude(
    ranked: DataFrame, magnitudes: Sequence[float]
) -> DataFrame:
    """Compute the classic Spearman's rho between the precomputed ranks and the noisy values: ``m, n, rho``."""
    noisy_ranks = average_rank(
        _apply_magnitudes(ranked, magnitudes), "_value", ["m"], out="_value"
    )
    sum_d2 = expr("sum((_value - _rank) * (_value - _rank)) AS sum_d2")
    return (
        noisy_ranks.groupBy("m")
        .agg(expr("count(*) AS n"), sum_d2)
        .select("m", "n", classic_rho().alias("rho"))
    )


def _find_crossing(
    evaluate_rho: Callable[[Sequence[int]], dict[int, float]],
    target: float,
    high: int,
    guess: float,
) -> tuple[int, dict[int, float]]:
    """Find a step count, capped at ``high``, where rho meets the target and the next step does not.

    Returns that step count and all evaluated rho values, keyed by step count.
    """
    rho, low = {0: 1.0}, 0
    while low < high or low + 1 not in rho:
        should_extrapolate = (
            math.isfinite(guess) and len(rho) < 2 * _EXTRAPOLATED_TRIALS
        )
        trial = (
            min(max(math.floor(guess), low), high)
            if should_extrapolate
            else (low + high) // 2
        )
        rho |= evaluate_rho([steps for steps in (trial, trial + 1) if steps not in rho])
        if rho[trial] < target:
            high = trial - 1
        elif rho[trial + 1] < target:
            low = high = trial
        else:
            low = min(trial + 1, high)
        guess = _extrapolate_magnitude(trial, rho, target)
    return low, rho


def _extrapolate_magnitude(trial: int, rho: dict[int, float], target: float) -> float:
    """Estimate the step count where rho equals the target by fitting a power law to ``1 - rho``; NaN if none fits."""
    loss = 1 - rho[trial]
    next_loss = 1 - rho[trial + 1]
    if not 0 < loss < next_loss:
        return math.nan
    exponent = math.log(next_loss / loss) / math.log1p(1 / trial)
    return trial * math.exp(min(math.log((1 - target) / loss) / exponent, 50))
