"""Rank correlations for time series: rolling windows, autocorrelation and cross-correlation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    date_sub,
    explode,
    expr,
    isnotnull,
    pmod,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from rankloom.functions.calendar import utc_day, utc_week_start
from rankloom.functions.values import (
    as_double,
    as_comparable,
    nan_to_null,
    check_name_collisions,
)
from rankloom.operators.order import median
from rankloom.operators.spearman import spearman_summary
from rankloom.plans.blocks import Blocks, map_blocks, weighted_centred_ranks
from rankloom.plans.joins import join_lookup
from rankloom.plans.slabs import get_shuffle_partitions, choose_task_count
from rankloom.plans.workspace import materialize

_SERIES_PER_TILE = 100


def compute_daily_medians(
    df: DataFrame, col: str, time: str, by: Sequence[str], day: str = "day"
) -> DataFrame:
    """Compute the exact median per group and UTC day, dropping null timestamps: ``by..., day, n, median``."""
    return median(
        df.filter(isnotnull(time)).withColumn(day, utc_day(time)), col, [*by, day]
    )


def rolling_spearman(
    df: DataFrame,
    x: str,
    y: str,
    time: str,
    weeks: int,
    by: Sequence[str] = (),
    min_rows: int = 10,
) -> DataFrame:
    """Compute Spearman's rho over sliding windows of ``weeks`` weeks, starting every Monday at 00:00 UTC.

    Returns ``by..., window_start, n, rho_tie_corrected`` for windows with at least ``min_rows`` complete rows.
    """
    weekly = df.filter(isnotnull(time)).select(
        *by, x, y, utc_week_start(time).alias("_week")
    )
    window_starts = array(
        *[date_sub("_week", 7 * week_offset) for week_offset in range(weeks)]
    )
    keys = [*by, "window_start"]
    summary = spearman_summary(
        weekly.withColumn("window_start", explode(window_starts)), x, y, keys
    )
    return summary.filter(f"n >= {min_rows}").select(*keys, "n", "rho_tie_corrected")


def rank_autocorrelation(
    daily: DataFrame,
    col: str,
    day: str,
    max_lag: int,
    by: Sequence[str],
    min_pairs: int = 10,
) -> DataFrame:
    """Compute the rank autocorrelation of each series: ``by..., lag_days, n, rho_tie_corrected``.

    ``daily`` must have at most one row per series and day, so series length is bounded by the date range.
    For each lag from 1 to ``max_lag``, a day is paired with the day exactly that many days earlier if both
    exist; gaps are not filled.

    Each row is shuffled once. A task pairs and ranks a small batch of whole series, one lag at a time.
    """
    check_name_collisions(by, "lag_days", "n", "rho_tie_corrected")
    points = daily.select(
        *by, unix_date(day).alias("_day"), as_comparable(daily, col).alias("_value")
    )
    points = materialize(points.filter("_day IS NOT NULL AND _value IS NOT NULL"))
    kernel = partial(_correlate_lags, max_lag=max_lag, min_pairs=max(min_pairs, 1))
    tasks = choose_task_count(daily.sparkSession, points.count())
    correlations = map_blocks(
        points,
        by,
        kernel,
        "lag_days int, n bigint, rho_tie_corrected double",
        tasks=tasks,
    )
    return correlations.withColumn(
        "rho_tie_corrected", nan_to_null("rho_tie_corrected")
    )


def cross_correlation(
    daily: DataFrame,
    col: str,
    day: str,
    series: str,
    members: DataFrame,
    site: str,
    min_days: int = 10,
) -> DataFrame:
    """Compute the rank correlation of each pair of series within a site, over their shared days.

    ``daily`` must have at most one row per series and day, and ``members`` maps each series to its ``site``.
    Returns ``series_a, series_b, site, n_days, rho_tie_corrected`` for pairs sharing at least ``min_days`` days.

    The result has one row per pair, and avoids an intermediate row per pair and day. Each series is collected
    into one row, large sites are hash-partitioned into tiles of series, and tasks correlate pairs of tiles.
    """
    spark = daily.sparkSession
    members = members.select(series, site).dropna()
    tile_counts = members.groupBy(site).agg(
        expr(f"int(ceil(count(*) / {_SERIES_PER_TILE})) AS _tiles")
    )
    tiled_members = join_lookup(
        members, tile_counts.filter("_tiles > 1"), [site]
    ).fillna({"_tiles": 1})
    point = struct(as_double(daily, col).alias("value"), unix_date(day).alias("day"))
    series_arrays = (
        daily.dropna(subset=[col, day])
        .groupBy(series)
        .agg(sort_array(collect_list(point)).alias("_points"))
    )
    series_by_tile_pair = (
        series_arrays.filter(size("_points") >= min_days)
        .join(tiled_members, series)
        .withColumn("_tile", pmod(xxhash64(series), "_tiles"))
        .withColumn("_other", expr("explode(sequence(0, _tiles - 1))"))
        .select(
            site,
            expr("least(_tile, _other) AS _low"),
            expr("greatest(_tile, _other) AS _high"),
            "_tile",
            F.col(series).alias("_series"),
            expr("_points.value AS _values"),
            expr("_points.day AS _days"),
        )
    )
    series_type = daily.schema[series].dataType.simpleString()
    output_schema = (
        f"series_a {series_type}, series_b {series_type}, n_days bigint, rho double"
    )
    kernel = partial(_correlate_tiles, min_days=min_days)
    pairs = map_blocks(
        series_by_tile_pair,
        [site, "_low", "_high"],
        kernel,
        output_schema,
        [site],
        get_shuffle_partitions(spark),
    )
    return pairs.select(
        "series_a",
        "series_b",
        site,
        "n_days",
        nan_to_null("rho").alias("rho_tie_corrected"),
    )


def _correlate_lags(series: Blocks, max_lag: int, min_pairs: int):
    """Compute each ``_day, _value`` series' rank autocorrelation at every lag with at least ``min_pairs`` pairs."""
    days = series["_day"].astype(np.int64)
    # Offset the series on one shared time axis, more than max_lag apart, so that no pair spans two series.
    times = series.ids * (np.ptp(days) + max_lag + 1) + days
    order = np.argsort(times)
    times, values = times[order], series.ranks("_value")[order]
    n = np.zeros((len(series), max_lag), dtype=np.int64)
    rho = np.zeros((len(series), max_lag))
    for lag_index in range(max_lag):
        start, stop = (
            np.searchsorted(times, times - lag_index - 1, side)
            for side in ("left", "right")
        )
        current_rows = np.repeat(np.arange(len(times)), stop - start)
        lagged_rows = (stop - np.cumsum(stop - start))[current_rows] + np.arange(
            len(current_rows)
        )
        series_ids = series.ids[current_rows]
        x, y = (
            _compute_midranks(values[side]) - _compute_midranks(series_ids)
            for side in (lagged_rows, current_rows)
        )
        xy, xx, yy = (
            np.bincount(series_ids, products, len(series))
            for products in (x * y, x * x, y * y)
        )
        n[:, lag_index] = np.bincount(series_ids, minlength=len(series))
        with np.errstate(invalid="ignore"):
            rho[:, lag_index] = np.clip(xy / np.sqrt(xx * yy), -1, 1)
    block, lag_index = np.nonzero(n >= min_pairs)
    return series.starts[block], {
        "lag_days": lag_index + 1,
        "n": n[block, lag_index],
        "rho_tie_corrected": rho[block, lag_index],
    }


def _compute_midranks(codes: np.ndarray) -> np.ndarray:
    """Return the midrank of each non-negative integer code, as its 1-based average rank minus 0.5."""
    counts = np.bincount(codes)
    return (np.cumsum(counts) - counts / 2)[codes]


def _correlate_tiles(blocks: Blocks, min_days: int):
    """Correlate the series in each block's ``_low`` tile with those in its ``_high`` tile, which may be the same."""
    names = blocks["_series"]
    values = blocks["_values"]
    days = blocks["_days"]
    is_low = blocks["_tile"] == blocks["_low"]
    is_high = blocks["_tile"] == blocks["_high"]
    results = []
    for rows in blocks.slices():
        left, right = (
            rows.start + np.flatnonzero(mask[rows]) for mask in (is_low, is_high)
        )
        x, y, n = _rank_on_shared_days(
            values[left], days[left], values[right], days[right]
        )
        a, b = np.nonzero(
            (n >= min_days) & (~is_high[left][:, None] | (left[:, None] < right))
        )
        with np.errstate(invalid="ignore"):
            rho = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
        results.append((left[a], right[b], n[a, b], np.clip(rho[a, b], -1, 1)))
    a, b, n, rho = map(np.concatenate, zip(*results))
    sorted_names = np.sort([names[a], names[b]], axis=0)
    return a, {
        "series_a": sorted_names[0],
        "series_b": sorted_names[1],
        "n_days": n,
        "rho": rho,
    }


def _rank_on_shared_days(
    left_values: Sequence,
    left_days: Sequence,
    right_values: Sequence,
    right_days: Sequence,
):
    """Return both series' centred ranks by day, and the number of shared days, for every left/right pair.

    Each series must be sorted by ascending value, with its days in the same order. Ranks are 0 on unshared days.
    """
    all_days = np.unique(np.concatenate([*left_days, *right_days]))
    day_indices = [
        [np.searchsorted(all_days, series_days) for series_days in side]
        for side in (left_days, right_days)
    ]
    presence_masks = [np.zeros((len(all_days), len(side))) for side in day_indices]
    for mask, side in zip(presence_masks, day_indices):
        for index, series_days in enumerate(side):
            mask[series_days, index] = 1

    def compute_ranks(
        side_values: Sequence, side_day_indices: Sequence, other_mask: np.ndarray
    ) -> np.ndarray:
        result = np.zeros((len(side_day_indices), *other_mask.shape))
        for series_ranks, sorted_values, indices in zip(
            result, side_values, side_day_indices
        ):
            series_ranks[indices] = (
                weighted_centred_ranks(sorted_values, other_mask[indices])
                * other_mask[indices]
            )
        return result

    x = compute_ranks(left_values, day_indices[0], presence_masks[1])
    y = compute_ranks(right_values, day_indices[1], presence_masks[0])
    return (
        x.transpose(0, 2, 1),
        y.transpose(2, 0, 1),
        (presence_masks[0].T @ presence_masks[1]).astype(np.int64),
    )
