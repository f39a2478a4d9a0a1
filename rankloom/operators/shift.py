"""Exact median of all pairwise differences between two samples (Hodges and Lehmann, 1963).

There are too many differences to materialize. With both samples sorted, however, the differences below
any bound can be counted by binary search, and those between two bounds can be sampled. Each pass over
the data narrows the bounds by about 100x, until few enough remain to select the median directly.

Both samples are stored as sorted slabs (range partitions). A slab is only joined to slabs of the other
sample for which the range of differences could contain the median.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit, pmod, when

from rankloom.functions.values import as_double, is_finite, midpoint
from rankloom.plans.blocks import Blocks, map_batches, map_blocks, create_seeded_rng
from rankloom.plans.joins import join_null_safe
from rankloom.plans.slabs import (
    SLAB,
    plan_slab_layouts,
    is_tied,
    get_max_slab_rows,
    get_shuffle_partitions,
)
from rankloom.plans.workspace import (
    checkpoint,
    materialize,
    materialize_if_nondeterministic,
)

_SAMPLE_SIZE = 262_144
_MIN_SAMPLE_SIZE = 256
_MARGIN_SIGMAS = 4
_BISECTIONS = 60

# Approximate number of control slabs that each slab is joined to.
_PAIRS_PER_SLAB = 4

# Maximum number of times a single task replicates a slab.
_FAN_OUT = 16


class _SearchState(NamedTuple):
    """Median search state for one group. Counts can reach ``n * n_control``, which may overflow 64 bits.

    The two middle differences are guaranteed to be in ``[floor, ceiling]`` and are very likely in
    ``[low, high]``, which is sampled at ``rate``. ``skipped`` counts the differences in slab pairs
    entirely below the floor, and ``open_pairs`` counts those in the candidate slab pairs.
    """

    n: int
    skipped: int
    open_pairs: float
    floor: float
    ceiling: float
    low: float
    high: float
    rate: float
    lower_middle: float | None = None
    upper_middle: float | None = None


class _ProbeResult(NamedTuple):
    """Counts of one slab pair's differences ``<`` and ``<=`` each bound, and a sample of those in between."""

    below_low: int
    up_to_low: int
    below_high: int
    up_to_high: int
    sample: Sequence[float]
    complete: bool


_COUNT_TYPE = "decimal(38,0)"
_SEARCH_STATE_TYPE = f"struct<n: bigint, skipped: {_COUNT_TYPE}, {', '.join(f'{name}: double' for name in _SearchState._fields[2:])}>"
_ROUTE_SCHEMA = f"partners array<int>, alone boolean, search {_SEARCH_STATE_TYPE}"
_PROBE_SCHEMA = f"search {_SEARCH_STATE_TYPE}, counts array<{_COUNT_TYPE}>, sample array<double>, complete boolean"
_SEARCH_COMPLETE_SQL = (
    "search.lower_middle IS NOT NULL AND search.upper_middle IS NOT NULL"
)


def median_shift(df: DataFrame, col: str, group: str, control: object) -> DataFrame:
    """Compute each group's shift relative to the ``control`` group: ``group, n, n_control, median_shift``.

    The shift is the exact median of all pairwise differences (group minus control) between finite
    values. It is null if the control has no finite values.
    """
    is_control = F.col(group).eqNullSafe(control)
    # Negate the control so that differences become sums, which are monotonic in both sorted samples.
    value = as_double(df, col)
    values_df = df.select(
        group, when(is_control, -value).otherwise(value).alias("_value")
    ).filter(is_finite("_value"))
    [layout] = plan_slab_layouts(values_df, [["_value"]], [group], per_task=4)
    runs = checkpoint(
        _build_sorted_slabs(
            layout.assign(materialize_if_nondeterministic(values_df)),
            group,
            layout.tasks,
        )
    )
    slab_stats = runs.select(
        group,
        SLAB,
        "_size",
        expr("values[0] AS least"),
        expr("element_at(values, -1) AS most"),
    )
    control_stats = sorted(slab_stats.filter(is_control).drop(group).collect())
    n_control = sum(row["_size"] for row in control_stats)
    if n_control:
        sample_size = max(
            get_max_slab_rows(df.sparkSession, _SAMPLE_SIZE), _MIN_SAMPLE_SIZE
        )
        settings = {"n_control": n_control, "sample_size": sample_size}
        init_kernel = partial(
            _start_searches, control=np.array(control_stats, dtype=object).T, **settings
        )
        routes = materialize(
            map_blocks(
                slab_stats.filter(~is_control),
                [group],
                init_kernel,
                _ROUTE_SCHEMA,
                keep=[group, SLAB],
            )
        )
        tasks = min(
            get_shuffle_partitions(df.sparkSession), _PAIRS_PER_SLAB * layout.tasks
        )
        # Salt the join key with a lane number to avoid skew when the control has only a few slabs.
        lanes = math.ceil(_PAIRS_PER_SLAB * tasks / len(control_stats))
        [[max_partners]] = routes.selectExpr(
            "coalesce(max(size(partners)), 0)"
        ).collect()
        join_options = {"lanes": lanes, "tasks": tasks, "widest": max_partners}
        join_pairs = partial(
            _join_slab_pairs,
            runs=runs,
            control=runs.filter(is_control),
            group=group,
            **join_options,
        )
        searches = _run_searches(routes, join_pairs, group, settings)
        shifts = searches.select(group, "search.*").withColumn(
            "median_shift", midpoint("lower_middle", "upper_middle")
        )
    else:
        shifts = slab_stats.groupBy(group).agg(
            expr("sum(_size) AS n"), expr("double(NULL) AS median_shift")
        )
    return shifts.select(group, "n", expr(f"{n_control}L AS n_control"), "median_shift")


def _build_sorted_slabs(assigned_df: DataFrame, group: str, tasks: int) -> DataFrame:
    """Return one row per slab with its ``_size`` and sorted ``values``. A tied slab stores its value only once."""

    def sort_slabs(slabs: Blocks):
        return slabs.starts, {
            "_size": slabs.sizes,
            "values": [np.sort(slabs["_value"][rows]) for rows in slabs.slices()],
        }

    slab_keys = [group, SLAB]
    tied_df = (
        assigned_df.filter(is_tied())
        .groupBy(*slab_keys)
        .agg(expr("count(*)"), expr("array(max(_value))"))
    )
    return map_blocks(
        assigned_df.filter(~is_tied()),
        slab_keys,
        sort_slabs,
        "_size long, values array<double>",
        tasks=tasks,
    ).union(tied_df)


def _join_slab_pairs(
    routes: DataFrame,
    runs: DataFrame,
    control: DataFrame,
    group: str,
    lanes: int,
    tasks: int,
    widest: int,
) -> DataFrame:
    """Join each routed slab to its partner control slabs, returning one row per pair with both sorted arrays.

    The arrays are too large to broadcast. ``widest`` is the maximum number of partners per slab. If it
    exceeds ``_FAN_OUT``, slabs are replicated over several shuffle stages to limit the fan-out per task.
    """
    salt_expr = f"explode(sequence(0, {lanes - 1})) AS lane"
    salted_control = control.selectExpr(
        f"{SLAB} AS partner", "_size AS partner_size", "values AS others", salt_expr
    )
    routed = join_null_safe(
        runs.hint("merge"), routes.filter("size(partners) > 0"), [group, SLAB]
    )
    while widest > _FAN_OUT:
        widest = max(math.ceil(widest / _FAN_OUT), _FAN_OUT)
        chunks_expr = f"explode(transform(sequence(1, size(partners), {widest}), at -> slice(partners, at, {widest})))"
        routed = routed.withColumn("partners", expr(chunks_expr)).repartition(
            tasks, group, SLAB, get("partners", 0)
        )
    return (
        routed.withColumns(
            {
                "partner": explode("partners"),
                "lane": pmod(F.hash(group, SLAB), lit(lanes)),
            }
        )
        .repartition(tasks, "partner", "lane")
        .join(salted_control.hint("merge"), ["partner", "lane"])
    )


def _run_searches(
    routes: DataFrame, join_pairs: Callable, group: str, settings: dict[str, int]
) -> DataFrame:
    """Probe the slab pairs of unfinished searches until both middle differences are found for every group."""
    searches = routes.groupBy(group).agg(expr("any_value(search) AS search"))
    for attempt in count():
        pairs = join_pairs(
            join_null_safe(
                routes.drop("search"),
                searches.filter(f"NOT ({_SEARCH_COMPLETE_SQL})"),
                [group],
            )
        )
        probes = map_batches(
            pairs,
            partial(_probe_pairs, attempt=attempt, **settings),
            _PROBE_SCHEMA,
            keep=[group],
        )
        narrowed = map_blocks(
            probes,
            [group],
            partial(_narrow_searches, **settings),
            f"search {_SEARCH_STATE_TYPE}",
        )
        searches = materialize(
            narrowed.unionByName(searches.filter(_SEARCH_COMPLETE_SQL))
        )
        if searches.filter(f"NOT ({_SEARCH_COMPLETE_SQL})").isEmpty():
            return searches


def _start_searches(
    groups: Blocks, control: np.ndarray, n_control: int, sample_size: int
):
    """Initialize each group's search state and list the control slabs to join to each of its slabs."""
    columns = {"partners": [], "alone": [], "search": []}
    for rows in groups.slices():
        sizes = groups["_size"][rows].astype(object)
        search, ranges = _bound_median(
            sizes, groups["least"][rows], groups["most"][rows], control, n_control
        )
        partners = [list(control[0][start:stop]) for start, stop in ranges]
        columns["partners"] += partners
        columns["alone"] += [sum(map(len, partners)) == 1] * len(sizes)
        columns["search"] += [
            search._replace(rate=sample_size / search.open_pairs)._asdict()
        ] * len(sizes)
    return np.arange(groups.table.num_rows), columns


def _bound_median(
    sizes: np.ndarray,
    slab_mins: np.ndarray,
    slab_maxes: np.ndarray,
    control: np.ndarray,
    n_control: int,
):
    """Return a search state bounded by slab statistics alone, and each slab's range of candidate control slabs."""
    control_mins = control[2].astype(float)
    control_maxes = control[3].astype(float)
    control_offsets = np.concatenate([[0], np.cumsum(control[1])])
    lower_pos, upper_pos = _get_median_positions(sizes.sum(), n_control)

    def is_lower_bound(bound: float) -> bool:
        return (
            sizes
            @ control_offsets[
                _searchsorted_sums(slab_mins, control_mins, bound, "left")
            ]
            <= lower_pos
        )

    def is_upper_bound(bound: float) -> bool:
        return (
            sizes
            @ control_offsets[
                _searchsorted_sums(slab_maxes, control_maxes, bound, "right")
            ]
            > upper_pos
        )

    min_sum = slab_mins.min() + control_mins[0]
    max_sum = slab_maxes.max() + control_maxes[-1]
    floor = _bisect(min_sum, max_sum, is_lower_bound)
    ceiling = _bisect(max_sum, min_sum, is_upper_bound)
    start = _searchsorted_sums(slab_maxes, control_maxes, floor, "left")
    stop = _searchsorted_sums(slab_mins, control_mins, ceiling, "right")
    skipped = sizes @ control_offsets[start]
    open_pairs = float(sizes @ control_offsets[stop] - skipped)
    return _SearchState(
        sizes.sum(), skipped, open_pairs, floor, ceiling, floor, ceiling, rate=0
    ), zip(start, stop)


def _probe_pairs(pairs: Blocks, attempt: int, n_control: int, sample_size: int):
    """Probe each slab pair once. If a group has only one pair, run its search to completion locally."""
    searches, probes = [], []
    for index, pair in enumerate(
        pairs.table.drop_columns(["values", "others", "partners"]).to_pylist()
    ):
        x, z = (
            pairs.table[name][index].values.to_numpy() for name in ("values", "others")
        )
        weight = pair["_size"] // len(x) * (pair["partner_size"] // len(z))
        rng = create_seeded_rng(attempt, pair[SLAB], pair["partner"])
        search = _parse_search_state(pair["search"])
        while pair["alone"] and None in search:
            search = _narrow_search_bounds(
                search,
                [_probe_pairwise_sums(x, z, weight, search, sample_size, rng)],
                n_control,
                sample_size,
            )
        searches.append(search._asdict())
        probes.append(
            _probe_pairwise_sums(
                x, z, weight, search, sample_size if None in search else 0, rng
            )
        )
    return np.arange(len(probes)), {
        "search": searches,
        "counts": [list(probe[:4]) for probe in probes],
        "sample": [probe.sample for probe in probes],
        "complete": [probe.complete for probe in probes],
    }


def _narrow_searches(groups: Blocks, n_control: int, sample_size: int):
    """Merge each group's probe results and advance its search by one iteration."""
    counts = groups.table["counts"].to_pylist()
    complete = groups["complete"]
    probes = [
        _ProbeResult(*map(int, pair_counts), sample, is_complete)
        for pair_counts, sample, is_complete in zip(counts, groups["sample"], complete)
    ]
    searches = map(
        _parse_search_state, groups.table["search"].take(groups.starts).to_pylist()
    )
    narrowed = [
        _narrow_search_bounds(state, probes[rows], n_control, sample_size)
        for state, rows in zip(searches, groups.slices())
    ]
    return groups.starts, {"search": [search._asdict() for search in narrowed]}


def _parse_search_state(fields: dict) -> _SearchState:
    return _SearchState(**fields)._replace(skipped=int(fields["skipped"]))


def _get_median_positions(n: int, n_control: int) -> tuple[int, int]:
    return (n * n_control - 1) // 2, n * n_control // 2


def _probe_pairwise_sums(
    x: np.ndarray,
    z: np.ndarray,
    weight: int,
    search: _SearchState,
    max_samples: int,
    rng: np.random.Generator,
) -> _ProbeResult:
    """Count and sample the pairwise sums of two sorted arrays, counting each sum ``weight`` times."""
    cutoffs = [
        _searchsorted_sums(x, z, bound, side)
        for bound in (search.low, search.high)
        for side in ("left", "right")
    ]
    widths = np.maximum(cutoffs[2] - cutoffs[1], 0)
    end_offsets = np.cumsum(widths)
    n_between = int(end_offsets[-1])
    size = min(n_between, math.ceil(n_between * weight * search.rate), max_samples)
    sample_indices = (
        np.arange(size)
        if size == n_between
        else np.sort(rng.integers(n_between, size=size))
    )
    x_indices = np.searchsorted(end_offsets, sample_indices, "right")
    sample = (
        x[x_indices]
        + z[cutoffs[2][x_indices] - (end_offsets[x_indices] - sample_indices)]
    )
    return _ProbeResult(
        *(int(cutoff.sum()) * weight for cutoff in cutoffs), sample, size == n_between
    )


def _narrow_search_bounds(
    search: _SearchState,
    probes: Sequence[_ProbeResult],
    n_control: int,
    sample_size: int,
) -> _SearchState:
    """Resolve any middle differences that the probes determine exactly, and narrow the bounds for the rest."""
    counts = zip(*(probe[:4] for probe in probes))
    below_low, up_to_low, below_high, up_to_high = (
        search.skipped + sum(bound_counts) for bound_counts in counts
    )
    positions = zip(
        ("lower_middle", "upper_middle"), _get_median_positions(search.n, n_control)
    )
    unresolved = {
        name: position for name, position in positions if getattr(search, name) is None
    }
    if not all(below_low <= position < up_to_high for position in unresolved.values()):
        # The bounds from the previous sample missed the median. This is rare, so just restart the search.
        return search._replace(
            low=search.floor, high=search.ceiling, rate=sample_size / search.open_pairs
        )
    interior_offsets = {
        name: position - up_to_low
        for name, position in unresolved.items()
        if up_to_low <= position < below_high
    }
    for name in unresolved.keys() - interior_offsets.keys():
        search = search._replace(
            **{name: search.low if unresolved[name] < up_to_low else search.high}
        )
    if not interior_offsets:
        return search

    n_between = below_high - up_to_low
    sample_sizes = [len(probe.sample) for probe in probes]
    sample = np.concatenate([probe.sample for probe in probes])
    order = np.argsort(sample)
    strata = [
        (probe.below_high - probe.up_to_low, max(n_sampled, 1))
        for probe, n_sampled in zip(probes, sample_sizes)
    ]
    if all(probe.complete for probe in probes):
        weights = np.array(
            [n_total // n_sampled for n_total, n_sampled in strata],
            dtype=np.int64 if n_between < 2**63 else object,
        )
        cumulative_weights = np.cumsum(np.repeat(weights, sample_sizes)[order])
        resolved = {
            name: sample[order[np.searchsorted(cumulative_weights, offset, "right")]]
            for name, offset in interior_offsets.items()
        }
        return search._replace(**resolved)

    cdf = np.cumsum(
        np.repeat(
            [n_total / n_sampled / n_between for n_total, n_sampled in strata],
            sample_sizes,
        )[order]
    )
    margin = _MARGIN_SIGMAS / 2 / math.sqrt(sample_size)
    low_quantile = min(interior_offsets.values()) / n_between - margin
    high_quantile = max(interior_offsets.values()) / n_between + margin
    low = (
        sample[order[np.searchsorted(cdf, low_quantile)]]
        if low_quantile > 0
        else search.low
    )
    high = (
        sample[order[np.searchsorted(cdf, high_quantile)]]
        if high_quantile < cdf[-1]
        else search.high
    )
    return search._replace(
        low=low,
        high=high,
        rate=sample_size / (n_between * (high_quantile - low_quantile)),
    )


def _searchsorted_sums(
    x: np.ndarray, z: np.ndarray, bound: float, side: str
) -> np.ndarray:
    """For each ``x``, count the values of sorted ``z`` with ``x + z < bound`` (left) or ``<= bound`` (right).

    Results are checked against the actual sums, because ``bound - x`` is subject to rounding error.
    """
    compare = np.less if side == "left" else np.less_equal
    with np.errstate(over="ignore", invalid="ignore"):
        counts = np.searchsorted(z, bound - x, side)
        overcounted = (counts > 0) & ~compare(x + z[counts - 1], bound)
        undercounted = (counts < len(z)) & compare(
            x + z[np.minimum(counts, len(z) - 1)], bound
        )
        miscounted = np.flatnonzero(overcounted | undercounted)
        counts[miscounted] = 0
        for bit in reversed(range(len(z).bit_length() if len(miscounted) else 0)):
            candidates = np.minimum(counts[miscounted] + 2**bit, len(z))
            counts[miscounted] = np.where(
                compare(x[miscounted] + z[candidates - 1], bound),
                candidates,
                counts[miscounted],
            )
    return counts


def _bisect(valid: float, limit: float, predicate: Callable[[float], bool]) -> float:
    """Bisect for the point closest to ``limit`` that satisfies ``predicate``, which must be true at ``valid``."""
    for _ in range(_BISECTIONS):
        middle = valid / 2 + limit / 2
        if math.isfinite(middle):
            valid, limit = (middle, limit) if predicate(middle) else (valid, middle)
    return valid
