"""A permutation test of rank correlations.

Each permutation is a uniformly random ordering of a whole group. A group that fits in one task is permuted
locally, so its rows cross the network once. Larger groups are split into blocks. For each permutation, every block
randomly scatters its y ranks across all blocks, with transfer counts distributed as in a global permutation, and
each block then permutes the ranks it receives. Ranks are sent delta-encoded, at a few bytes each, which avoids
creating a row per rank and permutation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from rankloom.functions.draws import generate_seed
from rankloom.operators.spearman import compute_centred_ranks
from rankloom.plans.blocks import Blocks, map_blocks, result_schema, create_seeded_rng
from rankloom.plans.joins import join_null_safe
from rankloom.plans.slabs import (
    get_max_slab_rows,
    get_shuffle_partitions,
    repartition_by_keys,
)
from rankloom.plans.workspace import checkpoint, materialize

# A permutation that ties with the observed statistic must count even if summation order changes the rounding.
_TIE_TOLERANCE = 1 - 1e-12

_VALUES_PER_BATCH = 2**21
_VALUES_PER_TASK = 2**25
_BLOCK_ROWS = 2**18

# Each block receives the y ranks for this many permutations at a time, along with one copy of its x ranks.
_PERMUTATIONS_PER_BATCH = 16

# Seed components that keep the three random streams independent: transfer counts, scattering and local permutation.
_QUOTAS, _DEALING, _SEATING = range(3)


def permutation_test(
    df: DataFrame,
    x: str,
    y: str,
    key: Sequence[str],
    by: Sequence[str] = (),
    shuffles: int = 199,
    seed: int | None = None,
) -> DataFrame:
    """Test each group's rank correlation by permuting ``y``, returning ``by..., n, rho_tie_corrected, p_value``.

    Groups need at least three complete rows, and neither column may be constant. The two-sided p-value is
    ``(k + 1) / (shuffles + 1)``, where ``k`` permutations correlate at least as strongly as the observed data.

    The unique row ``key`` and the seed determine the permutations, so task retries are deterministic.
    """
    seed = generate_seed() if seed is None else seed
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), *key))
    ranked_df = materialize(
        compute_centred_ranks(hashed_df, [x, y], by, keep=["_lot"], count="n").filter(
            "_r0 IS NOT NULL AND n >= 3"
        )
    )
    fits_in_task = col("n") <= get_max_slab_rows(df.sparkSession)
    kernel = partial(_permute_groups, shuffles=shuffles)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    stats_schema = "_as_strong bigint, _xy double, _xx double, _yy double"
    stats_df = map_blocks(
        ranked_df.filter(fits_in_task), by, kernel, stats_schema, [*by, "n"], num_tasks
    )
    if large_group_rows := ranked_df.filter(~fits_in_task).count():
        num_tasks = max(
            num_tasks, math.ceil(large_group_rows * shuffles / _VALUES_PER_TASK)
        )
        stats_df = stats_df.unionByName(
            _permute_across_tasks(
                ranked_df.filter(~fits_in_task), by, shuffles, num_tasks
            )
        )
    return stats_df.filter("_xx > 0 AND _yy > 0").select(
        *by,
        "n",
        expr("greatest(-1, least(1, _xy / sqrt(_xx * _yy))) AS rho_tie_corrected"),
        expr(f"(_as_strong + 1) / {shuffles + 1} AS p_value"),
    )


def _permute_groups(groups: Blocks, shuffles: int):
    """Sum each group's rank products and count the permutations whose sum is at least as large in magnitude."""
    order = np.lexsort((groups["_lot"], groups.ids))
    x, y, row_hashes = (groups[name][order] for name in ("_r0", "_r1", "_lot"))
    observed = groups.sum(x * y)
    extreme_counts = np.zeros(len(groups), dtype=np.int64)
    for index, rows in enumerate(groups.slices()):
        rng = create_seeded_rng(row_hashes[rows.start])
        batch_size = max(1, _VALUES_PER_BATCH // groups.sizes[index])
        for batch_start in range(0, shuffles, batch_size):
            permuted_y = np.tile(y[rows], (min(batch_size, shuffles - batch_start), 1))
            sums = np.einsum(
                "ij,j->i", rng.permuted(permuted_y, axis=1, out=permuted_y), x[rows]
            )
            extreme_counts[index] += np.count_nonzero(
                np.abs(sums) >= abs(observed[index]) * _TIE_TOLERANCE
            )
    return groups.starts, {
        "_as_strong": extreme_counts,
        "_xy": observed,
        "_xx": groups.sum(x * x),
        "_yy": groups.sum(y * y),
    }


def _permute_across_tasks(
    ranked_df: DataFrame, by: Sequence[str], shuffles: int, num_tasks: int
) -> DataFrame:
    """Compute the ``_permute_groups`` statistics for groups of any size by exchanging y ranks between blocks."""
    block_rows = min(_BLOCK_ROWS, get_max_slab_rows(ranked_df.sparkSession))
    group_keys = [*by, "n"]
    block_keys = [*group_keys, "_block"]
    bucketed_df = ranked_df.withColumn(
        "_block", expr(f"pmod(xxhash64(_lot, _r0, _r1), ceil(n / {block_rows}))")
    )
    block_schema = "_size bigint, _lot bigint, _xs binary, _ys binary, _xy double, _xx double, _yy double"
    blocks_df = checkpoint(
        map_blocks(bucketed_df, block_keys, _pack_blocks, block_schema, tasks=num_tasks)
    )
    observed_df = blocks_df.groupBy(*group_keys).agg(
        expr("min(_lot) AS _seed"),
        expr("sort_array(collect_list(array(_block, _size))) AS _layout"),
        *[expr(f"sum({name}) AS {name}") for name in ("_xy", "_xx", "_yy")],
    )
    blocks_df = join_null_safe(
        blocks_df, observed_df.select(*group_keys, "_seed", "_layout"), group_keys
    )

    source_blocks_df = repartition_by_keys(
        blocks_df.select(*block_keys, "_seed", "_layout", "_ys"), block_keys, num_tasks
    )
    keep = [*group_keys, "_seed"]
    schema = result_schema(
        source_blocks_df,
        keep,
        "_block bigint, _shuffle bigint, _dealer bigint, _ranks binary",
    )
    y_ranks_df = source_blocks_df.mapInArrow(
        partial(_scatter_y_ranks, keep=keep, shuffles=shuffles), schema
    )
    batch_starts = explode(
        lit(list(range(0, max(shuffles, 1), _PERMUTATIONS_PER_BATCH)))
    ).alias("_shuffle")
    x_ranks_df = blocks_df.select(
        *keep, "_block", batch_starts, expr("-1 AS _dealer"), expr("_xs AS _ranks")
    )
    batched_ranks_df = y_ranks_df.unionByName(x_ranks_df).withColumn(
        "_turn", expr(f"_shuffle div {_PERMUTATIONS_PER_BATCH}")
    )

    partial_sums_df = map_blocks(
        batched_ranks_df,
        [*block_keys, "_turn"],
        _sum_permuted_products,
        "_shuffle bigint, _sum double",
        group_keys,
        num_tasks,
        rows_per_call=1,
    )
    sums_df = partial_sums_df.groupBy(*group_keys, "_shuffle").agg(
        expr("sum(_sum) AS _sum")
    )
    totals_df = observed_df.drop("_seed", "_layout")
    extreme_count = expr(
        f"count_if(abs(_sum) >= abs(_xy) * {_TIE_TOLERANCE}D) AS _as_strong"
    )
    return (
        join_null_safe(sums_df, totals_df, group_keys)
        .groupBy(*totals_df.columns)
        .agg(extreme_count)
    )


def _pack_blocks(blocks: Blocks):
    """Return one row per block with its separately encoded x and y ranks and its observed sums of products."""
    x, y = blocks["_r0"], blocks["_r1"]
    return blocks.starts, {
        "_size": blocks.sizes,
        "_lot": np.minimum.reduceat(blocks["_lot"], blocks.starts),
        "_xs": [_delta_encode_ranks(np.sort(x[rows])) for rows in blocks.slices()],
        "_ys": [_delta_encode_ranks(np.sort(y[rows])) for rows in blocks.slices()],
        "_xy": blocks.sum(x * y),
        "_xx": blocks.sum(x * x),
        "_yy": blocks.sum(y * y),
    }


def _scatter_y_ranks(
    batches: Iterable[pa.RecordBatch], keep: Sequence[str], shuffles: int
) -> Iterator[pa.RecordBatch]:
    """For each permutation, randomly split each block's y ranks into one chunk per target block in its group."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        seed, source_block_id, layout, encoded = (
            row[name][0].as_py() for name in ("_seed", "_block", "_layout", "_ys")
        )
        block_ids, block_sizes = np.array(layout).T
        y = _delta_decode_ranks(encoded)
        block_indices = np.arange(
            len(block_sizes), dtype=np.min_scalar_type(len(block_sizes))
        )
        for permutation_id in range(shuffles):
            transfer_counts = _sample_transfer_counts(
                block_sizes,
                np.searchsorted(block_ids, source_block_id),
                seed,
                permutation_id,
            )
            targets = np.repeat(block_indices, transfer_counts)[
                create_seeded_rng(
                    seed, _DEALING, permutation_id, source_block_id
                ).permutation(len(y))
            ]
            nonempty_targets = np.flatnonzero(transfer_counts)
            chunks = np.split(
                y[np.argsort(targets, kind="stable")],
                np.cumsum(transfer_counts[nonempty_targets])[:-1],
            )
            columns = {
                name: row[name].take(np.zeros_like(nonempty_targets)) for name in keep
            } | {
                "_block": block_ids[nonempty_targets],
                "_shuffle": np.full(len(nonempty_targets), permutation_id),
                "_dealer": np.full(len(nonempty_targets), source_block_id),
                "_ranks": pa.array(map(_delta_encode_ranks, chunks), pa.binary()),
            }
            yield pa.record_batch(columns)


def _sample_transfer_counts(
    block_sizes: np.ndarray, source_index: int, seed: int, permutation_id: int
) -> np.ndarray:
    """Sample how many ranks a uniform permutation moves from the source block to each target block.

    Target capacity is split recursively between the two halves of the source blocks. All source blocks derive the
    same splits from the seed, so together they fill every target position exactly once.
    """
    capacities = block_sizes
    start = 0
    stop = len(block_sizes)
    while stop - start > 1:
        middle = (start + stop) // 2
        left_counts = _draw(
            capacities,
            block_sizes[start:middle].sum(),
            create_seeded_rng(seed, _QUOTAS, permutation_id, middle),
        )
        capacities, start, stop = (
            (left_counts, start, middle)
            if source_index < middle
            else (capacities - left_counts, middle, stop)
        )
    return capacities


def _draw(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's hypergeometric sampler is limited to a billion items. This uses Bernoulli sampling instead, then corrects
    the small surplus or shortfall in the same way. All items are treated symmetrically, so all subsets are equally
    likely.
    """
    sampled_counts = np.zeros_like(population_counts)
    while shortfall := sample_size - sampled_counts.sum():
        candidate_counts = (
            population_counts - sampled_counts if shortfall > 0 else sampled_counts
        )
        sampled_counts = sampled_counts + np.sign(shortfall) * rng.binomial(
            candidate_counts, abs(shortfall) / candidate_counts.sum()
        )
    return sampled_counts


def _sum_permuted_products(turns: Blocks):
    """Permute the y ranks each block received and sum their products with its x ranks (the ``_dealer = -1`` row)."""
    seeds, block_ids, permutation_ids, source_block_ids, ranks = (
        turns[name] for name in ("_seed", "_block", "_shuffle", "_dealer", "_ranks")
    )
    row_indices, sums = [], []
    for rows in turns.slices():
        order = rows.start + np.argsort(source_block_ids[rows])
        x_row, y_rows = order[0], order[1:]
        x = _delta_decode_ranks(ranks[x_row])
        for permutation_id in np.unique(permutation_ids[y_rows]):
            permutation_rows = y_rows[permutation_ids[y_rows] == permutation_id]
            y = np.concatenate(
                [_delta_decode_ranks(chunk) for chunk in ranks[permutation_rows]]
            )
            create_seeded_rng(
                seeds[x_row], _SEATING, permutation_id, block_ids[x_row]
            ).shuffle(y)
            row_indices.append(permutation_rows[0])
            sums.append(np.einsum("i,i->", x, y))
    row_indices = np.array(row_indices, dtype=np.int64)
    return row_indices, {"_shuffle": permutation_ids[row_indices], "_sum": sums}


def _delta_encode_ranks(ascending: np.ndarray) -> bytes:
    """Delta-encode sorted ranks in the narrowest integer type that fits, doubling them so half ranks stay exact."""
    doubled_ranks = (2 * ascending).astype(np.int64)
    deltas = np.diff(doubled_ranks, prepend=doubled_ranks[0])
    width = np.min_scalar_type(deltas.max()).itemsize
    return (
        np.array([doubled_ranks[0], width], "<i8").tobytes()
        + deltas.astype(f"<u{width}").tobytes()
    )


def _delta_decode_ranks(encoded: bytes) -> np.ndarray:
    first, width = header = np.frombuffer(encoded, "<i8", 2)
    return (
        first
        + np.cumsum(
            np.frombuffer(encoded, f"<u{width}", offset=header.nbytes), dtype=np.int64
        )
    ) / 2
