"""Sequence packing of document chunks with a grouping genetic algorithm (Falkenauer 1996).

Chunks are hash-partitioned into pools of bounded size, each an independent bin packing problem. Several islands
evolve packings for each pool in separate tasks. Between epochs, a shuffle migrates each island's best packing to
the next island. The search uses only lengths; placements are joined back to the other columns once at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rankloom.plans.blocks import Blocks, map_blocks, create_seeded_rng
from rankloom.plans.slabs import get_shuffle_partitions
from rankloom.plans.workspace import materialize

_UNASSIGNED = -1
_INJECTED_BINS = 3
_DISSOLVED_BINS = 4


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget per pool of about ``pool_pieces`` chunks. Each island produces up to ``children`` per epoch."""

    pool_pieces: int = 2048
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children: int = 16
    seed: int = 0


def pack(
    chunks: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``. The row occupies ``length`` positions in that sequence.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Their ids are arbitrary. Each pool's packing
    is at least as good as best-fit decreasing. Raises ``ValueError`` if any length is null or outside the range
    1 to ``capacity``.
    """
    row = struct("*").alias("row")
    nested = chunks.drop("sequence_id", "offset").select(
        col("length").cast("long"), row
    )
    indexed = materialize(nested.withColumn("serial", monotonically_increasing_id()))
    is_invalid = f"nvl(length, 0) NOT BETWEEN 1 AND {capacity}"
    counts = indexed.selectExpr(
        f"count_if(length < {capacity})", f"count_if({is_invalid})"
    )
    [[n_short, n_invalid]] = counts.collect()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    short_df = indexed.filter(col("length") < capacity)
    placements = _select_best_placements(
        short_df,
        max(1, math.ceil(n_short / evolution.pool_pieces)),
        capacity,
        evolution,
    )
    full_df = indexed.filter(col("length") == capacity).select("row", "serial", lit(0))
    packed = (
        short_df.join(placements, "serial")
        .select("row", "sequence_id", "offset")
        .union(full_df)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, doc_ids, lengths, ids`` per sequence, concatenating its chunks' ids in offset order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concat_ids = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", concat_ids
    )


def _select_best_placements(
    chunks: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return ``serial, sequence_id, offset`` for each chunk, using the best packing across its pool's islands."""
    members = sort_array(collect_list(struct("length", "serial"))).alias("members")
    pools = chunks.groupBy(pmod(xxhash64("serial"), n_pools).alias("pool")).agg(members)
    packings = pools.selectExpr(
        "pool",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "members.length AS lengths",
        "cast(NULL AS array<int>) AS bins",
    )
    tasks = min(
        get_shuffle_partitions(chunks.sparkSession), n_pools * evolution.islands
    )
    schema = "island int, bins array<int>, n_bins int, looseness double"
    for epoch in range(evolution.epochs):
        kernel = partial(
            _run_epoch, capacity=capacity, evolution=evolution, epoch=epoch
        )
        packings = map_blocks(
            packings,
            ["pool", "island"],
            kernel,
            schema,
            ["pool", "lengths"],
            tasks,
            rows_per_call=1,
        )
    best = packings.groupBy("pool").agg(
        F.min(struct("n_bins", "looseness", "bins"))["bins"].alias("bins")
    )
    binned = pools.join(best, "pool").selectExpr(
        "pool", "inline(arrays_zip(members, bins))"
    )
    bin_window = Window.partitionBy("pool", "bins").orderBy("serial")
    return binned.select("pool", "bins", "members.*").select(
        "serial",
        first("serial").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )


def _run_epoch(
    blocks: Blocks, capacity: int, evolution: EvolutionConfig, epoch: int
) -> tuple[np.ndarray, dict]:
    """Evolve each island and migrate a copy of its best packing to the next island in the ring."""
    source_rows = []
    islands = []
    packings = []
    costs = []
    for rows in blocks.slices():
        pool_id, island_id = blocks["pool"][rows.start], blocks["island"][rows.start]
        lengths = blocks.table["lengths"][rows.start].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            create_seeded_rng(evolution.seed, pool_id, island_id, epoch),
        )
        population = [
            bins.values.to_numpy()
            for bins in blocks.table["bins"][rows]
            if bins.is_valid
        ]
        survivors = island.evolve(
            population or island.founders(evolution.population), evolution
        )
        migrant = ((island_id + 1) % evolution.islands, survivors[0])
        for destination, packing in [
            migrant,
            *((island_id, survivor) for survivor in survivors),
        ]:
            source_rows.append(rows.start)
            islands.append(destination)
            packings.append(packing.astype(np.int32))
            costs.append(island.cost(packing))
    n_bins, slack = zip(*costs)
    return np.array(source_rows), {
        "island": np.array(islands),
        "bins": packings,
        "n_bins": n_bins,
        "looseness": slack,
    }


class Island:
    """Genetic operators for one pool. A packing is an array of each chunk's bin id, numbered contiguously from 0."""

    def __init__(self, lengths: np.ndarray, capacity: int, random: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = random
        self.fewest_bins = max(
            math.ceil(lengths.sum() / capacity),
            np.count_nonzero(2 * lengths > capacity),
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and a tie-breaker that is lower when free space is concentrated in fewer bins."""
        fill_ratios = self._fills(packing) / self.capacity
        return len(fill_ratios), float(1 - np.mean(fill_ratios**2))

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then best fit on increasingly perturbed orderings."""
        size = len(self.lengths)
        orders = [
            np.argsort(-self.lengths * self.random.normal(1, 0.05 * rank, size))
            for rank in range(count)
        ]
        return [self._best_fit(np.full(size, _UNASSIGNED), order) for order in orders]

    def evolve(
        self, packings: list[np.ndarray], evolution: EvolutionConfig
    ) -> list[np.ndarray]:
        """Run one epoch and return the population, best first. Stop early if the bin count reaches its lower bound."""
        candidates = {
            (self.cost(packing), packing.astype(np.int64).tobytes()): packing
            for packing in packings
        }
        for _ in range(evolution.children):
            keys = sorted(candidates)[: evolution.population]
            if keys[0][0][0] == self.fewest_bins:
                break
            recipient_idx, donor_idx = np.sort(
                self.random.choice(len(keys), 2, replace=len(keys) < 2)
            )
            child = self._breed(
                candidates[keys[recipient_idx]], candidates[keys[donor_idx]]
            )
            candidates[self.cost(child), child.tobytes()] = child
        return [candidates[key] for key in sorted(candidates)[: evolution.population]]

    def _breed(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop recipient bins that share their chunks, and repair.

        Injection favours donor bins that are much fuller than the recipient bin holding the same chunk. As a
        mutation, some of the recipient's emptiest bins are also dropped.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        gain = (donor_loads[donor] - recipient_loads[recipient]) * (
            donor_loads[donor] >= np.median(donor_loads)
        )
        injected = np.isin(donor, donor[self._draw(gain, _INJECTED_BINS)])
        dropped = np.append(
            recipient[injected],
            self._draw(self.capacity - recipient_loads, _DISSOLVED_BINS),
        )
        child = np.where(
            injected,
            donor + len(recipient_loads),
            np.where(np.isin(recipient, dropped), _UNASSIGNED, recipient),
        )
        self._trade_up(child)
        return self._best_fit(child, self._loose(child))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned chunks with shorter assigned ones where they fit, reducing the total length left to pack."""
        free_space = np.append(self.capacity - self._fills(packing), 0)
        for chunk in self._loose(packing):
            while True:
                gains = self.lengths[chunk] - self.lengths
                gains *= gains <= free_space[packing]
                swap_idx = gains.argmax()
                if gains[swap_idx] <= 0:
                    break
                free_space[packing[swap_idx]] -= gains[swap_idx]
                packing[chunk], packing[swap_idx] = packing[swap_idx], _UNASSIGNED
                chunk = swap_idx

    def _best_fit(self, packing: np.ndarray, unassigned: np.ndarray) -> np.ndarray:
        """Assign each unassigned chunk, in order, to the fullest bin that fits it, opening a new bin if none does."""
        free_space = self.capacity - self._fills(packing)
        usable = np.flatnonzero(
            (free_space >= self.lengths[unassigned].min(initial=self.capacity))
            & (free_space < self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        n_bins = len(free_space)
        for chunk, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist()
        ):
            idx = bisect_left(open_bins, (length,))
            remaining, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self.capacity, n_bins + chunk)
            )
            packing[chunk] = bin_id
            insort(open_bins, (remaining - length, bin_id))
        return np.unique(packing, return_inverse=True)[1]

    def _loose(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a weighted sample, without replacement, of up to ``count`` indices with positive weight."""
        indices = np.flatnonzero(weights > 0)
        return indices[
            np.argsort(self.random.exponential(size=len(indices)) / weights[indices])[
                :count
            ]
        ]
