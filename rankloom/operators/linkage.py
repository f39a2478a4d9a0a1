"""Measure the risk of linking noisy points to their originals, using an exact nearest-neighbour search.

The distinct original points of a large group are partitioned into tiles. Each noisy point is routed only to tiles
whose bounding box is no further away than the nearest known original, and a k-d tree finds its nearest neighbours
there. Rounding is monotonic, so the distance to a box never exceeds that to a point inside it, even in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
)

from rankloom.functions.values import as_double, is_finite
from rankloom.operators.ranks import sorted_index
from rankloom.plans.blocks import Blocks, map_batches, map_blocks, find_run_starts
from rankloom.plans.joins import union_all
from rankloom.plans.salting import LargeGroups
from rankloom.plans.workspace import materialize

_SEARCH_BATCH_SIZE = 4096


def linkage_risk(
    df: DataFrame,
    original: tuple[str, str],
    noisy: tuple[str, str],
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``key, by..., noisy..., nearest_id, n_nearest, link_chance`` for each row with four finite coordinates.

    ``n_nearest`` counts the rows in the group whose original point is nearest to this row's noisy point.
    ``nearest_id`` is the smallest of their keys, which must be unique integers. ``link_chance`` is the
    probability that a random choice among those rows is this row.
    """
    coordinates = [as_double(df, name) for name in (*original, *noisy)]
    rows = df.filter(is_finite(*original, *noisy)).select(
        *by, col(key).cast("bigint"), *coordinates
    )
    rows = materialize(rows.toDF(*by, "_id", "_ox", "_oy", "_x", "_y"))
    points = (
        rows.groupBy(*by, "_ox", "_oy")
        .agg(F.min("_id"), count("*"))
        .toDF(*by, "_x", "_y", "_id", "_copies")
    )
    own_distance = "(_ox - _x) * (_ox - _x) + (_oy - _y) * (_oy - _y) AS _own"
    points, searches = _assign_tiles(
        materialize(points), rows.selectExpr(*by, "_id", "_x", "_y", own_distance), by
    )

    # Salt tiles with many searches to reduce skew: replicate their points and split the searches across replicas.
    skewed = LargeGroups(searches, [*by, "_tile"])
    replicated = skewed.with_shares(points).withColumn(
        "_share", expr("explode(sequence(0L, _shares - 1))")
    )
    salted = union_all(
        [
            replicated.drop("_shares"),
            skewed.deal(searches, ["_id"]).withColumn("_copies", lit(0)),
        ]
    )
    search_cols = [*by, "_id", "_x", "_y", "_own"]
    schema = "_distance double, _lowest bigint, _count bigint"
    matches = map_blocks(
        salted.drop("_large"),
        [*by, "_tile", "_share"],
        _nearest_in_tiles,
        schema,
        search_cols,
        skewed.tasks,
    )
    sorted_matches = sort_array(collect_list(struct("_distance", "_lowest", "_count")))
    candidates = matches.groupBy(*search_cols).agg(sorted_matches.alias("_tiles"))
    nearest = candidates.withColumn(
        "_best", expr("filter(_tiles, tile -> tile._distance = _tiles[0]._distance)")
    )
    n_nearest = "aggregate(_best._count, 0L, (total, count) -> total + count)"
    link_probability = f"if(_own = _best[0]._distance, 1 / {n_nearest}, 0)"
    risks = nearest.selectExpr(
        "_id", *by, "_x", "_y", "array_min(_best._lowest)", n_nearest, link_probability
    )
    return risks.toDF(key, *by, *noisy, "nearest_id", "n_nearest", "link_chance")


def _assign_tiles(
    points: DataFrame, searches: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each point a ``_tile`` and replicate each search to its candidate tiles. Small groups use tile 0.

    There are about as many tiles as the large groups have salt buckets, which limits the number of
    bounding boxes collected to the driver.
    """
    large = LargeGroups(points, by)
    points, searches = (
        large.with_shares(df).withColumn("_tile", expr("0L"))
        for df in (points, searches)
    )
    small_dfs = [
        df.filter("_large IS NULL").drop("_large", "_shares")
        for df in (points, searches)
    ]
    if not large.sizes:
        return tuple(small_dfs)
    x_indexed = sorted_index(
        points.filter("_large IS NOT NULL"), "_x", ["_large"], ["_y"], out="_at"
    )
    strips = materialize(
        x_indexed.withColumn(
            "_strip", expr(f"_at div ({large.share_rows} * ceil(sqrt(_shares)))")
        )
    )
    y_indexed = sorted_index(strips, "_y", ["_large", "_strip"], ["_x"], out="_at")
    tiled = materialize(
        y_indexed.withColumn(
            "_tile", expr(f"_strip * _shares + _at div {large.share_rows}")
        )
    )
    box_aggs = [
        F.min("_x"),
        F.min("_y"),
        F.max("_x"),
        F.max("_y"),
        min_by("_x", "_id"),
        min_by("_y", "_id"),
    ]
    boxes = np.array(sorted(tiled.groupBy("_large", "_tile").agg(*box_aggs).collect()))
    route = partial(
        _route_searches,
        tree=_BoxTree(find_run_starts(boxes[:, 0]), *np.hsplit(boxes[:, 2:], 3)),
        tiles=boxes[:, 1],
    )
    passthrough_cols = [name for name in small_dfs[1].columns if name != "_tile"]
    routed = materialize(
        map_batches(
            searches.filter("_large IS NOT NULL"),
            route,
            "_tile bigint",
            passthrough_cols,
        )
    )
    return small_dfs[0].union(tiled.select(small_dfs[0].columns)), small_dfs[
        1
    ].unionByName(routed)


def _route_searches(searches: Blocks, tree: _BoxTree, tiles: np.ndarray):
    coords = np.column_stack([searches["_x"], searches["_y"]])
    search_idx, box_idx, _ = map(
        np.concatenate, zip(*tree.search(searches["_large"], coords, searches["_own"]))
    )
    return search_idx, {"_tile": tiles[box_idx]}


def _nearest_in_tiles(blocks: Blocks):
    """Find each search point's nearest neighbours in its tile, excluding any further away than its own original."""
    point_rows = np.flatnonzero(blocks["_copies"] > 0)
    search_rows = np.flatnonzero(blocks["_copies"] == 0)
    coords = np.column_stack([blocks["_x"], blocks["_y"]])
    tree = _BoxTree(find_run_starts(blocks.ids[point_rows]), *[coords[point_rows]] * 3)
    batches = tree.search(
        blocks.ids[search_rows], coords[search_rows], blocks["_own"][search_rows]
    )
    search_idx, point_idx, sq_distance = map(np.concatenate, zip(*batches))
    run_starts = find_run_starts(search_idx)
    return search_rows[search_idx[run_starts]], {
        "_distance": sq_distance[run_starts],
        "_lowest": np.minimum.reduceat(
            blocks["_id"][point_rows[point_idx]], run_starts
        ),
        "_count": np.add.reduceat(blocks["_copies"][point_rows[point_idx]], run_starts),
    }


class _BoxTree:
    """A forest of k-d trees, one for each run of bounding boxes beginning at an offset in ``starts``.

    Each box has a ``low`` corner, a ``high`` corner and a representative point in ``points``.
    """

    def __init__(
        self, starts: np.ndarray, low: np.ndarray, high: np.ndarray, points: np.ndarray
    ):
        self.order = np.arange(len(points))
        self.levels = []
        while True:
            sizes = np.diff(starts, append=len(points))
            mins = np.minimum.reduceat(low[self.order], starts)
            maxes = np.maximum.reduceat(high[self.order], starts)
            node = np.repeat(np.arange(len(starts)), sizes)
            split_axis = np.argmax(maxes / 2 - mins / 2, axis=1)
            self.order = self.order[
                np.lexsort((points[self.order, split_axis[node]], node))
            ]
            child_starts = np.union1d(starts, starts + sizes // 2)
            pivots = points[self.order[starts + sizes // 2]]
            self.levels.append(
                (
                    mins,
                    maxes,
                    pivots,
                    np.searchsorted(child_starts, starts),
                    np.minimum(sizes, 2),
                )
            )
            if len(child_starts) == len(starts):
                return
            starts = child_starts

    def search(
        self, tree_ids: np.ndarray, coords: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of search indices, candidate box indices and squared distances.

        A box is a candidate if it is within the search's bound and no further away than the nearest point.
        """
        bounds = bounds.copy()
        for search_idx in np.array_split(
            np.arange(len(tree_ids)), len(tree_ids) // _SEARCH_BATCH_SIZE + 1
        ):
            node = tree_ids[search_idx]
            for mins, maxes, pivots, first_child, n_children in self.levels:
                search_coords = coords[search_idx]
                with np.errstate(over="ignore"):
                    np.minimum.at(
                        bounds,
                        search_idx,
                        np.square(pivots[node] - search_coords).sum(axis=1),
                    )
                    sq_distance = np.square(
                        np.clip(search_coords, mins[node], maxes[node]) - search_coords
                    ).sum(axis=1)
                fanout = n_children[node] * (sq_distance <= bounds[search_idx])
                search_idx = np.repeat(search_idx, fanout)
                sq_distance = np.repeat(sq_distance, fanout)
                node = np.repeat(
                    first_child[node] - np.cumsum(fanout) + fanout, fanout
                ) + np.arange(len(search_idx))
            yield search_idx, self.order[node], sq_distance
