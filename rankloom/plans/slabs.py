"""Range-partition large groups into slabs: contiguous ranges of their sort order.

A window or a median over a group runs in a single task, which fails when one group holds a large fraction
of a big table. Every order-based operator therefore follows the same three steps:

1. :func:`plan_slab_layouts` uses a bounded-size sample to find the groups that are too large for one
   task and choose their cut points. All other groups remain unsplit.
2. :func:`compute_slab_sizes` counts the rows in each slab, which determines its offset within its group.
3. The operator sorts or aggregates each slab independently and adds the offsets.

The sample affects only load balancing; results are exact for any cut points. Cut points and offsets
are embedded in the plan as literals, so slabs are stable across task retries.

The input is read once per step, so it must be deterministic. The operators first materialize inputs with
nondeterministic expressions; materializing an input that is only expensive to compute is up to the caller.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from rankloom.plans.buckets import (
    LOSSLESS_JSON_OPTIONS,
    Buckets,
    CutPoint,
    constant_array,
    lookup_by_index,
)

#: Session config key that overrides the rows per slab, which are otherwise derived from the input size.
SLAB_ROWS_SETTING = "spark.rankloom.slabRows"

#: Name of the slab ID column.
SLAB = "_slab"

#: Columns added by :meth:`SlabLayout.gather`.
GATHER_COLUMNS = (SLAB, "_piece")

#: Sentinel slab ID for rows in unsplit groups. Slab IDs of split groups start at 0.
WHOLE = -2

MIN_SLAB_ROWS = 16_384
MAX_SLAB_ROWS = 1_000_000
MAX_SLABS = 131_072
SAMPLES_PER_SLAB = 32
ROWS_PER_TASK = 500_000

# Splitting requires an extra pass over the input, which is not worthwhile below these thresholds.
_MIN_SLABS_PER_GROUP = 3
_MIN_INPUT_ROWS = 250_000

_SAMPLE_SEED = 0x5AB5_0001_7E57
_LOT_SEED = 0x5AB5_0002_7E57


def is_split(slab_col: str = SLAB) -> Column:
    """Return whether the row belongs to a split group."""
    return expr(f"{slab_col} >= 0")


def is_tied(slab_col: str = SLAB) -> Column:
    """Return whether the row's slab covers a single sort key value. Such a slab can have any number of rows."""
    return expr(f"({slab_col} & 1) = 1")


@dataclass(frozen=True)
class SlabLayout:
    """How the groups keyed by ``by`` are split along the ``order`` columns. By default, no group is split.

    Slab IDs follow the sort order, group by group, and ``groups`` holds the ID range of each split group.
    ``rows`` is the approximate maximum size of an untied slab. ``sizes`` is set by :func:`compute_slab_sizes`.

    ``tasks`` is the task count derived from the input's row count. By default Spark would size partitions by
    compressed bytes, and assign millions of heavily tied rows to a single task.
    """

    by: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None
    groups: Sequence[range] = ()
    rows: int = MAX_SLAB_ROWS
    sizes: Sequence[int] = ()
    buckets: Buckets | None = field(default=None, repr=False)

    @property
    def count(self) -> int:
        """The highest slab ID plus one."""
        return self.groups[-1].stop if self.groups else 0

    def unsplit(self) -> SlabLayout:
        """Return a layout with the same ordering and no splits, for rows known to belong to unsplit groups."""
        return SlabLayout(self.by, self.order, self.tasks)

    def assign(self, df: DataFrame, out: str = SLAB) -> DataFrame:
        """Add each row's slab ID as the column ``out``."""
        if not self.groups:
            return df.withColumn(out, lit(WHOLE))
        key = _build_sort_key_columns(df, self.by, self.order)
        output_cols = [*[None] * (len(key) - 1), out]
        if not self.by:
            return self.buckets.assign(df, key, output_cols)
        # Reserve two extra IDs per group so that its last slab does not collide with the next group's first.
        output_cols[len(self.by) - 1] = "_group"
        slab_id = expr(f"if((_group & 1) = 1, {out} + _group - 1, {WHOLE})")
        return (
            self.buckets.assign(df, key, output_cols)
            .withColumn(out, slab_id)
            .drop("_group")
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the rows of unsplit groups and the rows of split groups."""
        if not (self.groups and self.by):
            return df.filter(lit(not self.groups)), df.filter(lit(bool(self.groups)))
        assigned_df = self.buckets.assign(
            df,
            _build_sort_key_columns(df, self.by, []),
            [*[None] * (len(self.by) - 1), "_group"],
        )
        return assigned_df.filter("(_group & 1) = 0").drop(
            "_group"
        ), assigned_df.filter("(_group & 1) = 1").drop("_group")

    def gather(
        self, df: DataFrame, scatter: Column | None = None, only: Column | None = None
    ) -> DataFrame:
        """Add the slab ID column and repartition so that :meth:`window` operates on one slab at a time.

        Rows of split groups that match ``scatter`` (by default, those in tied slabs) keep the input's
        parallelism. Their results must be derived from the slab sizes, not from the window.
        ``only`` is a predicate on the slab ID that filters rows before the shuffle.
        """
        # The partition key is a slab ID or a hash. Only scattered keys are negative, avoiding collisions in a group.
        unsplit_key = shiftrightunsigned(xxhash64(*self.by, SLAB), 1)
        if self.groups:
            scattered_key = expr(
                f"~shiftrightunsigned(xxhash64({SLAB}, spark_partition_id()), 1)"
            )
            scatter = is_tied() if scatter is None else scatter
            partition_key = (
                when(~is_split(), unsplit_key)
                .when(scatter, scattered_key)
                .otherwise(col(SLAB))
            )
        else:
            # The generator stops a small table's only key from being constant-folded into an unpartitioned window.
            partition_key = explode(F.array(unsplit_key))
        assigned_df = self.assign(df) if only is None else self.assign(df).filter(only)
        partitioned_df = repartition_by_keys(
            assigned_df.withColumn("_piece", partition_key), ["_piece"], self.tasks
        )
        # A single-column sort uses radix sort. Presorting saves so much work in the window's own sort,
        # which compares full rows, that the total sort time drops by up to half.
        return partitioned_df.sortWithinPartitions(
            self.order[0] if self.groups else "_piece"
        )

    def cut_rows(self, template_df: DataFrame, tied: Collection[int]) -> DataFrame:
        """Return one ``(*by, *order, _slab)`` row per slab in ``tied``, with the column types of ``template_df``."""
        slab_ids = [slab_id for group in self.groups for slab_id in group[1::2]]
        rows = [
            (*cut.values, str(slab_id))
            for slab_id, cut in zip(slab_ids, self.buckets.cuts)
            if slab_id in tied
        ]
        arrays = map(constant_array, zip(*rows), [*self.buckets.kinds, "int"])
        exprs = (expr(f"get({array}, int(id))") for array in arrays)
        columns = [next(exprs).alias(name) for name in self.by]
        for name in self.order:
            data_type = template_df.schema[name].dataType
            fields = (
                [next(exprs).alias(field_name) for field_name in data_type.names]
                if isinstance(data_type, StructType)
                else None
            )
            columns.append((struct(*fields) if fields else next(exprs)).alias(name))
        return template_df.sparkSession.range(len(rows), numPartitions=1).select(
            *columns, next(exprs).alias(SLAB)
        )

    def window(self) -> WindowSpec:
        """Return an unordered window over each slab or unsplit group in the output of :meth:`gather`."""
        return Window.partitionBy("_piece", *self.by)

    def slab_size(self) -> Column:
        """Return the computed size of the row's slab, or null for an unsplit group."""
        return lookup_by_index(self.sizes, SLAB, "bigint")

    def size_before(self) -> Column:
        """Return the total computed size of the preceding slabs in the row's group, or 0 for an unsplit group."""
        return coalesce(
            lookup_by_index(self._extents()[0].tolist(), SLAB, "bigint"), lit(0)
        )

    def group_size(self) -> Column:
        """Return the computed size of the row's group, or null for an unsplit group."""
        return lookup_by_index(self._extents()[1].tolist(), SLAB, "bigint")

    def middles(self) -> np.ndarray:
        """Return each slab's midpoint minus its group's midpoint, based on the computed sizes."""
        offsets, group_sizes = self._extents()
        return offsets + (np.array(self.sizes) - group_sizes) / 2

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each slab's offset within its group and the total size of that group."""
        offsets, group_sizes = np.zeros((2, self.count), dtype=np.int64)
        for slab_ids in self.groups:
            cumulative_sizes = np.cumsum(
                [0, *self.sizes[slab_ids.start : slab_ids.stop]]
            )
            offsets[slab_ids], group_sizes[slab_ids] = (
                cumulative_sizes[:-1],
                cumulative_sizes[-1],
            )
        return offsets, group_sizes


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, rows: float) -> int:
    """Choose a shuffle task count by row count: below the session setting for small inputs, above it for large ones."""
    base_tasks = min(get_shuffle_partitions(spark), 2 + int(rows // MIN_SLAB_ROWS))
    return max(base_tasks, min(math.ceil(rows / ROWS_PER_TASK), MAX_SLABS))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose the count if it is unset."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def get_max_slab_rows(spark: SparkSession, default: int = MAX_SLAB_ROWS) -> int:
    """Return the maximum number of rows a task should hold in memory at once."""
    return int(spark.conf.get(SLAB_ROWS_SETTING, None) or default)


def plan_slab_layouts(
    df: DataFrame,
    orders: Sequence[Sequence[str]],
    by: Sequence[str] = (),
    per_task: int = 16,
    min_rows: int = 1,
    max_rows: int = MAX_SLAB_ROWS,
) -> list[SlabLayout]:
    """Plan a slab layout for each sort order from a single sample. All layouts split the same groups.

    Targets ``per_task`` slabs per shuffle partition, each with ``MIN_SLAB_ROWS`` to ``max_rows`` rows;
    ``min_rows`` is an overriding lower bound. At most ``MAX_SLABS`` cuts are chosen, which bounds the data collected.
    """
    spark = df.sparkSession
    max_slab_rows = max(min_rows, get_max_slab_rows(spark, max_rows))
    min_slab_rows = max(
        min_rows, min(max_slab_rows, get_max_slab_rows(spark, MIN_SLAB_ROWS))
    )
    keys_df = df.select(
        *[
            _pack_struct(_build_sort_key_columns(df, by, order)).alias(f"key{i}")
            for i, order in enumerate(orders)
        ]
    )
    target_slabs = min(per_task * get_shuffle_partitions(spark), MAX_SLABS)
    estimated_rows, boundaries = _sample_boundaries(
        keys_df, target_slabs, min_slab_rows
    )
    tasks = choose_task_count(spark, estimated_rows)
    if estimated_rows < min(_MIN_INPUT_ROWS, 2 * max_slab_rows):
        return [SlabLayout(by, order, tasks, rows=max_slab_rows) for order in orders]
    if estimated_rows > target_slabs * max_slab_rows and target_slabs < MAX_SLABS:
        target_slabs = min(math.ceil(estimated_rows / max_slab_rows), MAX_SLABS)
        estimated_rows, boundaries = _sample_boundaries(
            keys_df, target_slabs, min_slab_rows
        )
    slab_rows = max(min_slab_rows, math.ceil(estimated_rows / target_slabs))
    return [
        _split_at_boundaries(
            SlabLayout(by, order, tasks, rows=slab_rows), key_boundaries, key.dataType
        )
        for order, key_boundaries, key in zip(orders, boundaries, keys_df.schema)
    ]


def compute_slab_sizes(
    df: DataFrame,
    layouts: Sequence[SlabLayout],
    weights: Sequence[str | None] = (None,),
) -> list[SlabLayout]:
    """Compute all slab sizes in one pass, and return a sized copy of each layout for each weight.

    A weight is an integer column to sum, or None to count rows. Rows whose first order column
    is null are treated as missing and excluded.
    """
    for weight in filter(None, weights):
        if not isinstance(df.schema[weight].dataType, IntegralType):
            raise TypeError(
                f"weights must be integers, not {df.schema[weight].dataType.simpleString()}"
            )
    if not layouts[0].groups:
        return [layout for layout in layouts for _ in weights]
    slab_exprs = []
    for index, layout in enumerate(layouts):
        df = layout.assign(df, f"{SLAB}{index}").filter(is_split(f"{SLAB}{index}"))
        slab_exprs.append(when(isnotnull(layout.order[0]), col(f"{SLAB}{index}")))
    totals_df = (
        df.select("*", posexplode(F.array(*slab_exprs)).alias("_layout", "_number"))
        .filter("_number IS NOT NULL")
        .groupBy("_layout", "_number")
        .agg(*[F.sum(weight) if weight else F.count("_number") for weight in weights])
    )
    sizes = np.zeros(
        (len(layouts), len(weights), max(layout.count for layout in layouts)),
        dtype=np.int64,
    )
    for layout_index, slab_id, *totals in totals_df.collect():
        sizes[layout_index, :, slab_id] = [total or 0 for total in totals]
    return [
        replace(layout, sizes=slab_sizes[: layout.count])
        for layout, layout_sizes in zip(layouts, sizes.tolist())
        for slab_sizes in layout_sizes
    ]


def _build_sort_key_columns(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Return the grouping columns followed by the order columns, expanding structs in ``order`` into their fields."""
    key = [col(name) for name in by]
    for name in order:
        data_type = df.schema[name].dataType
        key += (
            [col(name)[field_name] for field_name in data_type.names]
            if isinstance(data_type, StructType)
            else [col(name)]
        )
    return key


def _pack_struct(columns: Sequence[Column]) -> Column:
    return struct(
        *[column.alias(f"part{index}") for index, column in enumerate(columns)]
    )


def _sample_boundaries(
    keys: DataFrame, target_slabs: int, min_slab_rows: int
) -> tuple[float, list[list[CutPoint]]]:
    """Estimate the row count and select up to ``target_slabs`` evenly spaced boundaries for each key column.

    A low initial sampling rate keeps the pass cheap. Sampled rows are then assigned to random bins and
    one row is kept per bin, which bounds the sample size without a separate pass to count the input.
    """
    stride = min(SAMPLES_PER_SLAB, min_slab_rows)
    sample_rate = stride / min_slab_rows
    sample_df = (
        keys.sample(fraction=sample_rate, seed=_SAMPLE_SEED)
        .selectExpr("struct(*) AS keys", f"rand({_LOT_SEED}) AS lot")
        .groupBy(expr(f"floor(lot * {target_slabs * stride})"))
        .agg(expr("min_by(keys, lot) AS keys"), expr("count(*) AS drawn"))
    )
    boundary_exprs = [
        expr(
            f"filter(sort_array(collect_list(keys.{name})), (mark, i) -> i % {stride} = {stride // 2}) AS {name}"
        )
        for name in keys.columns
    ]
    boundaries_df = sample_df.agg(expr("sum(drawn) AS drawn"), *boundary_exprs)
    cut_exprs = [_cut_points_sql(key.name, key.dataType.names) for key in keys.schema]
    [[sample_count, *boundaries]] = boundaries_df.selectExpr(
        "drawn", *cut_exprs
    ).collect()
    return (sample_count or 0) / sample_rate, [
        [CutPoint(*boundary) for boundary in key_boundaries]
        for key_boundaries in boundaries
    ]


def _cut_points_sql(boundaries_col: str, field_names: Sequence[str]) -> str:
    """Build SQL that converts an ascending array of structs into :class:`CutPoint` fields."""
    values = [
        f"regexp_replace(to_json(array(mark.{name}), {LOSSLESS_JSON_OPTIONS}), r'\\A.|.\\z', '')"
        for name in field_names
    ]
    differs = [
        f"i = 0 OR NOT mark.{name} <=> get({boundaries_col}, i - 1).{name}"
        for name in field_names
    ]
    prefix_length = f"array_position(array({', '.join(differs)}, true), true) - 1"
    return f"transform({boundaries_col}, (mark, i) -> struct(array({', '.join(values)}), {prefix_length}))"


def _split_at_boundaries(
    layout: SlabLayout, boundaries: Sequence[CutPoint], key: StructType
) -> SlabLayout:
    """Split each group that has enough sampled boundaries, using its distinct boundaries as cut points."""
    starts = [
        index
        for index, boundary in enumerate(boundaries)
        if index == 0 or boundary.shared < len(layout.by)
    ]
    cuts, groups, prefix_length = [], [], 0
    for start, stop in pairwise([*starts, len(boundaries)]):
        prefix_length = min(prefix_length, boundaries[start].shared)
        if stop - start >= _MIN_SLABS_PER_GROUP:
            distinct = [
                boundary
                for boundary in boundaries[start + 1 : stop]
                if boundary.shared < len(key)
            ]
            group_cuts = [CutPoint(boundaries[start].values, prefix_length), *distinct]
            first_slab_id = 2 * (len(cuts) + len(groups))
            groups.append(range(first_slab_id, first_slab_id + 2 * len(group_cuts) + 1))
            cuts += group_cuts
            prefix_length = len(key)
    return replace(
        layout,
        groups=groups,
        buckets=Buckets(cuts, [key_field.dataType.simpleString() for key_field in key]),
    )
