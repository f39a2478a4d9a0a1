"""Salt large groups to distribute them across tasks when row order does not matter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.slabs import (
    MAX_SLAB_ROWS,
    plan_slab_layouts,
    compute_slab_sizes,
    repartition_by_keys,
)


class LargeGroups:
    """The groups of ``df`` large enough to fill several shares (salt buckets). Their number is bounded.

    A share has ``share_rows`` rows, defaulting to the slab size. ``sizes`` lists the row counts of
    the large groups, indexed by group ID. See :class:`SlabLayout` for ``tasks``.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], share_rows: int | None = None):
        keys_df = df.select(*by, expr("0 AS _same"))
        [self._slabs] = compute_slab_sizes(
            keys_df,
            plan_slab_layouts(
                keys_df, [["_same"]], by, max_rows=share_rows or MAX_SLAB_ROWS
            ),
        )
        self.tasks = self._slabs.tasks
        self.share_rows = share_rows or self._slabs.rows
        large_slabs = [
            slab
            for slab, size in enumerate(self._slabs.sizes)
            if size >= 2 * self.share_rows
        ]
        self._numbers = dict(zip(large_slabs, range(len(large_slabs))))
        self.sizes = [self._slabs.sizes[slab] for slab in large_slabs]

    def with_shares(self, df: DataFrame) -> DataFrame:
        """Add ``_large``, the ID of a large group (null for other groups), and ``_shares``, the group's share count."""
        if not self.sizes:
            return df.withColumns({"_large": expr("int(NULL)"), "_shares": lit(1)})
        group_id = lookup_by_index(
            map(self._numbers.get, range(self._slabs.count)), "_large", "int"
        )
        share_count = lookup_by_index(
            [size // self.share_rows for size in self.sizes], "_large", "int"
        )
        assigned_df = self._slabs.assign(
            df.withColumn("_same", lit(0)), "_large"
        ).withColumn("_large", group_id)
        return assigned_df.withColumn("_shares", coalesce(share_count, lit(1))).drop(
            "_same"
        )

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``_large`` and a salt column, ``_share``, computed by hashing each row's unique ``key``.

        Each share is therefore a pseudorandom subset of its group that is stable across task retries.
        """
        salt = pmod(xxhash64(lit("share"), *key), "_shares")
        return self.with_shares(df).withColumn("_share", salt).drop("_shares")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``key``. Optimized for inputs where most keys are unique.

    By default Spark first aggregates each input partition in a hash table, which removes very few rows. This
    shuffles rows directly into bounded-size partitions instead, unless a hot key would overload a single task.
    """
    large_groups = LargeGroups(df, key)
    return (
        df if large_groups.sizes else repartition_by_keys(df, key, large_groups.tasks)
    ).dropDuplicates(list(key))
