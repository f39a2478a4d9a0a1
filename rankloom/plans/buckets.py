"""Assign rows to range buckets defined by cut points, using generated code and no shuffle."""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

#: SQL map of JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = """map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
                    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""

# The JVM does not JIT-compile methods over 8,000 bytes, a limit reached by about twenty fused search steps.
# This expression evaluates to 0 and has no codegen support, so a step that includes it starts a new method.
_CODEGEN_BARRIER = "aggregate(array(), 0, (zero, _) -> zero)"
_STEPS_PER_METHOD = 12


def constant_array(items: Iterable[str], kind: str) -> str:
    """Build SQL for an array of JSON values that is parsed as one token and constant-folded into one literal."""
    # JSON-escape quotes, which would end the SQL string, and dollar signs, which could trigger variable substitution.
    escaped = re.sub("['$]", lambda match: f"\\u{ord(match[0]):04x}", ",".join(items))
    options = f", {LOSSLESS_JSON_OPTIONS}" if "timestamp" in kind else ""
    return f"from_json(r'[{escaped}]', 'array<{kind}>'{options})"


def lookup_by_index(values: Iterable[float | None], index: str, kind: str) -> Column:
    """Return ``values[index]`` as a column of SQL type ``kind``, or null if the index is out of range."""
    return expr(f"get({constant_array(map(json.dumps, values), kind)}, {index})")


class CutPoint(NamedTuple):
    """A bucket boundary with one JSON value per key column. The first ``shared`` values match the previous cut."""

    values: Sequence[str]
    shared: int = 0


class Buckets:
    """Range buckets defined by distinct, ascending cut points. ``kinds`` are the SQL types of the key columns.

    Odd bucket ``2i + 1`` holds the keys equal to cut ``i``, and even buckets hold the keys between
    cuts. A hot key is all but certain to be chosen as a cut, so it gets a dedicated bucket whose
    rows are known to be equal and never need to be co-located or sorted. Nulls sort first.
    """

    def __init__(self, cuts: Sequence[CutPoint], kinds: Sequence[str]):
        self.cuts = cuts
        self.kinds = kinds

    @classmethod
    def of_doubles(cls, cuts: Iterable[float]) -> Buckets:
        """Create buckets from numeric cut points, deduplicating and sorting them first."""
        return cls(
            [CutPoint([json.dumps(float(cut))]) for cut in sorted(set(cuts))],
            ["double"],
        )

    def __len__(self) -> int:
        return 2 * len(self.cuts) + 1

    def assign(
        self, df: DataFrame, key: Sequence[Column], output_cols: Sequence[str | None]
    ) -> DataFrame:
        """Add the bucket ID of the ``key`` columns, using the last name in ``output_cols``.

        Each earlier name that is not None gets the bucket ID of the key prefix ending at that column,
        among the distinct cut prefixes of that length. Columns are searched one at a time, since comparing
        scalar values is several times faster than comparing structs.
        """
        df = df.drop(*filter(None, output_cols))
        keyed_df = df.withColumns(
            {f"_key{depth}": column for depth, column in enumerate(key)}
        )
        steps = [step for depth in range(len(key)) for step in self._search(depth)]
        if len(key) > 1 or len(steps) > _STEPS_PER_METHOD:
            for index in range(
                len(steps) - 1, _STEPS_PER_METHOD // 4, -_STEPS_PER_METHOD
            ):
                steps[index] = f"{_CODEGEN_BARRIER} | {steps[index]}"
        output_sql = ", ".join(
            f"_bucket{depth} AS {name}"
            for depth, name in enumerate(output_cols)
            if name
        )
        # The generator blocks predicate pushdown. Without it, a filter on the bucket would be
        # rewritten in terms of the key and double in size with every search step.
        return keyed_df.selectExpr("*", *steps).select(
            df["*"], expr(f"inline(array(struct({output_sql})))")
        )

    def _entries(self, depth: int) -> list[int]:
        """Return the indices of the cuts that differ from the previous cut in key columns 0 through ``depth``."""
        return [index for index, cut in enumerate(self.cuts) if cut.shared <= depth]

    def _search(self, depth: int) -> list[str]:
        """Build a binary search on one key column as a chain of SQL aliases ending in ``_bucket<depth>``."""
        entries = self._entries(depth)
        kind = self.kinds[depth]
        key = f"_key{depth}"
        values = [self.cuts[index].values[depth] for index in entries]
        first = f"_first{depth}"
        stop = f"_stop{depth}"
        node = "0"

        def less_than_key_sql(array: Sequence[str], index: str) -> str:
            return f"coalesce(get({constant_array(array, kind)}, {index}) < {key}, {key} IS NOT NULL)"

        # Only the entries in [first, stop) match the row on the preceding key columns. The range may be empty.
        if depth == 0:
            starts, steps = [0, len(entries)], [
                f"0 AS {first}",
                f"{len(entries)} AS {stop}",
            ]
        else:
            starts = [
                bisect_left(entries, index)
                for index in [*self._entries(depth - 1), len(self.cuts)]
            ]
            array = constant_array(map(str, starts), "int")
            parent = f"_bucket{depth - 1}"
            steps = [
                f"get({array}, shiftright({parent} + {offset}, 1)) AS {name}"
                for offset, name in enumerate([first, stop])
            ]
        if all(end - start <= 1 for start, end in pairwise(starts)):
            steps.append(
                f"if({first} < {stop} AND {less_than_key_sql(values, first)}, {stop}, {first}) AS _node{depth}_0"
            )
        else:
            for level in reversed(range(len(entries).bit_length())):
                entry = f"(shiftleft({node}, {level + 1}) | {2**level - 1})"
                is_less = less_than_key_sql(
                    values[2**level - 1 :: 2 ** (level + 1)], node
                )
                go_right = f"{entry} < {first} OR {entry} < {stop} AND {is_less}"
                steps.append(
                    f"shiftleft({node}, 1) | int({go_right}) AS _node{depth}_{level}"
                )
                node = f"_node{depth}_{level}"
        node = f"_node{depth}_0"
        is_equal = (
            f"{node} < {stop} AND get({constant_array(values, kind)}, {node}) <=> {key}"
        )
        return [*steps, f"shiftleft({node}, 1) | int({is_equal}) AS _bucket{depth}"]
