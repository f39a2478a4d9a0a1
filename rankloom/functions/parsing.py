"""Number and field parsing for text inputs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, split, when

# Whitespace allowed around a number or a line: space, tab and the CR of a CRLF line ending.
PADDING = " \t\r"

# An optional sign, then an ASCII decimal with an optional exponent, or nan, inf or infinity
# (case-insensitive). Spark's cast is more permissive: it also accepts "3d", "71f" and "0x1p3".
_DECIMAL = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"\A[{PADDING}]*+[+-]?(?:{_DECIMAL}|(?i:nan|infinity|inf))[{PADDING}]*+\z"


def parse_number(text: Column) -> Column:
    """Parse text to the nearest double, returning NaN for ``nan`` and null for non-numeric text."""
    # Signed NaNs are the only valid inputs that the cast cannot parse.
    return when(text.rlike(_NUMBER), coalesce(text.try_cast("double"), lit(math.nan)))


def split_tab_fields(line: Column | str, at_most: int) -> Column:
    """Trim a line and split it on tabs into up to ``at_most`` fields; the last field holds the remainder."""
    return split(btrim(line, lit(PADDING)), "\t", at_most)
