"""Fragments of the plain SQL that states what the reports return.

That SQL uses global windows and compares every pair of rows, so it shares no method with the reports.
"""

from __future__ import annotations

from rankloom.queries.inputs import NOISE_M, NOISE_P, NOISE_SEED, RECENT_FROM

FINITE_READINGS = "(SELECT * FROM readings WHERE isfinite(value))"
QUANTITY_READINGS = f"(SELECT r.*, quantity_id FROM {FINITE_READINGS} r LEFT JOIN series_info USING (series_id))"
DEDUPLICATED_READINGS = "(SELECT DISTINCT * FROM readings WHERE isfinite(value))"
TIMESTAMPED_READINGS = f"(SELECT * FROM {DEDUPLICATED_READINGS} WHERE series_id IS NOT NULL AND observed_at IS NOT NULL)"
IS_RECENT = f"(observed_at >= TIMESTAMPTZ '{RECENT_FROM}')"

#: Aggregates over the ranks ``rx`` and ``ry``.
RHO = "1 - 6 * sum((rx - ry) ** 2) / nullif(count(rx) * (count(rx) ** 2 - 1), 0)"
RHO_TIE_CORRECTED = "nullif(corr(rx, ry), 'nan')"

#: Measures from the columns of :func:`pair_counts`.
TAU_A = "(c - d) / nullif(n * (n - 1) / 2, 0)"
TAU_B = "(c - d) / nullif(sqrt((c + d + tx)::DOUBLE * (c + d + ty)), 0)"
TAU_COMPAT = "2 * (c - d - tx - ty) / nullif(n * (n - 1) / 2, 0)"

_WHITESPACE_CHARS_SQL = "concat(' ', chr(9), chr(13))"
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
)


def present(value: str) -> str:
    """The value as a double, with NaN as null."""
    return f"if(isnan(({value})::DOUBLE), NULL, ({value})::DOUBLE)"


def median(value: str, suffix: str = "") -> str:
    """Aggregate: the mean of the lower and the upper middle value. ``suffix`` may add a window."""
    return present(
        f"(quantile_disc({value}, 0.5) {suffix} - quantile_disc(-({value}), 0.5) {suffix}) / 2"
    )


def rank(value: str, by: str = "0") -> str:
    """Window: the mean rank of a value that is not null."""
    below = f"rank() OVER (PARTITION BY {by} ORDER BY {value} NULLS LAST) - 1"
    return f"CASE WHEN {value} IS NOT NULL THEN {below} + (count(*) OVER (PARTITION BY {by}, {value}) + 1) / 2 END"


def complete(source: str, x: str, y: str, by: str = "0") -> str:
    """The source with its group as ``g`` and with ``vx`` and ``vy``, both null unless both are present."""
    both = f"{present(x)} IS NOT NULL AND {present(y)} IS NOT NULL"
    return f"(SELECT *, {by} AS g, if({both}, {x}, NULL) AS vx, if({both}, {y}, NULL) AS vy FROM {source})"


def ranked(source: str, x: str, y: str, by: str = "0") -> str:
    """The rows of :func:`complete` with their ranks ``rx`` and ``ry``."""
    return f"(SELECT *, {rank('vx', 'g')} AS rx, {rank('vy', 'g')} AS ry FROM {complete(source, x, y, by)})"


def pair_counts(source: str, x: str, y: str, by: str = "0") -> str:
    """Per group ``g``: rows ``n``, and pairs ``c, d, tx, ty, txy`` that are concordant, discordant and tied."""
    return f"""(
        WITH points AS MATERIALIZED (SELECT g, vx, vy, row_number() OVER () AS id FROM {complete(source, x, y, by)})
        SELECT a.g,
               count(*) FILTER (a.id = b.id AND a.vx IS NOT NULL) AS n,
               count(*) FILTER (a.vx < b.vx AND a.vy < b.vy) AS c,
               count(*) FILTER (a.vx < b.vx AND a.vy > b.vy) AS d,
               count(*) FILTER (a.vx = b.vx AND a.vy < b.vy) AS tx,
               count(*) FILTER (a.vx < b.vx AND a.vy = b.vy) AS ty,
               count(*) FILTER (a.vx = b.vx AND a.vy = b.vy AND a.id < b.id) AS txy
        FROM points a JOIN points b ON a.g IS NOT DISTINCT FROM b.g
        GROUP BY a.g)"""


def distribution_distance(source: str, is_second: str, by: str) -> str:
    """Per group ``g`` with both kinds of rows: their counts, and the greatest gap between their distributions."""
    return f"""(
        SELECT g, n_first, n_second, max(abs(a / n_first - b / n_second)) AS distance
        FROM (SELECT {by} AS g,
                     count(*) FILTER (NOT {is_second}) OVER (PARTITION BY {by}) AS n_first,
                     count(*) FILTER ({is_second}) OVER (PARTITION BY {by}) AS n_second,
                     count(*) FILTER (NOT {is_second}) OVER (PARTITION BY {by} ORDER BY value) AS a,
                     count(*) FILTER ({is_second}) OVER (PARTITION BY {by} ORDER BY value) AS b
              FROM {source})
        WHERE n_first > 0 AND n_second > 0 GROUP BY ALL)"""


def utc_date(instant: str, unit: str = "day") -> str:
    """The UTC date on which the day, week or month of a timestamp starts."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({instant})))::DATE"


def noisy(
    value: str,
    key: str,
    p: str | float = NOISE_P,
    m: str | float = NOISE_M,
    seed: int = NOISE_SEED,
) -> str:
    """The value after keyed noise."""

    def draw(label: str) -> str:
        return f"(('0x' || substr(md5('{seed}|{label}|' || {key}), 1, 13))::BIGINT / 2 ** 52)"

    return f"({value} + if({draw('gate')} < {p}, {draw('size')} * {m} * if({draw('sign')} < 0.5, 1, -1), 0))"


def number(text: str) -> str:
    """The number that a text stands for, or null."""
    stripped = f"trim({text}, {_WHITESPACE_CHARS_SQL})"
    return f"CASE WHEN regexp_full_match({stripped}, '{_NUMBER_PATTERN}') THEN try_cast({stripped} AS DOUBLE) END"


PARSED_LIST_LINES = f"""(
    SELECT file_id, line_no, CASE WHEN v IS NULL THEN 'bad' WHEN isnan(v) THEN 'missing' ELSE 'ok' END AS status,
           {present("v")} AS value
    FROM (SELECT *, {number("raw_line")} AS v FROM list_lines))"""

PARSED_PAIR_LINES = f"""(
    SELECT file_id, line_no,
           CASE WHEN len(f) != 2 THEN 'dropped' WHEN a IS NULL OR b IS NULL THEN 'bad'
                WHEN isnan(a) OR isnan(b) THEN 'missing' ELSE 'ok' END AS status,
           if(status IN ('ok', 'missing'), {present("a")}, NULL) AS x,
           if(status IN ('ok', 'missing'), {present("b")}, NULL) AS y
    FROM (SELECT *, {number("f[1]")} AS a, {number("f[2]")} AS b
          FROM (SELECT *, string_split(trim(raw_line, {_WHITESPACE_CHARS_SQL}), chr(9)) AS f FROM pair_lines)))"""
