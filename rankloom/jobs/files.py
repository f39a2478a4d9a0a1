"""Median, noise, Spearman and Kendall jobs for text files, plus file loading and validation.

Each job takes a path, as described in :mod:`rankloom.sources.text`, and processes all its files
together. A file with a malformed line gets the status ``failed`` and no result; other files are
unaffected.

``manifest`` selects the files to report on and defaults to all files under the path. It requires a ``file``
column; other columns are passed through. A listed file that does not exist gets the status ``no_file``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rankloom.functions.draws import (
    change_tag,
    check_noise_settings,
    generate_seed,
    hashed_random_source,
    perturb,
)
from rankloom.operators.kendall import concordance_counts, pair_measure
from rankloom.operators.order import median
from rankloom.operators.spearman import spearman
from rankloom.plans.joins import join_lookup, union_all
from rankloom.plans.workspace import materialize
from rankloom.sources.stored import BatchFolder, StoredTable
from rankloom.sources.text import (
    Parser,
    list_files,
    parse_list_lines,
    parse_pair_lines,
    read_lines,
    read_numbered_lines,
    write_lines,
)

PARSERS = {"list": parse_list_lines, "pairs": parse_pair_lines}


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def median_of_files(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None = None,
    pieces: bool = False,
) -> DataFrame:
    """Compute the exact median of each list file. Returns ``file, status, bad_lines, n, median``."""
    return _compute_per_file(
        spark,
        path,
        manifest,
        pieces,
        parse_list_lines,
        partial(median, col="value", by=["file"]),
        ["n"],
    )


def spearman_of_files(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None = None,
    pieces: bool = False,
) -> DataFrame:
    """Compute the classic Spearman's rho for each pair file. Returns ``file, status, bad_lines, n, rho``."""
    compute_rho = partial(spearman, x="x", y="y", by=["file"])
    return _compute_per_file(
        spark, path, manifest, pieces, parse_pair_lines, compute_rho, ["n"]
    )


def kendall_of_files(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None = None,
    pieces: bool = False,
) -> DataFrame:
    """Compute the standard and legacy variants of Kendall's tau for each pair file.

    Returns ``file, status, bad_lines, n, concordant, discordant, tied_one, tau_a, tau_compat``, where
    ``tied_one`` counts the pairs tied in exactly one of the two columns. Pair counts are decimals.
    """
    count_exprs = {
        "concordant": "concordant",
        "discordant": "discordant",
        "tied_one": "tied_x + tied_y",
    }

    def compute_tau(lines: DataFrame) -> DataFrame:
        count_cols = [F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
        measures = pair_measure("tau_a"), pair_measure("tau_compat")
        return concordance_counts(lines, "x", "y", ["file"]).select(
            "file", "n", *count_cols, *measures
        )

    return _compute_per_file(
        spark,
        path,
        manifest,
        pieces,
        parse_pair_lines,
        compute_tau,
        ["n", *count_exprs],
    )


def add_noise_to_files(
    spark: SparkSession,
    path: str,
    output: str,
    p: float,
    m: float,
    seed: int | None = None,
    pieces: bool = False,
) -> DataFrame:
    """Add noise to list files. Returns ``file, line_no, original, noisy, tag`` for every line of each valid file.

    Also writes one text report per file to ``<output>/reports`` and records failed files in the
    ``<output>/failed`` table. A rerun overwrites both.
    """
    check_noise_settings(p, m)
    lines = read_numbered_lines(spark, path, parse_list_lines, pieces)
    failed = failed_files(spark, output).replace(
        _line_counts(lines.filter("status = 'bad'"), "file")
    )
    valid = (
        join_lookup(lines, failed, ["file"])
        .filter("n_bad IS NULL")
        .withColumns({"p": lit(p), "m": lit(m)})
    )
    noisy = with_line_noise(valid, "file", generate_seed() if seed is None else seed)
    reports = BatchFolder(spark, f"{output}/reports")
    reports.write_once(
        None, lambda batch: write_reports(noisy, "file", batch.path), full=True
    )
    return noisy


def failed_files(spark: SparkSession, output: str) -> StoredTable:
    """Return the table where :func:`add_noise_to_files` records files that failed to parse."""
    return StoredTable(
        spark, f"{output}/failed", "file string, n_bad bigint, first_bad_line bigint"
    )


def with_line_noise(lines: DataFrame, report_col: str, seed: int) -> DataFrame:
    """Add noise to numbered lines using each row's ``p`` and ``m`` columns.

    Returns ``<report_col>, line_no, original, noisy, tag``. The noise is deterministic for a given seed
    and line, so re-evaluating the result yields the same values.
    """
    noisy = perturb(
        col("value"),
        col("p"),
        col("m"),
        hashed_random_source(seed, report_col, "line_no"),
    )
    noisy_lines = lines.select(
        report_col, "line_no", F.expr("value AS original"), noisy.alias("noisy")
    )
    return noisy_lines.withColumn("tag", change_tag("original", "noisy"))


def write_reports(noisy: DataFrame, report_col: str, path: str) -> None:
    """Write ``tag original ==> noisy`` lines in input order, one file per value of ``report_col``."""
    line_expr = "concat_ws(' ', tag, coalesce(string(original), 'nan'), '==>', coalesce(string(noisy), 'nan'))"
    write_lines(noisy, F.expr(line_expr), report_col, ["line_no"], path)


def load_files(
    spark: SparkSession,
    path: str,
    output: str,
    layout: str,
    strict: bool = False,
    pieces: bool = False,
) -> DataFrame:
    """Load files with the ``list`` or ``pairs`` layout into a typed table and return every parsed line.

    Valid lines are written to ``<output>/values`` and malformed lines, with their raw text, to
    ``<output>/quarantine``. A rerun overwrites both tables. With ``strict``, a malformed line raises
    :class:`BadLineError` before anything is written.
    """
    lines = read_numbered_lines(spark, path, _get_parser(layout), pieces)
    bad_lines = lines.filter("status = 'bad'").select("file", "line_no", "raw_line")
    first_bad = bad_lines.orderBy("file", "line_no").first() if strict else None
    if first_bad:
        raise BadLineError(
            f"line {first_bad.line_no} of {first_bad.file} is not a number: {first_bad.raw_line!r}"
        )
    value_cols = [name for name in ("value", "x", "y") if name in lines.columns]
    typed = lines.select("file", "line_no", "status", *value_cols)
    StoredTable(spark, f"{output}/quarantine", bad_lines.schema).replace(bad_lines)
    StoredTable(spark, f"{output}/values", typed.schema).replace(
        typed.filter("status IN ('ok', 'missing')")
    )
    return typed


def validate_files(
    spark: SparkSession, path: str, layout: str, pieces: bool = False
) -> DataFrame:
    """Validate files against a layout before running a job. See :func:`count_lines` for the output columns."""
    lines = read_numbered_lines(spark, path, _get_parser(layout), pieces)
    return count_lines(
        list_files(spark, path, pieces).withColumn("layout", lit(layout)),
        {layout: lines},
        "file",
    )


def count_lines(
    files: DataFrame, lines_by_layout: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count each file's lines by parse status and find its first malformed line.

    ``files`` has the ``key`` and ``layout`` columns, and ``lines_by_layout`` holds the parsed, numbered lines.
    Returns ``key, n_lines, n_usable, n_missing, n_dropped, n_bad, first_bad_line`` for every file.
    """
    counts = [
        _line_counts(parsed, key).withColumn("layout", lit(layout))
        for layout, parsed in lines_by_layout.items()
    ]
    file_counts = (
        files.select(key, "layout")
        .join(union_all(counts), [key, "layout"], "left")
        .drop("layout")
    )
    return file_counts.fillna(
        0, [name for name in file_counts.columns if name.startswith("n_")]
    )


def _get_parser(layout: str) -> Parser:
    if layout not in PARSERS:
        raise ValueError(
            f"the layout must be one of {', '.join(PARSERS)}, not {layout!r}"
        )
    return PARSERS[layout]


def _line_counts(parsed: DataFrame, key: str) -> DataFrame:
    """Compute the :func:`count_lines` columns for non-empty files."""
    status_by_col = {
        "n_usable": "ok",
        "n_missing": "missing",
        "n_dropped": "dropped",
        "n_bad": "bad",
    }
    status_counts = parsed.groupBy(key, "status").agg(
        F.expr("count(*) AS lines"), F.expr("min(line_no) AS first")
    )
    return status_counts.groupBy(key).agg(
        F.expr("sum(lines) AS n_lines"),
        *[
            F.expr(f"sum(if(status = '{status}', lines, 0)) AS {name}")
            for name, status in status_by_col.items()
        ],
        F.expr("min(if(status = 'bad', first, NULL)) AS first_bad_line"),
    )


def _compute_per_file(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None,
    pieces: bool,
    parse: Parser,
    statistic: Callable[[DataFrame], DataFrame],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute a statistic for each valid file. For empty files, ``count_cols`` are 0 rather than null."""
    lines = materialize(parse(read_lines(spark, path, pieces)).drop("raw_line"))
    bad_counts = (
        lines.filter("status = 'bad'")
        .groupBy("file")
        .agg(F.expr("count(*) AS bad_lines"))
    )
    results = statistic(lines.filter("status = 'ok'"))
    existing_files = list_files(spark, path, pieces).withColumn("_listed", lit(True))
    files = (
        existing_files
        if manifest is None
        else manifest.join(existing_files, "file", "left")
    )
    joined = (
        files.join(bad_counts, "file", "left")
        .join(results, "file", "left")
        .fillna(0, ["bad_lines", *count_cols])
    )
    status = F.expr(
        "CASE WHEN _listed IS NULL THEN 'no_file' WHEN bad_lines > 0 THEN 'failed' ELSE 'ok' END"
    )
    stat_cols = [
        when(status == "ok", col(name)).alias(name)
        for name in results.columns
        if name != "file"
    ]
    return joined.select(
        *files.drop("_listed").columns, status.alias("status"), "bad_lines", *stat_cols
    )
