"""Readers and writers for headerless numeric text files in two formats.

* ``list``: one number per line.
* ``pairs``: tab-separated ``x`` and ``y`` on each line.

A path may be a file or a directory tree. File names are relative to the parent of the input path, such
as ``incoming/field/a.txt`` for the path ``/data/incoming``. With ``pieces`` enabled, the ``part-*`` files
in a directory are read in name order as one logical file named after the directory, matching how Spark
writes large text output. Names starting with ``_`` or ``.`` cannot be read and are rejected, except for
commit markers and checksums.

Parsing assigns each line a ``status``: ``ok``, ``missing`` if it contains NaN, ``bad`` if it contains a
non-numeric value, or ``dropped`` if a line in a pair file does not have exactly two fields.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, regexp_replace, when

from rankloom.functions.parsing import parse_number, split_tab_fields
from rankloom.functions.values import nan_to_null
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize
from rankloom.sources.paths import (
    escape_glob,
    list_input_uris,
    get_parent_uri,
    reject_hidden_files,
    require_path_exists,
)
from rankloom.sources.tables import STREAM_OPTIONS

Parser = Callable[[DataFrame], DataFrame]

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_COLUMNS = ("_metadata.file_path AS file", "value AS raw_line")


def read_numbers(
    spark: SparkSession, path: str, on_bad_number: str = "fail"
) -> DataFrame:
    """Read list files into a ``value`` column, converting NaN to null.

    A non-numeric or blank line fails the query with an error identifying the line, unless
    ``on_bad_number`` is ``drop``.
    """
    return _filter_valid_lines(
        parse_list_lines(read_lines(spark, path)), on_bad_number
    ).select("value")


def read_pairs(
    spark: SparkSession, path: str, on_bad_number: str = "fail"
) -> DataFrame:
    """Read pair files into ``x, y`` columns. Lines without exactly two fields are always dropped."""
    return _filter_valid_lines(
        parse_pair_lines(read_lines(spark, path)), on_bad_number
    ).select("x", "y")


def read_lines(
    spark: SparkSession,
    path: str,
    pieces: bool = False,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read ``file, raw_line`` from an existing path. If ``file_names`` is given, open only those files."""
    return _with_file_names(
        _scan_files(spark, path, file_names).selectExpr(*_LINE_COLUMNS), path, pieces
    )


def stream_lines(spark: SparkSession, path: str, pieces: bool = False) -> DataFrame:
    """Stream files and part files as they arrive in a directory, with the schema of :func:`read_lines`.

    Hidden files are rejected on every start. While the stream runs, they are treated as in-progress writes.
    """
    require_path_exists(spark, path)
    reject_hidden_files(spark, path)
    text_df = spark.readStream.options(**_READ_OPTIONS, **STREAM_OPTIONS).text(
        escape_glob(path)
    )
    return _with_file_names(text_df.selectExpr(*_LINE_COLUMNS), path, pieces)


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parser: Parser,
    pieces: bool = False,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read lines as in :func:`read_lines`, parse them and add a 1-based ``line_no`` within each file.

    This avoids sorting or shuffling the lines. Each task numbers the rows of the file block it reads,
    and block offsets are computed from a table of line counts with one row per block.
    """
    lines = _scan_files(spark, path, file_names).selectExpr(
        *_LINE_COLUMNS,
        "_metadata.file_name AS _piece",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
    )
    parsed = materialize(parser(_with_file_names(lines, path, pieces)))
    block_keys = ["file", "_piece", "_block"]
    file_window = Window.partitionBy("file").orderBy(
        _zero_pad_numbers("_piece"), "_piece", "_block"
    )
    block_offsets = (
        parsed.groupBy(*block_keys)
        .agg(F.expr("count(*) AS lines"), F.expr("max(_serial) AS last"))
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - F.col("last")).alias("_shift"),
        )
    )
    numbered = join_lookup(parsed, materialize(block_offsets), block_keys).withColumn(
        "line_no", F.expr("_serial + _shift")
    )
    return numbered.drop("_piece", "_block", "_serial", "_shift")


def list_files(spark: SparkSession, path: str, pieces: bool = False) -> DataFrame:
    """List all readable files under a path in a ``file`` column, including empty files, which yield no lines."""
    require_path_exists(spark, path)
    return _with_file_names(
        list_input_uris(_read_text(spark, [path])), path, pieces
    ).distinct()


def find_unreadable_file(
    spark: SparkSession, path: str, error: Exception, pieces: bool = False
) -> str | None:
    """Return the name of the file under ``path`` that caused a read failure, or None for any other error."""
    message = str(error).replace(":///", ":/")
    match = re.search(
        rf"FAILED_READ_FILE.*?({re.escape(get_parent_uri(spark, path))}\S+)\.\s",
        message,
    )
    if not match:
        return None
    return (
        _with_file_names(
            spark.range(1).select(lit(match[1]).alias("file")), path, pieces
        )
        .first()
        .file
    )


def parse_list_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``value`` columns. ``raw_line`` is retained only for ``bad`` lines."""
    status_expr = "CASE WHEN value IS NULL THEN 'bad' WHEN isnan(value) THEN 'missing' ELSE 'ok' END"
    return lines.withColumn("value", parse_number(F.col("raw_line"))).withColumns(
        {
            "status": F.expr(status_expr),
            "raw_line": F.expr("if(value IS NULL, raw_line, NULL)"),
            "value": nan_to_null("value"),
        }
    )


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``x`` and ``y`` columns. ``raw_line`` is retained only for ``bad`` lines."""
    status_expr = """CASE WHEN size(_fields) != 2 THEN 'dropped'
                     WHEN x IS NULL OR y IS NULL THEN 'bad'
                     WHEN isnan(x) OR isnan(y) THEN 'missing'
                     ELSE 'ok' END"""
    is_valid = F.expr("status IN ('ok', 'missing')")
    return (
        lines.withColumn("_fields", split_tab_fields("raw_line", at_most=3))
        .withColumns(
            {
                name: parse_number(get("_fields", index))
                for index, name in enumerate("xy")
            }
        )
        .withColumn("status", F.expr(status_expr))
        .withColumns({name: when(is_valid, nan_to_null(name)) for name in "xy"})
        .withColumn("raw_line", F.expr("if(status = 'bad', raw_line, NULL)"))
        .drop("_fields")
    )


def write_lines(
    df: DataFrame,
    line_expr: Column,
    file_col: str,
    order: Sequence[str],
    path: str,
    max_records_per_file: int = 10_000_000,
) -> None:
    """Write one logical text file per value of ``file_col``. The output path must not already exist.

    Each is a ``<file_col>=<value>`` directory of part files, so large files are sorted and written in parallel.
    """
    sorted_df = df.repartitionByRange(file_col, *order).sortWithinPartitions(
        file_col, *order
    )
    sorted_df.select(file_col, line_expr.alias("text")).write.option(
        "maxRecordsPerFile", max_records_per_file
    ).partitionBy(file_col).text(path)


def _scan_files(
    spark: SparkSession, path: str, file_names: Collection[str] | None
) -> DataFrame:
    require_path_exists(spark, path)
    if file_names is None:
        reject_hidden_files(spark, path)
        return _read_text(spark, [path])
    parent = unquote(get_parent_uri(spark, path))
    return _read_text(spark, [parent + name for name in sorted(file_names)])


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).text(
        [escape_glob(path) for path in paths]
    )


def _with_file_names(df: DataFrame, path: str, pieces: bool) -> DataFrame:
    """Convert the URIs in ``file`` to relative names. With ``pieces``, part files take their directory's name."""
    name_start = len(get_parent_uri(df.sparkSession, path).encode()) + 1
    basename = "substring_index(file, '/', -1)"
    is_part_file = (
        f"{pieces} AND startswith({basename}, 'part-') AND file != {basename}"
    )
    for expr in (
        f"string(substr(binary(file), {name_start}))",
        f"if({is_part_file}, left(file, length(file) - length({basename}) - 1), file)",
        "if(contains(file, '%'), url_decode(replace(file, '+', '%2B')), file)",
    ):
        df = df.withColumn("file", F.expr(expr))
    return df


def _zero_pad_numbers(col: str) -> Column:
    """Zero-pad the numbers in a string column so that ``part-9`` sorts before ``part-10``."""
    return regexp_replace(
        regexp_replace(col, r"\d+", f"{'0' * 12}$0"), r"0*(\d{12,})", "$1"
    )


def _filter_valid_lines(parsed: DataFrame, on_bad_number: str) -> DataFrame:
    if on_bad_number not in ("fail", "drop"):
        raise ValueError(
            f"on_bad_number must be 'fail' or 'drop', not {on_bad_number!r}"
        )
    error_expr = "raise_error(concat('not a number in ', file, ': \"', raw_line, '\"'))"
    bad_line_expr = error_expr if on_bad_number == "fail" else "false"
    return parsed.filter(f"if(status = 'bad', {bad_line_expr}, status != 'dropped')")
