"""Tests for the text file readers, file-based jobs and CLI. All corrupt lines are synthetic test data."""

from __future__ import annotations

import gzip
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rankloom import cli, read_numbers, read_pairs
from rankloom.jobs import files
from rankloom.jobs.requests import RequestRunner
from rankloom.sources.stored import BatchFolder, StoredTable
from rankloom.sources.tables import SCHEMAS
from rankloom.sources.text import stream_lines
from tests import brute_force as brute
from tests.support import assert_rows, settings, stop_at_write

IQ_PAIRS = (
    "106\t7\n86\t0\n100\t27\n101\t50\n99\t28\n103\t29\n97\t20\n113\t12\n112\t6\n110\t17"
)


@pytest.fixture
def incoming(tmp_path):
    """Return a helper that writes the given files to an ``in`` directory and returns its path."""

    def write_files(texts: dict[str, str]) -> str:
        input_dir = tmp_path / "odd [name]" / "in"
        for name, text in texts.items():
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        return str(input_dir)

    return write_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def get_report_lines(reports: BatchFolder) -> dict[str, list[str]]:
    partition_dirs = [
        path for batch in reports.current() for path in Path(batch.path).glob("*=*")
    ]
    texts = {
        path.name: "".join(
            part_file.read_text() for part_file in sorted(path.glob("part-*"))
        )
        for path in partition_dirs
    }
    return {name: text.splitlines() for name, text in texts.items()}


def test_read_numbers_parses_only_valid_formats(spark, incoming):
    valid_lines = {"007": 7, ".5": 0.5, "5.": 5, "+2E2": 200, " 4.5e-3\t\r": 0.0045}
    valid_lines |= {"-INF": -math.inf, "9" * 400: math.inf, "-nan": None}
    invalid_lines = [
        "",
        "3d",
        "71f",
        "0x1p3",
        "1_000",
        "12,5",
        "\N{MINUS SIGN}4",
        "1 2",
        "--1",
        "e5",
        "1" * 50_000 + "x",
    ]
    path = incoming({"a.txt": "\n".join([*valid_lines, *invalid_lines])})
    assert_rows(
        read_numbers(spark, path, on_bad_number="drop"),
        [(value,) for value in valid_lines.values()],
    )


def test_read_pairs_drops_wrong_field_counts_and_reports_non_numeric_lines(
    spark, incoming
):
    path = incoming(
        {
            "a.tsv": "1\t2\n\n3\n4\t5\t6\n 7\t8 \n9\t10\t\n\t11\t12\nx\ty\n13\t\t14\n15\t16\r\nnan\t1\n"
        }
    )
    assert_rows(
        read_pairs(spark, f"{path}/a.tsv", "drop"),
        [(1, 2), (7, 8), (9, 10), (11, 12), (15, 16), (None, 1)],
    )
    with pytest.raises(PySparkException, match='not a number in a.tsv: "x\ty"'):
        read_pairs(spark, f"{path}/a.tsv").count()


def test_missing_path_raises_file_not_found(spark, output):
    for job in (
        read_numbers,
        files.median_of_files,
        files.spearman_of_files,
        files.kendall_of_files,
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, output)


def test_median_of_plain_empty_compressed_and_multipart_files(spark, incoming):
    texts = {
        "relevés 1+1%.txt": "1\n2\nnan\n",
        "empty": "",
        "old/bad.txt": "1\n\nx\n",
        "packed.gz": "5\n",
    }
    path = incoming(texts | {"long/part-0": "1\n9\n", "long/part-1": "3"})
    expected = [
        ("in/relevés 1+1%.txt", "ok", 0, 2, 1.5),
        ("in/empty", "ok", 0, 0, None),
        ("in/old/bad.txt", "failed", 2, None, None),
        ("in/packed.gz", "ok", 0, 1, 5.0),
        ("in/long", "ok", 0, 3, 3.0),
    ]
    assert_rows(files.median_of_files(spark, path, pieces=True), expected)


def test_part_prefixed_files_stay_separate_and_missing_files_are_reported(
    spark, incoming
):
    path = incoming(
        {
            "part-prices.txt": "1\n2\n3\n",
            "part-weights.txt": "100\n300\n",
            "_SUCCESS": "",
            ".old.crc": "",
        }
    )
    expected = [
        ("in/part-prices.txt", "ok", 0, 3, 2.0),
        ("in/part-weights.txt", "ok", 0, 2, 200.0),
    ]
    assert_rows(files.median_of_files(spark, path), expected)
    manifest_df = spark.createDataFrame(
        [("in/part-prices.txt",), ("in/lost.txt",)], ["file"]
    )
    assert_rows(
        files.median_of_files(spark, path, manifest_df),
        [expected[0], ("in/lost.txt", "no_file", 0, None, None)],
    )


@pytest.mark.parametrize("name", ["_march.txt", "2024/q1/.march.txt", "_march/a.txt"])
def test_hidden_paths_raise_instead_of_being_skipped(spark, incoming, name):
    path = incoming({name: "1\n", "plain.txt": "2\n"})
    for job in (read_numbers, files.median_of_files, stream_lines):
        with pytest.raises(ValueError, match="rename .*march"):
            job(spark, path)
    if name.endswith("march.txt"):
        with pytest.raises(ValueError, match="rename .*march"):
            read_numbers(spark, f"{path}/{name}")


def test_unreadable_or_missing_file_does_not_fail_other_requests(
    spark, incoming, output
):
    path = incoming({"good 100%": "1\n2\n4\n", "empty": "", "_hidden": "1\n"})
    for name in ("broken é.gz", "unasked.gz", "pairs.gz"):
        Path(path, name).write_bytes(gzip.compress(b"1\n" * 5000)[:-12])
    names = ["good 100%", "empty", "broken é.gz", "absent", "_hidden"]
    catalog_rows = [
        *((index, f"in/{name}", "list") for index, name in enumerate(names)),
        (5, "in/pairs.gz", "pairs"),
    ]
    calls = [
        *(("median", index, []) for index in range(5)),
        ("kendall", 5, []),
        ("add_noise", 0, ["0.5", "1"]),
    ]
    requests_df = spark.createDataFrame(
        [(index, *call) for index, call in enumerate(calls)], SCHEMAS["run_requests"]
    )
    runner = RequestRunner(
        spark,
        path,
        spark.createDataFrame(catalog_rows, ["file_id", "file", "layout"]),
        output,
    )
    failures = [
        (status, None, None) for status in ("failed", "no_file", "no_file", "failed")
    ]
    outcomes = [("ok", 3, 2.0), ("ok", 0, None), *failures, ("ok", 3, None)]
    assert_rows(
        runner.run(requests_df),
        [(index, *outcome) for index, outcome in enumerate(outcomes)],
    )


def test_line_numbers_are_consecutive_across_part_files_and_splits(
    spark, incoming, output
):
    part_files = {
        f"long/part-{part}": "".join(f"{part * 200 + line}\n" for line in range(1, 201))
        for part in range(11)
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        loaded_df = files.load_files(
            spark, incoming(part_files), output, "list", pieces=True
        )
    assert_rows(loaded_df, [("in/long", line, "ok", line) for line in range(1, 2201)])


def test_load_files_quarantines_bad_lines_and_overwrites_on_rerun(
    spark, incoming, output
):
    path = incoming({"a": "1\t2\nx\ty\n3\nnan\t4\n"})
    with pytest.raises(files.BadLineError, match="line 2 of in/a"):
        files.load_files(spark, path, output, "pairs", strict=True)
    assert not Path(output).exists()
    for _ in range(2):
        loaded_df = files.load_files(spark, path, output, "pairs")
    values_table = StoredTable(spark, f"{output}/values", loaded_df.schema)
    assert_rows(
        values_table.read(), [("in/a", 1, "ok", 1, 2), ("in/a", 4, "missing", None, 4)]
    )
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", "file string, line_no bigint, raw_line string"
    )
    assert_rows(quarantine_table.read(), [("in/a", 2, "x\ty")])


def test_noise_report_matches_returned_values_in_input_order(spark, incoming, output):
    path = incoming(
        {"good": "".join(f"{line}\n" for line in range(2000)), "bad": "1\nx\n"}
    )
    rows = sorted(files.add_noise_to_files(spark, path, output, 0.3, 5).collect())
    assert [row[:3] for row in rows] == [
        ("in/good", line + 1, line) for line in range(2000)
    ]
    brute.assert_noise_statistics([(row.original, row.noisy) for row in rows], 0.3, 5)
    [report] = get_report_lines(BatchFolder(spark, f"{output}/reports")).values()
    report_rows = [
        (tag, float(original), arrow, float(noisy))
        for tag, original, arrow, noisy in map(str.split, report)
    ]
    assert report_rows == [
        ("=" if row.original == row.noisy else "!", row.original, "==>", row.noisy)
        for row in rows
    ]
    assert_rows(files.failed_files(spark, output).read(), [("in/bad", 1, 2)])


def test_requests_resume_after_interruption_and_run_exactly_once(
    spark, incoming, output
):
    path = incoming({"list": "1\n2\n4\n", "pairs": IQ_PAIRS, "bad": "x\n"})
    catalog_rows = [
        (1, "in/list", "list"),
        (2, "in/pairs", "pairs"),
        (3, "in/bad", "list"),
    ]
    catalog_df = spark.createDataFrame(catalog_rows, ["file_id", "file", "layout"])
    calls = [
        ("median", 1, []),
        ("add_noise", 1, ["0", "5"]),
        ("kendall", 2, []),
        ("median", 3, []),
        ("mode", 1, []),
    ]
    calls += [
        ("spearman", 1, []),
        ("add_noise", 1, ["2", "5"]),
        ("add_noise", 1, ["1", "0"]),
    ]
    duplicated_requests = [(index, *call) for index, call in enumerate(calls)] * 2
    requests_df = spark.createDataFrame(duplicated_requests, SCHEMAS["run_requests"])
    runner = RequestRunner(spark, path, catalog_df, output)
    with stop_at_write(3):
        runner.run(requests_df)
    assert runner.outcomes.read().count() == 3

    failures = [
        (status, None, None)
        for status in ("failed", "unknown_job", "no_file", "bad_arguments")
    ]
    outcomes = [
        ("ok", 3, 2.0),
        ("ok", 3, None),
        ("ok", 10, -2 / 9),
        *failures,
        ("ok", 3, None),
    ]
    for text in ("1\n2\n4\n", "changed after the requests have run"):
        incoming({"list": text})
        assert_rows(
            runner.run(requests_df),
            [(index, *outcome) for index, outcome in enumerate(outcomes)],
        )
    unchanged_lines = ["= 1.0 ==> 1.0", "= 2.0 ==> 2.0", "= 4.0 ==> 4.0"]
    assert get_report_lines(runner.reports) == {
        "request_id=1": unchanged_lines,
        "request_id=7": unchanged_lines,
    }
    assert len(runner.reports.batches()) == 1


@pytest.mark.parametrize(
    ("command", "shown"), [("spearman", "-0.175757575"), ("kendall", "-0.222222222")]
)
def test_cli_prints_correlations(spark, incoming, capsys, command, shown):
    assert cli.main([command, f"{incoming({'iq.tsv': IQ_PAIRS})}/iq.tsv"]) == cli.OK
    assert shown in capsys.readouterr().out


def test_cli_exit_codes(spark, incoming, output, capsys):
    path = incoming({"good": "1\n", "bad": "1\nx\n"})
    assert cli.main(["median", f"{path}/absent"]) == cli.REFUSED
    assert cli.main(["add-noise", path, "1.5", "5", "--output", output]) == cli.REFUSED
    assert "does not exist" in capsys.readouterr().err
    assert (
        cli.main(["validate", path, "--layout", "list", "--save", output])
        == cli.SOME_FAILED
    )
    assert_rows(
        spark.read.parquet(output),
        [("in/good", 1, 1, 0, 0, 0, None), ("in/bad", 2, 1, 0, 0, 1, 2)],
    )
