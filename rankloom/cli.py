"""Command-line interface. Run ``python -m rankloom COMMAND ...`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.draws import check_noise_settings
from rankloom.jobs import files
from rankloom.jobs.requests import RequestRunner
from rankloom.plans.workspace import materialize
from rankloom.queries import all_reports

_STATISTICS = {
    "median": files.median_of_files,
    "spearman": files.spearman_of_files,
    "kendall": files.kendall_of_files,
}

#: Exit codes: success, at least one file or request failed, and invalid arguments or input.
OK, SOME_FAILED, REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit code."""
    args = _parser().parse_args(argv)
    try:
        if args.command == "add-noise":
            check_noise_settings(args.p, args.m)
        spark = SparkSession.builder.appName(f"rankloom {args.command}").getOrCreate()
        result, failures = _run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"rankloom: {error}", file=sys.stderr)
        return REFUSED
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=False)
    return OK if failures is None or failures.isEmpty() else SOME_FAILED


def _run(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame | None]:
    """Run the command and return its result and the failed files or requests (``None`` if not applicable)."""
    if args.command in _STATISTICS:
        result = materialize(
            _STATISTICS[args.command](spark, args.path, pieces=args.pieces)
        )
        return result.orderBy("file"), result.filter("status != 'ok'")
    if args.command == "add-noise":
        result = files.add_noise_to_files(
            spark, args.path, args.output, args.p, args.m, args.seed, args.pieces
        )
        return result, files.failed_files(spark, args.output).read()
    if args.command == "load":
        result = files.load_files(
            spark, args.path, args.output, args.layout, args.strict, args.pieces
        )
        return result, result.filter("status = 'bad'")
    if args.command == "validate":
        result = materialize(
            files.validate_files(spark, args.path, args.layout, args.pieces)
        )
        return result.orderBy("file"), result.filter("n_bad > 0")
    if args.command == "requests":
        runner = RequestRunner(
            spark, args.path, spark.read.parquet(args.files), args.output, args.pieces
        )
        result = runner.run(spark.read.parquet(args.requests))
        return result.orderBy("request_id"), result.filter("status != 'ok'")
    return all_reports()[args.name](spark, args.data_dir), None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankloom", description="Medians, rank correlations and noise on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, reads_files: bool = True, writes: bool = False
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        if reads_files:
            cmd.add_argument("path", help="a text file, or a folder of them")
            cmd.add_argument(
                "--pieces",
                action="store_true",
                help="read the part-* files of a folder as one file",
            )
        if writes:
            cmd.add_argument(
                "--output",
                required=True,
                help="the folder for the job's tables and reports",
            )
        cmd.add_argument(
            "--save",
            metavar="PATH",
            help="also write the whole result as Parquet to this new path",
        )
        cmd.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many rows to print (default: 50)",
        )
        return cmd

    add_command("median", "the exact median of each file of one number per line")
    add_command(
        "spearman", "Spearman's rho of each file of two tab-separated numbers per line"
    )
    add_command(
        "kendall", "Kendall's tau of each file of two tab-separated numbers per line"
    )

    noise = add_command(
        "add-noise",
        "add noise to files of one number per line and report before and after",
        writes=True,
    )
    noise.add_argument("p", type=float, help="the probability that a value changes")
    noise.add_argument("m", type=float, help="the most that it changes by")
    noise.add_argument("--seed", type=int, help="makes the noise repeatable")

    load = add_command(
        "load", "load files into a typed table and quarantine bad lines", writes=True
    )
    load.add_argument("--layout", choices=files.PARSERS, required=True)
    load.add_argument(
        "--strict", action="store_true", help="stop at a line that is no number"
    )

    validate = add_command(
        "validate", "count each file's usable, missing, dropped and bad lines"
    )
    validate.add_argument("--layout", choices=files.PARSERS, required=True)

    requests = add_command(
        "requests", "run a batch of requests, or resume one", writes=True
    )
    requests.add_argument(
        "--requests",
        required=True,
        help="Parquet table: request_id, job_name, file_id, args",
    )
    requests.add_argument(
        "--files", required=True, help="Parquet table: file_id, file, layout"
    )

    report = add_command(
        "report", "run a ready-made report on the standard tables", reads_files=False
    )
    report.add_argument(
        "name", choices=all_reports(), metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument("data_dir", help="the folder that holds <table>.parquet")
    return parser


if __name__ == "__main__":
    sys.exit(main())
