"""Batch entry point for median, noise and correlation requests."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    create_map,
    expr,
    get,
    isnull,
    lit,
    try_element_at,
    when,
)

from rankloom.functions.draws import generate_seed, valid_noise_settings
from rankloom.functions.parsing import parse_number
from rankloom.jobs.files import PARSERS, with_line_noise, write_reports
from rankloom.operators.kendall import kendall
from rankloom.operators.order import median
from rankloom.operators.spearman import spearman
from rankloom.plans.joins import join_lookup, union_all
from rankloom.plans.workspace import materialize
from rankloom.sources.stored import BatchFolder, StoredTable
from rankloom.sources.text import (
    list_files,
    read_lines,
    read_numbered_lines,
    find_unreadable_file,
)

#: Input file layout for each job.
LAYOUTS = {
    "median": "list",
    "add_noise": "list",
    "spearman": "pairs",
    "kendall": "pairs",
}

_OUTCOMES_SCHEMA = "request_id bigint, status string, n bigint, result double"
_STATISTICS = {
    "median": lambda lines: median(lines, "value", ["file"]),
    "spearman": lambda lines: spearman(lines, "x", "y", ["file"]),
    "kendall": lambda lines: kendall(lines, "x", "y", ["file"], variant="compat"),
}


class RequestRunner:
    """Runs requests on the text files under ``path`` and records their outcomes under ``output``.

    ``files`` is the file catalogue (``file_id, file, layout``). File names must match those produced by
    :mod:`rankloom.sources.text` for the given ``pieces`` option. Requests for the same job are batched, and
    only requested files are read, once each.

    Outcomes are committed in three stages: invalid requests, requests on list files, then requests on pair
    files. Requests that already have an outcome are skipped, so an interrupted run can be resumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files: DataFrame,
        output: str,
        pieces: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.files = files
        self.pieces = pieces
        self.outcomes = StoredTable(spark, f"{output}/outcomes", _OUTCOMES_SCHEMA)
        self.reports = BatchFolder(spark, f"{output}/reports")

    def run(self, requests: DataFrame) -> DataFrame:
        """Run the requests (``request_id, job_name, file_id, args``) and return all recorded outcomes.

        ``status`` is the first match among ``unknown_job``, ``no_file`` (no file with the job's layout exists in
        both the catalogue and storage), ``bad_arguments``, ``failed`` (the file is unreadable or has a non-numeric
        line) and ``ok``. Only ``ok`` outcomes have ``n`` and a ``result``: the median, the classic rho or the
        legacy tau. Noise requests take ``p`` and ``m`` as arguments and produce a report instead of a result.
        """
        unprocessed = requests.dropDuplicates(["request_id"]).join(
            self.outcomes.read(), "request_id", "left_anti"
        )
        pending = materialize(self._validate(unprocessed))
        by_job = pending.groupBy(expr("if(status IS NULL, job_name, NULL)")).agg(
            collect_set("file")
        )
        files_by_job = {job: set(names) for job, names in by_job.collect()}
        if None in files_by_job:
            rejected = pending.filter("status IS NOT NULL")
            self.outcomes.append(
                None,
                rejected.selectExpr("*", "bigint(NULL) AS n", "double(NULL) AS result"),
            )
        for layout in sorted({LAYOUTS[job] for job in files_by_job if job}):
            valid_requests = pending.filter(
                f"status IS NULL AND layout = '{layout}'"
            ).drop("status")
            layout_files_by_job = {
                job: names
                for job, names in files_by_job.items()
                if LAYOUTS.get(job) == layout
            }
            self.outcomes.append(
                None, self._run_jobs(layout, layout_files_by_job, valid_requests)
            )
        return self.outcomes.read()

    def _validate(self, requests: DataFrame) -> DataFrame:
        """Add each request's file, noise settings and ``status``, which is null for valid requests."""
        layout_map = create_map(
            *[lit(value) for entry in LAYOUTS.items() for value in entry]
        )
        layout = try_element_at(layout_map, "job_name")
        noise_settings = {
            name: parse_number(get("args", index)) for index, name in enumerate("pm")
        }
        status = (
            when(isnull("layout"), "unknown_job")
            .when(isnull("file"), "no_file")
            .when(
                expr("job_name = 'add_noise'")
                & ~valid_noise_settings(col("p"), col("m")),
                "bad_arguments",
            )
        )
        enriched = requests.withColumns({"layout": layout, **noise_settings})
        listed_files = list_files(self.spark, self.path, self.pieces)
        available_files = self.files.select("file_id", "layout", "file").join(
            listed_files, "file"
        )
        resolved = enriched.join(available_files, ["file_id", "layout"], "left")
        return resolved.select(
            "request_id", "job_name", "layout", "file", "p", "m", status.alias("status")
        )

    def _parse(
        self, layout: str, file_names: set[str], with_line_numbers: bool
    ) -> tuple[DataFrame, set[str]]:
        """Parse the given files, skipping unreadable ones, and return the lines and the readable file names."""
        parser = PARSERS[layout]
        while True:
            try:
                if with_line_numbers:
                    return (
                        read_numbered_lines(
                            self.spark, self.path, parser, self.pieces, file_names
                        ),
                        file_names,
                    )
                return (
                    materialize(
                        parser(
                            read_lines(self.spark, self.path, self.pieces, file_names)
                        )
                    ),
                    file_names,
                )
            except (Py4JJavaError, PySparkException) as error:
                unreadable_file = find_unreadable_file(
                    self.spark, self.path, error, self.pieces
                )
                if unreadable_file not in file_names:
                    raise
                file_names = file_names - {unreadable_file}

    def _run_jobs(
        self, layout: str, files_by_job: dict[str, set[str]], requests: DataFrame
    ) -> DataFrame:
        """Run the valid requests for one layout and return their outcomes."""
        lines, readable = self._parse(
            layout, set().union(*files_by_job.values()), "add_noise" in files_by_job
        )
        valid = readable - {
            name
            for (name,) in lines.filter("status = 'bad'")
            .select("file")
            .distinct()
            .collect()
        }
        results = []
        for job, file_names in files_by_job.items():
            job_df = lines.filter(col("file").isin(file_names & valid))
            if job == "add_noise":
                self._write_noise_reports(
                    requests.filter(col("file").isin(valid) & (col("job_name") == job)),
                    job_df,
                )
                result = job_df.groupBy("file").agg(count("*"), expr("double(NULL)"))
            else:
                result = _STATISTICS[job](job_df.filter("status = 'ok'"))
            results.append(
                result.toDF("file", "n", "result").withColumn("job_name", lit(job))
            )
        status = when(col("file").isin(valid), "ok").otherwise("failed")
        outcomes = requests.join(
            union_all(results), ["job_name", "file"], "left"
        ).withColumn("status", status)
        return outcomes.withColumn("n", expr("if(status = 'ok', coalesce(n, 0), NULL)"))

    def _write_noise_reports(self, requests: DataFrame, lines: DataFrame) -> None:
        """Write one batch of noise reports idempotently.

        The batch name is derived from the request IDs, so retrying a run that failed before recording its
        outcomes does not write a duplicate batch.
        """
        [[name]] = requests.selectExpr(
            "concat('noise-', count(*), '-', hex(bit_xor(xxhash64(request_id))))"
        ).collect()
        if name:
            request_lines = join_lookup(
                lines,
                requests.select("file", "request_id", "p", "m"),
                ["file"],
                "inner",
            )
            noisy_lines = with_line_noise(request_lines, "request_id", generate_seed())
            self.reports.write_once(
                name, lambda batch: write_reports(noisy_lines, "request_id", batch.path)
            )
