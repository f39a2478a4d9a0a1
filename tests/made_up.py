"""Small synthetic versions of the standard tables, covering edge cases. The malformed lines are synthetic too.

Every table has a skewed key with about a third of its rows, a null key, and tiny, constant and empty groups.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.sources.tables import SCHEMAS
from tests.support import create_local_session

SPECIAL_VALUES = (None, math.nan, math.inf, -math.inf, -0.0, 0.0)
_START_TIME = datetime(2024, 1, 18, tzinfo=UTC)
_LARGE_INT = 2**62


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all standard tables as Parquet, with no rows if ``empty`` is set, and return the directory path."""
    create_local_session()
    rng = random.Random(7)
    tables = (
        _generate_text_tables(rng)
        | _generate_series_tables(rng)
        | _generate_study_tables(rng)
        | _generate_sales_tables(rng)
    )
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        rows = [] if empty else rng.sample(tables[name], len(tables[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def inject_special_value(rng: random.Random, value: float) -> float | None:
    """Return one of ``SPECIAL_VALUES`` with 6% probability, otherwise ``value``."""
    return rng.choice(SPECIAL_VALUES) if rng.random() < 0.06 else value


def _inject_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _generate_text_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_number() -> str:
        return rng.choice(
            [
                f"{rng.gauss(0, 9):.1f}",
                f" {rng.randrange(5)}",
                f"{rng.random():.2e}",
                "0",
                "-0.0",
            ]
        )

    edge_case_numbers = [
        "007",
        ".5",
        "5.",
        "+2E2",
        "-Infinity",
        "INF\r",
        "\t-nan ",
        "9" * 400,
        "1e-400",
    ]
    invalid_numbers = [
        "\N{BYTE ORDER MARK}1",
        "",
        "3d",
        "71f",
        "0x1p3",
        "1_000",
        "12,5",
    ]
    invalid_numbers += ["\N{MINUS SIGN}4", ".", "1e", "\f1"]
    list_files = {
        1: [random_number() for _ in range(400)] + edge_case_numbers,
        2: [*invalid_numbers, "4"],
        3: ["nan", "NaN"],
        4: ["inf", "-inf"],
        5: [],
        -6: [random_number() for _ in range(31)],
        99: ["1"],
    }
    malformed_lines = [
        "",
        "\r",
        "3",
        "4\t5\t6",
        "13\t\t14",
        "1,2",
        "\t".join("7" * 300),
    ]
    edge_case_lines = ["\t11\t12", "9\t10\t", " 7 \t 8\r", "nan\t1", "1\tinf"]
    pair_files = {
        11: [f"{random_number()}\t{random_number()}" for _ in range(300)]
        + malformed_lines
        + edge_case_lines,
        12: ["x\ty", '"3"\t"3"', "1\t2", "3\t4"],
        13: [f"{i}\t{-i}" for i in range(70)],
        14: ["2\t2"] * 90,
        15: ["1\t1"],
        16: [],
        _LARGE_INT: malformed_lines,
    }
    layouts = (
        {file: "list" for file in list_files if file != 99}
        | {file: "pairs" for file in pair_files}
        | {20: "grid"}
    )
    noise_args = [["0.3", "5"], [" 1", "2e1", "more"]]
    noise_args += [
        ["0.3"],
        ["1.5", "5"],
        ["0.3", "inf"],
        ["nan", "1"],
        [None, "5"],
        None,
    ]
    calls = [
        (job, file, [])
        for job in ("median", "spearman", "kendall")
        for file in [*layouts, 99, None]
    ]
    calls += [("add_noise", file, args) for file in (1, 2, 5) for args in noise_args]
    calls += [("Median", 1, []), (None, 1, None)]
    requests = [(index, *call) for index, call in enumerate(calls)]
    arrays = [
        None,
        [],
        [None],
        [3],
        [1, None, 2],
        [2**63 - 1, 2**63 - 3],
        [-(2**63), 2**63 - 1],
        [5] * 40,
    ]
    arrays += [
        [rng.randrange(100) for _ in range(rng.randrange(200))] for _ in range(30)
    ]

    def to_line_rows(files: dict[int, list[str]]) -> list[tuple]:
        """Return one row per line. Files with an odd ID have gaps in their line numbers."""
        indexed_lines = [
            (file, index, text)
            for file, lines in files.items()
            for index, text in enumerate(lines)
        ]
        return [
            (file, 1 + index * (3 if file % 2 else 1), text)
            for file, index, text in indexed_lines
        ]

    return {
        "input_files": [
            (file, f"données/{file} a.txt", layout) for file, layout in layouts.items()
        ],
        "list_lines": to_line_rows(list_files),
        "pair_lines": to_line_rows(pair_files),
        "run_requests": requests + requests[:3],
        "number_lists": [
            (index, rng.choice(["a", "a", None]), numbers)
            for index, numbers in enumerate(arrays)
        ],
    }


def _generate_series_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_with_outliers(day: float) -> float:
        return rng.choice(
            [0.0, round(rng.gauss(day / 5, 3), 1), rng.gauss(9, 1), rng.gauss(0, 60)]
        )

    series_specs = {
        1: (450, lambda day: inject_special_value(rng, sample_with_outliers(day))),
        2: (150, lambda day: inject_special_value(rng, float(rng.randrange(4)))),
        3: (120, lambda day: rng.gauss(-day, 1)),
        None: (130, lambda day: inject_special_value(rng, rng.expovariate(1))),
        -4: (90, lambda day: 7.5),
        5: (90, lambda day: rng.choice([None, math.nan])),
        _LARGE_INT: (60, lambda day: rng.random()),
        404: (20, lambda day: inject_special_value(rng, rng.random())),
        **{
            series: (series - 9, lambda day: inject_special_value(rng, rng.random()))
            for series in range(10, 24)
        },
    }
    readings = [
        (-1, 6, math.inf, _START_TIME, _START_TIME),
        (-2, 6, -math.inf, _START_TIME, _START_TIME),
    ]
    readings.append(
        (-3, 1, 2.0, datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), _START_TIME)
    )
    for series, (count, make_value) in series_specs.items():
        for _ in range(count):
            hours = rng.randrange(55 * 24)
            observed_at = _START_TIME + timedelta(
                hours=hours, microseconds=rng.choice([0, 0, -1])
            )
            received_at = _START_TIME + timedelta(
                hours=hours + rng.choice([-1, 0, 0, 1, 30, 48, 300])
            )
            readings.append(
                (
                    len(readings) * 2**50,
                    series,
                    make_value(hours / 24),
                    _inject_null(rng, observed_at),
                    received_at,
                )
            )
    reading_ids = [row[0] for row in rng.sample(readings, 60)] + [-1, -2, 1, 2, 3]
    operations = ["set"] * 6 + ["delete", "delete", "SET", None]
    corrections = []
    for index in range(150):
        change = (
            rng.choice(reading_ids),
            rng.choice(operations),
            rng.choice([1, 2, None, 77]),
            inject_special_value(rng, rng.random()),
        )
        corrections.append((index, *change, _START_TIME + timedelta(index % 4)))
    for index, (reading_id, series, *_) in enumerate(readings):
        if series == 12:
            corrections.append(
                (
                    1000 + index,
                    reading_id,
                    "delete",
                    None,
                    None,
                    _START_TIME + timedelta(9),
                )
            )
    noise_params = [(1, 0.3, 5.0), (2, 1.0, 0.0), (3, 30.0, 5.0), (4, math.nan, 1.0)]
    noise_params += [(5, 0.5, math.inf), (6, None, None), (7, 0.9, 0.5)]
    series_info = [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 1),
        (-4, 7, 1),
        (5, 7, 2),
        (6, None, 2),
        (_LARGE_INT, None, None),
        (30, 1, 1),
    ]
    series_info += [(series, series % 9, 3) for series in range(10, 24)]
    return {
        "quantities": [
            (quantity, f"quantity {quantity}", None, p, m)
            for quantity, p, m in noise_params
        ],
        "series_info": [(*row, "series") for row in series_info],
        "readings": readings + rng.sample(readings, 40) + [readings[20]] * 200,
        "corrections": corrections,
    }


def _generate_study_tables(rng: random.Random) -> dict[str, list[tuple]]:
    study_specs = {
        1: (
            450,
            lambda x: (
                inject_special_value(rng, round(x, 1)),
                inject_special_value(
                    rng, rng.choice([0.0, 3 * x + rng.gauss(0, 20), 3 * x])
                ),
            ),
        ),
        2: (150, lambda x: (x // 10, float(rng.randrange(3)))),
        None: (150, lambda x: (x, 900.0 if x > 49 else -x * x / 20)),
        -3: (80, lambda x: (4.0, 4.0)),
        4: (70, lambda x: (2.0, x)),
        5: (90, lambda x: (x, rng.gauss(0, 5))),
        6: (3, lambda x: (x, None)),
        **{
            study: (
                study - 9,
                lambda x: (x // 3, inject_special_value(rng, rng.gauss(x, 9) // 2)),
            )
            for study in range(10, 28)
        },
    }
    points = [
        (study, *make_point(rng.uniform(0, 50)))
        for study, (count, make_point) in study_specs.items()
        for _ in range(count)
    ]
    points += [(7, float(x), float(x * x)) for x in range(-50, 51)]
    timestamps = [
        _inject_null(rng, _START_TIME + timedelta(hours=rng.randrange(900)))
        for _ in points
    ]
    observations = [
        (7 * index - 99, *point, timestamps[index])
        for index, point in enumerate(points)
    ]

    cohorts = (
        ["control"] * 8
        + ["it's ${x}"] * 5
        + ["café"] * 3
        + [None] * 4
        + ["", "Control"]
    )
    subjects = []
    for index in range(700):
        ability = rng.gauss(0, 1)
        score_before = round(500 + 90 * ability + rng.gauss(0, 50))
        measures = [
            rng.choice([rng.randrange(18, 60), rng.randrange(-2, 125)]),
            round(60 + 8 * ability + rng.gauss(0, 6)),
            inject_special_value(
                rng, max(0.0, round(rng.gauss(10 - 3 * ability, 8), 1))
            ),
            inject_special_value(rng, round(rng.lognormvariate(6, 0.3), 1)),
            Decimal(rng.choice([0, 3_000_000, rng.randrange(-999, 10**7)])) / 100,
            score_before,
            rng.choice(
                [0, score_before] + [score_before + rng.randrange(-20, 40)] * 12
            ),
            *[min(7, max(1, round(4 + ability + rng.gauss(0, 1)))) for _ in range(3)],
            rng.randrange(-1, 30),
            date(2023, 1, 1) + timedelta(rng.randrange(40)),
            _START_TIME + timedelta(microseconds=rng.randrange(300)),
            _LARGE_INT + rng.randrange(300),
            rng.choice([2] + [int(ability + rng.gauss(0, 0.6) > 0)] * 30),
        ]
        cohort = "alone" if index == 0 else rng.choice(cohorts)
        subjects.append(
            (3 * index - 50, cohort, *[_inject_null(rng, value) for value in measures])
        )
    return {"observations": observations, "subjects": subjects}


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_price() -> float | None:
        return inject_special_value(
            rng,
            rng.choice(
                [0.1, 0.2, 0.3, 1.005, -2.675, 1e15, round(rng.uniform(0, 900), 2)]
            ),
        )

    def random_customer_key() -> int | None:
        return rng.choice([1, None, rng.randrange(150), rng.randrange(150)])

    orders = [(index, random_customer_key(), random_price()) for index in range(900)]
    line_items = [
        (index // 3, rng.choice(["A", "A", "a", "A ", None]), random_price())
        for index in range(600)
    ]
    return {"orders": orders, "lineitem": [*line_items, (0, "Z", None)]}
