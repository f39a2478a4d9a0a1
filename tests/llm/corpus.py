"""Small synthetic corpora and sample data helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

Doc = tuple[int | None, str | None]

#: Nulls, empty and blank texts, a duplicate row, a duplicate ID, multibyte characters and boundary IDs.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "A text that has no id at all."),
    (None, None),
    (9004, "This row is delivered twice, word for word."),
    (9004, "This row is delivered twice, word for word."),
    (9005, "One id with a first text"),
    (9005, "and with quite another second one"),
    (2**63 - 1, "ÄRGER İm 😀 Straße\u00a0ΟΔΟΣ 日本語"),
    (-(2**63), "two words"),
]

#: Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "serial",
    "text_hash",
    "fingerprint",
    "label",
    "words",
    "hash",
    "size",
    "score",
    "_salt",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return table(spark, docs, "doc_id bigint, text string").withColumns(extra_cols)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=names), schema
    ).repartition(3)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{data_dir(scale)}/{table_name}.parquet", columns=[*columns]
            )
            .to_pydict()
            .values()
        )
    )


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text with a highly skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "de",
        "fi",
        "go",
        "hu",
        "ka",
        "le",
        "mi",
        "no",
        "pu",
        "ra",
        "se",
        "ti",
        "vo",
        "wu",
        "zé",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_executed_plan(df))


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() in (
        [],
        [CONFLICTING_COLUMNS],
    )
