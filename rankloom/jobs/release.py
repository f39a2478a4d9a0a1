"""Publish a reproducible noisy copy of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankloom.functions.draws import PortableRandomSource, perturb, valid_noise_settings
from rankloom.functions.values import nan_to_null
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize
from rankloom.sources.stored import StoredTable

RELEASED_SCHEMA = "reading_id bigint, series_id bigint, noisy double"
WITHHELD_SCHEMA = "reading_id bigint, series_id bigint"


def publish_noisy_release(
    readings: DataFrame,
    series_info: DataFrame,
    quantities: DataFrame,
    output: str,
    seed: int,
) -> DataFrame:
    """Publish deduplicated readings, perturbed using each quantity's ``noise_p`` and ``noise_m`` settings.

    The ``<output>/released`` table never includes the original value column. Readings whose series has no
    quantity with valid settings are listed in ``<output>/withheld`` instead. A rerun overwrites both
    tables. The same seed produces the same noise, so it cannot be removed by averaging reruns.

    Returns the union of both tables as ``reading_id, series_id, status, noisy``.
    """
    spark = readings.sparkSession
    p, m = col("noise_p"), col("noise_m")
    valid_quantities = quantities.filter(valid_noise_settings(p, m))
    settings = materialize(
        series_info.join(valid_quantities, "quantity_id").select("series_id", p, m)
    )
    joined = join_lookup(
        readings.select("reading_id", "series_id", "value"),
        settings,
        ["series_id"],
        reread=True,
    )

    releasable = joined.filter(p.isNotNull()).dropDuplicates(["reading_id"])
    noisy = releasable.withColumn(
        "noisy",
        perturb(nan_to_null("value"), p, m, PortableRandomSource(seed, "reading_id")),
    )
    released = StoredTable(spark, f"{output}/released", RELEASED_SCHEMA).replace(noisy)
    unreleasable = joined.filter(p.isNull()).dropDuplicates(["reading_id"])
    withheld = StoredTable(spark, f"{output}/withheld", WITHHELD_SCHEMA).replace(
        unreleasable
    )
    return released.selectExpr(
        "reading_id", "series_id", "'released' AS status", "noisy"
    ).unionByName(
        withheld.selectExpr(
            "reading_id", "series_id", "'withheld' AS status", "double(NULL) AS noisy"
        )
    )
