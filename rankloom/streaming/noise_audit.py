"""A streaming, append-only audit table of readings with reproducible noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rankloom.functions.calendar import utc_day
from rankloom.functions.draws import check_noise_settings
from rankloom.functions.values import nan_to_null
from rankloom.operators.noise import add_noise, noise_audit
from rankloom.sources.stored import BucketedTable
from rankloom.streaming.running import for_each_batch

_AUDIT_SCHEMA = (
    "reading_id bigint, original double, noisy double, tag string, received_on date"
)


class NoiseAuditStream:
    """Appends each reading to ``<output>/audit`` exactly once, along with its noisy value and tag.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every ID indefinitely.
    Batches are deduplicated against the audit table instead. A duplicate has the same first-received date
    as the original, so only the stored IDs for the dates in the batch are checked.
    """

    def __init__(self, spark: SparkSession, output: str, p: float, m: float, seed: int):
        check_noise_settings(p, m)
        self.output = output
        self.settings = {"p": p, "m": m, "seed": seed}
        self.audit = BucketedTable(
            spark, f"{output}/audit", _AUDIT_SCHEMA, ["received_on"]
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``readings``."""
        received_on = utc_day("received_at").alias("received_on")
        originals = readings.select(
            "reading_id", nan_to_null("value").alias("original"), received_on
        )
        return for_each_batch(originals, self.output, self._take)

    def read(self) -> DataFrame:
        """Return the audit records written so far: ``reading_id, original, noisy, tag``."""
        return self.audit.read().drop("received_on")

    def _take(self, batch_id: str, originals: DataFrame) -> None:
        new_readings = self.audit.unseen(
            originals, ["reading_id"], period="received_on"
        )
        noisy_readings = add_noise(
            new_readings, "original", key=["reading_id"], **self.settings
        )
        self.audit.append(batch_id, noise_audit(noisy_readings, "original", "noisy"))
