"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe 2010), using only DataFrame functions.

For each sample, a term's hash determines two Gamma(2, 1) variables r and c and a uniform b. A term of weight w
has the quantised log weight t = floor(ln w / r + b) and the hash value ln c - r (t - b + 1). The term with the
minimum value is selected. The probability that two documents select the same term and t equals their generalised
Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    expr,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from rankloom.llm.documents import origin, explode_copies, text_hash
from rankloom.llm.text import normalised_words

#: Hex digits per sample. Distinct samples collide with a probability of 1 in 65,536.
SAMPLE_DIGITS = 4

_QUANTILE_BITS = 16


def fingerprints(
    docs: DataFrame, samples: int = 64, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, which should be small, and a hexadecimal ``fingerprint`` for each row.

    Terms are words, ignoring case and punctuation, and a term that occurs n times has weight 1 + ln n. A
    fingerprint depends only on the text, and all texts without words share the same one. Terms are counted within
    each row and minima are aggregated map-side, so only one small row per document is shuffled.
    """
    if samples < 1:
        raise ValueError(f"at least one sample is needed, not {samples}")
    keys = [*(f"key{index}" for index in range(len(keep))), "text_hash", "origin"]
    hashes = sort_array(transform(normalised_words(), lambda word: xxhash64(word)))
    run_ends_sql = "filter(sequence(0, size(hashes)), at -> NOT get(hashes, at - 1) <=> get(hashes, at) AND at > 0)"
    terms = (
        docs.select(*keep, text_hash(), origin(), hashes)
        .toDF(*keys, "hashes")
        .withColumn("ends", expr(run_ends_sql))
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .selectExpr(
            *keys,
            "nvl(run, 0) AS run",
            "nvl(get(hashes, end - 1), 0) AS term",
            "nvl(log1p(ln(end - nvl(get(ends, run - 1), 0))), 0) AS log_weight",
        )
        .withColumns(_gamma_quantiles(docs.sparkSession))
    )
    min_exprs = [
        expr(f"min({_minhash_sql(sample)}) AS bid{sample}") for sample in range(samples)
    ]
    aggregated = terms.groupBy(*keys).agg(
        expr("count_if(run = 0) AS copies"), *min_exprs
    )
    minhashes = array(*[f"bid{sample}" for sample in range(samples)])
    hex_codes = transform(minhashes, _encode_minhash)
    signatures = aggregated.select(
        *keys[: len(keep)], lower(array_join(hex_codes, "")), "copies"
    )
    return explode_copies(signatures).toDF(*keep, "fingerprint")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        regexp_extract_all(fingerprint, lit("." * SAMPLE_DIGITS), 0)
        for fingerprint in (left, right)
    ]
    matches = array_remove(zip_with(*samples, lambda a, b: a == b), False)
    return size(matches) * SAMPLE_DIGITS / length(left)


def _minhash_sql(sample: int) -> str:
    """Build the SQL for a term's hash value in one sample. Disjoint bits of one hash determine r, c and b."""
    bits = f"xxhash64(term ^ {sample})"
    mask = 2**_QUANTILE_BITS - 1
    r = f"nvl(get(gamma, int({bits} & {mask})), 1F)"
    log_c = (
        f"nvl(get(log_gamma, int(shiftright({bits}, {_QUANTILE_BITS}) & {mask})), 0F)"
    )
    b = f"(shiftrightunsigned({bits}, 32) * {2.0**-32}D)"
    return f"{log_c} - {r} * (if(log_weight = 0, 0D, double(floor(log_weight / {r} + {b}))) - {b} + 1)"


def _encode_minhash(bid: Column) -> Column:
    """Hash a MinHash value to a short hex code. The value depends on the term and t, so the code represents both."""
    return lpad(F.hex(pmod(xxhash64(bid), 16**SAMPLE_DIGITS)), SAMPLE_DIGITS, "0")


def _gamma_quantiles(spark: SparkSession) -> dict[str, Column]:
    """Precompute evenly spaced Gamma(2, 1) quantiles and their logs, saving three logarithms per hash value.

    The quantile with upper tail exp(-h) is found by solving x - ln(1 + x) = h with Newton's method. The arrays are
    scalar subqueries because a literal would be copied into the query plan at every use.
    """
    num_quantiles = 2**_QUANTILE_BITS
    hazards = f"transform(sequence(0, {num_quantiles - 1}), at -> -log1p(-(at + 0.5D) / {num_quantiles}))"
    quantile_sql = "aggregate(sequence(1, 4), h + sqrt(2 * h), (x, _) -> x - (x - log1p(x) - h) * (1 + x) / x)"
    one_row = spark.range(1, numPartitions=1)
    return {
        name: one_row.selectExpr(f"transform({hazards}, h -> float({value}))").scalar()
        for name, value in {
            "gamma": quantile_sql,
            "log_gamma": f"ln({quantile_sql})",
        }.items()
    }
