"""Predefined reports that run each corpus operator on the standard tables with production settings.

Every report takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from rankloom.llm import (
    decontamination,
    language_model,
    licenses,
    packing,
    pii,
    sharding,
    simhash,
    tokens,
    toxicity,
    urls,
)
from rankloom.llm.documents import IDENTITY_COLUMNS, text_hash
from rankloom.llm.pii_candidates import KINDS
from rankloom.llm.text import or_empty
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize, create_scratch_folder
from rankloom.sources.paths import escape_glob

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans that are in a standard format."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = pii.find_pii(read_corpus_table(spark, data_dir))
    with_standard = findings.withColumn(
        "standard", F.filter("spans", lambda span: span.certain)
    )
    counts = [
        expr(
            f"bigint(size(filter(standard, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in KINDS
    ]
    digest = sha2(format_spans("standard"), 256).alias("base_sha256")
    return with_standard.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its connected component at Hamming distance <= 3."""
    grouped = simhash.near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and most similar item."""
    docs = read_corpus_table(spark, data_dir)
    matches = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    summary = matches.groupBy(*IDENTITY_COLUMNS).agg(
        count("*").alias("n_items"),
        expr("min_by(item_id, struct(-similarity, item_id)) AS item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = join_lookup(
        docs.select("doc_id", text_hash()), materialize(summary), IDENTITY_COLUMNS
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "item_id",
        "similarity",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level model and a word-level baseline, both trained on four of five folds."""
    held_out = _in_fold(1)
    scored = language_model.score_documents(
        read_corpus_table(spark, data_dir), train=~held_out
    )
    return scored.withColumn("trained_on", held_out).withColumnRenamed(
        "trained_on", "held_out"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the standard tokenizer, adding a CRC-32 of each piece's token ids."""
    tokenizer_path, ranks_path = map(tokens.tokenizer_file, (TOKENIZER, TOKEN_RANKS))
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, ranks_path
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return each piece's position."""
    return packing.pack(
        training_pieces(read_corpus_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    findings = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    return findings.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by its URL, segmenting names with word counts from the pages' visible text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = urls.classify_urls(
        pages, urls.count_words(pages, urls.visible_text("html")), URL_RULES
    )
    return classified.withColumn("words", array_join("words", " "))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out evaluation fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0))
    return toxicity.train_model(read_corpus_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    docs = read_corpus_table(spark, data_dir)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).withColumn(
        "held_out", _in_fold(0)
    )
    prediction_exprs = "int(score >= 0.5) AS predicted", "size(passages) AS n_passages"
    return scored.selectExpr("doc_id", "held_out", "score", *prediction_exprs)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to a scratch folder and read back each document's shard assignment."""
    sharded = sharding.write_shards(
        read_corpus_table(spark, data_dir),
        f"{create_scratch_folder(spark, 'shards')}/rows",
    )
    n_bytes = octet_length(or_empty()).cast("long") + sharding.ROW_BYTES
    return sharded.select(
        "doc_id", "shard", "depth", n_bytes.alias("n_bytes"), "shard_bytes"
    )


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of five. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)
