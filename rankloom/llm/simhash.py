"""Near-duplicate detection with SimHash (Charikar 2002), matching fingerprints through a self-join of binary tries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, posexplode_outer, when

from rankloom.llm.components import connected_components
from rankloom.llm.documents import (
    IDENTITY_COLUMNS,
    nest_with_identity,
    drop_documents,
    origin,
    explode_copies,
    text_hash,
)
from rankloom.llm.hamming_trie import hamming_links
from rankloom.llm.text import whitespace_words
from rankloom.plans.joins import join_lookup, join_salted
from rankloom.plans.workspace import materialize


def simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, text_hash, origin, copies, fingerprint`` for each distinct document in each input partition.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    A text shorter than ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    keys = [*IDENTITY_COLUMNS, "origin"]
    tokenized = docs.select(
        "doc_id", text_hash(), origin(), whitespace_words().alias("words")
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("at", "word"))
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    hashes = exploded.filter(
        f"coalesce(at, 0) <= greatest(size(words) - {shingle_words}, 0)"
    ).selectExpr(
        *keys,
        "coalesce(at, 0) AS at",
        f"if(word IS NULL, 0, xxhash64(concat_ws(' ', {shingle}))) AS hash",
    )
    vote_aggs = [
        expr(f"sum(shiftright(hash, {bit}) & 1) AS votes{bit}") for bit in range(64)
    ]
    bit_counts = hashes.groupBy(*keys).agg(
        expr("count_if(at = 0) AS copies"), expr("count(*) AS n"), *vote_aggs
    )
    bit_exprs = [
        f"if(votes{bit} > shiftright(n, 1), shiftleft(1L, {bit}), 0)"
        for bit in range(64)
    ]
    return bit_counts.selectExpr(
        *keys, "copies", f"{' | '.join(bit_exprs)} AS fingerprint"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    Texts with no words are treated as duplicates of each other.
    """
    component_id = when(~col("keeper.no_id"), col("keeper.doc_id")).alias(
        "component_id"
    )
    return explode_copies(
        _with_representatives(docs, shingle_words, max_distance)
    ).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each component of :func:`near_duplicates`, keeping the row with the smallest id (nulls last).

    Ties are broken by text hash. If both id and hash are equal, an arbitrary one of the rows is kept.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    is_representative = col("label").dropFields("origin") == col("keeper").dropFields(
        "origin"
    )
    duplicates = materialize(
        grouped.filter("label != keeper OR copies > 1").select(
            *IDENTITY_COLUMNS, is_representative.alias("keeps")
        )
    )
    unique_docs = drop_documents(docs, duplicates)
    repeated_keys = duplicates.filter("keeps").select(*IDENTITY_COLUMNS)
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(
            nest_with_identity(docs), repeated_keys, IDENTITY_COLUMNS, "left_semi"
        )
        .dropDuplicates(IDENTITY_COLUMNS)
        .select("row.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return fingerprints with a document sort key, ``label``, and their component's minimum label, ``keeper``."""
    label = expr(
        "struct(doc_id IS NULL AS no_id, coalesce(doc_id, 0L) AS doc_id, text_hash, origin)"
    )
    fingerprints = materialize(simhashes(docs, shingle_words)).withColumn(
        "label", label
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("label").alias("label"))
    )
    roots = connected_components(hamming_links(nodes, max_distance)).withColumnRenamed(
        "node", "label"
    )
    representatives = nodes.join(roots, "label", "left").select(
        "fingerprint", coalesce("root", "label").alias("keeper")
    )
    return join_salted(fingerprints, representatives, ["fingerprint"])
