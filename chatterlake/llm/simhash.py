"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Documents whose fingerprints are within a small Hamming distance share an edge, and each connected component forms a
group. Fingerprints are deduplicated before the search, so any number of exact copies counts as a single vertex.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.llm.documents import document_key, join_lookup
from chatterlake.llm.pivot_search import find_spanning_edges
from chatterlake.llm.texts import (
    TextBatch,
    hash_each,
    sizes_to_offsets,
    batched_text_udf,
)
from chatterlake.operators.graph import label_components
from chatterlake.sources.scratch import materialize, materialize_from

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a bigint.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 hashes of
    more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle; null or blank text returns zero.
    """
    return batched_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group, dropping the other input columns.

    ``component_id`` is the smallest ID reachable through edges of Hamming distance at most ``max_distance``, and is
    null only if every ID in the group is null. ``is_first`` flags the group's first document, and ``document`` is the
    row's document key. Texts with no words have fingerprint zero, which is matched like any other value.
    """
    doc_key = document_key().alias("document")
    fingerprints_df = materialize(
        docs.select(doc_key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives_df = materialize_from(
        lambda: _find_group_representatives(fingerprints_df, max_distance)
    )
    return fingerprints_df.join(representatives_df, "fingerprint", "left").selectExpr(
        "document.doc_id",
        "fingerprint",
        "coalesce(leader, document).doc_id AS component_id",
        "coalesce(leader, document) = document AS is_first",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group as one unmodified row, even if that document has duplicate rows."""
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    duplicates_df = materialize(
        groups_df.groupBy("document", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_df, _ = join_lookup(
        docs, document_key(), duplicates_df.select("document"), "left_anti"
    )
    repeated_df, temp_col = join_lookup(
        docs, document_key(), materialize(duplicates_df.filter("is_first")), "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy(document_key()).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
    )
    return unique_df.union(
        repeated_df.withColumn(temp_col, row_num)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint that has an exact or near duplicate to the first document of its group."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.expr("min(document) AS first"), F.expr("count(*) AS n")
        )
    )
    edges_df = materialize(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        label_components(edges_df).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members_df = labelled_df.filter("n > 1 OR component IS NOT NULL")
    members_df = materialize(
        members_df.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives_df = materialize(
        members_df.groupBy("component").agg(F.expr("min(first) AS leader"))
    )
    return members_df.join(representatives_df, "component").select(
        "fingerprint", "leader"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TextBatch(pc.ascii_lower(texts)).words().single_spaced()
    shingle_sizes = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts() - shingle_sizes + 1, 0)
    offsets = sizes_to_offsets(shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.bounds[:-1] - offsets[:-1], shingle_counts
    )
    hashes = hash_each(
        words.stretches(starts, starts + np.repeat(shingle_sizes, shingle_counts) - 1),
        SEED,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(shingle_counts)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets[nonempty_indices])
        fingerprints[
            nonempty_indices[2 * bit_counts > shingle_counts[nonempty_indices]]
        ] |= (1 << bit)
    return pa.array(fingerprints.view(np.int64))
