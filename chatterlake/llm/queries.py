"""Named queries over a directory of corpus tables. Each applies one operator to a table and returns per-row results."""

import hashlib
from collections.abc import Buffer, Iterable
from functools import cache, partial
from importlib.resources import files as package_files
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm import (
    decontamination,
    licenses,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
)
from chatterlake.llm.byte_pair import BytePairCodec
from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.quality_classifier import QualityClassifier
from chatterlake.llm.texts import sizes_to_offsets, struct_array, batched_text_udf
from chatterlake.llm.token_counts import PieceCounter
from chatterlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from chatterlake.session import configure
from chatterlake.sources import files
from chatterlake.sources.scratch import materialize
from chatterlake.sources.tables import repartition_for_parallelism

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str, on_all_cores: bool = False
) -> DataFrame:
    """Read ``<name>.parquet``. Set ``on_all_cores`` to repartition for parallelism before expensive per-row work."""
    configure(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(files.escape_glob(path))
    return repartition_for_parallelism(df, path) if on_all_cores else df


def get_query_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (package_files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out from training. False for null IDs."""
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def fit_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``docs`` using the labels in ``data_dir`` that are not held out."""
    return QualityClassifier.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and add SHA-256 digests of the token IDs (little-endian uint32) and of the decoded bytes.

    Encoding and decoding share one UDF because a second UDF would require another Python worker per task.
    """
    round_trip = partial(
        _round_trip, _load_codec(resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    )
    schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(docs, batched_text_udf(round_trip, schema)("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    predictions = fit_classifier(docs, data_dir).score(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and prose policies."""
    metrics = materialize(
        quality_rules.compute_quality_metrics(_read_documents(spark, data_dir))
    )
    return quality_rules.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.accepts()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the whitespace-normalized remainder."""
    normalized_text_sql = (
        r"trim(regexp_replace(coalesce(kept_text, ''), r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    )
    deduplicated = substring_dedup.remove_duplicate_spans(
        _read_documents(spark, data_dir)
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their most restrictive terms, and the supporting sentence IDs."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "terms", "sentence_ids"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded bytes."""
    return encode_with_digests(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and word pieces, using greedy longest match against the multilingual vocabulary."""
    return (
        PieceCounter(read_ranks(resolve_tokenizer_path(VOCABULARY_FILE)))
        .count(_read_documents(spark, data_dir))
        .drop("text")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts.

    ``law`` names the balancing metric. Adding a shard requires a full reshard, so ``grown_shard`` is null.
    """
    text_bytes = F.expr("binary(coalesce(text, ''))")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        materialize(entries),
        NUM_SHARDS,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, and the count and digest of matched item IDs."""
    flagged_docs = decontamination.mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_docs.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", on_all_cores=True).select(
        "doc_id", "text"
    )


@cache
def _load_codec(path: Path) -> BytePairCodec:
    return BytePairCodec(read_ranks(path))


def _round_trip(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    token_ids, n_tokens = codec.encode_batch(texts).flatten()
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = sizes_to_offsets(n_tokens.to_numpy())
    return struct_array(
        token_ids=token_ids,
        n_tokens=n_tokens,
        ids_sha256=_sha256_digests(
            flat_ids[start:end] for start, end in pairwise(offsets)
        ),
        decoded_sha256=_sha256_digests(codec.decode_batch(token_ids).to_pylist()),
    )


def _sha256_digests(buffers: Iterable[Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
