"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones, and empty input
produces empty output. See ``chatterlake.llm`` for how null and duplicate IDs are ordered.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm import decontamination, queries, simhash, substring_dedup
from chatterlake.session import configure
from chatterlake.sources.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    configure(spark)
    return queries.fit_classifier(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of SimHash near-duplicates. Blank texts form one cluster."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped.
    """
    configure(spark)
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = substring_dedup.remove_duplicate_spans(
        docs.select("doc_id", "text", row_without_text)
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        text_length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, text_length).otherwise(F.col("row.n_chars")),
        )
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and blank texts never match."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests of the IDs and the decoded text.

    Null text produces no tokens.
    """
    configure(spark)
    return queries.encode_with_digests(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents", on_all_cores=True)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.materialize_from(partial(stage, spark, docs, sf_dir))
    return docs
