"""Tests for the named queries and the corpus pipeline, using the sample tables and small synthetic tables."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from chatterlake.llm import queries
from chatterlake.llm.byte_pair import SPLIT_PATTERN
from chatterlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from chatterlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import create_arrow_table, assert_same_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def column(data_dir, table, column_name):
    return {
        row["doc_id"]: row[column_name]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def write_tables(data_dir, docs=(), labels=(), items=()):
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", docs),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["quality_ledger", "repeated_passages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.get_query_sql(name))
    result_df = getattr(queries, name)(spark, folder)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_quality_scores_have_high_held_out_recall_for_both_classes(spark, folder):
    labels = column(folder, "labels", "quality")
    scored_rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_round_trip_digests_match_tiktoken(spark, folder):
    ranks = read_ranks(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    encode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    expected = [
        (
            doc_id,
            len(token_ids := encode(text)),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text.encode()),
        )
        for doc_id, text in column(folder, "documents", "text").items()
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, folder), expected)


def test_manifest_uses_every_shard_and_colocates_duplicates(spark, folder):
    texts = column(folder, "documents", "text")
    manifest = queries.shard_manifest(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in manifest], expected)
    assert {row.shard for row in manifest} == set(range(queries.NUM_SHARDS))
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    passage = generate_prose(1001, 60)
    question = generate_prose(1002, 15)
    clean_texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(100)} | {
        100: f"{generate_prose(100, 90)} {passage}"
    }
    # Deliberately corrupted synthetic text.
    corrupted_texts = {
        doc_id: generate_prose(doc_id, 60).replace(" ", "$$$ ")
        for doc_id in range(200, 240)
    }
    injected_texts = {
        301: clean_texts[1].replace(" ", "  "),
        302: f"{passage}\n{generate_prose(302, 90)}",
    }
    injected_texts[303] = f"{generate_prose(303, 90)} {question}"
    labels = [
        *((doc_id, 1) for doc_id in clean_texts),
        *((doc_id, 0) for doc_id in corrupted_texts),
    ]
    data_dir = write_tables(tmp_path, labels=labels, items=[(1, question)])
    rows = [
        *(clean_texts | corrupted_texts | injected_texts).items(),
        (2, clean_texts[2]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "score", "row", "n_words", "kept_text")
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    expected_dtypes, expected_texts = (
        docs_df.dtypes,
        clean_texts | corrupted_texts | injected_texts,
    )
    stage_changes = [
        dict.fromkeys(corrupted_texts),
        {301: None},
        {302: generate_prose(302, 90)},
        {303: None},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, stage_changes):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_texts = {
            doc_id: text for doc_id, text in (expected_texts | change).items() if text
        }
        assert docs_df.dtypes == expected_dtypes
        result_rows = docs_df.filter("doc_id BETWEEN 0 AND 899").collect()
        assert {row.doc_id: row.text for row in result_rows} == expected_texts
        assert all(row[2:] == ("mine",) * 4 + (len(row.text),) for row in result_rows)

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "doc_id BETWEEN 0 AND 899"
    )
    expected = [
        (doc_id, sha256(text.encode())) for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), expected)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
