"""Integration tests for the corpus jobs and pipeline, using the sample corpus."""

import hashlib
import zlib
from pathlib import Path
from urllib.parse import urlsplit

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from rooftally.llm import jobs, sql
from rooftally.llm.byte_bpe import PRETOKEN_PATTERN, Vocabulary
from rooftally.llm.corpus import read_corpus
from rooftally.session import materialize_as_table
from tests.comparison import assert_matches_sql, query, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_copies, sql.EXACT_DUPLICATES),
        (jobs.near_duplicates, sql.NEAR_DUPLICATES),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["exact_copies", "near_duplicates", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


def test_token_digests_match_sha256_of_token_ids_and_text(spark, sample_dir):
    ranks = Vocabulary.load(jobs.BYTE_VOCABULARY).ranks
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in query(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        token_ids = reference_encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(",".join(map(str, token_ids))),
                digest(text),
            )
        )
    assert collect_sorted_rows(jobs.token_digests(spark, sample_dir)) == expected


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = jobs.languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    held_out_rows = predictions_df.filter("held_out").collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in held_out_rows} == {2}
    assert sum(row.lang_pred == row.lang for row in held_out_rows) >= 0.97 * len(
        held_out_rows
    )
    assert sum(row.rejected for row in held_out_rows) <= 0.03 * len(held_out_rows)


def test_quality_model_predicts_both_classes_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] <= 0.1 and positive_rate_by_label[1] >= 0.97


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = read_corpus(spark, sample_dir)
    # Synthetic edge cases: null text, text without letters, and an unknown language.
    edge_case_rows = [
        (-1, None),
        (-2, "1234"),
        (None, "αυτό είναι ένα άλλο κείμενο " * 20),
    ]
    docs_df = documents(spark, edge_case_rows).unionByName(
        sample_df, allowMissingColumns=True
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 0"))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize_as_table(
            stage(spark, docs_df, sample_dir)
        )
    lang_filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, encoded_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in stage_outputs.values()
    )

    high_quality_rows = query(sample_dir, "SELECT doc_id FROM labels WHERE quality = 1")
    assert lang_filtered_ids[:2] == [0, 0] and {
        doc_id for (doc_id,) in high_quality_rows
    } <= set(lang_filtered_ids)
    canonical_rows = query(
        sample_dir, f"SELECT doc_id FROM ({sql.EXACT_DUPLICATES}) WHERE kept"
    )
    assert exact_deduped_ids == sorted(
        {doc_id for (doc_id,) in canonical_rows} & set(lang_filtered_ids)
    )
    cluster_ids = dict(
        query(sample_dir, f"SELECT doc_id, component_id FROM ({sql.NEAR_DUPLICATES})")
    )
    assert near_deduped_ids == sorted(
        {cluster_ids[doc_id]: doc_id for doc_id in reversed(exact_deduped_ids)}.values()
    )
    assert (
        set(mixed_ids) < set(near_deduped_ids)
        and 1 < max(map(mixed_ids.count, mixed_ids)) <= 3
    )
    assert set(stage_outputs["source_mix"].columns) == {
        *CONFLICTING_COLUMN_NAMES,
        *sample_df.columns,
    }
    assert encoded_ids == mixed_ids
    assert collect_sorted_rows(
        stage_outputs["byte_bpe"], "doc_id", "decoded_sha256"
    ) == collect_sorted_rows(
        stage_outputs["source_mix"].select("doc_id", F.sha2("text", 256))
    )


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, sample_dir, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs_df, sf_dir):
        input_paths.append(Path(urlsplit(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("passing_on", passthrough_stage)] * 4
    )
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [path.exists() for path in input_paths] == [True, False, False, False]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        read_corpus(spark, sample_dir)
    )


def test_pipeline_runs_on_empty_corpus(spark, sample_dir, tmp_path):
    read_corpus(spark, sample_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
