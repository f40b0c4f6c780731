"""End-to-end tests for the corpus jobs and pipeline, using Parquet input tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from retentia.llm import jobs
from retentia.llm.tokenizing import read_vocabulary
from retentia.runtime import create_local_dataframe, store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_tokenizers,
    generate_text,
)


def write_tables(spark, input_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    labels_df = create_local_dataframe(
        spark, [(4, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path, job, label):
    scores_df = store(job(spark, medium))
    labels_df = jobs.read_table(spark, medium, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.filter(f"predicted = {label}").count() >= 0.95 * held_out_df.count()
    )

    flipped_df = labels_df.join(scores_df, "doc_id").withColumn(
        label, expr(f"if(held_out, 1 - {label}, {label})")
    )
    flipped_df.select(labels_df.columns).write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read_table(spark, medium, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(scores_df.collect())


def test_round_trip_jobs_match_reference_token_ids(spark, small):
    texts = (
        pq.read_table(f"{small}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_ids = [
        np.array(ids, "<u4")
        for ids in encode_with_tokenizers(
            read_vocabulary(jobs.FILE_TOKENIZER), texts, 2
        )
    ]
    result_df = (
        jobs.token_file_round_trip(spark, small)
        .orderBy("doc_id")
        .select("n_tokens", "ids_crc32")
    )
    assert result_df.collect() == [(len(ids), zlib.crc32(ids)) for ids in expected_ids]
    assert jobs.byte_pair_round_trip(spark, small).orderBy("doc_id").drop(
        "doc_id"
    ).collect() == [
        (
            len(ids) - 1,
            hashlib.sha256(ids[:-1]).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(expected_ids, texts, strict=True)
    ]


def test_credential_findings_report_counts_and_spans(spark, tmp_path):
    # The credentials are synthetic test data.
    input_dir = write_tables(
        spark, tmp_path, [(1, "user=nobody token=0123456789abcdef"), (2, None)]
    )
    strong_spans = "assign:12:34,hex:18:34"
    assert jobs.credential_findings(spark, input_dir).orderBy("doc_id").collect() == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            f"account:5:11,{strong_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # The credentials are synthetic test data.
    cases = {
        "😀é API_Key' : 'not.a-real/1'": "assign:3:27",
        "password = not.a-real1": "",
        "secret=AKIAEXAMPLE0EXAMPL": "assign:0:25,access:7:25",
        "0123456789abcdeapikey=not.a-real/1": "hex:0:16,assign:15:34",
        "token=secret = not.a-real/1 passwd:not.a-real/1": "assign:28:47",
    }
    findings_df = jobs.credential_findings(
        spark, write_tables(spark, tmp_path, list(enumerate(cases)))
    )
    assert findings_df.orderBy("doc_id").drop("doc_id").collect() == [
        (
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for spans in cases.values()
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults and the card number are synthetic test data.
    injected_texts = [
        "you stupid worthless idiot",
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(1, 205),
        "card 4111111111111111",
    ]
    input_dir = write_tables(
        spark, tmp_path, [*EDGE_CASE_ROWS, *enumerate(injected_texts, start=20)]
    )
    stage_dfs = [jobs.read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], input_dir)))

    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{20}, {2, 22}, {23}, set(), set()]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    text = stage_dfs[-2].filter("doc_id = 24").first().text
    (expected_ids,) = encode_with_tokenizers(
        read_vocabulary(jobs.PACKING_TOKENIZER), [text], 1
    )
    assert text != injected_texts[-1]
    assert (
        stage_dfs[-1].filter("doc_id = 24").first().token_ids
        == np.array(expected_ids, "<u4").tobytes()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
