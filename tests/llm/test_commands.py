"""Tests for the corpus CLI commands. All insults, credentials and card numbers are synthetic test data."""

import numpy as np
import pytest

from retentia.llm import jobs
from retentia.llm.commands import main
from retentia.llm.token_files import read_token_files
from retentia.llm.tokenizing import read_vocabulary
from retentia.runtime import create_local_dataframe, session_settings
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    encode_with_tokenizers,
    generate_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command, asserts that it succeeds and returns its output directory."""

    def run_command(command: str, **options: object) -> str:
        output_dir = f"{tmp_path}/{command}"
        flags = (
            f"--{name.replace('_', '-')}={value}"
            for name, value in {**options, "output": output_dir}.items()
        )
        assert main([command, *flags]) == 0
        return output_dir

    return run_command


def write_documents(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def test_fitted_models_score_held_out_table(spark, tmp_path, run):
    rows = [
        (doc_id, generate_text(doc_id, 40) + " zorb" * 12 * (doc_id % 4 == 0))
        for doc_id in range(120)
    ]
    train_path, test_path = (
        write_documents(documents(spark, split), tmp_path / str(len(split)))
        for split in (rows[:100], rows[100:])
    )
    label_rows = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 4 > 0)) for doc_id in range(100)
    ]
    labels_path = write_documents(
        create_local_dataframe(spark, label_rows, "doc_id long, toxic int, good int"),
        tmp_path / "labels",
    )
    clean_ids = {doc_id for doc_id in range(100, 120) if doc_id % 4}

    filtered_path = run(
        "drop_toxic",
        documents=test_path,
        lexicon=run("fit_toxicity", documents=train_path, labels=labels_path),
    )
    assert {
        row.doc_id for row in spark.read.parquet(filtered_path).collect()
    } == clean_ids
    model_path = run(
        "fit_quality",
        documents=train_path,
        labels=labels_path,
        label_column="good",
        gram_lengths=3,
        steps_per_pass=500,
    )
    scores_df = spark.read.parquet(
        run("score_quality", documents=test_path, model=model_path)
    )
    assert {
        row.doc_id for row in scores_df.filter("score > 0.5").collect()
    } == clean_ids


def test_commands_chain_into_pipeline(spark, tmp_path, run):
    texts = [
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(1, 205),
        "card 4111111111111111 token=not-a-real-token",
    ]
    input_path = write_documents(
        documents(spark, list(enumerate(texts))), tmp_path / "given"
    )
    deduplicated_path = run(
        "drop_near_copies", documents=run("drop_copies", documents=input_path)
    )
    with session_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: "a key"}):
        pseudonymized_path = run("pseudonymize", documents=deduplicated_path)
    texts_by_id = dict(
        spark.read.parquet(pseudonymized_path)
        .orderBy("doc_id")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        list(texts_by_id) == [0, 3]
        and texts_by_id[0] == texts[0]
        and "4111111111111111" not in texts_by_id[3]
    )
    assert (
        spark.read.parquet(run("find_secrets", documents=pseudonymized_path))
        .filter("size(spans) > 0")
        .first()
        .doc_id
        == 3
    )

    expected_ids = encode_with_tokenizers(
        read_vocabulary(jobs.FILE_TOKENIZER), list(texts_by_id.values()), 7
    )
    encoded_df = spark.read.parquet(run("encode", documents=pseudonymized_path))
    assert [
        [*unpack_token_ids(row.token_ids), 7]
        for row in encoded_df.orderBy("doc_id").collect()
    ] == expected_ids
    stored_df = read_token_files(
        spark, run("write_tokens", documents=pseudonymized_path, end_id=7, planes="bit")
    )
    assert [
        unpack_token_ids(row.token_ids) for row in stored_df.orderBy("doc_id").collect()
    ] == expected_ids
    packed_path = run(
        "pack",
        documents=pseudonymized_path,
        tokenizer=jobs.FILE_TOKENIZER,
        window=64,
        end_id=7,
        pad_id=60_000,
    )
    sequences = np.array(
        [
            unpack_token_ids(row.token_ids)
            for row in spark.read.parquet(packed_path).collect()
        ]
    )
    assert sequences.shape[1] == 64 and sorted(sequences[sequences < 60_000]) == sorted(
        np.concatenate(expected_ids)
    )


def test_saved_index_serves_new_queries(spark, tmp_path, run):
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    schema = "vec_id long, embedding array<float>"
    embeddings_path = write_documents(
        create_local_dataframe(spark, enumerate(vectors.tolist()), schema),
        tmp_path / "stored",
    )
    queries_path = write_documents(
        create_local_dataframe(
            spark, enumerate((2 * vectors[:20]).tolist(), 1_000), schema
        ),
        tmp_path / "asked",
    )
    results_path = run(
        "search",
        index=run(
            "build_index", embeddings=embeddings_path, list_size=20, neighbours=1
        ),
        queries=queries_path,
    )
    assert dict(
        spark.read.parquet(results_path).select("query_id", "vec_id").collect()
    ) == dict(enumerate(range(20), 1_000))


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("drop_copies --documents={0}/given --output={0}/given", "exists already"),
        (
            "drop_copies --documents={0}/absent --output={0}/new",
            "Table documents is missing",
        ),
        (
            "build_index --embeddings={0}/given --output={0}/new",
            "has no column vec_id, embedding",
        ),
        ("pseudonymize --documents={0}/given --output={0}/new", "a key of your own"),
        ("pack --documents={0}/given --output={0}/new --window=0", "must be positive"),
    ],
)
def test_failed_command_prints_error_and_writes_no_output(
    spark, tmp_path, capsys, arguments, message
):
    write_documents(documents(spark, [(1, "a text")], partitions=1), tmp_path / "given")
    assert main([argument.format(tmp_path) for argument in arguments.split()]) == 1
    assert message in capsys.readouterr().err and not (tmp_path / "new").exists()
