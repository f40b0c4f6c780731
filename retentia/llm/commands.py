"""Command-line interface: each command reads Parquet tables and writes its full result to a new directory.

Models are fitted once, saved to a directory and can then be applied to any number of tables.
"""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retentia.errors import RetentiaError, SettingsError, SourceError
from retentia.llm import (
    byte_pairs,
    credentials,
    exact_dedup,
    jaccard,
    jobs,
    model_files,
    neighbours,
    packing,
    pseudonyms,
    quality,
    token_files,
    toxicity,
)
from retentia.llm.tokenizing import read_vocabulary
from retentia.options import add_commands, get_job_kwargs
from retentia.session import build_session
from retentia.sources.catalog import Catalog, Inputs, TableLocation


def fit_toxicity(
    spark: SparkSession,
    *,
    documents: str,
    labels: str,
    output: str,
    label_column: str = "toxic",
    settings: toxicity.LexiconSettings = toxicity.LexiconSettings(),
) -> None:
    """Extend and reweight the built-in toxicity lexicon using labelled documents, and save it."""
    lexicon = toxicity.fit_lexicon(
        _read_documents(spark, documents),
        _read_labels(spark, labels, label_column),
        settings=settings,
    )
    model_files.save_lexicon(spark, lexicon, output)


def drop_toxic(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    lexicon: str | None = None,
    threshold: float = toxicity.TOXICITY_THRESHOLD,
) -> None:
    """Filter out toxic documents using a saved lexicon, or the built-in one by default."""
    resolved_lexicon = (
        model_files.load_lexicon(spark, lexicon) if lexicon else toxicity.SEED_LEXICON
    )
    toxicity.drop_toxic(
        _read_documents(spark, documents), resolved_lexicon, threshold
    ).write.parquet(output)


def fit_quality(
    spark: SparkSession,
    *,
    documents: str,
    labels: str,
    output: str,
    label_column: str = "quality",
    settings: quality.QualitySettings = quality.QualitySettings(),
) -> None:
    """Train the quality classifier on labelled documents and save it."""
    model = quality.fit_quality_model(
        _read_documents(spark, documents),
        _read_labels(spark, labels, label_column),
        settings,
    )
    model_files.save_quality_model(spark, model, output)


def score_quality(
    spark: SparkSession, *, documents: str, model: str, output: str
) -> None:
    """Predict the probability that each document is high quality, using a saved classifier."""
    quality.score_quality(
        _read_documents(spark, documents), model_files.load_quality_model(spark, model)
    ).write.parquet(output)


def drop_copies(spark: SparkSession, *, documents: str, output: str) -> None:
    """Deduplicate documents by exact text, keeping the smallest id."""
    exact_dedup.drop_exact_duplicates(_read_documents(spark, documents)).write.parquet(
        output
    )


def drop_near_copies(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    settings: jaccard.JaccardSettings = jaccard.JaccardSettings(),
) -> None:
    """Drop near-duplicate documents, keeping the smallest id per cluster."""
    jaccard.drop_near_duplicates(
        _read_documents(spark, documents), settings
    ).write.parquet(output)


def find_secrets(spark: SparkSession, *, documents: str, output: str) -> None:
    """Find the spans in each document that contain credentials."""
    credentials.find_credentials(_read_documents(spark, documents)).write.parquet(
        output
    )


def pseudonymize(spark: SparkSession, *, documents: str, output: str) -> None:
    """Pseudonymize PII using the key in the Spark config spark.retentia.pseudonym.secret."""
    key = spark.conf.get(jobs.PSEUDONYM_KEY_SETTING, None)
    if not key:
        raise SettingsError(f"Set {jobs.PSEUDONYM_KEY_SETTING} to a key of your own.")
    pseudonyms.pseudonymize(_read_documents(spark, documents), key).write.parquet(
        output
    )


def encode(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    ranks: str = jobs.BYTE_PAIR_RANKS,
) -> None:
    """Encode each document as byte-level BPE token ids using a .tiktoken file."""
    byte_pairs.encode_documents(
        _read_documents(spark, documents), read_vocabulary(ranks)
    ).write.parquet(output)


def pack(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str = jobs.PACKING_TOKENIZER,
    pad_id: int = 0,
    settings: packing.PackingSettings = packing.PackingSettings(),
) -> None:
    """Tokenize the documents and pack them into padded training sequences."""
    packed = packing.pack_documents(
        _read_documents(spark, documents), read_vocabulary(tokenizer), settings
    )
    packed.sequences(pad_id).write.parquet(output)


def write_tokens(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    tokenizer: str = jobs.FILE_TOKENIZER,
    settings: token_files.TokenFileSettings = token_files.TokenFileSettings(),
) -> None:
    """Tokenize the documents and write the tokens to compressed binary files."""
    token_files.write_token_files(
        _read_documents(spark, documents), output, read_vocabulary(tokenizer), settings
    )


def build_index(
    spark: SparkSession,
    *,
    embeddings: str,
    output: str,
    settings: neighbours.IndexSettings = neighbours.IndexSettings(),
) -> None:
    """Build a cosine similarity index over the embeddings and save it."""
    model_files.save_index(
        spark,
        neighbours.build_index(_read_embeddings(spark, embeddings), settings),
        output,
    )


def search(spark: SparkSession, *, index: str, queries: str, output: str) -> None:
    """Find the nearest neighbours of each query in a saved index."""
    model_files.load_index(spark, index).search(
        _read_embeddings(spark, queries)
    ).write.parquet(output)


COMMANDS = (
    fit_toxicity,
    drop_toxic,
    fit_quality,
    score_quality,
    drop_copies,
    drop_near_copies,
    find_secrets,
    pseudonymize,
    encode,
    pack,
    write_tokens,
    build_index,
    search,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Check that the output directory is unused, run the command, and return the exit code."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, such as local[*]")
    parser = argparse.ArgumentParser(
        prog="retentia.llm", description="Prepare a text corpus for training on Spark."
    )
    add_commands(parser, {command.__name__: command for command in COMMANDS}, common)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(args)
        spark = build_session(args.master)
        model_files.require_unused_folder(spark, args.output)
        args.job(spark, **job_kwargs)
    except RetentiaError as error:
        print(f"retentia.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, "documents", path, "doc_id", "text")


def _read_labels(spark: SparkSession, path: str, label_column: str) -> DataFrame:
    return _table(spark, "labels", path, "doc_id", label_column).select(
        "doc_id", col(label_column).alias("label")
    )


def _read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, "embeddings", path, "vec_id", "embedding")


def _table(
    spark: SparkSession, name: str, path: str, *required_columns: str
) -> DataFrame:
    df = Catalog(spark, Inputs(tables={name: TableLocation(path)})).stored(name)
    if missing := [column for column in required_columns if column not in df.columns]:
        raise SourceError(f"{path} has no column {', '.join(missing)}.")
    return df
