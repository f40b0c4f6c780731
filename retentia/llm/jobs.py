"""Jobs that run each operator on a folder of Parquet tables and return a compact, auditable result.

The folder contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``)
and ``embeddings`` (``vec_id``, ``embedding``). Tokenizer files are read from ``tokenizer_dir``, which
defaults to ``$TOKENIZER_DIR``. See each operator's docstring for how edge cases are handled.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from retentia.llm import (
    byte_pairs,
    credentials,
    exact_dedup,
    pseudonyms,
    quality,
    token_files,
    toxicity,
)
from retentia.llm.batches import TOKEN_ID
from retentia.llm.jaccard import JaccardJoin
from retentia.llm.labelled import in_fold
from retentia.llm.neighbours import build_index
from retentia.llm.packing import Packing, pack_documents
from retentia.llm.tokenizing import read_vocabulary
from retentia.runtime import new_scratch_path
from retentia.sources.catalog import Catalog

PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

# (number of folds, index of the fold held out from training)
TOXICITY_HOLDOUT = (3, 1)
QUALITY_HOLDOUT = (5, 0)

QUERY_STRIDE = 50

PSEUDONYM_KEY_SETTING = "spark.retentia.pseudonym.secret"
_DEMO_KEY = "for trials only"

logger = logging.getLogger(__name__)


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each piece."""
    documents = read_table(spark, folder, "documents")
    return describe_pieces(
        pack_documents(documents, read_vocabulary(PACKING_TOKENIZER, tokenizer_dir))
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each row whose id is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the id that is kept among its exact duplicates."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. One third of the labels (``held_out``) is reserved for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    lexicon = toxicity.fit_lexicon(
        documents, read_labels(spark, folder, "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(documents, lexicon).select("doc_id", "toxicity.*")
    return scored.select(
        *_prediction_columns(held_out, toxicity.TOXICITY_THRESHOLD), "n_words", "n_hits"
    )


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strong finding counts by kind, a digest of those findings, and all spans as ``kind:start:end``.

    A strong finding spans its full match, so an assignment runs from its name to the end of its value.
    """
    strong_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*credentials.STRONG_KINDS)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.find_credentials(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, credentials.STRONG_KINDS),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(
        documents, output_path, read_vocabulary(FILE_TOKENIZER, tokenizer_dir)
    )
    reloaded = token_files.read_token_files(spark, output_path)
    return reloaded.select(
        "doc_id", "start", _token_count(), crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality. One fifth of the labels (``held_out``) is reserved for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = quality.fit_quality_model(
        documents, read_labels(spark, folder, "quality").filter(~held_out)
    )
    return quality.score_quality(documents, model).select(
        *_prediction_columns(held_out, quality.QUALITY_THRESHOLD)
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the number and kinds of values replaced."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark), "kinds"
    )
    kinds = array_join(array_sort(array_distinct("kinds")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        size("kinds").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document the smallest id in its connected component, using a Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def byte_pair_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    ranks = read_vocabulary(BYTE_PAIR_RANKS, tokenizer_dir)
    return byte_pairs.encode_and_decode(
        read_table(spark, folder, "documents"), ranks
    ).select(
        "doc_id",
        _token_count(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return Catalog(spark, folder).stored(name)


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return key or _DEMO_KEY


def describe_pieces(packing: Packing, *extra_cols: str) -> DataFrame:
    """Return each piece with its token id checksum, its position and any ``extra_cols`` from ``packing.pieces``."""
    pieces = packing.pieces.withColumn("ids_crc32", crc32("token_ids"))
    base_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.join(packing.places, "piece_id").select(*base_cols, *extra_cols)


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out.alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]


def _token_count() -> Column:
    return expr(f"octet_length(token_ids) div {TOKEN_ID.itemsize}").alias("n_tokens")
