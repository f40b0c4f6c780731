"""Training data pipeline: toxicity filtering, exact and near deduplication, PII pseudonymization and packing.

Each stage takes the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Null and empty texts are treated as
non-toxic and as duplicates of each other, so one of them reaches packing. Identical rows are reduced to
one, and rows with a null ``doc_id`` are never dropped as duplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from retentia.llm import jobs
from retentia.llm.exact_dedup import drop_exact_duplicates
from retentia.llm.jaccard import drop_near_duplicates
from retentia.llm.labelled import in_fold
from retentia.llm.packing import pack_documents
from retentia.llm.pseudonyms import pseudonymize
from retentia.llm.tokenizing import read_vocabulary
from retentia.llm.toxicity import drop_toxic, fit_lexicon
from retentia.runtime import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled documents outside the holdout fold."""
    labels = jobs.read_labels(spark, sf_dir, "toxic").filter(
        ~in_fold(*jobs.TOXICITY_HOLDOUT)
    )
    return drop_toxic(docs, fit_lexicon(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII (personal numbers, dates and addresses), preserving text length."""
    return pseudonymize(docs, jobs.get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return jobs.describe_pieces(
        pack_documents(docs, read_vocabulary(jobs.PACKING_TOKENIZER)), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
