"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage. All but the last return the columns of the
``documents`` table, and each output is written as Parquet to the session's shared directory.

The first stage drops null and empty texts, and the second removes duplicates, keeping the smallest
id. If such rows reach a later stage, they pass through unchanged and are packed like any other.
Nulls in other columns, extra columns and very long texts do not change how rows are handled, and
an empty table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillguard.llm import decontamination, jaccard_join, language, pii
from tillguard.llm.queries import read_corpus_table, is_held_out, sequence_pieces
from tillguard.storage.scratch import stage_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no known language covers at least half the text."""
    return language.filter_by_language(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated_docs(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    masked_df = pii.mask_pii(docs, pii.train_pii_tagger(docs))
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ``ids`` and position in a sequence."""
    return sequence_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs
