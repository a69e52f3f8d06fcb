"""Predefined corpus queries over a data directory with one ``<name>.parquet`` per table."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from tillguard.errors import SetupError
from tillguard.llm import (
    decontamination,
    jaccard_join,
    language,
    main_text,
    packing,
    pii,
    quality,
    toxicity,
    vector_search,
    web_archives,
)
from tillguard.llm.pii_patterns import PII_KINDS
from tillguard.plans.data_folder import table_path
from tillguard.sources.tables import ensure_min_partitions
from tillguard.storage.scratch import create_scratch_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from all model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and the fraction of its words in that language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_held_out()))
    return language.with_language(_texts(docs), model).select(
        "doc_id",
        is_held_out(),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, classified at a 0.3 threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, _training_labels(spark, data_dir, "quality")
    )
    return _predictions(quality.with_quality_score(_texts(docs), model), threshold=0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, classified at a 0.5 threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic")
    )
    return _predictions(toxicity.with_toxicity(_texts(docs), model), threshold=0.5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 of the base spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return (
        pii.with_pii_spans(_texts(docs), pii.train_pii_tagger(docs))
        .withColumn("base", expr("filter(pii, s -> s.is_base)"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in PII_KINDS
            ),
            f"sha2({spans_sql.format('base')}, 256) AS base_sha256",
            f"{spans_sql.format('pii')} AS spans",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = (
        decontamination.find_contamination(
            docs, read_corpus_table(spark, data_dir, "benchmark")
        )
        .groupBy("doc_id")
        .agg(
            expr("array_sort(collect_set(item_id)) AS items"),
            expr("max(overlap) AS overlap"),
        )
    )
    return (
        docs.select("doc_id")
        .join(contamination, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(overlap, 0) AS overlap",
            "coalesce(items, array()) AS item_ids",
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return vector_search.search(vector_search.build_index(embeddings), queries, k=20)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    return packing.pack_chunks(
        _pieces_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the rows of ``sequence_layout`` with each chunk's token ``ids``."""
    return packing.pack_chunks(
        _pieces_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, heuristically minimising their number."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through a web archive and return its payload size and SHA-1."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    archives = web_archives.write_archives(pages, archive_dir, datetime.now(UTC))
    records = web_archives.read_records(
        web_archives.locate_records(archives)
    ).selectExpr(
        "page_id",
        "record_id",
        "IF(error IS NULL, record_type, raise_error(error)) AS record_type",
        "refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return web_archives.resolve_revisits(
        records, ["page_id", *payload_columns]
    ).selectExpr(
        "page_id",
        *(
            f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}"
            for name in payload_columns
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def _texts(docs: DataFrame) -> DataFrame:
    """Select only the columns allowed as model input, in enough partitions to use every core."""
    return ensure_min_partitions(docs.select("doc_id", "text"))


def _pieces_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    tokenizer_file = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    chunks = packing.tokenize_and_chunk(
        _texts(docs), tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", is_held_out(), "score", predicted)
