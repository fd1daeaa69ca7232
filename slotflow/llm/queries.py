"""Queries that run the operators with production settings on the full tables in a data directory.

The directory contains the Parquet datasets ``documents`` (doc_id, text), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lit, lower, lpad, sha2

from slotflow.llm import (
    byte_bpe,
    cross_polytope,
    extraction,
    language_model,
    maxscore,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
)
from slotflow.llm.folds import in_fold
from slotflow.llm.tokens import resolve_tokenizer_path
from slotflow.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Held-out folds (each a fifth of the documents) for the classifiers and the language model.
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the labels outside the classifiers' held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(CLASSIFIER_FOLD))
    return read_table(spark, data_dir, "documents"), labels


def _classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(CLASSIFIER_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context tree and unigram models of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with a checksum of its ids."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, window=4096
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each piece after packing related documents into training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files in the shared scratch directory and list their contents."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    stored_docs = token_files.read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels."""
    docs, labels = load_training_data(spark, data_dir)
    return _classify(
        docs, toxicity.learn_lexicon(docs, labels).score("text"), toxicity.THRESHOLD
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id", "url", extraction.extract_main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded text."""
    vocabulary = byte_bpe.Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding using cross-polytope LSH."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cross_polytope.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


HIGHEST_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS BIGINT) AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 inner products for every 100th embedding, quantized in steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return maxscore.top_k(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on the labels."""
    docs, labels = load_training_data(spark, data_dir)
    return _classify(
        docs, quality.fit_quality_model(docs, labels).score("text"), quality.THRESHOLD
    )
