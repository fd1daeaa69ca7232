"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the labelled documents used to train the classifiers. All stages except the last only filter
rows and leave every column unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from slotflow.llm import quality, queries, simhash, toxicity
from slotflow.sources.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = quality.fit_quality_model(*queries.load_training_data(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity lexicon. Null and empty texts are kept."""
    lexicon = toxicity.learn_lexicon(*queries.load_training_data(spark, sf_dir))
    return toxicity.drop_toxic(docs, lexicon)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_related(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments, packed into sequences of related documents."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_related),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
