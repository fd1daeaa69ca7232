"""Train/holdout splitting of documents and sampling of labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from slotflow.llm.texts import select_id_and_text

NUM_FOLDS = 5


def in_fold(fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are dropped; conflicts resolve to 1."""
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def draw(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic pseudorandom sample of at most `max_rows` labels."""
    return labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def join_texts(sampled_labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` to the labels, broadcasting them (`draw` caps their size) to avoid a shuffle."""
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
