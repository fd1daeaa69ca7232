"""Small test corpora. All texts, labels and vectors are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from slotflow.llm.tokens import ID_TYPE, resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "cell",
    "count",
    "digest",
    "fingerprint",
    "ids",
    "label",
    "leader",
    "leaf",
    "member",
    "rank",
    "repeat",
    "row",
    "salt",
    "score",
    "shard",
    "start",
    "odd.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two WORDS",
    "  leading and trailing  \n",
    "it's   we'll!'s 'twas 1,234.5 a\n\n\nb \n c",
    "İstanbul ΣΑΣ Straße J\u030c e\u0301 \u0301 no\u00a0break\u2003wide\u0085 \x1c\x00",
    "日本語のテキスト、空白なし。🙂👩\u200d👩\u200d👧",
    "before\n\n<|endoftext|>after <|ENDOFTEXT|> <|startoftext|>. x<|endoftext",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si tu vo"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_list, k=rng.choice((1, 2, 3, 3, 4))))
        starts_sentence = not words or words[-1][-2] == "."
        separator = rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 4, 1))[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and long texts, null and extreme ids, and duplicate rows and ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, generate_text(i, 30 * i)) for i in range(1, 9)),
        (2**62, generate_text(0, 30_000)),
        (-5, "x" * 20_000),
        (None, "a text without an id"),
        (40, "sent twice"),
        (40, "sent twice"),
        (40, "and once changed"),
    ]


def _make_df_with_conflicting_columns(
    spark: SparkSession, table: pa.Table
) -> DataFrame:
    extra_columns = (lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, adding `CONFLICTING_COLUMNS` to test collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return _make_df_with_conflicting_columns(
        spark, pa.Table.from_pylist(records, schema)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector) rows, adding `CONFLICTING_COLUMNS` to test collisions."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return _make_df_with_conflicting_columns(
        spark, pa.Table.from_pylist(records, schema)
    )


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids that the ``tokenizers`` library produces for each full text."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_ids(ids: bytes) -> list[int]:
    """Decode a binary ``ids`` value into a list of token ids."""
    return np.frombuffer(ids, ID_TYPE).tolist()
