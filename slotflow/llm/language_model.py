"""Score documents by code length under a context tree model, with a unigram baseline.

Both models use the same tokenization: lowercase A-Z, split on ASCII whitespace, and append an end
token. The tree reads the tokens as bytes, with a space between words and a newline as the end token.

The models grow with the corpus, so they are stored as DataFrames. For scoring, documents are grouped
into blocks. Each block fetches its distinct n-grams and words from the models once, then looks them
up in memory. A frequent word is therefore shuffled once per block rather than once per occurrence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from slotflow.llm.context_tree import ContextTree
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import select_id_and_text, slice_texts, split_words
from slotflow.operators.relational import union_all
from slotflow.sources.scratch import materialize

SCORE_COLUMNS = "doc_id long, n_tokens long, n_known long, base_score double, n_bytes long, score double"

# End-of-text token, which no word can equal or contain. Also left-pads the context of each text.
END_TOKEN = "\n"

_GRAM_SLICE_BYTES = 1024**2
_BYTES_PER_ROW = 64

# Each n-gram is predicted once per bucket of this many blocks, which bounds the collect_list size.
_BLOCKS_PER_PREDICTION = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A context tree plus unigram counts (``word``, ``count``) over `n_tokens` training tokens."""

    tree: ContextTree
    words: DataFrame
    n_tokens: int
    n_distinct: int


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.ListArray]:
    for chunk in pa.chunked_array(texts).chunks:
        for text_slice in slice_texts(chunk, _GRAM_SLICE_BYTES):
            yield split_words(pc.ascii_lower(text_slice))


def _extract_ngrams(words: pa.ListArray, depth: int) -> RaggedArray:
    """Return one n-gram per byte of each text: that byte and the `depth` bytes before it."""
    padded = pc.binary_join_element_wise(
        END_TOKEN * depth, pc.binary_join(words, " "), END_TOKEN, ""
    )
    text_bytes = RaggedArray.from_binary(padded, np.uint8)
    buffer = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(text_bytes.values), ">u8", buffer, strides=(1,))
    in_bounds = np.ones(len(windows), bool)
    in_bounds[text_bytes.offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = (windows >> np.uint64(56 - 8 * depth))[in_bounds]
    return RaggedArray.of_lengths(ngrams.view(np.int64), text_bytes.lengths - depth)


def _count_ngrams(texts: pa.Array | pa.ChunkedArray, depth: int) -> pa.Table:
    slice_counts = (
        np.unique(_extract_ngrams(words, depth).values, return_counts=True)
        for words in _tokenize(texts)
    )
    partial_counts = pa.concat_tables(
        pa.table(list(part), ["gram", "count"]) for part in slice_counts
    )
    totals = partial_counts.group_by("gram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"})


def _count_words(texts: pa.Array | pa.ChunkedArray) -> pa.Table:
    tokens = [
        pa.repeat(END_TOKEN, len(texts)),
        *(words.values for words in _tokenize(texts)),
    ]
    return pa.table(
        pc.value_counts(pa.chunked_array(tokens)).flatten(), ["word", "count"]
    )


def train(docs: DataFrame, depth: int = 4) -> LanguageModel:
    """Train on every byte of every row, using contexts of up to `depth` bytes.

    An empty text contributes only the end token, and duplicate rows are counted each time. With no
    input rows, the tree predicts a uniform distribution over bytes.
    """
    schema = pa.schema({"gram": pa.int64(), "word": pa.string(), "count": pa.int64()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            tables = [
                schema.empty_table(),
                _count_ngrams(texts, depth),
                _count_words(texts),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    corpus = select_id_and_text(docs).select("text")
    partial_counts = corpus.mapInArrow(
        count_partition, "gram long, word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count"))
    )
    word_counts = counts.where(col("word").isNotNull()).select("word", "count")
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), count("*")).first()
    tree = ContextTree.grow(counts.where(col("gram").isNotNull()), depth)
    return LanguageModel(tree, word_counts, n_tokens or 0, n_distinct)


def _group_into_blocks(docs: DataFrame, block_bytes: int) -> GroupedData:
    total_bytes = docs.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    block_id = pmod(
        xxhash64("doc_id", "text"), lit(math.ceil(total_bytes / block_bytes))
    )
    return docs.withColumn("block", block_id).groupBy("block")


def score(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 32 * 1024**2
) -> DataFrame:
    """Return `SCORE_COLUMNS` and ``bits_per_byte`` for every row.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes under the context tree, and
    ``bits_per_byte`` is the corresponding code length per byte. Scoring does not update the tree.
    ``base_score`` is the unigram log10 probability of the text's ``n_tokens`` tokens with add-0.5
    smoothing; ``n_known`` is the number of those tokens seen in training.

    An empty text is scored as just the end token. Rows with a null or duplicate ``doc_id`` are scored
    normally. Each task holds about `block_bytes` of text at a time, which does not affect results.
    """
    depth = model.tree.depth
    smoothed_total = model.n_tokens + (model.n_distinct + 1) / 2

    def with_block_id(block: pa.Table, keys: pa.Table) -> pa.Table:
        return keys.select([0]).append_column(
            "block", pa.repeat(block["block"][0], len(keys))
        )

    def get_distinct_ngrams(block: pa.Table) -> pa.Table:
        return with_block_id(block, _count_ngrams(block["text"], depth))

    def get_distinct_words(block: pa.Table) -> pa.Table:
        return with_block_id(block, _count_words(block["text"]))

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        word_counts = lookup.select(["word", "count"]).drop_null()
        predictions = lookup.select(["gram", "log10"]).drop_null()
        tokenized_slices = list(_tokenize(block["text"]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **_score_words(tokenized_slices, word_counts, smoothed_total),
                **_score_bytes(tokenized_slices, predictions, depth),
            }
        )

    blocks = _group_into_blocks(select_id_and_text(docs), block_bytes)
    ngrams = blocks.applyInArrow(get_distinct_ngrams, "gram long, block long")
    words = blocks.applyInArrow(get_distinct_words, "word string, block long")
    block_bucket = floor(col("block") / _BLOCKS_PER_PREDICTION)
    blocks_by_ngram = ngrams.groupBy("gram", block_bucket).agg(
        collect_list("block").alias("blocks")
    )
    predictions = model.tree.predict(blocks_by_ngram.select("gram", "blocks"))
    lookup = union_all(
        predictions.select("gram", "log10", explode("blocks").alias("block")),
        words.join(model.words, "word"),
    )
    scores = blocks.cogroup(lookup.groupBy("block")).applyInArrow(
        score_block, SCORE_COLUMNS
    )
    return scores.withColumn(
        "bits_per_byte", -col("score") * math.log2(10) / col("n_bytes")
    )


def _score_words(
    tokenized_slices: list[pa.ListArray], word_counts: pa.Table, smoothed_total: float
) -> dict:
    tokens = pa.chunked_array(
        [pa.array([END_TOKEN]), *(words.values for words in tokenized_slices)]
    )
    vocab_ids = (
        pc.index_in(tokens, word_counts["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    log_probs = np.log10(
        (np.append(word_counts["count"].to_numpy(), 0) + 0.5) / smoothed_total
    )
    lengths = np.concatenate(
        [words.value_lengths().to_numpy() for words in tokenized_slices]
    )
    end_id = vocab_ids[0]
    word_ids = RaggedArray.of_lengths(vocab_ids[1:], lengths)
    return {
        "n_tokens": word_ids.lengths + 1,
        "n_known": word_ids.holding(word_ids.values >= 0).reduce(np.add, np.int64)
        + (end_id >= 0),
        "base_score": word_ids.holding(log_probs[word_ids.values]).reduce(np.add)
        + log_probs[end_id],
    }


def _score_bytes(
    tokenized_slices: list[pa.ListArray], predictions: pa.Table, depth: int
) -> dict:
    index = pd.Index(predictions["gram"].to_numpy())
    log_probs = predictions["log10"].to_numpy()
    lengths, scores = [], []
    for ngrams in (_extract_ngrams(words, depth) for words in tokenized_slices):
        lengths.append(ngrams.lengths)
        scores.append(
            ngrams.holding(log_probs[index.get_indexer(ngrams.values)]).reduce(np.add)
        )
    return {"n_bytes": np.concatenate(lengths), "score": np.concatenate(scores)}
