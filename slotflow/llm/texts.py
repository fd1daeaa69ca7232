"""Arrow helpers for processing texts in size-bounded slices and splitting them into words."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from slotflow.llm.ragged import RaggedArray

# Processing a slice uses up to about 20 bytes of memory per byte of text.
SLICE_BYTES = 2 * 1024**2


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the columns that operators read: ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding `max_bytes` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, end in itertools.pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch at the boundaries that `slice_texts` picks for its ``text`` column."""
    for batch in batches:
        for texts in slice_texts(batch["text"]):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to null-free slices of `text` in an Arrow UDF of SQL type `return_type`."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in slice_texts(texts)])

    return arrow_udf(apply_to_slices, return_type)(text_or_empty(text))


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to Python bytes, several times faster than ``to_pylist``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return pa.ListArray.from_arrays(offsets, parts.values.filter(non_empty))


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as indices into `vocabulary`, so expensive work runs once per distinct word."""

    vocabulary: pa.Array
    by_text: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize `texts` with `split_words` and dictionary-encode the words."""
        words = split_words(texts)
        return cls.of_pieces(words.values, words.offsets.to_numpy().astype(np.int64))

    @classmethod
    def of_pieces(cls, tokens: pa.Array, offsets: np.ndarray) -> Self:
        """Dictionary-encode pre-tokenized texts. Text i starts at token ``offsets[i]``."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))

    def spread(self, word_values: np.ndarray) -> RaggedArray:
        """Map each word of each text to its entry in `word_values`."""
        return self.by_text.holding(word_values[self.by_text.values])
