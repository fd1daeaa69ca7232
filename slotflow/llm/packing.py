"""Pack related documents into training sequences using BM25 retrieval.

The first pass computes document frequencies over the whole corpus. The second encodes each
document and assigns it to a shard, which is the only shuffle of document data. Each shard builds an
inverted index and fills each window with the best unused matches for that window's seed document.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from slotflow.llm.ragged import RaggedArray
from slotflow.llm.sharing import broadcast_with_code
from slotflow.llm.texts import (
    TokenizedTexts,
    as_bytes,
    select_id_and_text,
    slice_batches,
)
from slotflow.llm.tokens import ID_TYPE, TextEncoder

# Words are hashed into this many term buckets to bound the size of the broadcast corpus statistics.
NUM_TERM_BUCKETS = 2**20

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " relevance double, ids binary"
)

# Per-document overhead added to the text size, so that a shard of empty texts is also bounded.
_BYTES_PER_DOCUMENT = 512

# Terms that occur in more than this fraction of a shard's documents store weights in a dense row.
_DENSE_FRACTION = 1 / 16

_TERM_COUNT = np.dtype([("term", "<u4"), ("count", "<u4")])
_POSTING = np.dtype([("document", "<i4"), ("weight", "<f4")])


def _count_terms(words: TokenizedTexts) -> RaggedArray:
    """Return each text's case-insensitive term counts, in ascending term order."""
    lowercased = as_bytes(pc.utf8_lower(words.vocabulary))
    terms, counts = words.spread(
        np.fromiter(map(zlib.crc32, lowercased), np.uint32) % NUM_TERM_BUCKETS
    ).tally()
    return terms.holding(
        np.rec.fromarrays([terms.values, counts], _TERM_COUNT).view(np.ndarray)
    )


def _min_hash(counts: RaggedArray) -> np.ndarray:
    """Return each text's MinHash. The collision probability is the Jaccard similarity of term sets."""
    return counts.holding(counts.values["term"]).reduce(np.minimum)


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus-wide statistics needed by all shards, using 12 bytes for each of `NUM_TERM_BUCKETS`.

    ``stretches`` holds cumulative byte offsets: with all documents sorted by MinHash, those with
    MinHash t occupy the range from ``stretches[t]`` to ``stretches[t + 1]``.
    """

    idf: np.ndarray
    mean_words: float
    stretches: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, encoder: Broadcast[TextEncoder]) -> Self:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs, term_freqs, min_hash_docs, min_hash_bytes = totals = np.zeros(
                (4, NUM_TERM_BUCKETS), np.int64
            )
            for texts in (batch["text"] for batch in slice_batches(batches)):
                counts = _count_terms(encoder.value.words(texts))
                np.add.at(doc_freqs, counts.values["term"], 1)
                np.add.at(
                    term_freqs,
                    counts.values["term"],
                    counts.values["count"].astype(np.int64),
                )
                min_hashes = _min_hash(counts)
                np.add.at(min_hash_docs, min_hashes, 1)
                np.add.at(
                    min_hash_bytes, min_hashes, pc.binary_length(texts).to_numpy()
                )
            terms = np.flatnonzero(doc_freqs + min_hash_docs)
            yield pa.record_batch([terms, *totals[:, terms]], ["term", *stat_columns])

        stat_columns = ("holders", "words", "led", "led_bytes")
        schema = ", ".join(f"{name} long" for name in ("term", *stat_columns))
        partial_counts = docs.select("text").mapInArrow(count_partition, schema)
        term_stats = (
            partial_counts.groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in stat_columns))
            .toArrow()
        )
        doc_freqs, term_freqs, min_hash_docs, min_hash_bytes = totals = np.zeros(
            (4, NUM_TERM_BUCKETS), np.int64
        )
        totals[:, term_stats["term"].to_numpy()] = [
            term_stats[name].to_numpy() for name in stat_columns
        ]
        return cls(
            idf=np.log1p(
                (min_hash_docs.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5)
            ).astype(np.float32),
            mean_words=max(term_freqs.sum(), 1) / max(min_hash_docs.sum(), 1),
            stretches=np.concatenate(
                ([0], np.cumsum(min_hash_bytes + min_hash_docs * _BYTES_PER_DOCUMENT))
            ),
        )

    def places(self, min_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return a salted byte offset in each document's MinHash range, to spread hot keys over shards."""
        starts = self.stretches[min_hashes]
        return starts + salts % np.maximum(self.stretches[min_hashes + 1] - starts, 1)


class Bm25Index:
    """An inverted index over a shard's documents, which are retrieved without replacement."""

    def __init__(self, counts: RaggedArray, idf: np.ndarray, mean_words: float):
        terms = counts.values["term"]
        term_freqs = counts.values["count"].astype(np.float32)
        doc_indices = counts.owners
        length_norms = K1 * (
            1 - B + B * counts.holding(term_freqs).reduce(np.add) / mean_words
        )
        weights = (
            idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norms[doc_indices])
        )
        doc_freqs = np.bincount(terms)
        is_dense = doc_freqs > _DENSE_FRACTION * len(counts)
        is_sparse = (doc_freqs > 0) & ~is_dense
        # Slots from 0 up index sparse posting lists; slots from -1 down index dense rows.
        slots = np.where(is_dense, -np.cumsum(is_dense), np.cumsum(is_sparse) - 1)[
            terms
        ]
        dense = np.flatnonzero(slots < 0)
        sparse = np.flatnonzero(slots >= 0)
        self._rows = np.zeros((is_dense.sum(), len(counts)), np.float32)
        self._rows[slots[dense], doc_indices[dense]] = weights[dense]
        term_order = np.sort(slots[sparse] << 32 | sparse) & 0xFFFFFFFF
        postings = np.rec.fromarrays([doc_indices, weights], _POSTING).view(
            np.int64, np.ndarray
        )
        self._postings = RaggedArray.of_lengths(
            postings[term_order], doc_freqs[is_sparse]
        ).to_binary()
        self._queries = counts.holding(slots)
        self._used = np.zeros(len(counts), bool)
        self.remaining = len(counts)

    def take(self, doc_index: int | None = None) -> int:
        """Mark a document as used and return its index. Defaults to the first unused document."""
        doc_index = int(np.argmin(self._used)) if doc_index is None else doc_index
        self._used[doc_index] = True
        self.remaining -= 1
        return doc_index

    def take_neighbours(self, seed: int) -> Iterator[tuple[int, float]]:
        """Yield unused documents by descending BM25 score for the terms of `seed`, marking each used."""
        slots = self._queries[seed]
        matches = RaggedArray.from_binary(
            self._postings.take(slots[slots >= 0]), _POSTING
        ).values
        scores = np.bincount(matches["document"], matches["weight"], len(self._used))
        scores = np.where(
            self._used, -1.0, scores + self._rows[slots[slots < 0]].sum(axis=0)
        )
        while self.remaining:
            best = self.take(int(np.argmax(scores)))
            yield best, scores[best]
            scores[best] = -1.0


def _fill_windows(index: Bm25Index, lengths: list[int], window: int) -> Iterator[tuple]:
    """Yield pieces as (document index, start, length, token offset in the shard, relevance).

    A document that overflows its window is split, and the remainder seeds the next window.
    """
    position, neighbours = 0, None
    while index.remaining:
        doc_index, relevance = (
            next(neighbours) if position % window else (index.take(), None)
        )
        start = 0
        while start < lengths[doc_index]:
            if position % window == 0:
                neighbours = index.take_neighbours(doc_index)
                relevance = None
            length = min(lengths[doc_index] - start, window - position % window)
            yield doc_index, start, length, position, relevance
            start += length
            position += length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Split documents into pieces and pack related ones into sequences of `window` tokens.

    Returns `PIECE_COLUMNS`: ``start`` is the piece's offset in its document, which has ``doc_tokens``
    ids ending in `end_id`; ``offset`` is its offset in the sequence; ``relevance`` is its BM25
    score against the sequence's seed, null for the seed itself; ``ids`` are little-endian 32-bit
    integers. Sequence ids are unique but not consecutive. Each shard holds about `shard_bytes` of
    text, and only its last sequence can be shorter than `window`.

    An empty text encodes to just the end id, and a long text spans as many sequences as needed.
    Ties are broken by ascending ``doc_id``, nulls last. Duplicate rows are each packed once.
    """
    docs = select_id_and_text(docs)
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer_path))
    corpus_stats = broadcast_with_code(
        docs.sparkSession, _CorpusStats.measure(docs, encoder)
    )
    id_type = encoder.value.id_type

    def encode_and_assign_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = encoder.value.words(batch["text"])
            ids = encoder.value.encode(batch["text"], end_id, words)
            counts = _count_terms(words)
            byte_offsets = corpus_stats.value.places(
                _min_hash(counts), batch["salt"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "shard": byte_offsets // shard_bytes,
                    "doc_id": batch["doc_id"],
                    "ids": ids.to_binary().cast(pa.binary()),
                    "terms": counts.to_binary().cast(pa.binary()),
                }
            )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = RaggedArray.from_binary(shard["ids"], id_type)
        counts = RaggedArray.from_binary(shard["terms"], _TERM_COUNT)
        index = Bm25Index(counts, corpus_stats.value.idf, corpus_stats.value.mean_words)
        *int_columns, relevance = zip(
            *_fill_windows(index, ids.lengths.tolist(), window)
        )
        doc_indices, starts, lengths, positions = np.array(int_columns)
        packed_ids = ids.take(doc_indices[starts == 0]).values.astype(ID_TYPE)
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "sequence_id": (shard["shard"][0].as_py() << 32) + positions // window,
                "offset": positions % window,
                "relevance": pa.array(relevance, pa.float64()),
                "ids": RaggedArray.of_lengths(packed_ids, lengths)
                .to_binary()
                .cast(pa.binary()),
            }
        )

    return (
        docs.withColumn("salt", xxhash64("doc_id", "text"))
        .mapInArrow(
            encode_and_assign_shards,
            "shard long, doc_id long, ids binary, terms binary",
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_COLUMNS)
    )


def build_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``piece_lengths`` and ``ids`` padded to `window`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("piece_lengths"),
            rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )
