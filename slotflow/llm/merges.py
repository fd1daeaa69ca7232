"""Vectorized byte-level BPE merging, with a cache of encoded words."""

import itertools
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import TokenizedTexts

MAX_CACHE_BYTES = 24 * 1024**2

# Encoding one word costs about as much as scanning this many cache entries.
_ENTRIES_PER_ENCODING = 200

_MAX_CHUNKS = 32
_NO_MERGE = np.iinfo(np.int32).max


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else a code point from U+0100 up."""
    substitutes = map(chr, itertools.count(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class Merges:
    """Ranked BPE merge rules from the ``model`` section of a ``tokenizers`` file."""

    def __init__(self, model: dict, id_type: DTypeLike):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner_ids = np.array(
            [vocab[char] for char in byte_level_alphabet()], id_type
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in byte_level_alphabet()], id_type
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs], id_type)

    @staticmethod
    def suffice_for(model: dict) -> bool:
        """Return whether the model is BPE with no options that change merge behavior."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        return model["type"] == "BPE" and not any(map(model.get, unsupported_options))

    def encode(self, words: pa.Array) -> RaggedArray:
        """Encode words as token ids. Each iteration applies every unfinished word's lowest-rank merge."""
        word_bytes = RaggedArray.from_binary(words, np.uint8)
        ids = self._inner_ids[word_bytes.values]
        word_indices = word_bytes.owners.astype(np.int32)
        last_pos = word_bytes.offsets[1:][word_bytes.lengths > 0] - 1
        ids[last_pos] = self._final_ids[word_bytes.values[last_pos]]
        ranks = self._ranks(ids, word_indices, np.arange(len(ids)))
        finished = [(word_indices[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != _NO_MERGE
            done_pos = np.flatnonzero(~is_active)
            finished.append((word_indices[done_pos], ids[done_pos]))
            merge_pos = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_starts) & 1 == 0]
            ids[merge_pos], is_active[merge_pos + 1] = (
                self._merged[ranks[merge_pos]],
                False,
            )
            ranks[merge_pos] = ranks[merge_pos - 1] = -1
            active_pos = np.flatnonzero(is_active)
            ids = ids[active_pos]
            word_indices = word_indices[active_pos]
            ranks = ranks[active_pos]
            stale_pos = np.flatnonzero(ranks < 0)
            ranks[stale_pos] = self._ranks(ids, word_indices, stale_pos)
        word_indices, ids = map(np.concatenate, zip(*finished))
        lengths = np.bincount(word_indices, minlength=len(words))
        return RaggedArray.of_lengths(
            ids[np.argsort(word_indices, kind="stable")], lengths
        )

    def _ranks(
        self, ids: np.ndarray, word_indices: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each token at `pos` with the next token in the same word."""
        next_pos = np.minimum(pos + 1, len(ids) - 1)
        ranks = self._pairs.get_indexer(ids[pos].astype(np.int64) << 32 | ids[next_pos])
        can_merge = (
            (ranks >= 0)
            & (next_pos > pos)
            & (word_indices[pos] == word_indices[next_pos])
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)


class WordCache:
    """A cache of token ids by word, cleared when it exceeds its size limit.

    As part of a broadcast variable, it is shared by all tasks that a Python worker runs for a stage.
    Entries are stored in flat arrays, a fifth the size of a dict, and scanned once per slice.
    """

    def __init__(self, id_type: DTypeLike, max_bytes: int = MAX_CACHE_BYTES):
        self._id_type = id_type
        self._max_bytes = max_bytes
        self._chunks: list[pa.RecordBatch] = []

    def encode(
        self, words: TokenizedTexts, encode_fn: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the concatenated token ids of each text's words."""
        use_cache = len(words.vocabulary) * _ENTRIES_PER_ENCODING > sum(
            map(len, self._chunks)
        )
        encode_words = partial(self._look_up, encode_fn) if use_cache else encode_fn
        return (
            encode_words(words.vocabulary)
            .take(words.by_text.values)
            .joined(words.by_text.offsets)
        )

    def _look_up(
        self, encode_fn: Callable[[pa.Array], RaggedArray], words: pa.Array
    ) -> RaggedArray:
        if sum(chunk.nbytes for chunk in self._chunks) > self._max_bytes:
            self._chunks = []
        schema = pa.schema({"word": words.type, "ids": pa.large_binary()})
        if len(self._chunks) > _MAX_CHUNKS:
            self._chunks = [pa.concat_batches(self._chunks)]
        cached = pa.Table.from_batches(self._chunks, schema)
        word_indices = pc.index_in(cached["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = encode_fn(words.take(misses)).to_binary()
        self._chunks.append(
            pa.record_batch([words.take(misses), new_ids], schema=schema)
        )
        packed = pa.concat_arrays(
            [*cached["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return RaggedArray.from_binary(packed, self._id_type).take(
            np.argsort(np.append(hits, misses))
        )
