"""Byte-level BPE over a corpus, with divide-and-conquer encoding of long texts.

Long texts are split recursively at the midpoint, regardless of word boundaries, into short leaves
that are shuffled and encoded in parallel. Adjacent encodings are then merged by re-encoding a
window around their boundary, doubling the window until the result matches both sides.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    xxhash64,
)
from tokenizers import Regex, pre_tokenizers

from slotflow.llm.merges import Merges, WordCache, byte_level_alphabet
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.sharing import broadcast_with_code
from slotflow.llm.texts import (
    TokenizedTexts,
    as_bytes,
    select_id_and_text,
    map_texts,
    slice_batches,
    slice_texts,
)
from slotflow.llm.tokens import ID_TYPE

# Byte-level pre-tokenization pattern. BPE merges never cross word boundaries, and each boundary
# depends on at most `_WORD_CONTEXT_LENGTH` bytes on either side.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_CONTEXT_LENGTH = 16

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        Merges.suffice_for(model)
        and not (config["normalizer"] or model.get("end_of_word_suffix"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t[flag]
            for t in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and all(t["content"].split() == [t["content"]] for t in added_tokens)
    )


class Vocabulary:
    """Byte-level BPE tokens and merge rules loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._merges = Merges(config["model"], ID_TYPE)
        self._cache = WordCache(ID_TYPE)
        # Use the ``tokenizers`` regex engine, since engines differ on which characters are letters.
        self._splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "isolated")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({added_pattern or '(?!)'})")
        self._margin = (
            _WORD_CONTEXT_LENGTH
            + max((len(t.encode()) for t in self._added), default=0)
            + 1
        )
        char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
        id_to_bytes = {
            i: (
                token.encode()
                if token in self._added
                else bytes(map(char_to_byte.get, token))
            )
            for token, i in (config["model"]["vocab"] | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids. Added tokens in the text map directly to their ids."""
        return self._cache.encode(self._runs(texts), self._encode_runs)

    def spell(self, ids: np.ndarray) -> RaggedArray:
        """Return the bytes for each token id."""
        return RaggedArray.from_binary(self._spellings.take(ids), np.uint8)

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A token sequence is the encoding of its text if and only if every adjacent pair is, so a
        re-encoded window can be spliced in when its leading and trailing tokens are unchanged. The
        match must span a margin, within which splitting the text may have changed word boundaries.
        """
        radius = 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._begins_inside_character(left[start]):
                start -= 1
            while end < len(right) and self._begins_inside_character(right[end]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(
                pa.array([self.spell(old_ids).values.tobytes()])
            ).values
            head = slice(self._margin)
            tail = slice(-self._margin, None)
            left_matches = start == 0 or np.array_equal(new_ids[head], old_ids[head])
            right_matches = end == len(right) or np.array_equal(
                new_ids[tail], old_ids[tail]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            radius *= 2

    def _begins_inside_character(self, token_id: int) -> bool:
        return self._spellings[token_id].as_py()[0] & 0xC0 == 0x80

    def _runs(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at the word boundary before each space or newline ending a whitespace run.

        Whitespace before an added token or at the end of a text is not split.
        """
        utf8 = RaggedArray.from_binary(texts, np.uint8)
        lead_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._added),
        ]
        spaces = np.flatnonzero(
            (utf8.values[:-1] == ord(" ")) | (utf8.values[:-1] == ord("\n"))
        )
        is_split = np.zeros(len(utf8.values) + 1, bool)
        is_split[utf8.offsets] = True
        is_split[spaces] |= ~(
            is_split[spaces + 1]
            | np.isin(np.arange(256), lead_bytes)[utf8.values[spaces + 1]]
        )
        split_offsets = np.flatnonzero(is_split)
        runs = RaggedArray(utf8.values, split_offsets).to_binary()
        return TokenizedTexts.of_pieces(
            runs, np.searchsorted(split_offsets, utf8.offsets)
        )

    def _split(self, run: str) -> list[str]:
        if not self._added_token.search(run):
            return [word for word, _ in self._splitter.pre_tokenize_str(run)]
        parts = self._added_token.split(run)
        return [
            w
            for part in parts
            for w in ([part] if part in self._added else self._split(part))
        ]

    def _encode_runs(self, runs: pa.Array) -> RaggedArray:
        words_by_run = [self._split(run.decode()) for run in as_bytes(runs)]
        words = pa.array(words_by_run, pa.list_(pa.string()))
        packed = self._merges.encode(words.values).to_binary()
        for token, i in self._added.items():
            packed = pc.if_else(
                pc.equal(words.values, token), ID_TYPE.type(i).tobytes(), packed
            )
        return RaggedArray.from_binary(packed, ID_TYPE).joined(words.offsets.to_numpy())


def _split_recursively(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_recursively(text[:middle], leaf_chars) + _split_recursively(
        text[middle:], leaf_chars
    )


def _merge_leaves(vocabulary: Vocabulary, leaves: list[np.ndarray]) -> np.ndarray:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    halves = _merge_leaves(vocabulary, leaves[:middle]), _merge_leaves(
        vocabulary, leaves[middle:]
    )
    return vocabulary.concatenate(*halves)


def _encode_column(df: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Replace the ``text`` column with an ``ids`` column of packed token ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = vocabulary.value.encode(batch["text"]).to_binary().cast(pa.binary())
            yield batch.drop_columns("text").append_column("ids", ids)

    return df.mapInArrow(encode_batches, df.drop("text").schema.add("ids", "binary"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 16_384
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` (packed little-endian 32-bit integers).

    Only texts longer than `leaf_chars` are shuffled; the limit does not affect the ids. Empty texts
    produce no ids. Rows with a null or duplicate ``doc_id`` each still produce one output row.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def split_texts(texts: pa.Array) -> pa.Array:
        leaves = [_split_recursively(text, leaf_chars) for text in texts.to_pylist()]
        return pa.array(leaves, pa.list_(pa.string()))

    def merge_document(leaves: pa.Table) -> pa.Table:
        sorted_leaves = [
            np.frombuffer(ids, ID_TYPE)
            for ids in as_bytes(leaves.sort_by("leaf")["ids"])
        ]
        ids = pa.array([_merge_leaves(broadcast_vocab.value, sorted_leaves).tobytes()])
        return leaves.select(["doc_id", "copies"])[:1].append_column("ids", ids)

    docs = select_id_and_text(docs)
    is_long = length("text") > leaf_chars
    leaf = posexplode(map_texts("text", split_texts, "array<string>")).alias(
        "leaf", "text"
    )
    leaves_df = (
        docs.filter(is_long)
        .withColumn("digest", xxhash64("text"))
        .select("doc_id", "digest", leaf)
        .groupBy("doc_id", "digest", "leaf", "text")
        .agg(count("*").alias("copies"))
    )
    merged_df = (
        _encode_column(leaves_df, broadcast_vocab)
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_document, "doc_id long, copies long, ids binary")
        .select("doc_id", "ids", explode(sequence(lit(1), "copies")))
    )
    return _encode_column(docs.filter(~is_long), broadcast_vocab).union(
        merged_df.select("doc_id", "ids")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed ids, including added tokens. Null maps to "" and invalid UTF-8 to U+FFFD."""

    def decode_batch(packed: pa.Array) -> pa.Array:
        texts = []
        for rows in (
            RaggedArray.from_binary(batch, ID_TYPE) for batch in slice_texts(packed)
        ):
            tokens = vocabulary.spell(rows.values)
            text_bytes = RaggedArray(
                tokens.values, tokens.offsets[rows.offsets]
            ).to_binary()
            texts += [text.decode(errors="replace") for text in as_bytes(text_bytes)]
        return pa.array(texts, pa.string())

    return arrow_udf(decode_batch, "string")(coalesce(ids, lit(b"")))
