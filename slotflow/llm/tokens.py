"""Encode texts using a ``tokenizers`` definition file, encoding each distinct word only once."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotflow.llm.merges import Merges, WordCache
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import TokenizedTexts

# The dtype of token ids in the binary ``ids`` columns that operators return.
ID_TYPE = np.dtype("<u4")

# The pipeline of a tokenizer that lowercases, drops whitespace and encodes words independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches words of Latin-1 letters, which the pipeline above only lowercases.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_wordwise(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and Merges.suffice_for(config["model"])
        and all(
            t["content"].startswith("<") and len(t["content"].split()) == 1
            for t in added_tokens
        )
    )


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers``, without special tokens, truncation or padding.

    If the tokenizer handles words independently, only cache misses are encoded, and plain words
    skip the library's expensive normalization and pre-tokenization. Other tokenizers fall back to
    encoding whole texts. The file is read once, on construction; broadcast the encoder to use it.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            np.dtype("<u2") if self._tokenizer.get_vocab_size() < 2**16 else ID_TYPE
        )
        self._cache = WordCache(self.id_type)
        is_wordwise = _is_wordwise(config)
        self._merges = Merges(config["model"], self.id_type) if is_wordwise else None
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        punctuation = set(string.punctuation) - set(added_token_chars)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._is_alphanumeric = np.array(
            [bytes([byte]).isalnum() for byte in range(256)]
        )

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words, separating trailing punctuation to shrink the vocabulary."""
        text_bytes = RaggedArray.from_binary(texts, np.uint8)
        punct_indices = np.flatnonzero(
            np.frombuffer(text_bytes.values.tobytes().translate(self._is_mark), bool)
        )
        split_points = punct_indices[
            self._is_alphanumeric[text_bytes.values[punct_indices - 1]]
        ]
        offsets = text_bytes.offsets + np.searchsorted(split_points, text_bytes.offsets)
        return TokenizedTexts.of(
            RaggedArray(
                np.insert(text_bytes.values, split_points, ord(" ")), offsets
            ).to_binary()
        )

    def encode(
        self, texts: pa.Array, end_id: int, words: TokenizedTexts | None = None
    ) -> RaggedArray:
        """Encode each text and append `end_id`. Pass precomputed `words` to avoid re-splitting."""
        if self._merges:
            ids = self._cache.encode(words or self.words(texts), self._encode_words)
        else:
            ids = self._ask_library(texts)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain_ids = self._merges.encode(pc.if_else(is_plain, pc.utf8_lower(words), ""))
        fallback_ids = self._ask_library(words.filter(pc.invert(is_plain)))
        packed = pc.replace_with_mask(
            plain_ids.to_binary(), pc.invert(is_plain), fallback_ids.to_binary()
        )
        return RaggedArray.from_binary(packed, self.id_type)

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        packed = [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]
        return RaggedArray.from_binary(
            pa.array(packed, pa.large_binary()), self.id_type
        )
