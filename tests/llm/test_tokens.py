"""Test the text encoder and the byte-level BPE encoder against the ``tokenizers`` library."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotflow.llm import byte_bpe
from slotflow.llm.merges import WordCache
from slotflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import TokenizedTexts
from slotflow.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    unpack_ids,
)

FRAGMENTS = [
    *" \n\t\u00a0\u2003'.!|<=-aAsS1éßİ日🙂\u0301\u0338",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.builds(
        str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])
    )
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_text_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    def assert_matches_reference(texts):
        actual = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [actual[i].tolist() for i in range(len(texts))] == expected

    assert_matches_reference([text or "" for _, text in make_edge_case_rows()])
    assert_matches_reference([f"a{chr(code)}b {chr(code)}" for code in range(0x250)])
    settings(deadline=None)(
        given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text()))(assert_matches_reference)
    )()


def test_short_texts_match_reference_regardless_of_adjacent_rows(vocabulary):
    fragments = [*" \n\t\u00a0\u2009\x1ca.1<é\u0558", "'s", "<|endoftext|>"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)]
    actual = vocabulary.encode(pa.array(texts))
    assert [actual[i].tolist() for i in range(len(texts))] == get_reference_token_ids(
        BYTE_TOKENIZER, texts
    )


def test_concatenate_matches_full_text_encoding_at_any_split_point(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))

    @settings(deadline=None, max_examples=300)
    @given(EDGE_CASE_TEXT_STRATEGY, st.floats(0, 1))
    def assert_matches_reference(text, split_fraction):
        split_index = round(split_fraction * len(text))
        encoded_parts = vocabulary.encode(
            pa.array([text[:split_index], text[split_index:]])
        )
        assert (
            vocabulary.concatenate(encoded_parts[0], encoded_parts[1]).tolist()
            == tokenizer.encode(text).ids
        )

    assert_matches_reference()


def test_concatenate_expands_window_to_cover_repeated_character_run(vocabulary):
    left = "word " * 200 + "a"
    right = "a" * 5_000 + " word" * 200
    encoded_parts = vocabulary.encode(pa.array([left, right]))
    (expected,) = get_reference_token_ids(BYTE_TOKENIZER, [left + right])
    assert (
        vocabulary.concatenate(encoded_parts[0], encoded_parts[1]).tolist() == expected
    )


@pytest.mark.parametrize("leaf_chars", [5, 3_000])
def test_tree_encoding_round_trip_preserves_text(spark, vocabulary, leaf_chars):
    long_word = "".join(random.Random(1).choices("abcdeé日", k=4 * leaf_chars))
    rows = [
        *make_edge_case_rows(),
        (50, long_word),
        (50, long_word),
        (None, "".join(EDGE_CASE_TEXTS[1:])),
    ]
    rows = [(i, text or "") for i, text in rows if len(text or "") < 100 * leaf_chars]
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, [*rows, (60, None)]), vocabulary, leaf_chars
    )
    actual = encoded_df.withColumn("text", byte_bpe.decode("ids", vocabulary)).collect()
    reference_ids = get_reference_token_ids(BYTE_TOKENIZER, (text for _, text in rows))
    expected = Counter(
        [*((*row, tuple(ids)) for row, ids in zip(rows, reference_ids)), (60, "", ())]
    )
    assert (
        Counter((r.doc_id, r.text, tuple(unpack_ids(r.ids))) for r in actual)
        == expected
    )


def test_decode_replaces_invalid_utf8_like_reference_tokenizer(spark, vocabulary):
    ids = get_reference_token_ids(BYTE_TOKENIZER, ["a 🙂"])[0][:-1]
    encoded_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary"
    )
    decoded = [
        text
        for (text,) in encoded_df.select(byte_bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).decode(ids),
        "",
    ]
    assert byte_bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))


def test_encoder_ignores_tokenizer_truncation_and_padding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    (tmp_path / "cut.json").write_text(tokenizer.to_str(), encoding="utf-8")
    actual = TextEncoder(str(tmp_path / "cut.json")).encode(
        pa.array(["one two three"]), end_id=0
    )
    assert actual.lengths.tolist() == [4]


def test_word_cache_is_cleared_when_full():
    cache_misses = []

    def encode_words(words):
        cache_misses.append(words.to_pylist())
        return RaggedArray.from_binary(words, np.uint8)

    cache = WordCache(np.uint8, max_bytes=40)
    for text in ("a b a", "b c", "c"):
        assert (
            cache.encode(TokenizedTexts.of(pa.array([text])), encode_words)[0]
            .tobytes()
            .decode()
            == text[::2]
        )
    assert cache_misses == [["a", "b"], ["c"], ["c"]]
