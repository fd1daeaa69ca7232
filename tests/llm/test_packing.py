"""Test that packing preserves all tokens, needs little padding and selects neighbours by BM25."""

import math
from collections import Counter, defaultdict

import pytest

from slotflow.llm import packing
from slotflow.llm.queries import WORD_TOKENIZER
from slotflow.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_ids,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def pack(spark, rows, **options):
    return packing.pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        **options,
    )


def collect_sorted(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


def test_packs_each_token_exactly_once_without_gaps(spark):
    rows = make_edge_case_rows()
    packed_df = pack(spark, rows, window=128, shard_bytes=8_000)
    rebuilt_docs, windows = [], defaultdict(list)
    for chunk in collect_sorted(packed_df):
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        token_ids, window = rebuilt_docs[-1][2], windows[chunk.sequence_id]
        assert (chunk.start, chunk.offset) == (len(token_ids), len(window))
        assert chunk.length == len(unpack_ids(chunk.ids)) > 0
        token_ids += unpack_ids(chunk.ids)
        window += unpack_ids(chunk.ids)
    reference_ids = get_reference_token_ids(WORD_TOKENIZER, (text for _, text in rows))
    expected = Counter(
        (i, len(token_ids) + 1, (*token_ids, 2))
        for (i, _), token_ids in zip(rows, reference_ids)
    )
    assert (
        Counter(
            (i, n_tokens, tuple(token_ids)) for i, n_tokens, token_ids in rebuilt_docs
        )
        == expected
    )

    shard_ids = {sequence_id >> 32 for sequence_id in windows}
    assert sum(len(window) != 128 for window in windows.values()) <= len(shard_ids) > 1
    padded = {
        r.sequence_id: unpack_ids(r.ids)
        for r in packing.build_sequences(packed_df, 128, 9).collect()
    }
    assert padded == {
        key: window + [9] * (128 - len(window)) for key, window in windows.items()
    }


def test_each_neighbour_is_best_unused_bm25_match_for_seed(spark):
    topics = ("ba de ki lo", "mu na re si", "tu vo xe zy")
    punctuation_table = str.maketrans("", "", ".,")
    texts = [
        generate_text(i, 20 + i % 7, topics[i % 3]).lower().translate(punctuation_table)
        for i in range(60)
    ]
    texts += [texts[0], texts[0]]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for counts in term_freqs for word in counts)
    avg_doc_length = sum(counts.total() for counts in term_freqs) / len(term_freqs)

    def bm25(seed_id, candidate_id):
        length_norm = 1.2 * (
            0.25 + 0.75 * term_freqs[candidate_id].total() / avg_doc_length
        )
        term_stats = (
            (doc_freqs[word], term_freqs[candidate_id][word])
            for word in term_freqs[seed_id]
        )
        return sum(
            math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for doc_freq, tf in term_stats
        )

    unused_ids = set(range(len(texts)))
    chunks = collect_sorted(pack(spark, enumerate(texts), window=256))
    for chunk in chunks:
        if chunk.offset == 0:
            seed_id = chunk.doc_id
        else:
            best_score = max(bm25(seed_id, candidate_id) for candidate_id in unused_ids)
            assert chunk.relevance == pytest.approx(best_score, 1e-5)
            assert bm25(seed_id, chunk.doc_id) == pytest.approx(best_score, 1e-5)
        unused_ids.discard(chunk.doc_id)
    assert [chunk.doc_id for chunk in chunks[:3]] == [0, 60, 61]


def test_large_duplicate_group_is_distributed_across_shards(spark):
    rows = [(i, generate_text(0 if i % 2 else i, 40)) for i in range(600)]
    chunks = pack(spark, rows, shard_bytes=40_000).filter("start = 0").collect()
    assert len(chunks) == 600
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 90


def test_handles_empty_texts_and_empty_input(spark):
    chunks = collect_sorted(pack(spark, [(2, ""), (1, None)]))
    assert [(c.doc_id, c.offset, unpack_ids(c.ids)) for c in chunks] == [
        (1, 0, [2]),
        (2, 1, [2]),
    ]
    assert pack(spark, []).collect() == []
