"""Test the context tree against a sequential coder and the unigram baseline against token counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from slotflow.llm import language_model
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def normalize_text(text):
    return b" ".join(tokenize(text)[:-1]) + b"\n"


class SequentialCoder:
    """Reference context-tree weighting (CTW) coder that updates one tree path per bit, as published."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def read(self, text, learn):
        context, log_prob = b"\n" * self.depth, 0.0
        for byte in normalize_text(text):
            bits = f"{byte:08b}"
            log_prob += sum(
                self.step(context, bits[:i], int(bits[i]), learn) for i in range(8)
            )
            context = (context + bytes([byte]))[1:]
        return log_prob / math.log(10)

    def step(self, context, prefix, bit, learn):
        delta = 0.0
        for offset in range(self.depth + 1):
            counts, log_estimate, log_children, log_weighted = self.nodes[
                context[offset:], prefix
            ]
            log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children += delta
            log_updated = (
                np.logaddexp(log_estimate, log_children) - math.log(2)
                if offset
                else log_estimate
            )
            delta = log_updated - log_weighted
            if learn:
                counts = (counts[0] + 1 - bit, counts[1] + bit)
                self.nodes[context[offset:], prefix] = (
                    counts,
                    log_estimate,
                    log_children,
                    log_updated,
                )
        return delta


@pytest.mark.parametrize("depth", [0, 4])
def test_scores_match_sequential_coder(spark, depth):
    rows = [(i, text) for i, text in make_edge_case_rows() if len(text or "") < 1_000]
    train_rows = rows[::2]
    coder = SequentialCoder(depth)
    for _, text in train_rows:
        coder.read(text, learn=True)
    model = language_model.train(make_documents_df(spark, train_rows), depth)
    actual = language_model.score(
        make_documents_df(spark, rows), model, block_bytes=1_500
    ).collect()
    expected = sorted(
        (str(i), len(normalize_text(text)), coder.read(text, learn=False))
        for i, text in rows
    )
    actual = sorted((str(row.doc_id), row.n_bytes, row.score) for row in actual)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], 1e-8
    )


def test_baseline_matches_unigram_counts_and_context_tree_favours_in_domain_text(spark):
    train_rows = make_edge_case_rows()
    texts_by_id = dict(train_rows) | {
        100: generate_text(100, 300),
        101: generate_text(100, 300)[::-1],
    }
    model = language_model.train(make_documents_df(spark, train_rows), depth=2)
    scored_rows = language_model.score(
        make_documents_df(spark, texts_by_id.items()), model
    ).collect()
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (model.n_tokens, len(scored_rows)) == (counts.total(), len(texts_by_id))
    for row in scored_rows:
        token_freqs = [counts[token] for token in tokenize(texts_by_id[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_freqs)
        )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert bits_per_byte[100] < 2.5 and bits_per_byte[101] > 5


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = language_model.train(make_documents_df(spark, []), depth=1)
    (row,) = language_model.score(
        make_documents_df(spark, [(1, "ab c")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert language_model.score(make_documents_df(spark, []), model).collect() == []
