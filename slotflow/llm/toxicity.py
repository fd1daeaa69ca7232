"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

A term is a word or phrase; a trailing ``*`` makes it a prefix match. When matches start at the same
position only the longest counts, and matches inside an exception phrase are ignored. A term with n
matches has evidence ``(1 + ln n) / sqrt(1 + words / 100)``. A text's score is
``1 - exp(-sum(weight * evidence))``, the probability that at least one of its terms makes it toxic.
"""

import heapq
import itertools
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    when,
)

from slotflow.llm import folds
from slotflow.llm.folding import TextNormalizer
from slotflow.llm.texts import TokenizedTexts, map_texts, slice_batches, slice_texts
from slotflow.sources.scratch import materialize

# Common English insults used to seed every lexicon.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dimwit",
    "dumbass",
    "fuck*",
    "idiot*",
    "imbecile",
    "jackass",
    "kill yourself",
    "loser",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
)

# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot light",
    "idiot proof",
    "keep it simple stupid",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag*",
    "trash bin",
    "trash can",
    "trash cans",
)

THRESHOLD = 0.5

_REFERENCE_WORDS = 100
_STEM_LETTERS = (5, 7)
_SKETCH_HASHES = 4
_FOLD_SLICE_BYTES = 256 * 1024

# Prior odds that a word is abusive, and the fraction of such a word's uses that are in toxic texts.
_PRIOR_ODDS = 1e-3
_ABUSIVE_USES = 0.95

# L1 penalty, in log-likelihood per unit of weight, which keeps all fitted weights finite.
_WEIGHT_PENALTY = 0.5
_FIT_STEPS = 400


class _Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self.folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        phrases = [*terms, *exceptions]
        term_ids = itertools.chain(range(len(terms)), itertools.repeat(None))
        for term_id, term, pattern in zip(term_ids, phrases, self.folder.fold(phrases)):
            if stripped := pattern.strip():
                pattern = pattern.rstrip() if term.endswith("*") else pattern
                self._automaton.add_word(
                    pattern, (term_id, len(pattern) - 2, len(stripped))
                )
        self._automaton.make_automaton()

    def evidence(self, normalized_text: str) -> dict[int, float]:
        """Return the evidence for each term matched in `normalized_text`, keyed by term index."""
        longest_matches, excluded_positions = {}, set()
        for end, (term_id, lookback, length) in (
            self._automaton.iter(normalized_text) if self._automaton else ()
        ):
            span = range(end - lookback, end - lookback + length)
            if term_id is None:
                excluded_positions.update(span)
            else:
                longest_matches[span.start] = term_id, span
        counts = Counter(
            index
            for index, span in longest_matches.values()
            if not excluded_positions.issuperset(span)
        )
        length_norm = math.sqrt(1 + (normalized_text.count(" ") - 1) / _REFERENCE_WORDS)
        return {
            term_id: (1 + math.log(count)) / length_norm
            for term_id, count in counts.items()
        }


def _normalize_texts(normalizer: TextNormalizer, texts: pa.Array) -> Iterator[str]:
    for text_slice in slice_texts(texts, _FOLD_SLICE_BYTES):
        yield from normalizer.fold(text_slice.to_pylist())


@dataclass(frozen=True)
class Lexicon:
    """Terms with non-negative weights, and exception phrases inside which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS

    def score(self, text: Column | str) -> Column:
        """Score the toxicity of the whole text from 0 to 1. A null or empty text scores 0."""
        terms = list(self.weights)
        weights = list(self.weights.values())

        def compute_scores(texts: pa.Array) -> pa.Array:
            matcher = _Matcher(terms, self.exceptions)
            evidence = map(matcher.evidence, _normalize_texts(matcher.folder, texts))
            totals = [
                sum(weights[term_id] * value for term_id, value in matches.items())
                for matches in evidence
            ]
            return pa.array(-np.expm1(-np.array(totals, float)))

        return map_texts(text, compute_scores, "double")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Empty texts and duplicates are kept."""
    return docs.filter(lexicon.score("text") < threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample and return ``label`` and normalized ``text``.

    Without this, every word of a frequently reposted toxic text would look abusive. Texts are
    near-duplicates if the bottom-k MinHash sketches of their word trigrams share two hashes.
    """

    def normalize_and_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in slice_batches(batches):
            normalized, signatures = (
                list(_normalize_texts(normalizer, batch["text"])),
                [],
            )
            for words in (text.encode().split(b" ") for text in normalized):
                trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
                min_hashes = heapq.nsmallest(
                    _SKETCH_HASHES, set(map(zlib.crc32, trigrams))
                )
                signatures.append(
                    [a << 31 ^ b for a, b in itertools.combinations(min_hashes, 2)]
                )
            with_signatures = batch.append_column(
                "signatures", pa.array(signatures, pa.list_(pa.int64()))
            )
            yield with_signatures.drop_columns("text").append_column(
                "text", pa.array(normalized)
            )

    schema = "doc_id long, label int, signatures array<long>, text string"
    with_signatures = materialize(
        examples.mapInArrow(normalize_and_sketch, schema).dropDuplicates(["doc_id"])
    )
    doc_signatures = with_signatures.select(
        "doc_id", "label", explode("signatures").alias("signature")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "signature"))
    duplicate_ids = (
        doc_signatures.withColumn("first", min_doc_id)
        .filter("doc_id > first")
        .select("doc_id")
        .distinct()
    )
    deduplicated = with_signatures.join(
        broadcast(materialize(duplicate_ids)), "doc_id", "left_anti"
    )
    return deduplicated.select("label", "text")


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top words and stems that are more likely abusive than not, with probabilities."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                words = TokenizedTexts.of(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                doc_freqs = np.bincount(words.by_text.tally()[0].values)
                columns = [words.vocabulary, np.full(len(doc_freqs), label), doc_freqs]
                yield pa.record_batch(columns, ["word", "label", "uses"])

    chars_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    if len(chars_by_label) < 2:
        return {}
    p_toxic = chars_by_label[1] / (chars_by_label[0] + chars_by_label[1])
    p_toxic_given_abusive = 1 - (1 - _ABUSIVE_USES) * (1 - p_toxic)
    log_likelihood_ratio = when(
        col("label") == 1, math.log(p_toxic_given_abusive / p_toxic)
    )
    log_likelihood_ratio = log_likelihood_ratio.otherwise(math.log(1 - _ABUSIVE_USES))
    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LETTERS
    )
    top_terms = (
        examples.mapInArrow(count_doc_freqs, "word string, label long, uses long")
        .withColumn("term", explode(array("word", *map(expr, stem_exprs))))
        .dropna()
        .groupBy("term")
        .agg(
            (F.sum(log_likelihood_ratio * col("uses")) + math.log(_PRIOR_ODDS)).alias(
                "log_odds"
            )
        )
        .filter("log_odds > 0")
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
    )
    return {
        term: 1 / (1 + math.exp(-log_odds)) for term, log_odds in top_terms.collect()
    }


def _compute_term_evidence(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return ``label`` and ``found``, a map from each matched term's index to its evidence."""

    def compute_evidence(texts: pa.Array) -> pa.Array:
        evidence = map(_Matcher(terms, exceptions).evidence, texts.to_pylist())
        return pa.array(
            [list(matches.items()) for matches in evidence],
            pa.map_(pa.int32(), pa.float64()),
        )

    return examples.select(
        "label", map_texts("text", compute_evidence, "map<int, double>").alias("found")
    )


def _fit_weights(
    priors: np.ndarray,
    toxic_evidence: list[dict[int, float]],
    clean_evidence: np.ndarray,
) -> np.ndarray:
    """Fit the most likely term weights by expectation-maximization.

    Responsibility for each toxic text is split among its terms. Clean texts affect the likelihood
    only through each term's total evidence, so they need not be collected. A term's prior acts as
    a fractional pseudo-count of toxic texts containing only that term.
    """
    text_indices = np.repeat(
        np.arange(len(toxic_evidence)), [len(matches) for matches in toxic_evidence]
    )
    term_ids = np.array(
        [term_id for matches in toxic_evidence for term_id in matches], int
    )
    evidence = np.array(
        [value for matches in toxic_evidence for value in matches.values()]
    )
    denominator = (
        np.bincount(term_ids, evidence, len(priors))
        + priors
        + clean_evidence
        + _WEIGHT_PENALTY
    )
    weights = np.ones(len(denominator))
    for _ in range(_FIT_STEPS):
        scores = -np.expm1(-np.bincount(text_indices, weights[term_ids] * evidence))
        scaled_evidence = np.bincount(
            term_ids, evidence / scores[text_indices], len(denominator)
        )
        weights *= (scaled_evidence - priors / np.expm1(-weights)) / denominator
    return weights


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    seed_terms: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = 16_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn terms and weights, in any language, from the documents labeled 0 or 1 in `labels`.

    Trains on a sample of at most `max_examples` documents per label, reweighted to the original
    class balance, and adds at most `max_terms` terms to the seeds. Null labels and ids are ignored,
    and duplicate examples count once. If either class is missing, only the seed terms are used.
    """
    labels = materialize(folds.clean_labels(labels, column))
    label_counts = dict(labels.groupBy("label").count().collect())
    clean_weight = max(label_counts.get(0, 0), max_examples) / max(
        label_counts.get(1, 0), max_examples
    )
    clean_sample, toxic_sample = (
        folds.draw(labels.filter(col("label") == k), max_examples) for k in (0, 1)
    )
    examples = _deduplicate_examples(
        folds.join_texts(clean_sample.union(toxic_sample), docs)
    )

    priors = _find_candidate_terms(examples, max_terms) | dict.fromkeys(seed_terms, 1.0)
    terms = list(priors)
    evidence = _compute_term_evidence(examples, terms, exceptions)
    # With a plain explode, Spark would evaluate the UDF again to filter out empty maps. That starts
    # a second Python worker per task, which stays alive and holds memory through all later jobs.
    matches = (
        evidence.filter("label = 0").select(explode_outer("found")).dropna(subset="key")
    )
    clean_totals = matches.groupBy("key").sum("value")
    clean_evidence = np.zeros(len(terms))
    for term_id, total in clean_totals.collect():
        clean_evidence[term_id] = clean_weight * total
    toxic_evidence = [row.found for row in evidence.filter("label = 1").collect()]

    weights = _fit_weights(
        np.array(list(priors.values())), toxic_evidence, clean_evidence
    ).tolist()
    return Lexicon(dict(zip(terms, weights)), exceptions)
