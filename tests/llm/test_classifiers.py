"""Tests for the toxicity and quality classifiers on held-out rows. All examples are synthetic."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from slotflow.llm import quality, toxicity
from slotflow.llm.folding import TextNormalizer
from slotflow.llm.texts import map_texts
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")

EDGE_CASE_LABELS = [(None, 1), (0, None), (2, 7), (10_000, 1)]


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def labels(spark, rows, label_column):
    return spark.createDataFrame(rows, f"doc_id long, {label_column} int").coalesce(1)


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "!d!ot!!!",
        "ídïót",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200bio\u0301t",
        "𝐢𝐝𝐢𝐨𝐭$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    normalized = TextNormalizer().fold([f"an\n({disguise}),x", "", "1337 $5"])
    assert normalized == [" an idiot x ", " ", " 1337 5 "]


def test_lexicon_scores_reflect_weights_length_and_exceptions(spark):
    lexicon = toxicity.Lexicon(
        {"trash": 2.0, "dolt*": 1.0, "go away": 3.0}, ["trash can"]
    )

    def compute_score(weight, num_words):
        return 1 - math.exp(-weight / math.sqrt(1 + num_words / 100))

    expected = {
        None: 0,
        "": 0,
        "You TR4$H!": compute_score(2, 2),
        "trash trash": compute_score(2 * (1 + math.log(2)), 2),
        "the trash-can, trashy untrash": 0,
        "trash trash can": compute_score(2, 3),
        "dolts, go\naway": compute_score(4, 3),
        "word " * 99_999 + "trash": compute_score(2, 100_000),
    }
    assert score_texts(spark, lexicon, expected) == pytest.approx(
        list(expected.values())
    )
    assert score_texts(spark, toxicity.Lexicon({}, []), ["trash"]) == [0]


def test_learned_lexicon_detects_new_insults_despite_near_duplicates(spark):
    rng = random.Random(1)
    insults = ["zorg", "quaxy", "fwip", "ghazz"]

    def add_insults(text):
        return f"{rng.choice(insults)} {text} {rng.choice(insults)}"

    texts = [
        add_insults(generate_text(i, 80)) if i % 4 == 0 else generate_text(i, 80)
        for i in range(300)
    ]
    spam = generate_text(0, 80, "pe wa jo yi")
    rows = [
        *enumerate(texts[:200]),
        *((1_000 + i, f"zorg {spam} fwip {i}") for i in range(100)),
    ]
    label_rows = [(i, int(i % 4 == 0 or i >= 1_000)) for i, _ in rows]
    train_df = make_documents_df(spark, [*rows, (1, None), (None, "zorg")])
    lexicon = toxicity.learn_lexicon(
        train_df, labels(spark, label_rows + EDGE_CASE_LABELS, "toxic")
    )
    scores = score_texts(spark, lexicon, [*texts[200:], spam, "Z0RG, you qu4xy"])
    assert [score >= 0.5 for score in scores] == [
        *(i % 4 == 0 for i in range(100)),
        False,
        True,
    ]


def test_lexicon_falls_back_to_seed_terms_without_training_data(spark):
    lexicon = toxicity.learn_lexicon(
        make_documents_df(spark, []), labels(spark, [], "toxic")
    )
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), (70, "pond scum"), (71, "stupid scum")]
    )
    filtered_df = toxicity.drop_toxic(docs, lexicon)
    assert filtered_df.collect() == docs.filter("doc_id IS DISTINCT FROM 71").collect()


def test_text_statistics_match_hand_computed_values():
    (actual,) = quality.compute_text_statistics(pa.array(["Go go go!\n12 # #\n12 # #"]))
    ratios = [1 / 23, 4 / 23, 0, 1 / 23, 4 / 23, 1, 6 / 9, 5 / 9, 3 / 9, 2 / 9, 1 / 3]
    np.testing.assert_allclose(actual, [*np.sqrt(ratios), *np.log1p([9, 15 / 9, 3])])


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.04)


def test_isotonic_regression_pools_violators_by_weight():
    actual = quality.fit_isotonic(np.array([0, 1, 1, 0, 2]), np.array([1, 1, 3, 1, 2]))
    np.testing.assert_allclose(actual, [0, 0.4, 0.4, 0.4, 1])


def test_quality_model_rejects_held_out_low_quality_text(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: (text.split()[0] + " ") * 90,
    ]
    texts = [generate_text(i, 40 + i % 200) for i in range(400)]
    texts = [
        corruptions[i % 3](text) if i % 5 == 0 else text for i, text in enumerate(texts)
    ]
    labels_df = labels(
        spark, [(i, int(i % 5 > 0)) for i in range(300)] + EDGE_CASE_LABELS, "quality"
    )
    docs = make_documents_df(spark, [*enumerate(texts), (0, None), (1, texts[1])])
    model = quality.fit_quality_model(docs, labels_df)
    scores = score_texts(spark, model, texts[300:])
    assert [score >= quality.THRESHOLD for score in scores] == [
        i % 5 > 0 for i in range(100)
    ]
    edge_case_scores = score_texts(
        spark, model, [text for _, text in make_edge_case_rows()]
    )
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    long_and_duplicate_docs = make_documents_df(
        spark, [(1, generate_text(1, 50_000)), (2, texts[2]), (2, texts[2])]
    )
    assert (
        quality.drop_low_quality(long_and_duplicate_docs, model).collect()
        == long_and_duplicate_docs.collect()
    )


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 1)])
def test_quality_model_handles_empty_or_single_class_labels(spark, marks, expected):
    docs = make_documents_df(spark, [(i, generate_text(i, 20)) for i, _ in marks])
    model = quality.fit_quality_model(docs, labels(spark, marks, "quality"))
    assert score_texts(spark, model, ["some text", None]) == [expected, 0]


def test_learn_lexicon_uses_one_python_worker_per_task(spark, monkeypatch, tmp_path):
    def map_texts_spy(text, compute, return_type):
        def record_worker_and_compute(texts):
            (tmp_path / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
            return compute(texts)

        return map_texts(text, record_worker_and_compute, return_type)

    monkeypatch.setattr(toxicity, "map_texts", map_texts_spy)
    docs = make_documents_df(
        spark, [(i, generate_text(i, 30) + " stupid" * (i % 3)) for i in range(12)]
    )
    toxicity.learn_lexicon(
        docs, labels(spark, [(i, i % 2) for i in range(12)], "toxic")
    )
    task_ids = [marker_file.stem for marker_file in tmp_path.iterdir()]
    assert task_ids and len(task_ids) == len(set(task_ids))
