"""Test the production settings and the end-to-end pipeline on the sample tables."""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from slotflow.llm import queries
from tests.builders import tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.llm.test_simhash import reference_groups, smallest_id

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def data_dir(folders):
    return folders["medium"]


@pytest.fixture(scope="module")
def docs(data_dir):
    return load_labelled_documents(data_dir)


def load_labelled_documents(data_dir):
    tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return pd.merge(*tables, how="left").set_index("doc_id").sort_index()


def to_pandas_by_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


def pack_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def get_fold_mask(doc_ids, fold):
    return [zlib.crc32(str(i).encode()) % 5 == fold for i in doc_ids]


def test_language_model_trains_on_four_of_five_folds(spark, data_dir, docs):
    actual = to_pandas_by_id(queries.code_lengths(spark, data_dir))
    assert actual.held_out.tolist() == get_fold_mask(docs.index, 1)
    assert (actual.train_tokens == actual.n_tokens[~actual.held_out].sum()).all()
    assert actual.bits_per_byte[actual.held_out].median() < 3


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_reach_90_percent_recall_on_held_out_documents(spark, query, label):
    largest_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = load_labelled_documents(largest_data_dir)
    actual = to_pandas_by_id(query(spark, largest_data_dir))
    assert actual.held_out.tolist() == get_fold_mask(docs.index, 0)
    for value in (0, 1):
        assert (
            actual.predicted[actual.held_out & (docs[label] == value)] == value
        ).mean() >= 0.9


def test_token_files_contain_entire_corpus(spark, data_dir, docs):
    actual = to_pandas_by_id(queries.token_file_contents(spark, data_dir))
    expected_ids = [
        [*ids, 1] for ids in get_reference_token_ids(queries.WORD_TOKENIZER, docs.text)
    ]
    assert actual.ids_crc32.tolist() == [
        zlib.crc32(pack_ids(ids)) for ids in expected_ids
    ]
    assert (actual.start + actual.n_tokens).tolist() == list(
        itertools.accumulate(map(len, expected_ids))
    )


def test_bpe_digests_match_reference_tokenizer(spark, data_dir, docs):
    expected = [
        [
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), text.encode())
            ),
        ]
        for ids, text in zip(
            get_reference_token_ids(queries.BYTE_TOKENIZER, docs.text), docs.text
        )
    ]
    assert (
        to_pandas_by_id(queries.bpe_round_trip(spark, data_dir)).values.tolist()
        == expected
    )


def test_article_extraction_strips_markup_and_footers(spark, data_dir):
    actual = queries.page_articles(spark, data_dir).toPandas()
    assert actual.n_chars.equals(actual.text.str.len()) and actual.n_chars.min() > 0
    assert not actual.text.str.contains("<|©|track\\(").any()


def test_near_duplicate_groups_match_brute_force(spark, data_dir, docs):
    groups = reference_groups(docs.text.items())
    expected = [
        (i, f"{fingerprint:016x}", smallest_id(group))
        for group in groups
        for i, fingerprint in group
    ]
    assert tuples(queries.near_duplicate_groups(spark, data_dir)) == sorted(expected)


def test_exact_search_matches_reference_sql(spark, data_dir):
    result_df = queries.highest_inner_products(spark, data_dir)
    assert_matches_sql(result_df, queries.HIGHEST_INNER_PRODUCTS_SQL, data_dir)


def test_approximate_search_reaches_90_percent_recall(spark, data_dir):
    embeddings = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = np.stack(embeddings).astype(float)
    scores = pd.DataFrame(matrix @ matrix.T, embeddings.index, embeddings.index)
    query_ids = embeddings.index[embeddings.index % 20 == 0]
    expected = {(q, i) for q in query_ids for i in scores[q].drop(q).nlargest(20).index}
    matches = queries.approximate_neighbours(spark, data_dir).collect()
    actual = {(match.query_id, match.vec_id) for match in matches}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_packs_deduplicated_clean_documents(spark, data_dir, docs):
    chunks_by_doc = to_pandas_by_id(
        corpus_pipeline.run(spark, data_dir).drop("ids")
    ).groupby("doc_id")
    assert chunks_by_doc.length.sum().equals(chunks_by_doc.doc_tokens.first())
    packed_docs = docs.loc[list(chunks_by_doc.groups)]
    assert packed_docs.text.is_unique and (packed_docs.quality == 0).sum() == 0
    assert (packed_docs.toxic == 1).sum() <= 0.1 * (docs.toxic == 1).sum()
    clean_docs = docs[(docs.quality == 1) & (docs.toxic == 0)]
    assert clean_docs.text.isin(packed_docs.text).mean() > 0.9


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folders, name, stage):
    input_df = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, input_df, folders["small"])
    if name == "packing":
        assert result_df.where("start = 0").count() == len(make_edge_case_rows())
    else:
        assert result_df.dtypes == input_df.dtypes and set(result_df.collect()) <= set(
            input_df.collect()
        )
    assert stage(spark, make_documents_df(spark, []), folders["small"]).collect() == []
