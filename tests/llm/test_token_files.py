"""Test that token files round-trip exactly through both Spark and a plain Arrow reader."""

import itertools
import shutil

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from slotflow.llm.queries import WORD_TOKENIZER
from slotflow.llm.token_files import (
    TokenFileLayout,
    SequenceDataset,
    read_documents,
    write_tokens,
)
from slotflow.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    unpack_ids,
)
from tests.plans import session_settings

LAYOUT = TokenFileLayout(
    sequence_length=64, batch_sequences=5, file_tokens=100, pad_id=9
)

# The multi-megabyte text ends a slice, forcing a file rollover. The quote encodes to the end token ID.
ROWS = [
    *make_edge_case_rows(),
    (15, "close " * 200),
    (15, "far" + " " * 5_000_000 + "apart"),
    (16, '"é'),
]


def write(spark, rows, output_dir):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_tokens(
        make_documents_df(spark, rows),
        f"file://{output_dir}",
        tokenizer_path,
        1,
        LAYOUT,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write(spark, ROWS, output_dir)
    shutil.copy(
        next(output_dir.glob("*.arrows")),
        output_dir / "part-000000-0000-lost-attempt.arrows",
    )
    return output_dir


@pytest.fixture(scope="module")
def expected():
    rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected_ids = [
        [*ids, 1]
        for ids in get_reference_token_ids(WORD_TOKENIZER, (text for _, text in rows))
    ]
    offsets = itertools.accumulate(map(len, expected_ids), initial=0)
    return [
        (offset, i, len(ids), ids)
        for offset, (i, _), ids in zip(offsets, rows, expected_ids)
    ]


def test_round_trip_preserves_document_order(spark, folder, expected):
    actual = read_documents(spark, str(folder)).collect()
    assert (
        sorted((r.start, r.doc_id, r.n_tokens, unpack_ids(r.ids)) for r in actual)
        == expected
    )
    assert list(folder.glob("part-*-0001-*.arrows"))


def test_sequences_support_zero_copy_random_access(folder, expected):
    sequences = SequenceDataset(str(folder))
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in reversed_sequences} == {(64, 64)}
    unpadded = [
        token
        for ids, mask in reversed_sequences[::-1]
        for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded == [token for *_, token_ids in expected for token in token_ids]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_files_are_standard_arrow_ipc_streams(folder):
    for path in folder.glob("*.arrows"):
        schema = pa.ipc.open_stream(pa.memory_map(str(path))).read_all().schema
        assert schema.types[:2] == [pa.list_(pa.uint16(), 64), pa.list_(pa.bool_(), 64)]


def test_write_fails_if_dataset_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, [(1, "new")], folder)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert len(SequenceDataset(str(tmp_path))) == 0
