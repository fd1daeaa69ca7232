"""Store token ids as fixed-length sequences in Arrow stream files that loaders can memory-map.

A dataset is a directory of ``.arrows`` files and a Parquet ``manifest``. Each row of a file is one
sequence:

* ``input_ids``: a fixed-size list of the narrowest unsigned type that fits the vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of a file;
* ``doc_ids`` and ``doc_offsets``: the documents that start in this sequence and their offsets.

The manifest orders the files and stores the byte offset of every record batch, so any sequence can
be read with one seek. It is written last, and only the files it lists belong to the dataset. Each
task attempt writes unique file names, so failed or speculative attempts cannot corrupt the output.
"""

import bisect
import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotflow.llm.ragged import RaggedArray
from slotflow.llm.sharing import broadcast_with_code
from slotflow.llm.texts import select_id_and_text, slice_batches
from slotflow.llm.tokens import ID_TYPE, TextEncoder

DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long, ids binary"

_FILE_COLUMNS = (
    "task long, part long, file string, n_tokens long, n_sequences long, batch_sequences long,"
    " batch_offsets array<long>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. A file rolls over after the text slice that reaches `file_tokens`."""

    sequence_length: int = 2048
    batch_sequences: int = 512
    file_tokens: int = 2**28
    pad_id: int = 0


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI: Spark may resolve a bare path remotely, but Arrow never does."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and path, memory-mapping local files."""
    scheme, _, rest = path.partition(":")
    filesystem, path = fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path


class _FileWriter:
    """Streams documents to one file, buffering only the ids that do not yet fill a batch."""

    def __init__(self, sink: pa.NativeFile, layout: TokenFileLayout, id_type: np.dtype):
        self._sink, self._layout = sink, layout
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_type), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self.batch_offsets = [self._schema.serialize().size]
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: RaggedArray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, ids.offsets[:-1] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids.values])
        self.n_tokens += len(ids.values)
        batch_tokens = self._layout.sequence_length * self._layout.batch_sequences
        while len(self._ids) >= batch_tokens:
            self._write_batch(batch_tokens)

    def finish(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        pad_id = self._layout.pad_id
        ids = np.pad(
            self._ids[:n_tokens], (0, -n_tokens % seq_len), constant_values=pad_id
        )
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, seq_len)
        )
        n_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, seq_len),
            pa.FixedSizeListArray.from_arrays(np.arange(len(ids)) < n_tokens, seq_len),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                list_offsets, (self._starts[:n_docs] % seq_len).astype(np.int32)
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self.batch_offsets.append(self._sink.tell())
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_tokens


def write_tokens(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending ``doc_id`` order.

    `dataset_dir` must be accessible from all executors and must not already contain a dataset.
    An empty text produces only `end_id`, and a long text spans as many sequences as it needs.
    Null ids sort first, rows with the same id are ordered by text, and duplicate rows are
    preserved. Empty input produces a manifest with no files.
    """
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer_path))
    uri = _qualify_path(docs.sparkSession, dataset_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        pending = slice_batches(batches)
        for file_index, first_batch in enumerate(pending):
            file_name = (
                f"part-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.arrows"
            )
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{file_name}") as sink:
                writer = _FileWriter(sink, layout, encoder.value.id_type)
                for batch in itertools.chain([first_batch], pending):
                    writer.add(
                        batch["doc_id"], encoder.value.encode(batch["text"], end_id)
                    )
                    if writer.n_tokens >= layout.file_tokens:
                        break
                writer.finish()
            entry = {
                "task": partition_id,
                "part": file_index,
                "file": file_name,
                "n_tokens": writer.n_tokens,
                "n_sequences": -(-writer.n_tokens // layout.sequence_length),
                "batch_sequences": layout.batch_sequences,
                "batch_offsets": writer.batch_offsets,
            }
            yield pa.RecordBatch.from_pylist([entry])

    files = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_files, _FILE_COLUMNS)
    )
    # An unpartitioned window is safe here: its input has one row per file, not per document.
    cumulative_window = Window.orderBy("task", "part")
    manifest = files.withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - col("n_sequences"),
        }
    )
    manifest.drop("task", "part").write.parquet(f"{dataset_dir}/manifest")


def _iter_documents(
    stream: pa.RecordBatchReader, first_token: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in one file, buffering the last one seen until its end is known."""

    def build_batch(n_docs: int) -> pa.RecordBatch:
        offsets = np.append(starts, len(ids))[: n_docs + 1]
        doc_tokens = RaggedArray(ids[: offsets[-1]], offsets)
        packed = doc_tokens.to_binary().cast(pa.binary())
        columns = [
            doc_ids[:n_docs],
            first_token + starts[:n_docs],
            doc_tokens.lengths,
            packed,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    ids, doc_ids, starts = (
        np.empty(0, ID_TYPE),
        pa.array([], pa.int64()),
        np.empty(0, np.int64),
    )
    for batch in stream:
        offsets, seq_len = batch["doc_offsets"], batch["input_ids"].type.list_size
        batch_starts = (
            offsets.value_parent_indices().to_numpy() * seq_len
            + offsets.flatten().to_numpy()
        )
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        starts = np.concatenate([starts, batch_starts + len(ids)])
        ids = np.concatenate([ids, unpadded.to_numpy()])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield build_batch(len(starts) - 1)
        first_token += starts[-1]
        ids, doc_ids, starts = ids[starts[-1] :], doc_ids[-1:], np.zeros(1, np.int64)
    yield build_batch(1)


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset with the `DOCUMENT_COLUMNS` schema, one record batch at a time.

    ``start`` is the token count of all earlier documents; ``ids`` are little-endian 32-bit integers.
    """
    uri = _qualify_path(spark, dataset_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _iter_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    files = spark.read.parquet(f"{dataset_dir}/manifest").select("file", "first_token")
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "first_token")
    return partitioned_files.mapInArrow(read_files, DOCUMENT_COLUMNS)


class SequenceDataset:
    """Random-access dataset reader for training processes. Does not require a Spark session."""

    def __init__(self, dataset_dir: str):
        self._system, self._root = _resolve_filesystem(dataset_dir)
        manifest = pq.read_table(f"{self._root}/manifest", filesystem=self._system)
        self._files = manifest.sort_by("first_sequence").to_pylist()
        self._ends = list(
            itertools.accumulate(entry["n_sequences"] for entry in self._files)
        )

    def __len__(self) -> int:
        return self._ends[-1] if self._ends else 0

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's ids and attention mask, as memory-mapped views for local files."""
        index = range(len(self))[index]
        entry = self._files[bisect.bisect_right(self._ends, index)]
        batch_index, row_index = divmod(
            index - entry["first_sequence"], entry["batch_sequences"]
        )
        with self._system.open_input_file(f"{self._root}/{entry['file']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )
