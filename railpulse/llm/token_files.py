"""Writes token ids as Arrow files of equal-length sequences, and reads them back.

Documents lie in ascending doc_id order, one after the other, cut into
sequences of one length.  Each file is in the Arrow file format: fixed-size
lists of ids and of mask bits in record batches with a footer, so a reader can
map the file and take any sequence without copying or parsing what is before
it.  A third column says which documents begin in a sequence, and where.

Each task writes a file with a name of its own and reports it; only reported
files belong to the output, so a lost or repeated task leaves no double rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, stored
from railpulse.llm.tokens import text_encoder, tokenizer_file
from railpulse.storage import work_dir

FILES = "path string, first_doc long, n_tokens long, n_sequences long"
DOCUMENT_TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Sequences in a record batch.
BATCH_SEQUENCES = 256


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that Spark names, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def open_sequences(path: str) -> ipc.RecordBatchFileReader:
    """Opens a token file for random access; local files are mapped, not read."""
    system, name = _filesystem(path)
    local = isinstance(system, fs.LocalFileSystem)
    return ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


def sequence(reader: ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of an open file; the ids are a view of the file."""
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    row = number % BATCH_SEQUENCES
    ids, mask = batch.column("ids")[row].values, batch.column("mask")[row].values
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


class SequenceWriter:
    """Fills one token file with documents, one record batch at a time."""

    def __init__(self, path: str, length: int, dtype: np.dtype) -> None:
        kind = pa.from_numpy_dtype(dtype)
        begins = pa.struct([("doc_id", pa.int64()), ("position", pa.int32())])
        self.schema = pa.schema(
            [("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(begins))]
        )
        system, name = _filesystem(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.sink = system.open_output_stream(name)
        self.file = ipc.new_file(self.sink, self.schema)
        self.length, self.dtype = length, dtype
        self.held, self.n_held, self.begins = [], 0, []  # ids not written yet and the documents that begin in them
        self.n_tokens = self.n_sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.begins.append((doc_id, self.n_held))
        self.held.append(ids)
        self.n_held += len(ids)
        self.n_tokens += len(ids)
        if self.n_held >= BATCH_SEQUENCES * self.length:
            self._write(self.n_held // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, n_sequences: int) -> None:
        """Writes the first ``n_sequences`` sequences held, the last one padded if it is short."""
        size = n_sequences * self.length
        ids = np.concatenate(self.held)
        now, rest = ids[:size], ids[size:]
        mask = np.arange(size) < len(now)
        now = np.concatenate([now, np.zeros(size - len(now), self.dtype)])
        begins = [[] for _ in range(n_sequences)]
        for doc_id, place in self.begins:
            if place < size:
                begins[place // self.length].append({"doc_id": doc_id, "position": place % self.length})
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(now), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(begins, self.schema.field("documents").type),
        ]
        self.file.write_table(pa.table(columns, schema=self.schema), max_chunksize=BATCH_SEQUENCES)
        self.begins = [(d, place - size) for d, place in self.begins if place >= size]
        self.held, self.n_held, self.n_sequences = [rest], len(rest), self.n_sequences + n_sequences

    def close(self) -> None:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.file.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text) under ``folder``; returns one row per file.

    Each document is followed by ``end_id``.  A null text is empty; a null
    doc_id comes first; an empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = text_encoder(tokenizer_path), None, None
        end = np.array([end_id], encoder.dtype).tobytes()
        path = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(batch.column("text").to_pylist())):
                if writer is None:
                    writer, first = SequenceWriter(path, length, np.dtype(encoder.dtype)), doc_id
                writer.add(doc_id, np.frombuffer(ids + end, encoder.dtype))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_doc": pa.array([first], "int64"), "n_tokens": [writer.n_tokens], "n_sequences": [writer.n_sequences]}
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(in_order.mapInArrow(write, FILES), "token-files")


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for row in files.to_pylist():
            reader, before = open_sequences(row["path"]), row["before"]
            open_id, held = None, []  # the document that the last batch left open, and its ids so far
            for number in range(reader.num_record_batches):
                batch = reader.get_batch(number)
                length = batch.schema.field("ids").type.list_size
                ids = batch.column("ids").flatten().to_numpy()
                used = batch.column("mask").flatten().true_count
                begins = [
                    (d["doc_id"], i * length + d["position"])
                    for i, inside in enumerate(batch.column("documents").to_pylist())
                    for d in inside
                ]
                done = []
                edges = [place for _, place in begins] + [used]
                held.append(ids[: edges[0]])
                for (doc_id, place), end in zip(begins, edges[1:]):
                    done.append((open_id, held))
                    open_id, held = doc_id, [ids[place:end]]
                if number == 0:
                    done = done[1:]  # nothing is open before the first document
                if number == reader.num_record_batches - 1:
                    done.append((open_id, held))
                rows = []
                for doc_id, parts in done:
                    n = sum(map(len, parts))
                    checksum = 0
                    for part in parts:
                        checksum = zlib.crc32(part.astype("<u4").tobytes(), checksum)
                    rows.append({"doc_id": doc_id, "start": before, "n_tokens": n, "ids_crc32": checksum})
                    before += n
                yield pa.RecordBatch.from_pylist(
                    rows, pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])
                )


def read_document_tokens(files: DataFrame) -> DataFrame:
    """Each document's place and checksum, from the token files listed in ``files``.

    Files follow each other in the order of their first documents, so the ids
    before a file are a prefix sum over one row per file.
    """
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    n_files = max(1, files.count())
    return placed.repartition(n_files, "path").mapInArrow(_read_documents, DOCUMENT_TOKENS)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole documents table as token files and reads every document's ids back."""
    folder = work_dir(spark, "token-sequences")
    files = write_token_files(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_document_tokens(files)
