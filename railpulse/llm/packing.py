"""Packs documents into fixed-length token sequences by concatenating and cutting.

First pass: every partition tokenizes its documents and records how many ids
came before each one.  A prefix sum over the partitions' totals, one row each,
then gives every document its place in one long run of ids.  Second pass: the
run is cut into windows.  A partition emits its whole windows finished; only
the windows it shares with a neighbour leave it, as boundary records that are
put together by sequence.  Documents of any length and any number of copies
spread evenly, because nothing is grouped by a key of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, stored
from railpulse.llm.tokens import text_encoder, tokenizer_file

TOKENIZED = "doc_id long, partition int, before long, n_tokens long, ids binary"
PIECES = "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
# Documents that a task turns into Python objects at a time.
DOCUMENTS_AT_ONCE = 500
FRAGMENTS = f"sequence_id long, offset long, length long, ids binary, pieces {PIECES}"


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most DOCUMENTS_AT_ONCE."""
    for batch in batches:
        for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
            yield batch.slice(first, DOCUMENTS_AT_ONCE)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of every document with ``end_id`` after them, and the ids before it in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, before = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in _small(batches):
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            lengths = np.array([len(x) // len(end) for x in ids], "int64")
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            columns = [batch.column("doc_id"), pa.array([partition] * len(ids), "int32"), starts, lengths, pa.array(ids, "binary")]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                ["doc_id", "partition", "before", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, TOKENIZED)


def _cut(length: int):
    """Cuts runs of neighbouring documents into windows of ``length`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, pieces = None, [], []  # next id's place, and the open window's ids and pieces

        def fragment() -> dict:
            ids = np.concatenate(held)
            first = place - len(ids)
            return {"sequence_id": first // length, "offset": first % length, "length": len(ids), "ids": ids.tobytes(), "pieces": pieces}

        schema = pa.schema(
            [("sequence_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
             ("pieces", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])))]
        )
        for batch in _small(batches):
            done = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_tokens']}").astype("<u4")
                if place != row["place"] and held:
                    done.append(fragment())
                    held, pieces = [], []
                place, start = row["place"], 0
                while start < len(ids):
                    take = ids[start : start + length - place % length]
                    held.append(take)
                    pieces.append({"doc_id": row["doc_id"], "start": start, "length": len(take), "doc_tokens": len(ids), "offset": place % length})
                    start, place = start + len(take), place + len(take)
                    if place % length == 0:
                        done.append(fragment())
                        held, pieces = [], []
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([fragment()], schema)

    return cut


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Sequences of ``length`` ids that hold every document of ``docs`` (doc_id, text) once.

    Returns sequence_id, length, ids (little-endian unsigned 32-bit) and
    pieces: which part of which document stands where.  Only the last sequence
    can be shorter.  A null text is empty and still has its end id; rows that
    share a doc_id are packed one by one; an empty table gives no sequence.
    """
    rows = stored(tokenized(docs, tokenizer_path, end_id), "packing-tokens")
    totals = rows.groupBy("partition").agg(F.max(F.col("before") + F.col("n_tokens")).alias("tokens"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    # One row for each partition of the first pass, so the broadcast stays small.
    placed = rows.join(F.broadcast(bases), "partition").select(
        "doc_id", "n_tokens", "ids", (F.col("base") + F.col("before")).alias("place")
    )
    fragments = stored(placed.mapInArrow(_cut(length), FRAGMENTS), "packing-windows")
    whole = fragments.where(F.col("length") == length).select("sequence_id", "length", "ids", "pieces")
    joined = (
        fragments.where(F.col("length") < length)
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "length", "ids", "pieces"))).alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
            F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
            F.flatten(F.col("parts.pieces")).alias("pieces"),
        )
    )
    return whole.unionByName(joined)


def padded(sequences: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Fills short sequences up to ``length``, but leaves lengths that are powers of two."""
    missing = F.when(F.bit_count("length") == 1, 0).otherwise(F.lit(length) - F.col("length")).cast("int")
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing))
    return sequences.withColumn("ids", F.concat("ids", pad))


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, with a checksum of its ids as the sequence holds them."""
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select("sequence_id", "ids", "p.*")
    own = F.substring("ids", (F.col("offset") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32(own).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


# The packed corpus: its tokenizer, the id that ends a document, and the sequence length.
TOKENIZER, END_ID, SEQUENCE_LENGTH = "byte_bpe_50k.json", 1, 2048


def corpus_sequences(docs: DataFrame) -> DataFrame:
    """Sequences of ``docs`` with the settings of the packed corpus, the last one padded."""
    return padded(packed_sequences(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` as the sequences of the packed corpus hold them."""
    return packed_pieces(corpus_sequences(docs))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in the packed corpus."""
    return packed_documents(documents(spark, data_dir))
