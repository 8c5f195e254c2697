"""Finds documents with equal texts by stateful streaming deduplication.

Every document is a small fingerprint on a stream: the digest of its text, its
id and the file its content lies in.  A stateful aggregation keeps one entry
per digest in its checkpoint and never lets it expire: the document that stays,
where it lies and how many there are.  Later arrivals on the same checkpoint are
compared with everything seen before.  The session's state store holds the
entries; for more of them than executors have memory, set the session to the
RocksDB store, which keeps them on local disk.

A digest seen before is a hit, not yet a copy: the texts behind all hits are
then compared byte by byte.  Should different texts share a digest, their
group is split by text.

Copies are combined on each task before any shuffle, in the stream as well as
in the comparison, so a text that fills a third of the corpus is no heavier
than another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse.llm.tables import documents, stored
from railpulse.storage import work_dir

FINGERPRINT = "doc_id long, digest string, locator string"
GROUP = "digest string, newest struct<doc_id: long, locator: string>, group_size long"


def text_digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def start_digest_groups(fingerprints: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keeps one state entry per digest of a fingerprint stream and writes changed entries.

    Every micro-batch replaces its own folder of ``output``, so a repeated
    batch changes nothing.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    groups = fingerprints.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("newest"), F.count("*").alias("group_size")
    )
    return (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )


def digest_groups(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Brings the state in folder ``state`` up to date with the fingerprint files in ``arrivals``.

    Returns the latest entry of every digest ever seen with that state.
    """
    stream = spark.readStream.schema(FINGERPRINT).parquet(arrivals)
    start_digest_groups(stream, f"{state}/groups", f"{state}/checkpoint").awaitTermination()
    # Entries only grow: the largest values of a digest are its latest ones.
    entries = spark.read.schema(GROUP).parquet(f"{state}/groups/batch=*")
    return entries.groupBy("digest").agg(F.max("newest").alias("newest"), F.max("group_size").alias("group_size"))


def _with_text(docs: DataFrame, members: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digest, text and place of the documents listed in ``members`` (doc_id, digest)."""
    rows = docs.select("doc_id", "text", digest(F.col("text")).alias("digest"), F.input_file_name().alias("locator"))
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.digest") == F.col("m.digest"))
    return rows.alias("d").join(members.alias("m"), same, "left_semi")


def equal_texts(docs: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """The group of equal texts that every document of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, digest, keep_id (the largest doc_id of the group),
    keep_locator (the file that holds it), group_size and kept.  A null text
    equals an empty one.  Rows that repeat a doc_id with the same text are all
    returned, as kept if theirs is the id that stays.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    arrivals = work_dir(spark, "dedup-fingerprints")
    docs.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("locator")).write.parquet(arrivals)
    fingerprints = spark.read.schema(FINGERPRINT).parquet(arrivals)
    groups = stored(digest_groups(spark, arrivals, work_dir(spark, "dedup-state")), "dedup-groups")

    hits = fingerprints.join(groups.where("group_size > 1").select("digest"), "digest").select("doc_id", "digest").distinct()
    by_text = _with_text(docs, hits, digest).groupBy("digest", "text")
    clashes = stored(by_text.agg(F.lit(1)).groupBy("digest").count().where("count > 1").select("digest"), "dedup-clashes")

    def result(rows: DataFrame, keep: str) -> DataFrame:
        return rows.select(
            "doc_id",
            "digest",
            F.col(f"{keep}.doc_id").alias("keep_id"),
            F.col(f"{keep}.locator").alias("keep_locator"),
            "group_size",
            F.col("doc_id").eqNullSafe(F.col(f"{keep}.doc_id")).alias("kept"),
        )

    if clashes.isEmpty():
        return result(fingerprints.join(groups, "digest"), "newest")
    clear = fingerprints.join(clashes, "digest", "left_anti").join(groups, "digest")
    texts = _with_text(docs, fingerprints.join(clashes, "digest", "left_semi"), digest)
    split = texts.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", "locator")).alias("newest"), F.count("*").alias("group_size")
    )
    return result(clear, "newest").unionByName(result(texts.join(split, ["digest", "text"]), "newest"))


def unique_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies: one row for each text, the one with the largest doc_id.

    Columns stay as they are.  Of rows that repeat both doc_id and text, one stays.
    """
    kept = equal_texts(docs).where("kept").select("doc_id", "digest").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(
        row, F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.coalesce("text", F.lit(""))).alias("digest")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.digest") == F.col("k.digest"))
    return (
        rows.alias("d").join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all documents with its text."""
    return equal_texts(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_locator"
    )
