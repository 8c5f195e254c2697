"""Structured Streaming versions of the collector, run detection, fact building,
route statistics and host alarms.

Every ``start_*`` function writes through a checkpointed sink, so a query
stopped and restarted on the same checkpoint resumes where it left off and
never emits a committed row twice.  ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"availableNow": True}`` runs until caught up,
``{"processingTime": "1 minute"}`` polls periodically.
"""

DEFAULT_TRIGGER = {"availableNow": True}


def read_stream(spark, path: str, schema, files_per_trigger: int | None = None, fmt: str = "parquet"):
    """A file stream over ``path`` read in arrival (modification time) order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)
