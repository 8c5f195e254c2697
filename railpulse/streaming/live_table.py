"""A table that a stream replaces as a whole, which readers never find empty or half-written.

Every version gets a folder of its own.  Once it is complete, the small file
``current.txt`` is switched to its name in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from railpulse.sources.named_files import open_folder, put_file

# Versions kept for readers that are still busy with them.
KEPT_VERSIONS = 3


class LiveTable:
    """Writes versions of the table at ``path``; removes old ones that it wrote itself."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.written: list[str] = []

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the current version."""
        version = f"version-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{version}")
        system, folder = open_folder(self.path)
        put_file(system, folder, "current.txt", version.encode())
        self.written.append(version)
        while len(self.written) > KEPT_VERSIONS:
            system.delete_dir(f"{folder}/{self.written.pop(0)}")


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    version = spark.read.text(f"{path.rstrip('/')}/current.txt").first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")
