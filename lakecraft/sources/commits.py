"""Sets of tables that become visible together.

Spark writes the tables of a commit into a folder aside; renaming that folder
to the next number is the commit.  A run that stops earlier leaves nothing
visible, and older commits stay for those who read them.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lakecraft.sources.paths import exists, list_dirs, rename

# Tables written at once: small ones alone cannot keep a cluster busy.
CONCURRENT_WRITES = 4


class Commits:
    """Folders ``<root>/<label>=<n>``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.label = label

    def numbers(self) -> list[int]:
        prefix = f"{self.label}="
        return sorted(int(d[len(prefix):]) for d in list_dirs(self.spark, self.root) if d.startswith(prefix))

    def newest(self) -> int:
        """Number of the newest commit, 0 before the first."""
        return max(self.numbers(), default=0)

    def path(self, number: int, *parts: str) -> str:
        return os.path.join(self.root, f"{self.label}={number}", *parts)

    def read(self, *parts: str) -> DataFrame | None:
        """The same table of all commits; None before the first."""
        paths = [self.path(n, *parts) for n in self.numbers()]
        return self.spark.read.parquet(*paths) if paths else None

    def read_newest(self, *parts: str) -> DataFrame | None:
        newest = self.newest()
        return self.spark.read.parquet(self.path(newest, *parts)) if newest else None

    def commit(self, tables: dict[str, DataFrameWriter], number: int | None = None) -> int:
        """Write ``tables`` and make them visible as commit ``number`` (default: the next one)."""
        number = number or self.newest() + 1
        staged = os.path.join(self.root, "_staging", uuid.uuid4().hex)
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            for done in [pool.submit(table.parquet, os.path.join(staged, name)) for name, table in tables.items()]:
                done.result()
        if exists(self.spark, self.path(number)) or not rename(self.spark, staged, self.path(number)):
            raise RuntimeError(f"another run committed {self.path(number)}")
        return number
