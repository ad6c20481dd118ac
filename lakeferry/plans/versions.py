"""Published tables as versions, so that readers see the old or the new rows at every moment.

Each copy of a table is written to a folder of its own and never moved. A version is made by one small file::

    {table}/_versions/0000000007.json    folder, label, rows and schema of version 7

That file appears in a single step, on object storage too, and the one with the greatest number is the current version.
Older versions stay readable. ``label`` says what a version is a copy of, which lets a repeated job skip what is there.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    label: str
    rows: int
    schema: str


class _Files:
    """The file system that a table lies in, by the session's Hadoop settings."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.jvm, self.path = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path
        self.root = f"{table_dir}/_versions"
        self.system = self.path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        if not self.system.exists(self.path(self.root)):
            return []
        names = (status.getPath().getName() for status in self.system.listStatus(self.path(self.root)))
        return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())

    def read(self, number: int) -> Version:
        stream = self.system.open(self.path(f"{self.root}/{number:010d}.json"))
        try:
            return Version(**json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def write(self, version: Version) -> bool:
        """Make a version visible; False when another one has taken its number."""
        new, target = self.path(f"{self.root}/.{uuid.uuid4().hex}"), self.path(f"{self.root}/{version.number:010d}.json")
        stream = self.system.create(new)
        stream.write(bytearray(json.dumps(asdict(version)), "utf-8"))
        stream.close()
        if not self.system.exists(target) and self.system.rename(new, target):
            return True
        self.system.delete(new, False)
        return False


def history(spark: SparkSession, table_dir: str) -> list[Version]:
    """All versions of a table, oldest first; empty for a table that was never published."""
    files = _Files(spark, table_dir)
    return [files.read(number) for number in files.numbers()]


def latest(spark: SparkSession, table_dir: str) -> Version | None:
    """The current version of a table; None for one that was never published."""
    files = _Files(spark, table_dir)
    return next((files.read(number) for number in reversed(files.numbers())), None)


def commit(spark: SparkSession, table_dir: str, folder: str, rows: int, schema: StructType, label: str = "") -> Version:
    """Make the rows written to ``folder`` the table's current version."""
    files = _Files(spark, table_dir)
    while True:
        number = max(files.numbers(), default=-1) + 1
        version = Version(number, folder, label, rows, schema.json())
        if files.write(version):
            return version


def read(spark: SparkSession, table_dir: str, number: int | None = None) -> DataFrame:
    """The rows of a table: of its current version, or of an older one by its number."""
    files = _Files(spark, table_dir)
    numbers = files.numbers()
    if not numbers or number is not None and number not in numbers:
        raise FileNotFoundError(f"{table_dir} has no version{'' if number is None else f' {number}'}")
    version = files.read(numbers[-1] if number is None else number)
    schema = StructType.fromJson(json.loads(version.schema))
    return spark.read.schema(schema).parquet(version.folder) if version.rows else spark.createDataFrame([], schema)
