"""Reading landed ERP extracts and layer tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from razao.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a landed table: one Parquet dataset per table under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a file stream finds a landed table, stored as one file or as a folder of files.

    A stream reads a folder, or what a pattern matches; a single file is given as a
    pattern that matches only itself.
    """
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    return f"{path[:-1]}[{path[-1]}]" if len(files) == 1 and files[0].endswith(f"/{name}.parquet") else path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed ERP table with its pinned schema.

    Unknown tables are read with the schema stored in the files. A pinned column
    that the files lack is an error; it would otherwise read as all NULL.
    """
    path, schema = table_path(folder, name), SCHEMAS.get(name)
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    if missing := sorted(set(schema.fieldNames()) - set(stored.columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Bronze:
    """Named access to landed tables: Parquet files of one folder, or any resolver."""

    def __init__(self, spark: SparkSession, folder: str | None = None, resolver: Callable[[str], DataFrame] | None = None):
        if folder is None and resolver is None:
            raise ValueError("give a folder or a resolver")
        self.spark = spark
        self.folder = folder
        self._resolver = resolver

    def __getitem__(self, name: str) -> DataFrame:
        if self._resolver is not None:
            return self._resolver(name)
        return read_table(self.spark, self.folder, name)

    @property
    def entries(self) -> DataFrame:
        return self["e640lct"]

    @property
    def allocations(self) -> DataFrame:
        return self["e640rat"]

    @property
    def batches(self) -> DataFrame:
        return self["e640lot"]

    @property
    def memos(self) -> DataFrame:
        return self["e046hpd"]

    @property
    def cost_centers(self) -> DataFrame:
        return self["e044ccu"]

    @property
    def accounts(self) -> DataFrame:
        return self["e045pla"]

    @property
    def branches(self) -> DataFrame:
        return self["e070fil"]

    @property
    def companies(self) -> DataFrame:
        return self["e070emp"]

    @property
    def movements(self) -> DataFrame:
        return self["e600mcc"]
