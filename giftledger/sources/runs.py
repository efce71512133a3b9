"""Tables in shared storage that grow run by run and survive reruns and broken-off runs.

A run writes its rows to new folders and then appends one commit that names,
for every table and day, the folder that holds the day from now on.  Readers
follow the latest commits only.  So the rows of a rerun replace those of the
run before, and a run that ends before its commit leaves nothing to be seen.
One run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "name string, day date, part string, version long"


@dataclass(frozen=True)
class RunStore:
    """The tables ``tables`` (DDL of the columns besides ``day``) under the folder ``path``."""

    spark: SparkSession
    path: str
    tables: dict[str, str]

    def _read(self, folder: str, schema: str) -> DataFrame:
        fields = T._parse_datatype_string(schema)
        try:
            return self.spark.read.schema(fields).parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], fields)

    def commits(self) -> DataFrame:
        """The folder in force for every table and day."""
        return self._read("commits", _COMMIT).groupBy("name", "day").agg(F.max_by("part", "version").alias("part"))

    def read(self, name: str) -> DataFrame:
        """The committed rows of a table."""
        rows = self._read(name, f"{self.tables[name]}, part string, day date")
        return rows.join(self.commits().filter(F.col("name") == name).select("part", "day"), ["part", "day"], "left_semi").drop("part")

    def write(self, name: str, rows: DataFrame) -> tuple[str, str]:
        """Write rows (with ``day``) to a new folder, unseen until it is committed."""
        part = uuid.uuid4().hex
        (rows.select(*[f.name for f in T._parse_datatype_string(self.tables[name])], "day").repartition("day")
         .write.partitionBy("day").parquet(f"{self.path}/{name}/part={part}"))
        return name, part

    def pending(self, written: tuple[str, str]) -> DataFrame:
        """The rows that :meth:`write` has just written."""
        name, part = written
        return self._read(f"{name}/part={part}", f"{self.tables[name]}, day date")

    def commit(self, written: dict[tuple[str, str], list]) -> None:
        """Put written folders in force, each for all days of its list, also those without rows."""
        version = 1 + (self._read("commits", _COMMIT).agg(F.max("version")).first()[0] or 0)
        rows = [(name, day, part, version) for (name, part), days in written.items() for day in days]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
