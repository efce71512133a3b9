"""Shared steps of the text operators: reading tables, row keys, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftledger.session import run_folder


_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case, split at everything in ASCII that isn't a letter or digit."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return text.lower().translate(_LETTERS).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder that any Spark file system can hold."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared scratch folder and read back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating
    the work, and several readers share one computation.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, text_col: str, size: int) -> Iterator[list[Row]]:
    """All rows, in blocks of about ``size`` characters of text that the driver and every task can hold.

    A table that fits into one block is read at once, else the rows are dealt
    to blocks by hash.  An empty table gives one empty block.
    """
    characters = F.length(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).cast("long")
    blocks = 1 + (df.agg(F.sum(characters)).first()[0] or 0) // size
    for n in range(blocks):
        yield (df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(blocks)) == n) if blocks > 1 else df).collect()


def text_hash(text_col: str) -> Column:
    """A 64-bit hash of the text; with the id it tells rows with a repeated id apart."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def map_texts(df: DataFrame, text_col: str, function: Callable[[Iterable[bytes]], list[tuple]],
              fields: str, keep: list[str] | None = None) -> DataFrame:
    """Append columns that a Python function computes from every whole text.

    ``function`` gets the UTF-8 texts of one Arrow batch (a null text is empty)
    and returns one tuple per text, in order.  ``fields`` is the DDL of the new
    columns.  The columns in ``keep`` (default: all) pass through untouched; a
    new column replaces a kept one of the same name, as ``withColumn`` does.
    """
    new = T._parse_datatype_string(fields) if isinstance(fields, str) else fields
    names = [f.name for f in new]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    source = df.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    out = T.StructType([source.schema["kept"], T.StructField("new", new)])
    arrow = pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = function(v.as_py() for v in batch.column(1))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
            made = pa.StructArray.from_arrays(
                [pa.array(c, type=arrow[i].type) for i, c in enumerate(columns)], names=names)
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=["kept", "new"])

    done = source.mapInArrow(run, out)
    return done.select(*[F.col(f"kept.`{c}`") for c in kept], *[F.col(f"new.`{n}`") for n in names])


def _arrow_type(kind: T.DataType) -> pa.DataType:
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
              "binary": pa.binary(), "boolean": pa.bool_()}
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in kind])
    return simple[kind.simpleString()]
