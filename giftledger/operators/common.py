"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_MONEY = "decimal(30,2)"


def distinct_gifts(gifts: DataFrame) -> DataFrame:
    """One row per gift id.

    Gift rows that share an id are identical copies, so a row-level distinct
    over the (already projected) columns keeps exactly one per id.  It plans
    as a hash aggregate on those columns, unlike a keyed dropDuplicates whose
    string buffers force a sort aggregate, and its exchange is hashed on the
    id among them, which spreads a hot occasion evenly over all tasks.
    """
    return gifts.distinct()


def completed_gifts(gifts: DataFrame) -> DataFrame:
    """Distinct gifts whose status is exactly 'completed' (filter pushed to the scan)."""
    return distinct_gifts(gifts.filter(F.col("status") == "completed"))


def zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def newest_first(created: str = "created_at", tie: str = "id") -> list[Column]:
    """Newest first with NULL times first, then ``tie`` ascending."""
    return [F.col(created).desc_nulls_first(), F.col(tie).asc()]


def oldest_first(created: str = "created_at", tie: str = "id") -> list[Column]:
    """Oldest first with NULL times last, then ``tie`` ascending."""
    return [F.col(created).asc_nulls_last(), F.col(tie).asc()]


def first_page(df: DataFrame, keys: list[str], order: list[Column], page: int = 1,
               page_size: int = 10, position: str = "position") -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of each key's ordered list.

    The rank filter has an upper bound, so Spark plans it as a
    ``WindowGroupLimit`` that trims every key to ``page*size`` rows before the
    shuffle; a hot key costs no more than any other.
    """
    if page < 1 or not 1 <= page_size <= 50:
        raise ValueError("page must be >= 1 and page_size between 1 and 50")
    lo = (page - 1) * page_size
    hi = page * page_size
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= hi)
    return (ranked.filter(F.col("_rank") > lo)
            .withColumn(position, (F.col("_rank") - lo).cast("int"))
            .drop("_rank"))


def page_counts(df: DataFrame, keys: list[str], page_size: int = 10) -> DataFrame:
    """Per key: ``total_count`` and ``total_pages`` (ceiling, 0 when empty)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_count"))
            .withColumn("total_pages", F.ceil(F.col("total_count") / F.lit(page_size)).cast("bigint")))


def lower_unicode(col: Column) -> Column:
    """Unicode lower-case, as Spark's ``lower`` does (ICU-style full mapping)."""
    return F.lower(col)
