"""Anchored windows over keys of any size.

A key's first row anchors a window of one period, and the first row at or
after its end anchors the next one, so each window depends on the one before.
Rows are range-partitioned by key and time: a key with a large share of all
rows covers many blocks.  Which windows a block ends with depends only on when
the window that it begins in ends.  Every block states this for all times
that can occur, which are those of one period; a scan over these statements,
one or two per block, tells each block what it begins with, and a last pass
over the blocks places every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.session import scratch_root


def _runs(pdf: pd.DataFrame) -> tuple[np.ndarray, list[int]]:
    """The keys of sorted rows, and where runs of equal keys begin and end."""
    keys = pdf["_k"].to_numpy(dtype=object)
    return keys, [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]


def window_exits(times: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last window of sorted rows, by the end of the window that they begin in.

    The first entry of ``until`` that is no earlier than this end holds the
    answer: the last window's ``start`` and the number of rows in it.
    """
    size = len(times)
    following = np.searchsorted(times, times + period)
    last = np.where(following < size, following, np.arange(size))
    while (last[last] != last).any():
        last = last[last]
    possible = last[:following[0] + 1]
    kept = np.flatnonzero(np.diff(possible, append=size))
    return times[kept], times[possible[kept]], size - possible[kept]


def _state_exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The exits of a block's first and last key; all others lie within the block."""
    held: list[pd.DataFrame] = []

    def exits() -> pd.DataFrame:
        times = np.concatenate([h["_ts"].to_numpy(np.int64) for h in held])
        row = held[0].iloc[0]
        until, start, count = window_exits(times, int(row["_p"]))
        return pd.DataFrame({"_k": [row["_k"]], "_blk": [row["_blk"]], "_p": [row["_p"]], "size": [len(times)],
                             "until": [until], "start": [start], "count": [count]})

    first = True
    for pdf in batches:
        if not len(pdf):
            continue
        keys, edges = _runs(pdf)
        if held and held[0]["_k"].iloc[0] != keys[0]:
            if first:
                yield exits()
            held, first = [], False
        held.append(pdf.iloc[:edges[1]])
        if len(edges) > 2:
            if first:
                yield exits()
            held, first = [pdf.iloc[edges[-2]:]], False
    if held:
        yield exits()


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The window that every block but a key's first one begins in, from exits sorted by key and block."""
    key, window = None, None
    for pdf in batches:
        out = []
        for k, block, period, size, until, start, count in pdf.itertuples(index=False):
            if k != key:
                key, window = k, None
            else:
                out.append((block, k, *window))
            at = 0 if window is None else int(np.searchsorted(until, window[0] + period))
            window = (int(start[at]), int(count[at])) if at < len(until) else (window[0], window[1] + size)
        yield pd.DataFrame(out, columns=["_blk", "_k", "start", "count"])


def _place(entries: dict[int, tuple[str, int, int]]):
    """Window start and place in the window of every row of a sorted block."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, window = None, (0, 0)
        for pdf in batches:
            if not len(pdf):
                continue
            if key is None:
                key, *window = entries.get(int(pdf["_blk"].iloc[0]), (None, 0, 0))
            keys, edges = _runs(pdf)
            times, periods = pdf["_ts"].to_numpy(np.int64), pdf["_p"].to_numpy(np.int64)
            starts, places = np.empty(len(pdf), np.int64), np.empty(len(pdf), np.int64)
            for a, b in zip(edges, edges[1:], strict=False):
                start, count = window if keys[a] == key else (int(times[a]), 0)
                key = keys[a]
                while a < b:
                    end = a + int(np.searchsorted(times[a:b], start + periods[a]))
                    starts[a:end], places[a:end] = start, np.arange(count + 1, count + 1 + end - a)
                    count += end - a
                    if end < b:
                        start, count = int(times[end]), 0
                    a = end
                window = start, count
            yield pd.DataFrame({"seq": pdf["seq"], "window_start_us": starts, "count_in_window": places})
    return run


def place_in_windows(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """``seq``, ``window_start_us`` and ``count_in_window`` of every row.

    ``rows`` has ``seq``, the key ``_k``, the time ``_ts`` and the period
    ``_p`` (both in microseconds), which is the same for all rows of a key.
    Rows of a key are taken by time, then by ``seq``.
    """
    spark = rows.sparkSession
    scratch_root(spark)
    blocks = (rows.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), "_k", "_ts", "seq")
              .sortWithinPartitions("_k", "_ts", "seq").withColumn("_blk", F.spark_partition_id()).checkpoint())
    exits = blocks.mapInPandas(_state_exits, "_k string, _blk int, _p long, size long, until array<long>, start array<long>, count array<long>")
    entries = exits.repartition("_k").sortWithinPartitions("_k", "_blk").mapInPandas(_chain, "_blk int, _k string, start long, count long")
    begun = {r["_blk"]: (r["_k"], r["start"], r["count"]) for r in entries.collect()}
    return blocks.mapInPandas(_place(begun), "seq long, window_start_us long, count_in_window long")
