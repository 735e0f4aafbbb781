"""Functions of whole events that run on many events at a time.

Picks are dealt out by event and sorted, and a Python worker gets them as Arrow tables that hold
complete events only. Array functions then work on all events of a table at once, and per-event
functions cost no transfer of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.session import ship_package


def deal_events(picks: DataFrame) -> DataFrame:
    """Picks dealt out by event and sorted, so that each event's rows follow each other in one partition."""
    spark = picks.sparkSession
    # The shuffle carries little data for the work that follows, so adaptive execution would
    # merge it onto a few cores; an explicit partition count keeps it spread.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return picks.repartition(parts, "event_id").sortWithinPartitions("event_id")


def map_events(picks: DataFrame, function: Callable[[pa.Table, np.ndarray], pa.Table | pa.RecordBatch], schema: str, dealt: bool = False) -> DataFrame:
    """Apply `function` to tables of complete events.

    It gets the rows, sorted by event_id, and the position where each event starts. An event is
    one document, so a table is as large as an Arrow batch and one event at most. With `dealt`,
    picks lie as deal_events leaves them and are not shuffled again.
    """
    ship_package(picks.sparkSession)

    def starts_of(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch["event_id"].to_numpy(zero_copy_only=False)
        return np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                last = int(starts_of(batch)[-1])
                if held and held[-1]["event_id"][-1] != batch["event_id"][0]:
                    yield from done(held)
                    held = []
                if last:
                    yield from done([*held, batch.slice(0, last)])
                    held = []
                held.append(batch.slice(last))
        if held:
            yield from done(held)

    def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(held).combine_chunks()
        found = function(whole, starts_of(whole.to_batches()[0]))
        yield from found.to_batches() if isinstance(found, pa.Table) else [found]

    return (picks if dealt else deal_events(picks)).mapInArrow(run, schema)


#: Groups that per-event pandas functions are called in. Spark spends about a millisecond on each group.
GROUPS = 4096


def apply_per_event(picks: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a pandas function to each event's rows. Its results are matched by column name."""
    spark = picks.sparkSession
    ship_package(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)

    def each(rows: pd.DataFrame) -> pd.DataFrame:
        events = rows.drop(columns="_group").groupby("event_id", sort=False, dropna=False)
        return pd.concat([function(event.reset_index(drop=True)) for _, event in events], ignore_index=True)

    grouped = picks.withColumn("_group", F.pmod(F.xxhash64("event_id"), F.lit(GROUPS)))
    return grouped.repartition(parts, "_group").groupBy("_group").applyInPandas(each, schema)


def summarise_per_event(picks: DataFrame, columns: list[str], function: Callable[..., dict[str, float]], names: list[str]) -> DataFrame:
    """Apply a function to arrays of the named columns of each event, nulls as NaN.

    It returns one number for each of `names`, in any order. Only the named columns are sent to Python.
    """

    def each(table: pa.Table, starts: np.ndarray) -> pa.Table:
        arrays = [table[c].to_numpy() for c in columns]
        ends = [*starts[1:].tolist(), table.num_rows]
        found = [function(*(x[a:b] for x in arrays)) for a, b in zip(starts.tolist(), ends)]
        numbers = [pa.array([f[n] for f in found], pa.float64(), from_pandas=True) for n in names]
        return pa.table([table["event_id"].take(pa.array(starts)), *numbers], ["event_id", *names])

    return map_events(picks.select("event_id", *columns), each, f"event_id long, {', '.join(f'{n} double' for n in names)}")
