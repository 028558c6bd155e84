"""As-of enrichment of one stream by another: each record takes the value its key had at that time.

Both streams are put on one clock.  A key's changes and its waiting records are
state; when the clock has passed a record by the lateness bound, no earlier
change is expected any more and the record is written with its value for good.
The session needs Spark's RocksDB state store, as ``local_session`` sets it.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, IntegralType, LongType, StructField, StructType

FACT, CHANGE = "fact", "change"
POSITION = ["asof_micros", "partition", "offset"]


def _rows(frame: pd.DataFrame) -> list[tuple]:
    """The rows with plain Python values, None for missing ones."""
    return list(frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None))


class _AsOf(StatefulProcessor):
    """Keeps a key's versions and the records that still wait for the clock."""

    def __init__(self, facts: StructType, value: StructField, output: list[str]) -> None:
        self.facts, self.value, self.output = facts, value, output
        self.columns = facts.names

    def init(self, handle: StatefulProcessorHandle) -> None:
        position = [StructField("asof_micros", LongType()), StructField("partition", IntegerType()), StructField("offset", LongType())]
        self.handle = handle
        self.versions = handle.getListState("versions", StructType([*position, StructField("value", self.value.dataType)]))
        self.waiting = handle.getListState("waiting", self.facts)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            changes, facts = frame[frame["asof_kind"] == CHANGE], frame[frame["asof_kind"] == FACT]
            if len(changes):
                self.versions.appendList(_rows(changes[[*POSITION, "asof_value"]]))
            if len(facts):
                self.waiting.appendList(_rows(facts[self.columns]))
        yield from self._settle(timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._settle(timerValues.getCurrentWatermarkInMs() * 1000)

    def _settle(self, clock: int) -> Iterator[pd.DataFrame]:
        """Emit what is older than ``clock``, in order; keep the versions that later records may need."""
        time = self.columns.index("asof_micros")
        waiting = sorted(self.waiting.get(), key=lambda r: r[time])
        versions = sorted(self.versions.get(), key=lambda v: v[:3])
        times = [v[0] for v in versions]
        due = bisect.bisect_left(waiting, clock, key=lambda r: r[time])
        if due:
            found = (bisect.bisect_right(times, r[time]) for r in waiting[:due])
            values = [versions[i - 1][3] if i else None for i in found]
            yield pd.DataFrame([(*r, v) for r, v in zip(waiting, values)], columns=[*self.columns, "asof_value"])[self.output]
            if waiting[due:]:
                self.waiting.put(waiting[due:])
            else:
                self.waiting.clear()
        settled = bisect.bisect_left(times, clock) - 1  # the last version before the clock still holds
        if settled > 0:
            self.versions.put(versions[settled:])
        if waiting[due:]:
            self.handle.registerTimer(max(waiting[due][time], clock) // 1000 + 1)


def asof_stream(facts: DataFrame, changes: DataFrame, key: str, value: str, lateness: str, ticks: DataFrame | None = None,
                slices: int = 4) -> DataFrame:
    """Add ``value`` to each streamed fact: that of its key's last change up to the fact's ``timestamp``.

    Both streams need ``key`` (not null), ``timestamp``, ``partition`` and
    ``offset``.  The clock follows the newest record of either stream, so a quiet
    changelog holds nothing back; ``ticks`` (timestamp) moves it while both are
    quiet.  A fact is written once the clock is ``lateness`` past it, exactly once
    and never revised.  One that comes later still is written too, with the value
    known then.  A key's facts are dealt over ``slices`` groups, each with all of
    the key's changes, so that one task does not get all of a busy key.
    """
    fact_columns = [c for c in facts.columns if c != "timestamp"]
    # pandas would turn whole numbers with gaps into doubles, so those that only facts have travel as text
    whole = [f.name for f in facts.schema if isinstance(f.dataType, IntegralType) and f.name not in (key, *POSITION)]
    types = {f.name: f.dataType for f in facts.schema}
    facts = facts.withColumns({c: F.col(c).cast("string") for c in whole})
    micros = F.unix_micros("timestamp").alias("asof_micros")
    own = facts.select(*fact_columns, "timestamp", micros, F.lit(FACT).alias("asof_kind"),
                       F.pmod(F.xxhash64("partition", "offset"), F.lit(slices)).cast("int").alias("asof_slice"))
    versions = changes.select(key, "partition", "offset", "timestamp", micros, F.lit(CHANGE).alias("asof_kind"),
                              F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("asof_slice"), F.col(value).alias("asof_value"))
    both = own.unionByName(versions, allowMissingColumns=True)
    if ticks is not None:
        places = [F.lit(0).cast(kind).alias(c) for c, kind in (("asof_micros", "long"), ("partition", "int"), ("offset", "long"))]
        both = both.unionByName(ticks.select("timestamp", F.lit("tick").alias("asof_kind"), *places), allowMissingColumns=True)
    # the clock column goes no further: late records would be dropped for it
    timed = both.withWatermark("timestamp", lateness).drop("timestamp")
    names = [*fact_columns, "asof_micros"]
    state = StructType([StructField(n, timed.schema[n].dataType) for n in names])
    result = StructType([StructField(n, timed.schema[n].dataType) for n in [*names, "asof_value"]])
    processor = _AsOf(state, timed.schema["asof_value"], result.names)
    told = timed.groupBy(key, "asof_slice").transformWithStateInPandas(processor, result, "Append", "EventTime")
    return told.select(*(F.col(c).cast(types[c]) for c in fact_columns), F.timestamp_micros("asof_micros").alias("timestamp"), F.col("asof_value").alias(value))
