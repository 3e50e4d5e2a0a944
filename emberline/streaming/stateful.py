"""Structured Streaming forms of the sensor operators.

* ``window_min_stream``: native event-time windows with a watermark of the
  delay plus the allowed lateness, in update mode, so a window is emitted and
  then re-emitted for every revision until it expires.
* ``jump_alerts_stream``: custom keyed state (``applyInPandasWithState``)
  holding each sensor's last reading across micro-batches; within a batch a
  sensor's readings are put in arrival order before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberline.streaming.event_time import with_event_time

JUMP_OUTPUT = ("sensor_id string, ts bigint, recv_ms bigint, previous_temperature double, "
               "temperature double")
JUMP_STATE = "last double, recv_ms bigint, ts bigint"


def window_min_stream(readings: DataFrame, size: int = 5, delay: int = 2, lateness: int = 60) -> DataFrame:
    """Coldest reading per sensor and tumbling window, updated as readings arrive."""
    timed = with_event_time(readings, "ts", "s", f"{delay + lateness} seconds")
    w = F.window("event_time", f"{size} seconds")
    coldest = F.min(F.when(F.col("temperature").isNotNull(), F.struct("temperature", "recv_ms", "ts")))
    agg = timed.groupBy("sensor_id", w.alias("w")).agg(coldest.alias("m"), F.count(F.lit(1)).alias("readings"))
    return agg.select("sensor_id", F.unix_seconds("w.start").alias("window_start"),
                      F.unix_seconds("w.end").alias("window_end"),
                      F.col("m.temperature").alias("min_temperature"), F.col("m.ts").alias("min_ts"),
                      "readings")


def _jump_fn(delta: float, initial: float | None):
    def step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows[rows["temperature"].notna()].sort_values(["recv_ms", "ts", "temperature"],
                                                             kind="mergesort")
        if state.exists:
            previous = state.get[0]
        else:
            previous = initial
        out = []
        for ts, recv_ms, temp in zip(rows["ts"], rows["recv_ms"], rows["temperature"]):
            if previous is not None and abs(temp - previous) > delta:
                out.append((key[0], int(ts), int(recv_ms), float(previous), float(temp)))
            previous = float(temp)
        if len(rows):
            last = rows.iloc[-1]
            state.update((float(last["temperature"]), int(last["recv_ms"]), int(last["ts"])))
        yield pd.DataFrame(out, columns=["sensor_id", "ts", "recv_ms", "previous_temperature",
                                         "temperature"])
    return step


def jump_alerts_stream(readings: DataFrame, delta: float = 20.0, initial: float | None = 0.0) -> DataFrame:
    """Alerts when a sensor's reading differs from its previous one by more than
    ``delta``; the previous reading is carried in keyed state between batches.

    Micro-batches are taken to arrive in arrival order (each batch after the
    previous one), as a stream of landed readings does.
    """
    return readings.groupBy("sensor_id").applyInPandasWithState(
        _jump_fn(delta, initial), JUMP_OUTPUT, JUMP_STATE, "append", GroupStateTimeout.NoTimeout)


RISING_OUTPUT = "sensor_id string, run_start bigint, alert_ts bigint"
RISING_STATE = ("buf_ts array<bigint>, buf_recv array<bigint>, buf_temp array<double>, "
                "prev double, run_start bigint, alerted boolean")


def _rising_fn(horizon: int):
    def step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            buf_ts, buf_recv, buf_temp, prev, run_start, alerted = state.get
            buf = list(zip(buf_ts or [], buf_recv or [], buf_temp or []))
        else:
            buf, prev, run_start, alerted = [], None, None, False
        for batch in batches:
            known = batch[batch["temperature"].notna()]
            buf.extend(zip(known["ts"].astype("int64").tolist(), known["recv_ms"].astype("int64").tolist(),
                           known["temperature"].astype("float64").tolist()))
        wm = max(state.getCurrentWatermarkMs(), 0)
        buf.sort()
        # readings strictly behind the watermark can no longer be preceded by others
        ready = [r for r in buf if r[0] * 1000 < wm]
        buf = buf[len(ready):]
        out = []
        for ts, _, temp in ready:
            if run_start is None:
                run_start, alerted = ts, False
            elif temp < prev:
                if not alerted and ts > run_start + horizon:
                    out.append((key[0], run_start, run_start + horizon))
                run_start, alerted = ts, False
            prev = temp
        deadline = None if run_start is None or alerted else run_start + horizon
        if deadline is not None and wm > deadline * 1000:
            # every reading up to the deadline has been released and none fell
            out.append((key[0], run_start, deadline))
            alerted, deadline = True, None
        state.update(([r[0] for r in buf], [r[1] for r in buf], [r[2] for r in buf],
                      prev, run_start, alerted))
        wake = [v * 1000 for v in (deadline, buf[0][0] if buf else None) if v is not None]
        if wake:
            state.setTimeoutTimestamp(max(min(wake), wm))
        yield pd.DataFrame(out, columns=["sensor_id", "run_start", "alert_ts"])
    return step


def rising_alerts_stream(readings: DataFrame, horizon: int = 5, delay: int = 0) -> DataFrame:
    """Stream form of the rising-run alert with keyed state and event-time timers.

    Readings are buffered per sensor until the watermark (the highest event
    time seen minus ``delay``) passes them, then released in event-time order;
    a run alerts once the watermark reaches its deadline without a fall.
    Readings later than ``delay`` are dropped by the watermark.
    """
    timed = with_event_time(readings, "ts", "s", f"{delay} seconds")
    return timed.groupBy("sensor_id").applyInPandasWithState(
        _rising_fn(horizon), RISING_OUTPUT, RISING_STATE, "append", GroupStateTimeout.EventTimeTimeout)


SEQUENCE_OUTPUT = ("sensor_id string, start_ts bigint, start_temperature double, end_ts bigint, "
                   "end_temperature double")
SEQUENCE_STATE = ("buf_ts array<bigint>, buf_recv array<bigint>, buf_temp array<double>, "
                  "pend_ts array<bigint>, pend_temp array<double>")


def _sequence_fn(hot: float, cold: float, within: int):
    def step(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            buf_ts, buf_recv, buf_temp, pend_ts, pend_temp = state.get
            buf = list(zip(buf_ts or [], buf_recv or [], buf_temp or []))
            pending = list(zip(pend_ts or [], pend_temp or []))
        else:
            buf, pending = [], []
        for batch in batches:
            known = batch[batch["temperature"].notna()]
            buf.extend(zip(known["ts"].astype("int64").tolist(), known["recv_ms"].astype("int64").tolist(),
                           known["temperature"].astype("float64").tolist()))
        wm = max(state.getCurrentWatermarkMs(), 0)
        buf.sort()
        ready = [r for r in buf if r[0] * 1000 < wm]
        buf = buf[len(ready):]
        out = []
        for ts, _, temp in ready:
            if temp < cold:
                out.extend((key[0], s_ts, s_temp, ts, temp) for s_ts, s_temp in pending
                           if ts <= s_ts + within)
                pending = []
            if temp >= hot:
                pending.append((ts, temp))
        # a start whose whole minute has been released without a cold reading has no match
        pending = [p for p in pending if wm <= (p[0] + within) * 1000]
        state.update(([r[0] for r in buf], [r[1] for r in buf], [r[2] for r in buf],
                      [p[0] for p in pending], [p[1] for p in pending]))
        wake = [v * 1000 for v in ([buf[0][0]] if buf else []) + [p[0] + within for p in pending[:1]]]
        if wake:
            state.setTimeoutTimestamp(max(min(wake), wm))
        yield pd.DataFrame(out, columns=["sensor_id", "start_ts", "start_temperature", "end_ts",
                                         "end_temperature"])
    return step


def sequence_match_stream(readings: DataFrame, hot: float = 30.0, cold: float = 20.0,
                          within: int = 60, delay: int = 0) -> DataFrame:
    """Stream form of the hot-then-cold sequence match.

    Readings are released per sensor in event-time order once the watermark
    passes them; open starts stay in state only until their ``within``
    seconds have been released, so the state is bounded by the match window
    plus the watermark delay.
    """
    timed = with_event_time(readings, "ts", "s", f"{delay} seconds")
    return timed.groupBy("sensor_id").applyInPandasWithState(
        _sequence_fn(hot, cold, within), SEQUENCE_OUTPUT, SEQUENCE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
