"""Point-in-interval joins: attach to each event the interval of its key that contains it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_INTERVALS = 200_000


def join_containing_interval(events: DataFrame, intervals: DataFrame, event_key: str, interval_key: str, ts: str,
                             start: str = "valid_from", end: str = "valid_to",
                             broadcast_limit: int = BROADCAST_INTERVALS) -> DataFrame:
    """Left join of ``events`` to the interval ``[start, end)`` of the same key holding ``ts``.

    The interval table is counted first: within ``broadcast_limit`` rows it is
    broadcast and probed by key with the range as a join condition; beyond that both
    sides are bucketed by day (intervals exploded over the days they cover) and
    joined on (key, day), so no executor holds the whole interval table.
    """
    cond_cols = [interval_key, start, end]
    iv = intervals.select(*cond_cols, *[c for c in intervals.columns if c not in cond_cols])

    def cond(ev_ts: Column) -> Column:
        return (F.col(f"_e.{event_key}") == F.col(f"_i.{interval_key}")) & (ev_ts >= F.col(f"_i.{start}")) & (
            F.col(f"_i.{end}").isNull() | (ev_ts < F.col(f"_i.{end}")))

    ev = events.alias("_e")
    if iv.count() <= broadcast_limit:
        j = ev.join(F.broadcast(iv.alias("_i")), cond(F.col(f"_e.{ts}")), "left")
    else:
        last = events.agg(F.max(ts)).first()[0]
        days = F.sequence(F.to_date(F.col(start)), F.to_date(F.coalesce(F.col(end), F.lit(last))))
        ivd = iv.withColumn("_day", F.explode(days)).alias("_i")
        evd = events.withColumn("_day", F.to_date(F.col(ts))).alias("_e")
        j = evd.join(ivd, cond(F.col(f"_e.{ts}")) & (F.col("_e._day") == F.col("_i._day")), "left").drop("_day")
        ev = evd
    keep = [F.col(f"_e.{c}") for c in events.columns]
    extra = [F.col(f"_i.{c}") for c in iv.columns if c not in events.columns]
    return j.select(*keep, *extra)
