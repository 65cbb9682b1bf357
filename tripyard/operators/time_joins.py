"""Joins and counts over nearby and overlapping times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import elapsed_seconds

#: Seconds of a time bin.  Most rows meet the other side in one bin, those near an edge in two.
BIN = 900


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _seconds(time: Column | str) -> Column:
    return elapsed_seconds(_epoch(), time)


def near_in_time(left: DataFrame, right: DataFrame, same: list[str], times: list[str], within: int) -> DataFrame:
    """Pairs of rows that agree in ``same`` (null equal to null) and whose ``times`` each differ by at most
    ``within`` seconds, as structs ``left`` and ``right``.

    The first time is cut into bins.  A right row lies in one bin and a left row is sent to every
    bin it can reach, so each pair meets once and the join is an equality join, spread over bins.
    """
    width = max(BIN, 2 * within)
    # A second of room on either side, as bins go by whole seconds.
    reach = [F.floor((_seconds(times[0]) + d) / width).cast("long") for d in (-within - 1, within + 1)]
    a = left.select(F.struct(*left.columns).alias("left"), F.explode(F.sequence(*reach)).alias("_bin_left"))
    b = right.select(F.struct(*right.columns).alias("right"), F.floor(_seconds(times[0]) / width).cast("long").alias("_bin_right"))
    match = F.col("_bin_left") == F.col("_bin_right")
    for c in same:
        match = match & F.col(f"left.{c}").eqNullSafe(F.col(f"right.{c}"))
    limit = F.expr(f"INTERVAL '{within}' SECOND")
    for t in times:
        gap = F.col(f"left.{t}") - F.col(f"right.{t}")
        match = match & (gap <= limit) & (gap >= -limit)
    return a.join(b, match).select("left", "right")


def under_way_by_hour(trips: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """How many ``trips`` of each group are under way at once, per clock hour in which any is.

    A trip is under way from ``start`` until just before ``end``.  ``peak_trips`` is the largest
    number at one moment, ``peak_at`` the first such moment and ``average_trips`` the mean over the
    hour.  Trips are cut at full hours, so every hour of a group is counted apart; starts and ends
    at one moment are added up first, so a busy hour has no more rows than moments.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.col(end) - F.expr("INTERVAL '0.000001' SECOND")
    hours = F.explode(F.sequence(*[F.floor(_seconds(t) / 3600).cast("int") for t in (start, last)]))
    slices = (trips.where(F.col(end) > F.col(start)).select(group, start, end, hours.alias("_hour"))
              .withColumn("hour_start", _epoch() + F.make_dt_interval(F.lit(0), F.col("_hour")))
              .select(group, "hour_start", F.greatest(start, "hour_start").alias("_from"),
                      F.least(F.col(end), F.col("hour_start") + hour).alias("_until")))
    moments = slices.select(group, "hour_start", F.inline(F.array(
        F.struct(F.col("_from").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("_until").alias("moment"), F.lit(-1).alias("change")))))
    changes = moments.groupBy(group, "hour_start", "moment").agg(F.sum("change").alias("change"))
    by_hour = Window.partitionBy(group, "hour_start").orderBy("moment")
    count = changes.withColumn("count", F.sum("change").over(by_hour)).withColumn("_next", F.lead("moment").over(by_hour))
    lasting = (F.col("_next") - F.col("moment")).cast("interval second").cast("decimal(20,6)")
    first_peak = F.min(F.struct((-F.col("count")).alias("less"), "moment"))
    return count.groupBy(group, "hour_start").agg(
        first_peak.alias("_peak"), F.sum(F.col("count") * lasting).alias("_seconds")).select(
        group, "hour_start", (-F.col("_peak.less")).alias("peak_trips"), F.col("_peak.moment").alias("peak_at"),
        (F.col("_seconds").cast("double") / 3600).alias("average_trips"))
