"""How delays spread: arrivals due before each departure, and spells of delayed departures.

Both work on the current flights (one version per id) and on clock times in whole minutes. Flights are
counted per airport and minute first, so a hub fills no task, however many flights it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import delay_label, flight_date_from_id
from tarmac.operators.explore import known

DAY = 1440


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes since midnight of a clock time written as the number hhmm, NULL when it is none."""
    t = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    hours, minutes = F.floor(t / 100), F.pmod(t, F.lit(100.0))
    return F.when((t == F.floor(t)) & (t >= 0) & (hours <= 23) & (minutes <= 59), (hours * 60 + minutes).cast("int"))


def timed_flights(current: DataFrame) -> DataFrame:
    """Flights with a date in their id and a valid scheduled departure: `day`, `due_out` and `due_in` (minutes from midnight of that day)."""
    timed = current.select("*", flight_date_from_id("_id").alias("day"), clock_minutes("crsdeptime").alias("due_out"), clock_minutes("crsarrtime").alias("_in"),
                           delay_label("depdelay").alias("label")).where("day IS NOT NULL AND due_out IS NOT NULL")
    next_day = F.when(F.col("_in") < F.col("due_out"), DAY).otherwise(0)
    return timed.withColumn("due_in", F.col("_in") + next_day).drop("_in")


def departures(timed: DataFrame) -> DataFrame:
    """Flights with a known origin and delay."""
    return timed.where("origin IS NOT NULL AND label IS NOT NULL")


def arrival_exposure(current: DataFrame, within: int = 120, late: float = 40.0) -> DataFrame:
    """Per departure, the arrivals due at its airport in the `within` minutes before it (not more than a day), and how many of them came `late`.

    Arrivals and departures meet per airport and day. An arrival late in the day also counts for
    the next day, at a minute before its midnight.
    """
    timed = timed_flights(current)
    due = timed.where("dest IS NOT NULL AND due_in IS NOT NULL").select(
        F.col("dest").alias("origin"), F.date_add("day", (F.col("due_in") / DAY).cast("int")).alias("day"), (F.col("due_in") % DAY).alias("minute"),
        F.coalesce(known("arrdelay") >= late, F.lit(False)).alias("late"))
    due = due.groupBy("origin", "day", "minute").agg(F.count("*").alias("n_due"), F.count_if("late").alias("n_late"))
    places = F.array(F.struct("day", "minute"), F.struct(F.date_add("day", 1).alias("day"), (F.col("minute") - DAY).alias("minute")))
    due = due.select("origin", F.inline(places), "n_due", "n_late").where(F.col("minute") >= -within)
    out = departures(timed).select("_id", "origin", "label", "day", F.col("due_out").alias("minute"))
    asked = out.select("origin", "day", "minute").distinct().withColumns({"n_due": F.lit(0), "n_late": F.lit(0), "asked": F.lit(True)})
    before = Window.partitionBy("origin", "day").orderBy("minute").rangeBetween(-within, -1)
    counts = asked.unionByName(due.withColumn("asked", F.lit(False))).select(
        "origin", "day", "minute", "asked", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n_due", "n_late"))).where("asked")
    return out.join(counts, ["origin", "day", "minute"]).select("_id", "origin", "label", "n_due", "n_late")


def disruption_spells(current: DataFrame, gap: int = 60) -> DataFrame:
    """Spells of delayed departures per airport: each is due out less than `gap` minutes after the one before."""
    delayed = departures(timed_flights(current)).where("label = 1.0")
    due = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("due_out"))
    minutes = delayed.groupBy("origin", due.alias("due")).agg(F.count("*").alias("n"), F.sum("depdelay").alias("delay"))
    order = Window.partitionBy("origin").orderBy("due")
    starts = F.coalesce(F.col("due") - F.lag("due").over(order) >= F.make_dt_interval(mins=F.lit(gap)), F.lit(True))
    numbered = minutes.withColumn("starts", starts.cast("long")).withColumn("spell", F.sum("starts").over(order))
    return numbered.groupBy("origin", "spell").agg(
        F.min("due").alias("spell_start"), F.max("due").alias("spell_end"), F.sum("n").alias("n_flights"), (F.sum("delay") / F.sum("n")).alias("avg_delay")).drop("spell")
