"""Overlapping bookings of one venue, found by counting events that start and end per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_curate.functions import text


def double_bookings(events: DataFrame) -> DataFrame:
    """One row per venue and maximal run of days that each have two or more events.

    A venue is a stripped pair of city and venue; events without one, without dates or with an end
    before their start are left out.  ``peak`` is the most events on one day, ``events`` how many
    take place on any of the days.  Starts and ends are summed by venue and day before the window,
    so a venue with very many events has no more rows there than the calendar has days.
    """
    city, venue = text.strip(F.col("city")), text.strip(F.col("venue"))
    held = events.select(city.alias("city"), venue.alias("venue"), "start_date", "end_date").where(
        "city <> '' AND venue <> '' AND start_date <= end_date")
    edges = held.select("city", "venue", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    days = edges.groupBy("city", "venue", "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))

    by_day = Window.partitionBy("city", "venue").orderBy("day")
    counted = days.withColumns({"booked": F.sum(F.col("started") - F.col("ended")).over(by_day),
                                "until": F.date_sub(F.lead("day").over(by_day), 1)})
    begins = (F.col("booked") >= 2) & (F.lag("booked", 1, 0).over(by_day) < 2)
    runs = (counted.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(by_day))
            .where("booked >= 2"))
    first_day = F.when(F.col("begins"), F.col("booked")).otherwise(F.col("started"))
    return runs.groupBy("city", "venue", "run").agg(
        F.min("day").alias("from_date"), F.max("until").alias("to_date"),
        F.max("booked").alias("peak"), F.sum(first_day).alias("events")).drop("run")
