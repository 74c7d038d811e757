"""Local calendar fields, cyclical encodings, day parts and holiday flags.

All fields are taken from the local wall clock of the UTC instant in an IANA
zone; joins and ordering stay on instants, so the repeated autumn hour keeps
two rows with local hour 2.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timecols import DEFAULT_TZ, local_wall_clock

CALENDAR_FIELDS = ["hour", "day_of_week", "day_of_month", "month", "quarter", "year", "week_of_year"]
# Period of each cyclical field: hours per day, months per year (one-based), days per week.
CYCLE_PERIODS = {"hour": 24, "month": 12, "day_of_week": 7}
CYCLICAL_FIELDS = [f"{f}_{s}" for f in CYCLE_PERIODS for s in ("sin", "cos")]
DAY_PART_FLAGS = ["is_morning", "is_afternoon", "is_evening", "is_night", "is_weekend"]
HOLIDAY_FLAGS = ["is_holiday", "is_day_before_holiday", "is_day_after_holiday"]


def calendar_columns(ts: str | Column = "ts", tz: str | Column = DEFAULT_TZ) -> list[Column]:
    """hour, day_of_week (Monday 0), day_of_month, month, quarter, year and ISO week of the local time."""
    loc = local_wall_clock(ts, tz)
    return [
        F.hour(loc).alias("hour"),
        F.weekday(loc).alias("day_of_week"),
        F.dayofmonth(loc).alias("day_of_month"),
        F.month(loc).alias("month"),
        F.quarter(loc).alias("quarter"),
        F.year(loc).alias("year"),
        F.weekofyear(loc).alias("week_of_year"),
    ]


def calendar_fields(df: DataFrame, ts: str = "ts", tz: str | Column = DEFAULT_TZ) -> DataFrame:
    return df.select("*", *calendar_columns(ts, tz))


def cyclical_columns(ts: str | Column = "ts", tz: str | Column = DEFAULT_TZ) -> list[Column]:
    """``{x}_sin`` and ``{x}_cos`` of ``2*pi*x/period`` for local hour, month and weekday."""
    loc = local_wall_clock(ts, tz)
    raw = {"hour": F.hour(loc), "month": F.month(loc), "day_of_week": F.weekday(loc)}
    out = []
    for name, period in CYCLE_PERIODS.items():
        angle = raw[name] * (2.0 * math.pi / period)
        out += [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]
    return out


def cyclical_encode(df: DataFrame, ts: str = "ts", tz: str | Column = DEFAULT_TZ) -> DataFrame:
    return df.select("*", *cyclical_columns(ts, tz))


def day_part_columns(ts: str | Column = "ts", tz: str | Column = DEFAULT_TZ) -> list[Column]:
    """Morning [6,12), afternoon [12,18), evening [18,22), night otherwise; weekend is Saturday or Sunday."""
    loc = local_wall_clock(ts, tz)
    h = F.hour(loc)
    morning = (h >= 6) & (h < 12)
    afternoon = (h >= 12) & (h < 18)
    evening = (h >= 18) & (h < 22)
    return [
        morning.alias("is_morning"),
        afternoon.alias("is_afternoon"),
        evening.alias("is_evening"),
        (~(morning | afternoon | evening)).alias("is_night"),
        F.weekday(loc).isin(5, 6).alias("is_weekend"),
    ]


def day_part_flags(df: DataFrame, ts: str = "ts", tz: str | Column = DEFAULT_TZ) -> DataFrame:
    return df.select("*", *day_part_columns(ts, tz))


def holiday_dates(holidays: DataFrame, date_col: str = "holiday_date") -> DataFrame:
    """Distinct holiday dates, marked for a broadcast join.

    A holiday calendar has at most a few dozen rows per year, so its size is
    bounded by the calendar span, not by the data.
    """
    return F.broadcast(holidays.select(F.col(date_col).alias("_hdate")).distinct())


def with_is_holiday(df: DataFrame, holidays: DataFrame, ts: str = "ts", tz: str | Column = DEFAULT_TZ) -> DataFrame:
    d = F.to_date(local_wall_clock(ts, tz))
    marked = df.withColumn("_ldate", d).join(holiday_dates(holidays), F.col("_ldate") == F.col("_hdate"), "left")
    return marked.withColumn("is_holiday", F.col("_hdate").isNotNull()).drop("_hdate", "_ldate")


def holiday_adjacency_row(is_holiday: str, w: Window) -> list[Column]:
    """Day-before and day-after flags shifted by one grid row, false at the ends."""
    return [
        F.coalesce(F.lead(is_holiday, 1).over(w), F.lit(False)).alias("is_day_before_holiday"),
        F.coalesce(F.lag(is_holiday, 1).over(w), F.lit(False)).alias("is_day_after_holiday"),
    ]


def holiday_adjacency_day(
    df: DataFrame, holidays: DataFrame, ts: str = "ts", tz: str | Column = DEFAULT_TZ
) -> DataFrame:
    """Day-before and day-after flags by calendar day: the next or previous local date is a holiday."""
    d = F.to_date(local_wall_clock(ts, tz))
    h = holiday_dates(holidays)
    x = df.withColumn("_ldate", d)
    x = x.join(h.withColumnRenamed("_hdate", "_hb"), F.date_add(F.col("_ldate"), 1) == F.col("_hb"), "left")
    x = x.join(h.withColumnRenamed("_hdate", "_ha"), F.date_sub(F.col("_ldate"), 1) == F.col("_ha"), "left")
    return (
        x.withColumn("is_day_before_holiday", F.col("_hb").isNotNull())
        .withColumn("is_day_after_holiday", F.col("_ha").isNotNull())
        .drop("_ldate", "_hb", "_ha")
    )


def spine_local_days(
    areas: DataFrame,
    start_date: str,
    end_date: str,
    area: str = "area",
    tz: str = "tz",
) -> DataFrame:
    """Every hourly instant from local midnight of ``start_date`` to local midnight of ``end_date``.

    Per area in its own zone; days around clock changes have 23 or 25 rows.
    The caller keeps only areas with a known zone. The hours are generated per
    (area, local day), so a long range is spread across tasks.
    """
    from gridcast.functions.timecols import local_midnight_instant

    days = areas.filter(F.col(tz).isNotNull()).select(
        F.col(area).alias("area"),
        F.col(tz).alias("_tz"),
        F.explode(
            F.sequence(F.to_date(F.lit(start_date)), F.date_sub(F.to_date(F.lit(end_date)), 1))
        ).alias("local_date"),
    ).repartition("area", "local_date")
    start = F.unix_seconds(local_midnight_instant(F.col("local_date"), F.col("_tz")))
    end = F.unix_seconds(local_midnight_instant(F.date_add(F.col("local_date"), 1), F.col("_tz")))
    hours = days.select(
        "area", "_tz", "local_date", F.explode(F.sequence(start, end - 3600, F.lit(3600).cast("bigint"))).alias("_s")
    )
    ts = F.timestamp_seconds("_s")
    return hours.select(
        "area",
        ts.alias("ts"),
        "local_date",
        F.hour(local_wall_clock(ts, F.col("_tz"))).alias("local_hour"),
    )


def keyed_calendar(df: DataFrame, keys: Sequence[str], ts: str = "ts", tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """One row per (keys, ts) with the calendar fields; repeated rows collapse."""
    return df.select(*keys, ts).distinct().select(*keys, ts, *calendar_columns(ts, tz))
