"""The calendar dimension, built from rules.

One row per day from ``start`` to ``end``: the yyyyMMdd key, ISO week, calendar
quarter, July-to-June financial year labelled ``FY2023/24``, June as the end of
the financial year (EOFY), southern-hemisphere seasons, weekends and public
holidays.  Days come from ``explode(sequence(start, end))``, a narrow plan with
one row per day; the span, not the data, sets its size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.loads import DATE_COLUMNS

# Public holidays that fall on the same day every year (MM-dd): New Year's Day,
# Australia Day, Anzac Day, Christmas Day and Boxing Day.
FIXED_HOLIDAYS = ["01-01", "01-26", "04-25", "12-25", "12-26"]


def financial_year(day: Column) -> Column:
    """July-to-June financial year label: 2023-07-01 to 2024-06-30 is FY2023/24."""
    start = F.when(F.month(day) >= 7, F.year(day)).otherwise(F.year(day) - 1)
    return F.format_string("FY%d/%02d", start, (start + 1) % 100)


def season(day: Column) -> Column:
    """Southern seasons: Summer Dec-Feb, Autumn Mar-May, Winter Jun-Aug, Spring Sep-Nov."""
    m = F.month(day)
    return (F.when(m.isin(12, 1, 2), "Summer").when(m.isin(3, 4, 5), "Autumn")
            .when(m.isin(6, 7, 8), "Winter").otherwise("Spring"))


def build_calendar(spark: SparkSession, start: Column | date, end: Column | date,
                   holidays: list[str] | None = None,
                   holiday_dates: list[date] | None = None) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive.

    ``holidays`` are recurring days as ``MM-dd`` (default :data:`FIXED_HOLIDAYS`);
    ``holiday_dates`` adds one-off dates such as moveable feasts.
    """
    lo = start if isinstance(start, Column) else F.lit(start)
    hi = end if isinstance(end, Column) else F.lit(end)
    recurring = holidays if holidays is not None else FIXED_HOLIDAYS
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("d"))
    d = F.col("d")
    holiday = F.date_format(d, "MM-dd").isin(*recurring)
    if holiday_dates:
        holiday = holiday | d.isin(*holiday_dates)
    out = days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day"), F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).cast("smallint").alias("year"), financial_year(d).alias("financial_year"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"), holiday.alias("is_public_holiday"),
        (F.month(d) == 6).alias("is_eofy_month"), season(d).alias("season"))
    return out.select(*DATE_COLUMNS)


def calendar_for_span(calendar: DataFrame) -> DataFrame:
    """Rebuild a calendar over the span of an existing one (first to last day), gaps filled."""
    span = calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    return build_calendar(calendar.sparkSession, span.select("lo").scalar(),
                          span.select("hi").scalar())
