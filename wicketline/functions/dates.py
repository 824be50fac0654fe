"""Calendar attributes of a DATE column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter day names, Monday first, as the date dimension stores them.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKEND_DAYS = ("Sat", "Sun")


def iso_weekday(d: Column) -> Column:
    """Monday = 1 .. Sunday = 7 (Spark's dayofweek makes Sunday 1)."""
    return (F.weekday(d) + 1).cast("bigint")


def day_name(d: Column) -> Column:
    """Three-letter English day name, independent of the session locale."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.weekday(d) + 1)


def date_attributes(d: Column) -> list[Column]:
    """The date dimension's attribute columns for a DATE expression, in table order."""
    name = day_name(d)
    return [
        d.alias("full_dt"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        iso_weekday(d).alias("dayofweek"),
        F.dayofmonth(d).cast("bigint").alias("dayofmonth"),
        F.dayofyear(d).cast("bigint").alias("dayofyear"),
        name.alias("dayofweekname"),
        F.when(d.isNotNull(), name.isin(*WEEKEND_DAYS)).alias("isweekend"),
    ]
