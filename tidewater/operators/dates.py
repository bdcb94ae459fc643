"""First and last day that an occurrence record covers, from mixed date texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cleaning import coerce_integers

#: A year, a month or a day; after a day, a time of any form.
_DATE = r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:T[^/]*)?)?)?"
_EVENT_DATE = rf"(?U)\A\s*{_DATE}(?:(/){_DATE})?\s*\z"


def _day(year: Column, month: Column, day: Column) -> Column:
    """The date with these numbers, given as text of full length; NULL if there is no such day."""
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def _first_and_last(year: Column, month: Column, day: Column) -> tuple[Column, Column]:
    """First and last day of a year, a month or a day; a missing part is NULL."""
    first = _day(year, F.coalesce(month, F.lit("01")), F.when(month.isNull(), "01").otherwise(F.coalesce(day, F.lit("01"))))
    last = F.when(month.isNull(), _day(year, F.lit("12"), F.lit("31"))).when(day.isNull(), F.last_day(first)).otherwise(first)
    return first, last


def _digits(number: Column, most: int, width: int) -> Column:
    """A number from 1 to ``most`` with leading zeros, ``00`` for any other, which no date has, and NULL for NULL."""
    return F.when(number.between(1, most), F.lpad(number.cast("string"), width, "0")).when(number.isNotNull(), "0" * width)


def with_dates(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start_date``, ``end_date`` and ``date_source``; year, month and day must be whole numbers.

    ``eventDate`` is a year, a month, a day, or two of these joined by a slash;
    times and zones are ignored. Where it is missing, has another form, names no
    real date or ends before it starts, ``year``, ``month`` and ``day`` say the
    date, and where these don't either, the dates are NULL and the source is
    ``none``.
    """
    group = lambda k: F.nullif(F.regexp_extract("eventDate", _EVENT_DATE, k), F.lit(""))
    first, last = _first_and_last(group(1), group(2), group(3))
    other_first, other_last = _first_and_last(group(5), group(6), group(7))
    end = F.when(group(4).isNull(), last).when(other_first.isNotNull(), other_last)
    own_first, own_last = _first_and_last(_digits(F.col("year"), 9999, 4), _digits(F.col("month"), 12, 2), _digits(F.col("day"), 31, 2))
    by_event, by_parts = F.col("date_source") == "eventDate", F.col("date_source") == "parts"
    return (rows.select("*", first.alias("__first"), end.alias("__last"), own_first.alias("__own_first"), own_last.alias("__own_last"))
            .withColumn("date_source", F.when(F.col("__first") <= F.col("__last"), "eventDate").when(F.col("__own_first").isNotNull(), "parts").otherwise("none"))
            .select(*rows.columns,
                    F.when(by_event, F.col("__first")).otherwise(F.col("__own_first")).alias("start_date"),
                    F.when(by_event, F.col("__last")).when(by_parts, F.col("__own_last")).alias("end_date"),
                    "date_source"))


def occurrence_dates(occ: DataFrame) -> DataFrame:
    """First and last day of each landing row, and where they come from (see ``with_dates``); copies of a row count once."""
    rows = coerce_integers(occ.select("source_file", "file_row", "id", "eventDate", "year", "month", "day")
                           .dropDuplicates(["source_file", "file_row"]), ["year", "month", "day"])
    return with_dates(rows).drop("eventDate", "year", "month", "day")
