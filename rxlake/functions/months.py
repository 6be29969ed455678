"""Helpers for `yyyyMM` months in data and file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_ym_interval,
    nullif,
    regexp_extract,
    regexp_substr,
    sequence,
    to_date,
)

from rxlake.functions.text import ColumnOrName

# Valid months run from 200001 to 209912, so no monthly series has more than 1,200 points.
_MONTH = r"20[0-9]{2}(?:0[1-9]|1[0-2])"
_VALID_MONTH = rf"(?U)\A\s*+({_MONTH})\s*+\z"

PARTITION, OTHER_MONTHS = "month", "other"

_PERIOD_IN_NAME = r"[0-9]{4}(?:0[1-9]|1[0-2])"
_DATE_IN_NAME = r"20[0-9]{6}"


def parse_month(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is a valid `yyyyMM` month in 2000-2099, otherwise null."""
    return nullif(regexp_extract(text, _VALID_MONTH, 1), lit(""))


def month_partition() -> Column:
    """Return a row's partition value: `year_month` if valid, otherwise `other`. There are at most 1,201 partitions."""
    return coalesce(parse_month("year_month"), lit(OTHER_MONTHS))


def get_partition_for_month(month: str) -> str:
    """Return the partition value for a Python month string. See `month_partition`."""
    return month if re.fullmatch(_MONTH, month) else OTHER_MONTHS


def month_start(text: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the month is invalid."""
    return to_date(parse_month(text), "yyyyMM")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as `yyyyMM`."""
    return (F.year(date) * 100 + F.month(date)).cast("string")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index. Consecutive months differ by one, including across year boundaries."""
    return F.year(date) * 12 + F.month(date)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive."""
    return sequence(start, end, make_ym_interval(months=lit(1)))


def file_period(name: ColumnOrName) -> Column:
    """Extract the month from a feed file name: the first six digits ending in 01-12, or null if absent."""
    return regexp_substr(name, lit(_PERIOD_IN_NAME))


def release_date(name: ColumnOrName) -> Column:
    """Extract the `yyyyMMdd` string from a lookup release name, or null if absent. The date is not validated."""
    return regexp_substr(name, lit(_DATE_IN_NAME))


def month_range(start: str, end: str) -> list[str]:
    """List the `yyyyMM` months from `start` to `end`, inclusive, for use as a job parameter."""
    years = range(int(start[:4]), int(end[:4]) + 1)
    months = (f"{year}{month:02d}" for year in years for month in range(1, 13))
    return [month for month in months if start <= month <= end]
