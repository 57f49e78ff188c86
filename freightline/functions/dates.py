"""Date expressions: weeks, fiscal years and text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.columns import ColumnOrName, col


def week_monday(c: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", col(c)))


def is_monday(c: ColumnOrName) -> Column:
    return F.dayofweek(col(c)) == 2


def iso_week_key(c: ColumnOrName) -> Column:
    """Sortable ISO week key: ISO week-numbering year * 100 + ISO week."""
    c = col(c)
    return (F.extract(F.lit("YEAROFWEEK"), c) * 100 + F.weekofyear(c)).cast("int")


def iso_week_label(c: ColumnOrName) -> Column:
    """Unpadded 'week/year' label of the ISO week."""
    c = col(c)
    return F.concat(F.weekofyear(c).cast("string"), F.lit("/"),
                    F.extract(F.lit("YEAROFWEEK"), c).cast("string"))


def fiscal_year(c: ColumnOrName, start_month: int = 7) -> Column:
    """'FY' plus two-digit start and end years; 2024-06-30 is FY2324 for a July start."""
    start = F.year(F.add_months(col(c), 1 - start_month))
    return F.when(col(c).isNotNull(),
                  F.concat(F.lit("FY"), _two_digits(start), _two_digits(start + 1)))


def _two_digits(year: Column) -> Column:
    return F.lpad((year % 100).cast("string"), 2, "0")


def parse_date(c: ColumnOrName, fmt: str = "yyyyMMdd") -> Column:
    """Text to date; '', NULL and invalid dates give NULL."""
    return F.try_to_date(col(c), fmt)


def reformat_date(c: ColumnOrName, src: str = "yyyyMMdd", dst: str = "dd.MM.yyyy") -> Column:
    return F.date_format(parse_date(c, src), dst)


def on_or_before(c: ColumnOrName, as_of: str, days: int) -> Column:
    """Date is on or before ``as_of`` minus ``days``."""
    return col(c) <= F.date_sub(F.lit(as_of).cast("date"), days)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed hours from ``start`` to ``end`` (timestamps), as double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 3.6e9
