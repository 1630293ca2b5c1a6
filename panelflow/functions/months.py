"""Column expressions for ``YYYYMM`` month codes, requested periods and UTC date parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelflow.functions.text import strip

_SECONDS_PER_DAY = 86_400


def is_month(code: Column) -> Column:
    """Return whether a code is six ASCII digits ending in 01 to 12, or null if the code is null."""
    return code.rlike(r"\A\d{4}(?:0[1-9]|1[0-2])\z")


def year_of(code: Column | str) -> Column:
    """Extract the year from a month code."""
    return F.substring(code, 1, 4).try_cast("int")


def month_of(code: Column | str) -> Column:
    """Extract the calendar month (1 to 12) from a month code."""
    return F.substring(code, 5, 2).try_cast("int")


def month_number(code: Column | str) -> Column:
    """Convert a month code to the number of months since January of year 0, for month arithmetic."""
    return year_of(code) * 12 + month_of(code) - 1


def month_code(month_no: Column) -> Column:
    """Convert a ``month_number`` result back to a ``YYYYMM`` code."""
    return F.lpad(
        (F.floor(month_no / 12) * 100 + month_no % 12 + 1).cast("string"), 6, "0"
    )


def calendar_columns(code: Column | str = "sj_code") -> dict[str, Column]:
    """Derive ``year``, ``month`` and ``month_no`` from a month code, for ``DataFrame.withColumns``."""
    return {
        "year": year_of(code),
        "month": month_of(code),
        "month_no": month_number(code),
    }


def period_of(time_value: Column) -> Column:
    """Parse a time argument into a struct of ``label``, ``from_month`` and ``to_month``.

    ``2011,-2023`` is a range of full years, labelled ``2011-2023``. Any other text, such as
    ``LAST13``, is service-specific: it is used as the label and has null bounds.
    Surrounding whitespace and leftover shell quotes are stripped.
    """
    text = strip(strip(strip(time_value), '"'), "'")
    is_range = text.rlike(r"\A\d{4},-\d{4}\z")
    start_year = F.substring(text, 1, 4)
    end_year = F.substring(text, 7, 4)
    return F.struct(
        F.when(is_range, F.concat_ws("-", start_year, end_year))
        .otherwise(text)
        .alias("label"),
        F.when(is_range, F.concat(start_year, F.lit("01"))).alias("from_month"),
        F.when(is_range, F.concat(end_year, F.lit("12"))).alias("to_month"),
    )


def within_bounds(code: Column, from_month: Column, to_month: Column) -> Column:
    """Return whether a code is within an inclusive range. Always true if either bound is null."""
    return from_month.isNull() | to_month.isNull() | code.between(from_month, to_month)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp as a month code."""
    date = utc_date(instant)
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def utc_month_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    epoch_days = F.unix_date(F.trunc(utc_date(instant), "month"))
    return F.timestamp_seconds(epoch_days.cast("bigint") * _SECONDS_PER_DAY)
