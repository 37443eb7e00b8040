"""Date expressions for the month-end calendar."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, last_day, lit

from panelcast.schema import FIRST_MONTH_END, LAST_MONTH_END

N_MONTHS = (
    (LAST_MONTH_END.year - FIRST_MONTH_END.year) * 12
    + LAST_MONTH_END.month
    - FIRST_MONTH_END.month
    + 1
)


def is_calendar_month_end(
    date_col: str, start: date = FIRST_MONTH_END, end: date = LAST_MONTH_END
) -> Column:
    """Check whether a date is a month-end between ``start`` and ``end``, inclusive."""
    return expr(
        f"{date_col} = last_day({date_col}) AND {date_col} BETWEEN DATE'{start}' AND DATE'{end}'"
    )


def month_index(date_col: str) -> Column:
    """Return the zero-based index of a month-end in the reporting calendar."""
    return expr(
        f"(year({date_col}) - {FIRST_MONTH_END.year}) * 12 + month({date_col}) - {FIRST_MONTH_END.month}"
    )


def month_end(index: Column) -> Column:
    """Return the month-end at the given index of the reporting calendar."""
    return add_months_to_month_end(lit(FIRST_MONTH_END), index)


def add_months_to_month_end(date_col: Column | str, months: Column | int = 1) -> Column:
    """Add ``months`` to a date and return the last day of the resulting month."""
    return last_day(add_months(date_col, months))


def years_since_base_year(date_col: str) -> Column:
    """Return the calendar years since the base year of the profile levels, regardless of the calendar being built."""
    return expr(f"year({date_col}) - {FIRST_MONTH_END.year}")


def annual_seasonality(date_col: str) -> Column:
    """Return the seasonal component of emissions: a sine wave with a one-year period, peaking in March."""
    return expr(f"sin(2 * pi() * month({date_col}) / 12)")
