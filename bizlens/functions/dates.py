"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A week date written day/month/two-digit-year with one or two digits per part.
SHORT_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
# Two-digit years below this pivot are 20xx, the rest 19xx.
CENTURY_PIVOT = 70


def is_short_date(c: Column | str) -> Column:
    """Whether :func:`parse_short_date` can read the text; false for NULL."""
    return _col(c).rlike(SHORT_DATE_PATTERN) & F.try_to_date(_col(c), "d/M/yy").isNotNull()


def parse_short_date(c: Column | str) -> Column:
    """Parse ``d/M/yy`` text (``3/5/21`` or ``03/05/21``) into a DATE.

    Years 00-69 become 20xx and 70-99 become 19xx. A non-NULL value that is
    not such a date raises an error, so a bad file fails the job rather than
    losing rows.
    """
    text = _col(c)
    # Spark reads a two-digit year into 2000-2099; later years move back a century.
    parsed = F.try_to_date(text, "d/M/yy")
    dated = F.when(F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(is_short_date(text) | text.isNull(), dated).otherwise(
        F.raise_error(F.concat(F.lit("unparseable week_date: "), text)).cast("date"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """The month of a date as text ``yyyy-MM-01``."""
    return F.date_format(F.trunc(_col(c), "month"), "yyyy-MM-01")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, capitalised (``Monday``)."""
    return F.date_format(_col(c), "EEEE")


def padded_weekday(c: Column | str) -> Column:
    """Lower-case weekday name right-padded with spaces to 9 characters."""
    return F.rpad(F.lower(F.date_format(_col(c), "EEEE")), 9, " ")
