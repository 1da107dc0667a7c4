"""Date bucketing helpers. Date formatting is slow, so group by ``month_start`` and format after aggregating."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, trunc


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")
