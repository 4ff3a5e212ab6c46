"""Column expressions for derived cardholder attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_diff, floor

# Average year length, used to calculate ages.
DAYS_PER_YEAR = 365.25


def age_on(date: Column, birth_date: Column) -> Column:
    """Return the age on ``date`` in whole average-length years. May differ from calendar age near a birthday."""
    return floor(date_diff(date, birth_date) / DAYS_PER_YEAR)


def full_name(first: Column, last: Column) -> Column:
    """Join the first and last names with a space. Nulls are skipped, so two nulls produce an empty string."""
    return concat_ws(" ", first, last)
