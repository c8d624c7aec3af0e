"""Record rules as Column expressions: the request-id pattern and the month/day/year date rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# GOV-dddd-dddd, where d is any Unicode decimal digit; case-sensitive, whole value.
ID_PATTERN = r"^GOV-\p{Nd}{4}-\p{Nd}{4}\z"
# The same pattern on a stored (unstripped) value, which may end in one line feed.
STORED_ID_PATTERN = r"^GOV-\p{Nd}{4}-\p{Nd}{4}\n?\z"

# month/day/year: one or two ASCII digits, one or two, exactly four; nothing else.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def id_matches(c: Column) -> Column:
    """True when the value is exactly the id pattern; null for a null value."""
    return c.rlike(ID_PATTERN)


def stored_id_matches(c: Column) -> Column:
    return c.rlike(STORED_ID_PATTERN)


def parse_date(c: Column) -> Column:
    """A real calendar date written month/day/year (year 0001 or later), else null.

    The shape is checked by a regex first, so ISO dates, two-digit years, padding
    and trailing text all give null instead of an error under ANSI mode.
    """
    ok_shape = c.rlike(DATE_SHAPE) & ~c.endswith("/0000")
    return F.when(ok_shape, F.try_to_date(c, DATE_FORMAT))


def date_ok(c: Column) -> Column:
    """True when the value follows the date rule; false for null."""
    return F.coalesce(parse_date(c).isNotNull(), F.lit(False))
