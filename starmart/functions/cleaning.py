"""Cleaning and typing expressions for raw sales exports.

All are plain Spark column expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import MONEY, RATING

# Dates in the export are month/day/four-digit year, month and day with one or two digits.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"

# Valid literals of the export's numeric columns: optional sign and digits for
# integers; decimal notation with an optional exponent for doubles. Surrounding
# spaces, letters and a decimal point in an integer column are not valid.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
DOUBLE_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip U+0020 spaces at both ends (tabs stay) and turn an empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_mdy_date(c) -> Column:
    """Parse ``M/d/yyyy`` text; any other form or an impossible date gives NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, MDY_FORMAT))


def to_money(c) -> Column:
    """Round a double half away from zero (from its shortest decimal form) to decimal(14,2)."""
    return F.round(_col(c), 2).try_cast(MONEY)


def to_rating(c) -> Column:
    """Round a double half away from zero to decimal(4,2)."""
    return F.round(_col(c), 2).try_cast(RATING)


def valid_number_literal(c, data_type: T.DataType) -> Column:
    """True when the text is a literal that fits the numeric type (NULL text gives NULL)."""
    pattern = DOUBLE_LITERAL if isinstance(data_type, (T.DoubleType, T.FloatType)) \
        else INTEGER_LITERAL
    return _col(c).rlike(pattern) & (_col(c).isNull() | _col(c).try_cast(data_type).isNotNull())


def parse_export_number(c, data_type: T.DataType) -> Column:
    """Type one raw export field: invalid or out-of-range literals become NULL."""
    c = _col(c)
    return F.when(valid_number_literal(c, data_type), c.try_cast(data_type))


def date_key(d) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(d), "MMMM")
