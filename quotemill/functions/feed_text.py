"""Parse feed text into typed values. Malformed input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's formats: prices such as "6812,40", "12," or ",5", and dates such as 2.09.2024.
PRICE_PATTERN = r"\A\s*(-?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+))\s*\z"
DATE_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"


def parse_price(text: Column) -> Column:
    """Parse a price with a decimal comma or point, rejecting thousands separators and exponents."""
    return F.translate(F.regexp_extract(text, PRICE_PATTERN, 1), ",", ".").try_cast(
        "double"
    )


def parse_date(text: Column) -> Column:
    """Parse a valid day.month.year date with a four-digit year and optional zero padding."""
    iso_date = F.when(
        text.rlike(DATE_PATTERN), F.regexp_replace(text, DATE_PATTERN, "$3-$2-$1")
    )
    return iso_date.try_cast("date")
