"""Unicode-aware text normalization."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lit, lower, regexp_replace, rlike, translate

# The lookbehind keeps matching linear on long runs of internal whitespace.
_OUTER_WHITESPACE = r"(?U)\A\s+|(?<!\s)\s+\z"
_INVALID_NAME_CHARS = "[^a-z0-9_]"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this handles tabs, newlines and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, so that 'on-HOLD' becomes 'On-Hold'.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    padded = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(padded), r" (?=\p{L})", "")


def equals_normalized(text: Column | str, expected: str) -> Column:
    """Check whether `text` equals `expected`, ignoring case and surrounding whitespace. False for null."""
    return rlike(text, lit(rf"(?iU)\A\s*{re.escape(expected)}\s*\z")).eqNullSafe(True)


def normalize_name(header: str) -> str:
    """Turn a header into a column name: ' Unit Price (NGN) ' becomes 'unit_price_ngn'."""
    return re.sub(_INVALID_NAME_CHARS, "", header.strip().lower().replace(" ", "_"))


def normalize_header(header: Column | str) -> Column:
    """Apply the `normalize_name` rules to a column of headers, such as the header rows of many workbooks."""
    underscored = translate(lower(strip_whitespace(header)), " ", "_")
    return regexp_replace(underscored, _INVALID_NAME_CHARS, "")
