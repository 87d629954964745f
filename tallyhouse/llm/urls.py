"""Extract the URL components used to group pages by site."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract


def extract_host(url: Column) -> Column:
    """Return the lowercased host, or null if the URL has none."""
    host = regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1)
    return nullif(lower(host), lit(""))


def extract_path_section(url: Column) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return regexp_extract(url, r"//[^/?#]*/([^/?#]*)/", 1)
