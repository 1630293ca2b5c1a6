"""Lenient URL parsing: the scheme is optional, and malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_REGEX = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the lowercase host, without user info, port or trailing dot."""
    return F.lower(F.rtrim(F.regexp_extract(url, _URL_REGEX, 1), F.lit(".")))


def url_path(url: Column) -> Column:
    """Extract the raw path, which may be empty."""
    return F.regexp_extract(url, _URL_REGEX, 2)


def url_query(url: Column) -> Column:
    """Extract the query string including the leading ``?``, or an empty string if there is none."""
    return F.regexp_extract(url, _URL_REGEX, 3)
