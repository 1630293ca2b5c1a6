"""Column expressions for cleaning manually entered text and building path-safe labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PATH_LABEL_LENGTH = 64


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Remove any of ``characters`` from both ends."""
    return F.btrim(text, F.lit(characters))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def comma_list(text: Column | str) -> Column:
    """Split on commas into stripped, non-empty items, keeping duplicates. Null yields an empty array."""
    items = F.split(F.coalesce(text, F.lit("")), ",")
    return F.array_remove(F.transform(items, lambda item: strip(item)), "")


def tag_of(label: Column | str) -> Column:
    """Slugify a label by joining its runs of ASCII letters and digits with underscores."""
    return F.array_join(F.regexp_extract_all(label, F.lit("[0-9A-Za-z]+"), 0), "_")


def path_label(label: Column) -> Column:
    """Convert an arbitrary label to a safe directory name; distinct labels get distinct names.

    Short labels containing only safe characters are returned unchanged. Any other label, such as
    ``../x`` or one too long for a file system, becomes a readable slug followed by a hash.
    """
    is_safe = label.rlike(rf"\A[0-9A-Za-z_-]{{1,{_PATH_LABEL_LENGTH}}}\z")
    slug = F.substring(tag_of(label), 1, _PATH_LABEL_LENGTH)
    digest = F.substring(F.sha2(label, 256), 1, 24)
    return F.when(is_safe, label).otherwise(F.concat(slug, F.lit("~"), digest))
