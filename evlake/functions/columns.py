"""Column-level helpers: the numeric text rule, name quoting and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a fraction alone,
# surrounded by optional white space. Exponents, words and empty text do not match.
NUMBER_TEXT_PATTERN = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$"


def quoted(name: str) -> str:
    """Back-quote a column name so that dots, spaces and ':@' survive SQL parsing."""
    return "`" + name.replace("`", "``") + "`"


def text_to_int(col: Column | str) -> Column:
    """Text to a 32-bit integer, truncated toward zero.

    The value is read only when the trimmed text is a plain decimal number, and it
    must fit a signed 32-bit integer; anything else gives null. The rule does not
    depend on the session's ANSI setting: ``' 12 '`` -> 12, ``'12.7'`` -> 12,
    ``'-12.7'`` -> -12, ``''``, ``'1e3'``, ``'n/a'``, ``'2147483648'`` -> null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The digits before the point; without any, the value lies between -1 and 1.
    whole = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("int")))


def created_month(col: Column | str) -> Column:
    """First day of the UTC month of epoch seconds held as text; other text gives null.

    The session's time zone makes no difference.
    """
    seconds = (F.col(col) if isinstance(col, str) else col).try_cast("bigint")
    days = F.floor(seconds / 86_400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def relative_path(file_uri: Column, root_uri: str) -> Column:
    """Path of a file relative to a root folder, given both as qualified URIs.

    ``file_uri`` is usually ``_metadata.file_path``; ``root_uri`` is the qualified
    root from :func:`evlake.session.qualified_uri`.
    """
    prefix = root_uri.rstrip("/") + "/"
    return F.when(
        F.startswith(file_uri, F.lit(prefix)), F.substring(file_uri, len(prefix) + 1, 1 << 30)
    ).otherwise(file_uri)
