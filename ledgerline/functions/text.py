"""Text functions: Unicode lengths and the legacy password digest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_length(c: Column) -> Column:
    """Length in Unicode code points; null for null."""
    return F.char_length(c)


def legacy_digest(secret: Column) -> Column:
    """MD5 of the UTF-8 bytes as 32 lower-case hex characters; null for null."""
    return F.md5(F.encode(secret, "UTF-8"))


def canon(c: Column) -> Column:
    """Trimmed and lower-cased, for enum values that compare ignoring case and outer spaces."""
    return F.lower(F.trim(c))
