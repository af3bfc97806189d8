"""Customer keys. Customers are identified by name alone, ignoring case and leading or trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, md5, trim


def normalize_name(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces. Tabs and inner spaces are preserved."""
    return lower(trim(text))


def customer_key(name: Column | str) -> Column:
    """Return the MD5 hex digest of the normalized name."""
    return md5(normalize_name(name))
