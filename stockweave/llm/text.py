"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. Pure ASCII texts take the fast
    built-in; the others are translated letter by letter."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
             .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
