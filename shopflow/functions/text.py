"""Text expressions: phone masking and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask appended after the kept prefix of a phone number: seven asterisks.
PHONE_MASK = "*******"
# Characters of the original phone number that stay visible.
PHONE_KEEP = 4


def mask_phone(tel: Column) -> Column:
    """First four characters of ``tel`` followed by exactly seven ``*``.

    The length of the original does not matter; NULL stays NULL.
    Characters, not bytes, are counted.
    """
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_MASK)))


def keyword_tokens(keyword: str) -> list[str]:
    """Lower-cased white-space separated tokens of a search keyword."""
    return (keyword or "").lower().split()


def contains_all_tokens(text: Column, keyword: str) -> Column:
    """True when lower-cased ``text`` contains every token of ``keyword``.

    An empty or all-space keyword matches every row.
    """
    tokens = keyword_tokens(keyword)
    cond = F.lit(True)
    lowered = F.lower(text)
    for tok in tokens:
        cond = cond & F.coalesce(F.contains(lowered, F.lit(tok)), F.lit(False))
    return cond
