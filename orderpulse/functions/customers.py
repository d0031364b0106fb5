"""Column functions for customer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_industries(text: Column | str = "specialized_industries") -> Column:
    """Split an industry list on ';' exactly as delivered.

    No trimming, case change or de-duplication: 'A;' gives 'A' and '', and
    'A;A' gives two items.
    """
    return F.split(_c(text), ";", -1)


def has_industries(text: Column | str = "specialized_industries") -> Column:
    """True when the list is neither NULL nor empty text."""
    t = _c(text)
    return t.isNotNull() & (t != F.lit(""))


def strip_space(text: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike
    ``trim``, which removes only spaces)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def is_canonical_id(cid: Column | str = "customer_id") -> Column:
    """Exactly ten ASCII digits."""
    return _c(cid).rlike(r"^[0-9]{10}$")


def canonical_customer_id(cid: Column | str = "customer_id") -> Column:
    """The ten-digit id a dirty id probably means.

    Surrounding white space is removed and what remains, when it is one to
    ten ASCII digits, is left-padded with zeros; otherwise NULL.
    """
    trimmed = strip_space(cid)
    return F.when(trimmed.rlike(r"^[0-9]{1,10}$"), F.lpad(trimmed, 10, "0"))
