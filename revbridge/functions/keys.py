"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL key part, so that NULL and '' hash differently.
NULL_KEY_PART = "_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the key parts' text joined by ``-``.

    Dates render as ``yyyy-MM-dd``.  A NULL part renders as a fixed sentinel, so
    the key is never NULL and parts never shift position.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
