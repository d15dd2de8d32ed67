"""Text normalisation.

Unicode compatibility normalisation (NFKC) and full case folding have no
JVM-side SQL function, so :func:`normalize_name` is an Arrow-batched pandas
UDF; everything around it stays in Spark expressions.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"\s+")

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the library to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(value: str | None) -> str | None:
    """NFKC, case-fold, collapse white-space runs to one space, trim."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return _SPACE.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_text` over a batch of names."""
    return names.map(normalize_text, na_action="ignore")


def trim_lower(c: Column) -> Column:
    """Strip leading and trailing Unicode white space and lower-case letters."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
