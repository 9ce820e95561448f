"""Label text normalization.

Spark has no Unicode normalization function, so NFKC runs in an Arrow-batched
pandas UDF. It is applied to lookup labels (a few hundred rows), never to the
fact table, and the normalized labels are joined back by key.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def canonical_label(text: str | None) -> str | None:
    """NFKC, trimmed, inner white space collapsed to one space, upper case."""
    if text is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", text)).strip().upper()


@F.pandas_udf(T.StringType())
def _canonical_label_udf(labels: pd.Series) -> pd.Series:
    return labels.map(canonical_label, na_action="ignore")


def normalized_label(col: Column | str) -> Column:
    """Column form of :func:`canonical_label`."""
    return _canonical_label_udf(F.col(col) if isinstance(col, str) else col)


def has_padding(col: Column | str) -> Column:
    """True when the text starts or ends with white space, also of other scripts."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"(?U)^\s|\s\z")


def trimmed(col: Column | str) -> Column:
    """The text without white space at its ends, also of other scripts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
