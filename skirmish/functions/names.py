"""Name keys under which players cannot tell two names apart."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INNER_SPACE = re.compile(r"\s+")


def name_key_text(name: str | None) -> str | None:
    """NFC form, Unicode lower case, white space trimmed and runs collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).lower()
    return _INNER_SPACE.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(name: Column) -> Column:
    """Column form of :func:`name_key_text`.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; it touches one short string per roster row.
    """
    return _name_key(name)
