"""Unicode normalisation.

Spark has no built-in normal-form function, so this is the one text transform
that crosses into Python, as an Arrow-batched pandas UDF.  Pure ASCII text is
already in every normal form, so only non-ASCII values are sent across: ASCII
rows travel as nulls (no payload in Arrow) and keep their value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FORMS = ("NFC", "NFD", "NFKC", "NFKD")

_UDFS: dict[str, object] = {}


def _normalizer(form: str):
    if form not in FORMS:
        raise ValueError(f"unknown normal form {form!r}; expected one of {FORMS}")
    if form not in _UDFS:

        def normalize(s: pd.Series) -> pd.Series:
            return s.map(
                lambda x: x
                if x is None or unicodedata.is_normalized(form, x)
                else unicodedata.normalize(form, x),
                na_action="ignore",
            )

        normalize.__name__ = f"normalize_{form.lower()}"
        _UDFS[form] = F.pandas_udf(normalize, "string")
    return _UDFS[form]


def normalize_unicode(c: Column | str, form: str = "NFC") -> Column:
    """Bring text to Unicode normal form ``form`` (NFC, NFD, NFKC or NFKD)."""
    col = F.col(c) if isinstance(c, str) else c
    udf = _normalizer(form)
    non_ascii = F.octet_length(col) != F.length(col)
    return F.coalesce(udf(F.when(non_ascii, col)), col)
