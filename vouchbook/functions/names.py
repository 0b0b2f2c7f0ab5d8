"""Normalization of user-entered names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column, *, caseless: bool = False) -> Column:
    """Normalize a name by lowercasing it, stripping accents and collapsing whitespace.

    With ``caseless``, apply full Unicode case folding instead of lowercasing, so ß and SS also compare equal.
    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct names, not every row.
    """

    @F.pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        decomposed = names.str.normalize("NFD").str
        return decomposed.upper().str.casefold() if caseless else decomposed.lower()

    unaccented = F.regexp_replace(normalize_unicode(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))
