"""City-name folding. Spark has no Unicode normalisation built in, so this is an Arrow-batched
pandas UDF. It folds each spelling once per batch; reports that count readings per city still apply it
after pre-aggregation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space removed from both ends of a city name: spaces, tabs and line breaks.
EDGE_WHITESPACE = " \t\n\r\x0b\x0c"


def fold_city_text(city: str | None, lower: bool = True) -> str | None:
    """NFC form, surrounding white space removed, optionally lower-cased (locale independent)."""
    if city is None:
        return None
    text = unicodedata.normalize("NFC", city).strip(EDGE_WHITESPACE)
    return text.lower() if lower else text


def _folding_udf(lower: bool):
    # Built as a closure so that Python workers receive it by value and need not import this
    # package.
    edges = EDGE_WHITESPACE

    def fold(cities: pd.Series) -> pd.Series:
        def one(city: str) -> str:
            text = unicodedata.normalize("NFC", city).strip(edges)
            return text.lower() if lower else text

        codes, spellings = pd.factorize(cities)     # nulls have the code -1
        folded = pd.Series([*map(one, spellings), None], dtype=object)
        return folded.take(codes).reset_index(drop=True)

    return pandas_udf(fold, StringType())


def fold_city(city: Column, lower: bool = True) -> Column:
    """Column form of :func:`fold_city_text`."""
    return _folding_udf(lower)(city)
