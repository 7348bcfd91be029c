"""Name normalisation, and parsing of CSV text with an unknown number of columns."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}")?+[^,\r\n]*+'


def fold_name(name: Column) -> Column:
    """Normalise a name by stripping accents, lowercasing and collapsing whitespace.

    Spark has no Unicode decomposition, so this uses a pandas UDF: apply it to distinct names only.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return " ".join(unaccented.lower().split())

    @F.pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return fold_names(name)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records. A quoted field may span lines."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(f"{FIELD}(?:,{FIELD})*+"), 0), ""
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    inner = F.regexp_replace(field, f'^"({QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
