"""Column expressions for place names."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseatlas.schema import PLACE

LABEL_SEPARATOR = ", "


def place_label(columns: tuple[str, ...] = PLACE) -> Column:
    """Concatenate the country and its non-null divisions into a label.

    Empty strings are kept. The label is null if the country is null.
    """
    return F.when(F.col(columns[0]).isNotNull(), F.concat_ws(LABEL_SEPARATOR, *columns))


def place_level() -> Column:
    """Return the admin level: 0 for a country, 1 or 2 for a first- or second-level division."""
    return (
        F.when(F.col("admin_region_2").isNotNull(), 2)
        .when(F.col("admin_region_1").isNotNull(), 1)
        .otherwise(0)
    )


def normalize_place_name(name: Column | str) -> Column:
    """Strip accents, lowercase and trim a name so that spelling variants can be compared.

    Spark has no Unicode normalisation, so this uses a Python UDF. Apply it to distinct names.
    """

    def normalize(text: str) -> str:
        unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text))
        return unaccented.lower().strip(" ")

    @F.arrow_udf("string")
    def normalize_batch(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize(text) for text in names.to_pylist()], pa.string()
        )

    return normalize_batch(name)
