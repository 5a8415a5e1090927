"""Reading JSON text of unknown quality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(text: Column) -> Column:
    """The text as a VARIANT if it is one whole JSON value, else NULL.

    Spark's parser ignores what follows a value.  As the first of two array
    elements, the text can be neither cut short nor hold more than a value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",true]")))
    alone = F.try_variant_get(pair, "$[1]", "boolean") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(document: Column, path: str) -> Column:
    """Type name of a field, such as ``STRING``; NULL if it is absent."""
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))
