"""Checks on JSON text."""

from pyspark.sql import Column, functions as F


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, with nothing but white space around it.

    Spark's JSON functions stop at the end of the first value, so the text is also read inside an
    array and inside an object: no text after the first value can close both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & in_array & in_object, F.lit(False))
