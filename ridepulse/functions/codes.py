"""Status-code and error-code lookups expressed as column expressions (no Python per row)."""

from pyspark.sql import Column, functions as F

from ..schemas import ERROR_CODE_NAMES, STATUS_NAMES


def status_name(status: Column) -> Column:
    """Name of a tracker status code, null for codes outside the job's table."""
    pairs = []
    for code, name in sorted(STATUS_NAMES.items()):
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), status.cast("int"))


def classify_error(error_text: Column) -> tuple[Column, Column]:
    """(error_code, trace_logs) for a raised error text.

    A text that, trimmed of blanks, is an optional sign and digits whose value is a known code
    keeps its text as the code and gets the code's name as trace; anything else (other numbers,
    decimals, words, empty or null) is code '-1' with the text itself as trace.
    """
    trimmed = F.trim(error_text)
    value = F.when(trimmed.rlike(r"^[+-]?\d+\z"), trimmed.try_cast("decimal(38,0)"))
    name = None
    for code, code_name in sorted(ERROR_CODE_NAMES.items()):
        name = (F.when(value == code, F.lit(code_name)) if name is None
                else name.when(value == code, F.lit(code_name)))
    known = name.isNotNull()
    return (F.when(known, error_text).otherwise(F.lit("-1")),
            F.when(known, name).otherwise(error_text))
