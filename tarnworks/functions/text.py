"""String truncation and encoding for column bounds and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundaries of the Unicode scalar value ranges.
BEFORE_SURROGATES = 0xD7FF
AFTER_SURROGATES = 0xE000
LAST_CODE_POINT = 0x10FFFF

NULL_LABEL = "~null"


def truncated_upper_bound_sql(value: str, width: int) -> str:
    """Build SQL for an inclusive upper bound on ``value`` of at most ``width`` code points.

    A truncated prefix sorts below the original value, so its last code point is incremented.
    The bound is null if that code point is already the maximum.
    """
    code_point = f"ascii(substring({value}, {width}, 1))"
    next_code_point = (
        f"if({code_point} = {BEFORE_SURROGATES}, {AFTER_SURROGATES}, {code_point} + 1)"
    )
    next_char = (
        f"decode(unhex('0000FEFF' || lpad(hex({next_code_point}), 8, '0')), 'UTF-32')"
    )
    return f"""
        CASE WHEN length({value}) <= {width} THEN {value}
             WHEN {code_point} < {LAST_CODE_POINT} THEN left({value}, {width - 1}) || {next_char} END
    """


def prefix_upper_bound(prefix: str) -> str | None:
    """Return the exclusive upper bound of strings starting with ``prefix``, or None if unbounded."""
    trimmed = prefix.rstrip(chr(LAST_CODE_POINT))
    if not trimmed:
        return None
    code_point = ord(trimmed[-1])
    return trimmed[:-1] + chr(
        AFTER_SURROGATES if code_point == BEFORE_SURROGATES else code_point + 1
    )


def encode_folder_name(value: Column) -> Column:
    """Encode a string as a short ASCII folder name, unique per value, including null and ''."""
    sanitized_prefix = F.regexp_replace(F.substring(value, 1, 24), r"[^\w.-]", "_")
    folder_name = F.when(value.rlike(r"\A[A-Za-z0-9][\w.-]{0,63}\z"), value).otherwise(
        F.concat(sanitized_prefix, F.lit("~"), F.md5(value))
    )
    return F.coalesce(folder_name, F.lit(NULL_LABEL))
