"""Quote-aware splitting of comma-separated lines, as JVM-side expressions.

A field is either enclosed in double quotes, where it may hold commas and a
doubled quote stands for one quote, or a plain run of characters without a
comma that does not start with a quote.  A line is well formed when it is a
sequence of such fields separated by commas; only then is it split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (inner quotes doubled), plain, or empty.  The repeats are possessive:
# they never step back, so a field of any length is matched in constant stack space.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
# A whole well-formed line.
LINE_PATTERN = rf"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
# Successive fields of a line with a comma put before it.
_FIELDS_PATTERN = rf",({FIELD_PATTERN})"
# A plain decimal integer: optional minus, digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def well_formed(line: Column) -> Column:
    """True when the line is a sequence of valid comma-separated fields."""
    return line.rlike(LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """The line's fields with enclosing quotes removed and doubled quotes undone.

    Only meaningful for well-formed lines.  An empty field is the empty string.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def is_integer(text: Column) -> Column:
    """True when the text is a plain decimal integer (no spaces, signs or decimals)."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))
