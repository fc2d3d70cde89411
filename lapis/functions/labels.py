"""Folding of specification labels, to find spellings of the same label."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space, the no-break space included.
_WHITE_RUN = r"(?U)\s+"
# Leading or trailing Unicode white space.
_WHITE_EDGES = r"(?U)^\s+|\s+$"

# Unicode case folding of every character that it changes; some, such as the sharp s,
# become several letters.
_FOLDS = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.casefold() != c}
_SINGLE = {c: to for c, to in _FOLDS.items() if len(to) == 1}
_LONGER = {c: to for c, to in _FOLDS.items() if len(to) > 1}


def fold_case(text: Column) -> Column:
    """Unicode case folding, which lower-casing alone does not give."""
    single = F.translate(text, "".join(_SINGLE), "".join(_SINGLE.values()))
    longer = F.create_map(*[F.lit(x) for pair in _LONGER.items() for x in pair])
    spelled = F.array_join(F.transform(F.split(single, ""), lambda c: F.coalesce(F.try_element_at(longer, c), c)), "")
    return F.when(single.rlike(f"[{''.join(_LONGER)}]"), spelled).otherwise(single)


def fold_label(label: Column) -> Column:
    """White space collapsed to one space, trimmed, then case-folded."""
    collapsed = F.regexp_replace(label, _WHITE_RUN, " ")
    return fold_case(F.regexp_replace(collapsed, _WHITE_EDGES, ""))
