"""Text predicates with explicit case handling.

Feature rules mix case-insensitive entry-point tests with case-sensitive
direction tests; these helpers make the intended case rule visible at the call
site.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ci(c: Column, needle: str) -> Column:
    """``lower(c)`` contains the lower-case `needle`; NULL for a NULL value."""
    return F.lower(c).contains(needle.lower())


# Joins array elements for a substring test; a control character cannot be
# part of a needle, so a match never spans two elements.
_ELEMENT_SEPARATOR = "\u0001"


def any_element_contains_ci(arr: Column, needle: str) -> Column:
    """Some element of a string array, lower-cased, contains `needle`.

    An empty array gives false; a NULL array gives NULL (which filters out);
    NULL elements match nothing. Written as one substring test over the joined
    elements, which stays in generated code.
    """
    n = needle.lower()
    if _ELEMENT_SEPARATOR in n:
        raise ValueError("needle may not contain the element separator")
    return F.lower(F.array_join(arr, _ELEMENT_SEPARATOR)).contains(n)
