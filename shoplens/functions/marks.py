"""Resolution of a review's 1-5 mark from a parsed JSON line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_unicode

# Keys that may carry the mark, in the order they are tried.
MARK_KEYS = ("productValuation", "valuation", "mark", "rating")


def resolve_mark(v: str | Column, keys: tuple[str, ...] = MARK_KEYS) -> Column:
    """First key whose value converts to an integer in 1..5.

    ``try_variant_get(.., 'int')`` converts exactly the values Python's
    ``int()`` accepts: JSON integers, fractions truncated toward zero,
    integer strings with optional sign and surrounding ASCII space ('4.0' is
    rejected; other white space is stripped first), booleans as 1 and 0; nulls, lists and objects give null.
    An out-of-range value falls through to the next key.
    """
    v = F.col(v) if isinstance(v, str) else v
    candidates = []
    for k in keys:
        text = strip_unicode(F.try_variant_get(v, f"$.{k}", "string"))
        wrapped = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))
        x = F.coalesce(F.try_variant_get(v, f"$.{k}", "int"), wrapped)
        candidates.append(F.when(x.between(1, 5), x))
    return F.coalesce(*candidates).cast("int")


def json_integer(v: str | Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON integer literal, else null."""
    v = F.col(v) if isinstance(v, str) else v
    found = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.to_json(found).try_cast("bigint"))
