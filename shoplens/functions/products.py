"""Product-level expressions over the parsed search-result objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_PRICE_KEYS = ("total", "product", "basic")
LISTING_PRICE_KEYS = ("salePriceU", "priceU")


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def product_price(p: str | Column) -> Column:
    """Price of a parsed product struct in major units.

    Goes through ``sizes`` in order and, within a size, ``price.total``,
    ``price.product``, ``price.basic``: the first present, non-zero value
    wins; failing that ``salePriceU`` then ``priceU`` if non-zero.  Minor
    units are divided by 100 and rounded half away from zero to 2 places.
    Null when no price exists.
    """
    p = F.col(p) if isinstance(p, str) else p
    per_size = F.transform(
        F.coalesce(p["sizes"], F.array()),
        lambda s: F.coalesce(*[_nonzero(s["price"][k]) for k in SIZE_PRICE_KEYS]),
    )
    from_sizes = F.try_element_at(F.filter(per_size, lambda x: x.isNotNull()), F.lit(1))
    minor = F.coalesce(from_sizes, *[_nonzero(p[k]) for k in LISTING_PRICE_KEYS])
    return F.round(minor.cast("decimal(38,0)") / 100, 2).cast("double")


def product_colors(p: str | Column) -> Column:
    """Non-empty colour names in array order."""
    p = F.col(p) if isinstance(p, str) else p
    names = F.transform(F.coalesce(p["colors"], F.array()), lambda c: c["name"])
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def product_columns(p: str | Column) -> dict[str, Column]:
    """Flat catalog columns of a parsed product struct.

    rating is the first non-null of reviewRating, rating, else 0 (so a
    reviewRating of 0 stays 0); missing review and photo counts are 0;
    colours are joined by '; ' and counted.
    """
    p = F.col(p) if isinstance(p, str) else p
    colors = product_colors(p)
    return {
        "nmId": p["id"],
        "name": p["name"],
        "brand": p["brand"],
        "subject_id": p["subjectId"],
        "price": product_price(p),
        "rating": F.coalesce(p["reviewRating"], p["rating"], F.lit(0.0)).cast("double"),
        "n_reviews": F.coalesce(p["feedbacks"], F.lit(0)).cast("bigint"),
        "n_photos": F.coalesce(p["pics"], F.lit(0)).cast("bigint"),
        "colors": F.array_join(colors, "; "),
        "n_colors": F.size(colors).cast("bigint"),
        "supplier": p["supplier"],
    }
