"""Category domains and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The listed labels of each categorical column, in their natural (ordinal) order.
CAR_CONDITIONS = ["Bad", "Good", "Very Good", "Excellent"]
WEATHER = ["sunny", "cloudy", "rainy", "windy", "stormy"]
TRAFFIC_CONDITIONS = ["Flow Traffic", "Dense Traffic", "Congested Traffic"]

DOMAINS = {
    "car_condition": CAR_CONDITIONS,
    "weather": WEATHER,
    "traffic_condition": TRAFFIC_CONDITIONS,
}
# Columns whose labels have a meaningful order; weather has none.
ORDINAL_DOMAINS = {
    "car_condition": CAR_CONDITIONS,
    "traffic_condition": TRAFFIC_CONDITIONS,
}
CATEGORY_COLUMNS = list(DOMAINS)

# Conditions a rider cannot know, supplied when a request leaves them out.
REQUEST_DEFAULTS = {"car_condition": "Very Good", "weather": "cloudy", "traffic_condition": "Flow Traffic"}

# White space: ASCII white space plus the no-break spaces.
_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"


def normalize_label(c: Column, case: str = "lower") -> Column:
    """Trim, collapse inner white space to one space, and change case; empty becomes null.

    ``case`` is ``lower``, ``upper``, ``title`` (``initcap``) or ``keep``.
    """
    s = F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")
    s = F.regexp_replace(s, f"{_WS}+", " ")
    if case == "lower":
        s = F.lower(s)
    elif case == "upper":
        s = F.upper(s)
    elif case == "title":
        s = F.initcap(s)
    elif case != "keep":
        raise ValueError(f"unknown case {case!r}")
    return F.nullif(s, F.lit(""))


def ordinal_code(c: Column, order: list[str], unknown: int | None = -1) -> Column:
    """Position of the label in ``order``; ``unknown`` for other non-null labels; null stays null."""
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for i, label in enumerate(order):
        expr = expr.when(c == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(unknown).cast("int"))
