"""Cleaning rules, named profiles, the cleaning funnel and row-level repairs.

Rules are NaN-safe predicates on the raw export columns, so a profile is one conjunctive filter
that Catalyst can push into the Parquet scan (the box rules compare stored radians with converted
bounds before the exact test in degrees). A failing rule is false or null; ``count_if`` over
``coalesce(rule, false)`` counts it as a failure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.temporal import calendar_parts, parse_export_ts
from tripframe.sources.trips import nan_to_null

IDENTIFIER_COLUMNS = ["user_id", "user_name", "driver_name", "key"]
COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def _num(c: str) -> Column:
    """A numeric column with NaN read as null."""
    return nan_to_null(c)


def not_missing(*cols: str) -> Column:
    out = F.lit(True)
    for c in cols:
        col = F.col(c)
        out = out & col.isNotNull() & ~F.isnan(col)
    return out


def rule_range(c: str, lo: float | None = None, hi: float | None = None, closed: str = "both") -> Column:
    """lo < or <= x < or <= hi (``closed`` is both, left, right or neither); null or NaN fails.

    Written as plain comparisons on the stored column plus a separate NaN test, so that inside a
    filter the comparisons reach the Parquet scan and skip row groups.
    """
    x = F.col(c)
    cond = x.isNotNull() & ~F.isnan(x)
    if lo is not None:
        cond = cond & ((x >= lo) if closed in ("both", "left") else (x > lo))
    if hi is not None:
        cond = cond & ((x <= hi) if closed in ("both", "right") else (x < hi))
    return cond


def rule_box(box: str, ends=("pickup", "dropoff"), unit: str = "radians") -> Column:
    """Both ends inside an inclusive box; stored coordinates in radians (``unit``) or degrees."""
    cond = F.lit(True)
    for end in ends:
        lat, lon = f"{end}_latitude", f"{end}_longitude"
        if unit == "radians":
            cond = cond & geo.in_box_rad(lat, lon, box)
        else:
            cond = cond & geo.in_box_deg(F.col(lat), F.col(lon), box)
    return cond


def rule_hemisphere() -> Column:
    """Both longitudes < 0 and both latitudes > 0; zero, null and NaN fail."""
    return (
        rule_range("pickup_longitude", None, 0.0, "neither")
        & rule_range("dropoff_longitude", None, 0.0, "neither")
        & rule_range("pickup_latitude", 0.0, None, "neither")
        & rule_range("dropoff_latitude", 0.0, None, "neither")
    )


@dataclass
class Step:
    """One named cleaning step: a row rule, and optionally columns it drops."""

    name: str
    description: str
    rule: Column | None = None
    drops: list[str] = field(default_factory=list)


def _metro() -> list[Step]:
    return [
        Step("nulls", "dropoff longitude present", not_missing("dropoff_longitude")),
        Step("box", "both ends in the metro box", rule_box("metro")),
        Step("fare", "fare_amount > 0", rule_range("fare_amount", 0, None, "neither")),
        Step("passengers", "passenger_count 1-6", rule_range("passenger_count", 1, 6)),
        Step("distance", "stored distance > 0", rule_range("distance", 0, None, "neither")),
    ]


def _sedan(open_fare: bool = False) -> list[Step]:
    fare = rule_range("fare_amount", 2.5, None) if open_fare else rule_range("fare_amount", 2.5, 150)
    return [
        Step("identifiers", "drop identifier and personal-data columns", None, IDENTIFIER_COLUMNS),
        Step("nulls", "no missing value", None)
        if open_fare
        else Step("nulls", "dropoff point present", not_missing("dropoff_latitude", "dropoff_longitude")),
        Step("fare", "fare_amount 2.5-150" if not open_fare else "fare_amount >= 2.5", fare),
        Step("box", "both ends in the city box", rule_box("city")),
        Step("passengers", "passenger_count 1-4", rule_range("passenger_count", 1, 4)),
        Step("distance", "stored distance in (0, 100]", rule_range("distance", 0, 100, "right")),
    ]


def _coarse() -> list[Step]:
    return [
        Step("nulls", "no missing value", None),
        Step("fare", "fare_amount > 0", rule_range("fare_amount", 0, None, "neither")),
        Step("passengers", "passenger_count > 0", rule_range("passenger_count", 0, None, "neither")),
        Step("distance", "stored distance > 0", rule_range("distance", 0, None, "neither")),
        Step("box", "both ends in the radian box", rule_box("radian", unit="degrees")),
    ]


def _hemisphere() -> list[Step]:
    return [
        Step("nulls", "no missing value", None),
        Step("fare", "fare_amount > 0", rule_range("fare_amount", 0, None, "neither")),
        Step("passengers", "passenger_count > 0", rule_range("passenger_count", 0, None, "neither")),
        Step("distance", "stored distance in (0, 500)", rule_range("distance", 0, 500, "neither")),
        Step("hemisphere", "longitudes < 0 and latitudes > 0", rule_hemisphere()),
    ]


def _sedan_train() -> list[Step]:
    recomputed = geo.haversine(
        F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")
    )
    return [
        Step("identifiers", "drop identifier and personal-data columns", None, IDENTIFIER_COLUMNS),
        Step("nulls", "no missing value", None),
        Step("fare", "fare_amount 2.5-150", rule_range("fare_amount", 2.5, 150)),
        Step("box", "both ends in the city box", rule_box("city")),
        Step("passengers", "passenger_count 1-4", rule_range("passenger_count", 1, 4)),
        Step("distance", "recomputed great-circle distance > 0", recomputed > 0),
    ]


def _capped() -> list[Step]:
    """Filters of the capped profile; the 100 km distance cap itself is ``cap_values``."""
    return [
        Step("nulls", "no missing value", None),
        Step("fare", "fare_amount in (0, 200]", rule_range("fare_amount", 0, 200, "right")),
        Step("passengers", "passenger_count > 0", rule_range("passenger_count", 0, None, "neither")),
    ]


def _minimal() -> list[Step]:
    """Filters of the minimal profile; de-duplication by key is ``dedup_by_key``."""
    return [
        Step("nulls", "no missing value", None),
        Step("fare", "fare_amount >= 0", rule_range("fare_amount", 0, None, "left")),
    ]


PROFILES = {
    "metro": _metro,
    "sedan": _sedan,
    "sedan_open": lambda: _sedan(open_fare=True),
    "sedan_train": _sedan_train,
    "coarse": _coarse,
    "hemisphere": _hemisphere,
    "capped": _capped,
    "minimal": _minimal,
}


def profile_steps(profile: str | list[Step]) -> list[Step]:
    if isinstance(profile, list):
        return profile
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaning profile {profile!r}; known: {sorted(PROFILES)}")
    return PROFILES[profile]()


def _rule_or_all_present(step: Step, columns: list[str]) -> Column | None:
    if step.rule is None and step.name == "nulls":
        # "No missing value" over every column still present.
        return not_missing_any(columns)
    return step.rule


def not_missing_any(columns: list[str]) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull() & (F.col(c).cast("string") != "NaN")
    return out


def profile_predicate(df: DataFrame, profile: str | list[Step]) -> Column:
    """The conjunction of a profile's row rules, for use in a filter (a null rule drops the row).

    The rules are left unwrapped so the optimizer can split the conjunction and push every plain
    comparison on a stored column into the scan.
    """
    cond = None
    cols = list(df.columns)
    for step in profile_steps(profile):
        rule = _rule_or_all_present(step, cols)
        if rule is not None:
            cond = rule if cond is None else cond & rule
        cols = [c for c in cols if c not in step.drops]
    return cond if cond is not None else F.lit(True)


def clean_trips(df: DataFrame, profile: str | list[Step] = "metro") -> DataFrame:
    """Apply a profile: one filter with every rule, then the column drops."""
    steps = profile_steps(profile)
    out = df.where(profile_predicate(df, steps))
    drops = [c for s in steps for c in s.drops if c in df.columns]
    return out.drop(*drops)


def metro_clean(df: DataFrame) -> DataFrame:
    """Trips passing the default ``metro`` profile, columns unchanged."""
    return clean_trips(df, "metro")


def cleaning_audit(df: DataFrame, profile: str | list[Step] = "metro") -> DataFrame:
    """Sequential funnel in one pass: ``step, name, rows_left, rows_removed, columns, share_retained``.

    Step 0 (``raw``) counts every row; each later step keeps the rows of the previous one passing
    its rule. All counts come from a single aggregate of cumulative ``count_if`` expressions.
    """
    steps = profile_steps(profile)
    cols = list(df.columns)
    cumulative = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s0")]
    meta = [(0, "raw", len(cols))]
    for i, step in enumerate(steps, start=1):
        rule = _rule_or_all_present(step, cols)
        if rule is not None:
            cumulative = cumulative & F.coalesce(rule, F.lit(False))
        cols = [c for c in cols if c not in step.drops]
        aggs.append(F.count_if(cumulative).alias(f"s{i}"))
        meta.append((i, step.name, len(cols)))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("name"),
                F.col(f"s{i}").cast("long").alias("rows_left"),
                (F.col(f"s{i - 1}") - F.col(f"s{i}") if i > 0 else F.lit(0)).cast("long").alias("rows_removed"),
                F.lit(ncols).alias("columns"),
                F.try_divide(F.col(f"s{i}").cast("double"), F.col("s0").cast("double")).alias("share_retained"),
            )
            for i, name, ncols in meta
        ]
    )
    return counts.select(F.inline(rows))


def rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Independent, overlapping failure counts per rule, plus ``all_valid`` and ``any_invalid``."""
    ok = {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    all_ok = F.lit(True)
    for c in ok.values():
        all_ok = all_ok & c
    aggs = [F.count_if(~c).alias(n) for n, c in ok.items()]
    aggs += [F.count_if(all_ok).alias("all_valid"), F.count_if(~all_ok).alias("any_invalid")]
    counts = df.agg(*aggs)
    names = [*ok, "all_valid", "any_invalid"]
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("failed")) for n in names])
    return counts.select(F.inline(rows))


METRO_RULES = {
    "dropoff_present": lambda: not_missing("dropoff_longitude"),
    "in_box": lambda: rule_box("metro"),
    "fare_positive": lambda: rule_range("fare_amount", 0, None, "neither"),
    "passengers_valid": lambda: rule_range("passenger_count", 1, 6),
    "distance_positive": lambda: rule_range("distance", 0, None, "neither"),
}


def metro_rules() -> dict[str, Column]:
    return {k: f() for k, f in METRO_RULES.items()}


def sentinel_to_null(df: DataFrame, cols: list[str] = COORDINATES, value: float = 0.0, count_col: str | None = "nulled") -> DataFrame:
    """A coordinate equal to ``value`` (0 or -0 by default) or NaN becomes null; counts changed cells."""
    out = {c: F.when((F.col(c) != F.lit(value)) & ~F.isnan(c), F.col(c)) for c in cols}
    res = df.withColumns(out)
    if count_col:
        changed = sum(F.coalesce(((F.col(c) == F.lit(value)) | F.isnan(c)).cast("int"), F.lit(0)) for c in cols)
        res = df.withColumn(count_col, changed).withColumns(out)
    return res


def repair_mixed_units(df: DataFrame, count_col: str | None = "repaired") -> DataFrame:
    """Per cell, |lon| > π or |lat| > π/2 is read as degrees and converted to radians."""
    kinds = {c: ("lon" if c.endswith("longitude") else "lat") for c in COORDINATES}
    repaired = {c: geo.repair_unit(c, k) for c, k in kinds.items()}
    out = df
    if count_col:
        limit = {"lon": math.pi, "lat": math.pi / 2.0}
        n = sum(F.coalesce((~F.isnan(c) & (F.abs(F.col(c)) > limit[k])).cast("int"), F.lit(0)) for c, k in kinds.items())
        out = out.withColumn(count_col, n.cast("int"))
    return out.withColumns(repaired)


def distance_consistency(
    df: DataFrame, max_pct: float = 20.0, radius: float = geo.EARTH_RADIUS_KM_ALT, keep: bool = True
) -> DataFrame:
    """Recompute distance from the stored radians and compare with the stored value.

    Adds ``recomputed_km``, ``abs_diff`` and ``pct_diff`` (null when the stored distance is 0).
    With ``keep`` the rows are filtered: pct_diff <= max_pct, or both distances 0; rows with any
    null or NaN input are dropped.
    """
    d = _num("distance")
    rec = geo.haversine(_num("pickup_latitude"), _num("pickup_longitude"), _num("dropoff_latitude"), _num("dropoff_longitude"), radius)
    out = df.withColumn("recomputed_km", rec)
    out = out.withColumn("abs_diff", F.abs(F.col("recomputed_km") - d))
    out = out.withColumn("pct_diff", F.when(d != 0, F.lit(100.0) * F.col("abs_diff") / d))
    if keep:
        ok = F.when(d == 0, F.col("recomputed_km") == 0).otherwise(F.col("pct_diff") <= max_pct)
        out = out.where(F.coalesce(ok & d.isNotNull() & F.col("recomputed_km").isNotNull(), F.lit(False)))
    return out


def calendar_consistency(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """Per calendar part: rows compared and rows whose stored part disagrees with the timestamp."""
    ts = parse_export_ts(F.col(ts_col)) if dict(df.dtypes)[ts_col] == "string" else F.col(ts_col)
    parts = calendar_parts(ts)
    names = ["hour", "day", "month", "year", "weekday"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(~F.col(p).eqNullSafe(parts[p])).alias(p) for p in names]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("part"), F.col("_n").cast("long").alias("compared"), F.col(p).cast("long").alias("mismatched"))
            for p in names
        ]
    )
    return counts.select(F.inline(rows))


def cap_values(df: DataFrame, col: str, hi: float, out_col: str | None = None, flag_col: str = "capped") -> DataFrame:
    """Clip at an upper bound with ``when`` (a null stays null) and flag capped rows."""
    x = _num(col)
    out_col = out_col or col
    return df.withColumn(flag_col, F.coalesce((x > hi).cast("int"), F.lit(0))).withColumn(
        out_col, F.when(x > hi, F.lit(float(hi))).otherwise(x)
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; nulls equal nulls and NaN equals NaN (grouping semantics)."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` per key.

    Expressed as an aggregate (``min_by`` of the whole row) rather than a ranking window, so the
    shuffle carries one partially aggregated row per key and map task instead of every row.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.min_by(row, F.col(order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def duplicate_rows(df: DataFrame, keys: list[str], size_col: str = "group_size") -> DataFrame:
    """Every member of each group of rows sharing ``keys`` when the group has more than one row.

    The group sizes are aggregated first (map-side combined) and joined back; adaptive execution
    splits a skewed key on the join side.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col)).where(F.col(size_col) > 1)
    return df.join(sizes, keys, "inner")


def duplicate_report(df: DataFrame, key_sets: dict[str, list[str]]) -> DataFrame:
    """Per key set: rows, distinct key combinations (groups) and surplus = rows - groups."""
    parts = []
    for name, keys in key_sets.items():
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            g.agg(F.sum("_c").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("groups")).select(
                F.lit(name).alias("key_set"), "rows", "groups", (F.col("rows") - F.col("groups")).alias("surplus")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
