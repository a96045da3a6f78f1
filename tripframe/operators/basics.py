"""Small table operators used by the analyses and available to callers: column drops and
selection by type, enforced feature order, null handling, row lookups, previews, angle and log
transforms, timestamp assembly and label case changes.

All are single projections or filters that Catalyst folds into the surrounding plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.temporal import assemble_timestamp as _assemble
from tripframe.operators.stages import enforce_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: Sequence[str] = ()) -> DataFrame:
    """The numeric or the categorical (string) columns, leaving out ``exclude`` (such as the target)."""
    if kind == "numeric":
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    elif kind == "categorical":
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.select(*[c for c in cols if c not in exclude])


def enforce_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fail with the list of missing columns, otherwise project them in the given order."""
    enforce_columns(df, list(cols))
    return df.select(*cols)


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None, treat_nan: bool = True) -> DataFrame:
    """Drop rows with any (or all) null in ``subset`` (default: every column); NaN counts as null."""
    cols = list(subset or df.columns)
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    missing = [F.col(c).isNull() | (F.isnan(c) if treat_nan and c in doubles else F.lit(False)) for c in cols]
    if how == "any":
        bad = F.lit(False)
        for m in missing:
            bad = bad | m
    elif how == "all":
        bad = F.lit(True)
        for m in missing:
            bad = bad & m
    else:
        raise ValueError(f"unknown how {how!r}")
    return df.where(~bad)


def lookup_rows(df: DataFrame, predicate: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching a predicate (by value or by id), with the chosen columns."""
    out = df.where(predicate)
    return out.select(*cols) if cols else out


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ("row_id",), end: str = "head") -> DataFrame:
    """The first or last ``n`` rows in a stated order (a per-partition top-n, never a full sort)."""
    keys = [F.col(c).desc() if end == "tail" else F.col(c).asc() for c in order]
    return df.orderBy(*keys).limit(n)


def convert_angles(df: DataFrame, cols: Sequence[str], to: str = "degrees") -> DataFrame:
    """Radians to degrees (``to="degrees"``) or back (``to="radians"``), column by column."""
    fn = F.degrees if to == "degrees" else F.radians
    return df.withColumns({c: fn(c) for c in cols})


def log_transform(df: DataFrame, cols: Sequence[str], inverse: bool = False, suffix: str = "") -> DataFrame:
    """log1p of each column (null where x <= -1), or expm1 back when ``inverse``."""
    if inverse:
        return df.withColumns({f"{c}{suffix}": F.expm1(c) for c in cols})
    return df.withColumns({f"{c}{suffix}": F.when(F.col(c) > -1, F.log1p(c)) for c in cols})


def assemble_timestamp(df: DataFrame, out_col: str = "pickup_ts", text_col: str | None = "pickup_minute") -> DataFrame:
    """Rebuild a zone-less timestamp from year, month, day and hour, and format it to the minute."""
    ts = _assemble(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    out = df.withColumn(out_col, ts)
    if text_col:
        out = out.withColumn(text_col, F.date_format(F.col(out_col), "yyyy-MM-dd HH:mm"))
    return out


def change_case(df: DataFrame, cols: Sequence[str], case: str = "title") -> DataFrame:
    """Trim and lower-case, upper-case or capitalise category strings."""
    fn = {"lower": F.lower, "upper": F.upper, "title": F.initcap}[case]
    return df.withColumns({c: fn(F.trim(F.col(c))) for c in cols})
