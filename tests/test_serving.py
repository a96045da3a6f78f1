"""Map-form requests, hourly demand and drift against plain-Python readings of the same rows."""

import json
import os
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tripframe.plans import drift
from tripframe.streaming.demand import update_demand


def text_of(value):
    if value is None:
        return None
    return (json.dumps(value) if isinstance(value, bool | float | dict | list) else str(value)).strip(" ") or None


def first_error(payload):
    """The checks of the map form, one after the other."""
    try:
        fields = json.loads(payload)
    except ValueError:
        return "parse:payload"
    if not isinstance(fields, dict):
        return "parse:payload"
    text = {f: text_of(fields.get(f)) for f in ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "passenger_count", "date", "time")}
    point = {}
    for end in ("pickup", "dropoff"):
        for f in (f"{end}_lat", f"{end}_lon"):
            if text[f] is None:
                return f"required:{f}"
            if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text[f]):
                return f"parse:{f}"
        point[end] = float(text[f"{end}_lat"]), float(text[f"{end}_lon"])
        if not (38.9 <= point[end][0] <= 42.4 and -77.4 <= point[end][1] <= -71.6):
            return f"range:{end}"
    if point["pickup"] == point["dropoff"]:
        return "same:ends"
    if text["passenger_count"] is None:
        return "required:passenger_count"
    if not re.fullmatch("[+-]?[0-9]+", text["passenger_count"]):
        return "parse:passenger_count"
    if not 1 <= int(text["passenger_count"]) <= 6:
        return "range:passenger_count"
    for f in ("date", "time"):
        if text[f] is None:
            return f"required:{f}"
    try:
        datetime.strptime(f"{text['date']} {text['time']}", "%Y-%m-%d %H:%M")
    except ValueError:
        return "parse:datetime"
    return None


def test_demand_counts_late_and_repeated_requests_once(spark, sf0001, tmp_path):
    stored = pd.read_parquet(os.path.join(sf0001, "quote_requests.parquet"))
    source = tmp_path / "requests"
    source.mkdir()
    parts = np.array_split(np.arange(len(stored)), 4)
    for run, files in enumerate([(3, 0), (1, 2)]):  # out of order, and the second run goes on after the first
        for i in files:
            stored.iloc[np.append(parts[i], parts[0][:5])].to_parquet(source / f"{i}.parquet", index=False, coerce_timestamps="us")
        counts = update_demand(spark, str(source), str(tmp_path / "out"), max_files_per_trigger=1)
    once = stored.drop_duplicates("request_id")
    hours = [None if pd.isna(t) else t.floor("h").to_pydatetime() for t in once["sent_at"]]
    assert {(r["hour_start"], r["channel"]): r["requests"] for r in counts.collect()} == Counter(zip(hours, once["channel"]))


def plain_shift(a, b):
    a, b = a.dropna(), b.dropna()
    if not len(a) or not len(b):
        return None
    if a.dtype == object:
        p, q = a.value_counts(normalize=True), b.value_counts(normalize=True)
        return p.sub(q, fill_value=0).abs().sum() / 2
    x = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)).max()
