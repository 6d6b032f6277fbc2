"""Plain-Python versions of the log jobs, over the log table read with pandas."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd


def records(base: str, topics=None) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(base, "log_records.parquet"))
    if topics:
        df = df[df.topic.isin(topics)]
    return df.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def text(v) -> str | None:
    return None if v is None else bytes(v).decode("utf-8", "replace")


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def starts(recs: pd.DataFrame, positions: dict | None = None) -> dict:
    first = recs.groupby(["topic", "partition"]).offset.min().to_dict()
    positions = positions or {}
    return {k: max(v, positions.get(k, v)) for k, v in first.items()}


def word_counts(recs: pd.DataFrame, cap: int, start: dict) -> Counter:
    out: Counter = Counter()
    for r in recs.itertuples():
        s = start[(r.topic, r.partition)]
        if r.offset < s or r.value is None:
            continue
        b = (r.offset - s) // cap
        for w in java_split(text(r.value), " "):
            out[(b, w)] += 1
    return out


def group_positions(base: str, group: str) -> dict:
    snaps = pd.read_parquet(os.path.join(base, "offset_snapshots.parquet")).drop_duplicates()
    best: dict = {}
    for s in snaps[snaps.group_id == group].itertuples():
        if s.offsets is None:
            continue
        last: dict = {}
        for item in s.offsets.split(","):
            item = item.strip(" ")
            p, _, o = item.partition(":")
            if p.isdigit() and o.isdigit() and p.isascii() and o.isascii():
                last[int(p)] = int(o)
        for p, o in last.items():
            key = (s.topic, p)
            cand = (s.saved_at, o)
            if key not in best or cand > best[key]:
                best[key] = cand
    return {k: v[1] for k, v in best.items()}


def reading(v):
    """(cnum, portid, data) of a telemetry value, or None."""
    if v is None:
        return None
    try:
        obj = json.loads(bytes(v).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    c, p, d = obj.get("cNum"), obj.get("portid"), obj.get("data")
    if not isinstance(c, str) or not isinstance(p, str) or isinstance(d, bool) or not isinstance(d, (int, float)):
        return None
    return c, p, float(d)
