"""A plain-Python statement of the feed validation rules, for checking the Spark jobs.

It validates one record at a time with the standard json module, so it is
only meant for the small tables tests use.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from emberflow.schema import RAW_COLUMNS

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]{0,4})?")
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")


def parse_ts(text: str):
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None


def convert(dtype: str, value):
    """(ok, converted) for a present, non-null JSON value."""
    if dtype == "string":
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            return False, None
        return True, value if isinstance(value, str) else json.dumps(value)
    text = value if isinstance(value, str) else (None if isinstance(value, (bool, dict, list)) else json.dumps(value))
    if text is None:
        return False, None
    if dtype == "int":
        if not INT.fullmatch(text) or not (-(2**31) <= int(text) < 2**31):
            return False, None
        return True, int(text)
    if dtype.startswith("decimal"):
        if not DEC.fullmatch(text):
            return False, None
        v = Decimal(text)
        if abs(v) >= Decimal(10) ** 14:
            return False, None
        return True, v
    ts = parse_ts(text)
    if ts is None:
        return False, None
    return True, ts.date() if dtype == "date" else ts


def validate(record: str):
    """(reason, field, converted dict or None, keys present)."""
    try:
        obj = json.loads(record)
    except (ValueError, TypeError):
        return "malformed_json", None, None, set()
    if not isinstance(obj, dict):
        return "malformed_json", None, None, set()
    ident = obj.get("id")
    if ident is None or (isinstance(ident, str) and ident.strip() == ""):
        return "missing_id", None, None, set()
    out = {}
    for name, dtype in RAW_COLUMNS:
        if name not in obj or obj[name] is None:
            out[name] = None
            continue
        if name == "point":
            if not isinstance(obj[name], dict):
                return "bad_value", name, None, set()
            out[name] = obj[name]
            continue
        ok, v = convert(dtype, obj[name])
        if not ok:
            return "bad_value", name, None, set()
        out[name] = v
    return None, None, out, set(obj)


EARLIEST = dt.datetime(1, 1, 1)


def apply_runs(stored: dict, landed: list[tuple]) -> dict:
    """Apply landed (run_id, page_no, row_no, record) rows to ``stored`` ({id: row dict}), run by run.

    Returns the new {id: row dict}; point values are kept as parsed JSON.
    """
    state = {k: dict(v) for k, v in stored.items()}
    positions = {}
    for run, page, row, rec in landed:
        positions[(run, page, row)] = rec
    runs: dict = {}
    for (run, page, row), rec in positions.items():
        reason, _, values, keys = validate(rec)
        if reason:
            continue
        runs.setdefault(run, []).append(((page, row), values, keys))
    names = [n for n, _ in RAW_COLUMNS]
    for run in sorted(runs):
        named = set()
        for _, _, keys in runs[run]:
            named |= keys
        winners: dict = {}
        for pos, values, _ in runs[run]:
            k = values["id"]
            rank = (values["data_loaded_at"] or EARLIEST, pos)
            if k not in winners or rank > winners[k][0]:
                winners[k] = (rank, values)
        for k, (_, values) in winners.items():
            cur = state.get(k)
            new_stamp = values["data_loaded_at"] or EARLIEST
            if cur is not None and (cur["data_loaded_at"] or EARLIEST) > new_stamp:
                continue
            row = dict(cur) if cur is not None else {n: None for n in names}
            for n in names:
                if n in named:
                    row[n] = values[n]
            state[k] = row
    return state


def _same(a, b) -> bool:
    if isinstance(a, str) and isinstance(b, dict) or isinstance(a, dict) and isinstance(b, str):
        a = json.loads(a) if isinstance(a, str) else a
        b = json.loads(b) if isinstance(b, str) else b
    return a == b


def history_runs(stored: dict, landed: list[tuple]) -> dict:
    """{id: [(version, data_loaded_at, run_id, changed_columns)]} from replaying the runs one by one."""
    names = [n for n, _ in RAW_COLUMNS]
    history = {k: [(1, v["data_loaded_at"], None, [])] for k, v in stored.items()}
    state = {k: dict(v) for k, v in stored.items()}
    by_run: dict = {}
    for row in landed:
        by_run.setdefault(row[0], []).append(row)
    for run in sorted(by_run):
        after = apply_runs(state, by_run[run])
        for k, row in after.items():
            before = state.get(k)
            if before is None:
                history[k] = [(1, row["data_loaded_at"], run, [])]
                continue
            changed = sorted(n for n in names if not _same(before[n], row[n]))
            if changed:
                history[k].append((len(history[k]) + 1, row["data_loaded_at"], run, changed))
        state = after
    return history
