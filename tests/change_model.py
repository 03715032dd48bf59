"""A one-event-at-a-time model of the change rules, for testing the Spark jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

EPOCH = dt.datetime(1970, 1, 1)


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode_ts(v):
    if _num(v):
        try:
            if v < 100000:
                return EPOCH + dt.timedelta(days=int(v))
            d = decimal.Decimal(repr(v)) if isinstance(v, float) else decimal.Decimal(v)
            micros = d if v > 1e14 else d * 1000 if v > 1e11 else d * 1000000
            micros = int(micros.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))
            return EPOCH + dt.timedelta(microseconds=micros)
        except (OverflowError, ValueError):
            return None
    if isinstance(v, str):
        m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?\s*", v)
        if not m:
            return None
        try:
            y, mo, d, h, mi, s = (int(x) if x else 0 for x in m.groups())
            return dt.datetime(y, mo, d, h, mi, s)
        except ValueError:
            return None
    return None


def decode_date(v):
    if _num(v):
        if v <= 100000:
            try:
                return dt.date(1970, 1, 1) + dt.timedelta(days=int(v))
            except OverflowError:
                return None
        t = decode_ts(v)
        return t.date() if t else None
    if isinstance(v, str):
        for pat, fmt in ((r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y")):
            if re.fullmatch(pat, v):
                try:
                    return dt.datetime.strptime(v, fmt).date()
                except ValueError:
                    return None
        return None
    return None


def decode(v, kind):
    if v is None:
        return None
    if kind == "timestamp_ntz":
        return decode_ts(v)
    if kind == "date":
        return decode_date(v)
    if kind.startswith("decimal"):
        try:
            return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            return None
    if kind == "int":
        try:
            return int(decimal.Decimal(str(v)))
        except (decimal.InvalidOperation, ValueError):
            return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v) if not isinstance(v, float) else repr(v)


def unwrap(value):
    """(op, image) or None when the message has no effect."""
    if not value:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if "payload" in obj:
        p = obj["payload"] if isinstance(obj["payload"], dict) else {}
        op = p.get("op")
        image = p.get("after") if op in ("c", "r", "u") else p.get("before") if op == "d" else None
    else:
        op, image = "r", obj
    if op not in ("c", "r", "u", "d") or not isinstance(image, dict) or not image:
        return None
    return op, image


def apply_log(state: dict, events: list, key: str, schema: dict, required: tuple, excluded=(), defaults=()):
    """state: key -> row dict; events: (offset, value) in log order."""
    for _, value in events:
        got = unwrap(value)
        if not got:
            continue
        op, image = got
        k = image.get(key)
        if k is None or str(k).strip() == "":
            continue
        k = str(k)
        row = {f: decode(image.get(f), t) for f, t in schema.items() if f not in excluded}
        if op in ("c", "r") and any(row.get(f) is None for f in required):
            continue
        if op == "d":
            state.pop(k, None)
        elif op == "u":
            if k in state:
                state[k].update({f: v for f, v in row.items() if v is not None})
        else:
            if k in state:
                state[k].update({f: v for f, v in row.items() if v is not None})
            else:
                state[k] = {f: row.get(f) for f in schema}
                state[k].update({f: v for f, v in defaults if row.get(f) is None})
    return state
