"""Small, independent plain-Python versions of the quote rules, used as test oracles."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")
LIMIT = Decimal("99999999999999.9999")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def decode_quote(text):
    """(quote dict, None) for a usable quote, else (None, reason)."""
    try:
        obj = json.loads(text, parse_float=Decimal, object_pairs_hook=_no_dups)
    except (ValueError, TypeError, _Dup):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    bad = False
    out = {}
    for f in ["ticker", "type", "exchange", "currency"]:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            bad = True
        out[f] = v if isinstance(v, str) else None
    p = obj.get("price")
    price = None
    if p is not None:
        if isinstance(p, bool):
            bad = True
        elif isinstance(p, (int, Decimal)):
            price = Decimal(p).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        elif isinstance(p, str) and DEC_RE.match(p):
            try:
                price = Decimal(p).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            except InvalidOperation:
                bad = True
        else:
            bad = True
        if price is not None and abs(price) > LIMIT:
            price, bad = None, True
    vol = obj.get("volume")
    volume = None
    if vol is not None:
        if isinstance(vol, bool):
            bad = True
        elif isinstance(vol, int):
            volume = vol
        elif isinstance(vol, str) and re.match(r"^[0-9]+\Z", vol):
            volume = int(vol)
        else:
            bad = True
        if volume is not None and not (-2**63 <= volume < 2**63):
            volume, bad = None, True
    ts = obj.get("timestamp")
    quote_ts = None
    if ts is not None:
        if isinstance(ts, str) and TS_RE.match(ts):
            try:
                quote_ts = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                bad = True
        else:
            bad = True
    meta = obj.get("inputMetadataDetails")
    case = desc = None
    if meta is not None:
        if not isinstance(meta, dict):
            bad = True
        else:
            for f in ["experimentCase", "description"]:
                v = meta.get(f)
                if v is not None and not isinstance(v, str):
                    bad = True
            case = meta.get("experimentCase") if isinstance(meta.get("experimentCase"), str) else None
            desc = meta.get("description") if isinstance(meta.get("description"), str) else None
    if bad:
        return None, "bad_field"
    if out["ticker"] is None:
        return None, "missing_ticker"
    if price is None:
        return None, "missing_price"
    if quote_ts is None:
        return None, "missing_timestamp"
    out.update(price=price, volume=volume, quote_ts=quote_ts, experiment_case=case,
               description=desc)
    return out, None


def fold_statuses(prices, avg_len=12):
    """Status after each price: (max, min, diff, action)."""
    out = []
    action = "SELL"
    for i, p in enumerate(prices):
        k = min(i + 1, avg_len)
        gap = sum(prices[i - k + 1:i + 1]) - k * p
        if gap > 0:
            action = "BUY"
        elif gap < 0:
            action = "SELL"
        hi = max(prices[:i + 1])
        lo = min(prices[:i + 1])
        diff = p - prices[i - 1] if i else Decimal(0)
        out.append((hi, lo, diff, action))
    return out


def bar_ends(seconds):
    out = []
    for t in seconds:
        out.append(t if not out or t > out[-1] else out[-1] + 1)
    return out


def java_string_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return h


def _kind_ok(v, kind):
    if v is None:
        return True, None
    if kind == "string":
        return isinstance(v, str), v if isinstance(v, str) else None
    if kind == "decimal":
        if isinstance(v, bool):
            return False, None
        if isinstance(v, (int, Decimal)) or (isinstance(v, str) and DEC_RE.match(v)):
            d = Decimal(v).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            return abs(d) <= LIMIT, d if abs(d) <= LIMIT else None
        return False, None
    if kind == "long":
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
        return ok, v if ok else None
    if kind == "integer":
        if isinstance(v, str) and re.match(r"^[0-9]+\Z", v):
            v = int(v)
        return _kind_ok(v, "long")
    if kind == "double":
        ok = isinstance(v, (int, Decimal)) and not isinstance(v, bool)
        return ok, float(v) if ok else None
    if kind == "wall_time":
        if isinstance(v, str) and TS_RE.match(v):
            try:
                return True, datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return False, None
        return False, None
    if kind == "object":
        return isinstance(v, dict), v if isinstance(v, dict) else None
    raise ValueError(kind)


def decode_status(text):
    """(status dict, None) or (None, reason) for a Status message."""
    try:
        obj = json.loads(text, parse_float=Decimal, object_pairs_hook=_no_dups)
    except (ValueError, TypeError, _Dup):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    ok = True
    out = {}
    q_ok, q = _kind_ok(obj.get("recentQuota"), "object")
    ok &= q_ok
    q = q or {}
    for name, key, kind in [("ticker", "ticker", "string"), ("price", "price", "decimal"),
                            ("quote_ts", "timestamp", "wall_time"), ("type", "type", "string"),
                            ("exchange", "exchange", "string"), ("currency", "currency", "string"),
                            ("volume", "volume", "integer")]:
        k_ok, out[name] = _kind_ok(q.get(key), kind)
        ok &= k_ok
    m_ok, meta = _kind_ok(q.get("inputMetadataDetails"), "object")
    ok &= m_ok
    meta = meta or {}
    for name, key in [("experiment_case", "experimentCase"), ("description", "description")]:
        k_ok, out[name] = _kind_ok(meta.get(key), "string")
        ok &= k_ok
    for name, key, kind in [("max_price", "maxPrice", "decimal"), ("min_price", "minPrice", "decimal"),
                            ("diff_price", "diffPrice", "decimal"), ("trade_action", "tradeAction", "string")]:
        k_ok, out[name] = _kind_ok(obj.get(key), kind)
        ok &= k_ok
    r_ok, res = _kind_ok(obj.get("resultMetadataDetails"), "object")
    ok &= r_ok
    res = res or {}
    for name, key, kind in [("platform", "streamProcessing", "string"),
                            ("processing_time_ms", "processingTimeInMillis", "long")]:
        k_ok, out[name] = _kind_ok(res.get(key), kind)
        ok &= k_ok
    return (out, None) if ok else (None, "bad_field")


def decode_feed(text):
    """(feed event dict, None) or (None, reason) for a vendor feed frame."""
    try:
        obj = json.loads(text, parse_float=Decimal, object_pairs_hook=_no_dups)
    except (ValueError, TypeError, _Dup):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    ok = True
    out = {}
    for name, key, kind in [("event", "event", "string"), ("symbol", "symbol", "string"),
                            ("_currency", "currency", "string"),
                            ("_currency_quote", "currency_quote", "string"),
                            ("exchange", "exchange", "string"), ("type", "type", "string"),
                            ("event_ts", "timestamp", "long"), ("price", "price", "double"),
                            ("day_volume", "day_volume", "long")]:
        k_ok, out[name] = _kind_ok(obj.get(key), kind)
        ok &= k_ok
    out["currency"] = out["_currency"] if out["_currency"] is not None else out["_currency_quote"]
    return (out, None) if ok else (None, "bad_field")
