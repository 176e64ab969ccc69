"""Small pure-Python implementations of the ingest rules, used as test oracles."""

import datetime as dt
import json
import re

KNOWN = ["orderId", "customerId", "courierId", "fromId", "toId", "senderAppType", "chatStartedByMessage",
         "orderStage", "messageSentTime", "cityCode"]
INTS = {"orderId", "customerId", "courierId", "fromId", "toId"}
MESSAGE = ["senderAppType", "courierId", "fromId", "toId", "chatStartedByMessage", "orderId", "orderStage",
           "customerId", "messageSentTime"]
_INSTANT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2}| UTC)"
)


class _Raw:
    def __init__(self, text):
        self.text = text


def _refuse(c):
    raise ValueError(c)


def decode(value):
    """(malformed, keys, {key: text}) by RFC 8259 via Python's json with constants refused."""
    try:
        obj = json.loads(value, parse_constant=_refuse, object_pairs_hook=lambda p: ("obj", p))
    except (ValueError, RecursionError):
        return True, None, None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return True, None, None
    pairs = obj[1]
    fields = {}
    for k, v in pairs:
        fields[k] = v
    return False, [k for k, _ in pairs], {k: _text(fields.get(k)) for k in KNOWN}


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "obj":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def to_long(t):
    if t is None or not re.fullmatch(r"-?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def to_bool(t):
    if t is None:
        return None
    return {"true": True, "false": False}.get(t.lower())


def to_instant(t):
    if t is None:
        return None
    m = _INSTANT.fullmatch(t)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone in ("Z", " UTC"):
        off = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59 or (oh == 18 and om > 0):
            return None
        off = sign * dt.timedelta(hours=oh, minutes=om)
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    return local - off


def typed(key, t):
    if key in INTS:
        return to_long(t)
    if key == "chatStartedByMessage":
        return to_bool(t)
    if key == "messageSentTime":
        return to_instant(t)
    return t


def route(value):
    """(message row or None, order row or None, reject reason or None)."""
    malformed, keys, f = decode(value)
    if malformed:
        return None, None, "malformed"
    present = set(keys)
    ty = {k: typed(k, f[k]) for k in KNOWN}
    failed = {k for k in KNOWN if f[k] is not None and ty[k] is None}
    is_msg = f["orderId"] is not None and f["customerId"] is not None
    msg_ok = is_msg and not (failed & set(MESSAGE))
    city_na = "cityCode" not in present or f["cityCode"] == "N/A"
    is_ord = f["orderId"] is not None and not city_na
    ord_ok = is_ord and ty["orderId"] is not None
    msg = None
    if msg_ok:
        defaults = {"senderAppType": "N/A", "orderStage": "N/A", "chatStartedByMessage": False}
        msg = tuple(ty[k] if (k in present or k not in defaults) else defaults[k] for k in MESSAGE)
    order = (ty["cityCode"], ty["orderId"]) if ord_ok else None
    reason = None
    if (is_msg and not msg_ok) or (is_ord and not ord_ok):
        reason = "bad_type"
    elif not is_msg and not is_ord:
        reason = "unrouted"
    return msg, order, reason
