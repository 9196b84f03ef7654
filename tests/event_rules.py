"""A plain-Python statement of the event cleaning rules, used as a brute-force oracle.

It works row by row on small inputs with Python's own JSON, float and int
semantics, independently of the Spark expressions under test.
"""

import hashlib
import json
import math
import re
from datetime import datetime, timedelta, timezone

ID_FIELDS = ["id_producto", "component_id", "id", "componentId", "component_name", "producto", "nombre", "name",
             "codigo", "code", "sku", "product", "product_id", "item", "item_id", "componente"]
PRICE_FIELDS = ["precio", "price", "valor", "value", "monto", "amount", "current_price", "precio_actual", "cost",
                "costo", "bid", "oferta", "importe"]
TIME_FIELDS = ["fecreg", "timestamp", "event_timestamp", "fecha", "date"]
NAME_FIELDS = ["producto", "component_name", "nombre", "name"]
TIME_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$")
FLOAT_RE = re.compile(r"^[+-]?(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?$")
INT_RE = re.compile(r"^[+-]?\d(?:_?\d)*$")


def load_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def present(d, k):
    return k in d and d[k] is not None and d[k] != ""


def truthy(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    return bool(v)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def to_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        if s.lower().lstrip("+-") in ("nan", "inf", "infinity"):
            return float(s)
        if FLOAT_RE.match(s):
            return float(s.replace("_", ""))
    return None


def to_int(v):
    """(value, out_of_range)"""
    if isinstance(v, bool):
        return int(v), False
    if isinstance(v, int):
        return v, not (-(2**31) <= v < 2**31)
    if isinstance(v, float):
        if math.isnan(v):
            return None, False
        if math.isinf(v):
            return None, True
        i = int(v)
        return i, not (-(2**31) <= i < 2**31)
    if isinstance(v, str):
        s = v.strip()
        if INT_RE.match(s):
            i = int(s.replace("_", ""))
            return i, not (-(2**31) <= i < 2**31)
    return None, False


def parse_time(t):
    if not isinstance(t, str):
        return None
    m = TIME_RE.match(t)
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    try:
        base = datetime.strptime(day + " " + (clock or "00:00:00"), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((frac or "0")[:6].ljust(6, "0"))
    base = base + timedelta(microseconds=micros)
    if zone in (None, "Z"):
        offset = timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        offset = sign * timedelta(hours=hh, minutes=mm)
    return (base - offset).replace(tzinfo=timezone.utc)


def float_key_text(x):
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    return repr(x)


def clean(payload_text, received_text):
    """Dict of resolved fields plus 'reason' (None when valid) and 'event_key'."""
    d = load_object(payload_text)
    if d is None:
        return {"reason": "corrupt", "event_key": None}
    ident = next((text(d[k]) for k in ID_FIELDS if present(d, k)), None)
    has_price = any(present(d, k) for k in PRICE_FIELDS)
    raw_price = next((d[k] for k in PRICE_FIELDS if present(d, k)), None)
    price = to_float(raw_price) if has_price else None
    time_value = next((d[k] for k in TIME_FIELDS if truthy(d.get(k))), None)
    time_text = text(time_value) if time_value is not None else received_text
    name = next((text(d[k]) for k in NAME_FIELDS if truthy(d.get(k))), None) or ident
    if "currency" in d:
        currency = text(d["currency"])
    elif "moneda" in d:
        currency = text(d["moneda"])
    else:
        currency = "CLP"
    qty, qty_bad = to_int(d["cantidad"]) if "cantidad" in d else (None, False)
    amount = to_float(d["monto"]) if "monto" in d else None
    pay = text(d["forma_pago"]) if truthy(d.get("forma_pago")) else text(d.get("payment_method"))
    cust = text(d["cliente"]) if truthy(d.get("cliente")) else text(d.get("customer"))
    key = None
    if ident is not None and price is not None:
        key = hashlib.md5(f"{ident}|{time_text}|{float_key_text(price)}".encode()).hexdigest()
    ts = parse_time(time_text)
    lengths_bad = (len(ident or "") > 60 or len(name or "") > 200 or len(currency or "") > 10
                   or len(pay or "") > 50 or len(cust or "") > 200)
    if ident is None or not has_price:
        reason = "missing_field"
    elif price is None:
        reason = "price_not_numeric"
    elif price < 0:
        reason = "price_negative"
    elif ts is None:
        reason = "bad_time"
    elif lengths_bad or qty_bad:
        reason = "invalid_value"
    else:
        reason = None
    return {
        "reason": reason, "event_key": key, "component_id": ident, "component_name": name,
        "price": None if price is None or math.isnan(price) else price, "currency": currency,
        "quantity": qty, "amount": None if amount is None or math.isnan(amount) else amount,
        "payment_method": pay, "customer": cust, "time_text": time_text, "event_timestamp": ts,
    }


def outcomes(rows):
    """rows: (event_id, received_text, payload). Returns {event_id: (outcome, key)}."""
    seen = {}
    for event_id, received_text, payload in rows:
        seen[event_id] = (received_text, payload)
    judged = {}
    valid = []
    for event_id, (received_text, payload) in seen.items():
        c = clean(payload, received_text)
        judged[event_id] = c
        if c["reason"] is None:
            valid.append((parse_time(received_text), event_id, c["event_key"]))
    first = {}
    for arrival, event_id, key in sorted(valid):
        first.setdefault(key, event_id)
    out = {}
    for event_id, c in judged.items():
        if c["reason"] is not None:
            out[event_id] = (c["reason"], None)
        else:
            out[event_id] = ("kept" if first[c["event_key"]] == event_id else "duplicate", c["event_key"])
    return out
