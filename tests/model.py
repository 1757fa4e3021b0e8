"""A brute-force, single-process model of the reservation flow for tests.

It reads the raw topic rows, validates them with Python's strict ``json``
module and folds every key in arrival order exactly as the rules say, one
record at a time. It is deliberately naive: its only job is to be obviously
right on small inputs so the distributed plans can be compared with it.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime

SEED = datetime(1970, 1, 1)
STRICT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


class _Num(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text):
    """(ok, value): strict parse of exactly one JSON document."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_int=_Num, parse_float=_Num, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def field_text(obj: dict, name: str):
    v = obj.get(name)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, _Num)):
        return str(v)
    return None


def strict_time(text):
    if not isinstance(text, str) or isinstance(text, _Num) or not STRICT.fullmatch(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def classify_request(key, value):
    """(reason or None, decoded fields)."""
    ok, doc = parse_json(value)
    fields = {"car_model": None, "date_time_text": None, "user_name": None, "required_action": None}
    if ok and isinstance(doc, dict):
        fields = {
            "car_model": field_text(doc, "carModel"),
            "date_time_text": field_text(doc, "dateTime"),
            "user_name": field_text(doc, "userName"),
            "required_action": field_text(doc, "requiredAction"),
        }
    if key is None:
        return "null_key", fields
    if value is None:
        return "null_value", fields
    if not ok:
        return "bad_json", fields
    dt = doc.get("dateTime") if isinstance(doc, dict) else None
    if not isinstance(doc, dict) or not isinstance(dt, str) or isinstance(dt, _Num):
        return "no_date_time", fields
    if strict_time(dt) is None:
        return "bad_date_time", fields
    return None, fields


def classify_listing(key, value):
    ok, doc = parse_json(value)
    fields = {"car_model": None, "is_reserved": None, "renter_name": None}
    if ok and isinstance(doc, dict):
        r = doc.get("isReserved")
        fields = {
            "car_model": field_text(doc, "carModel"),
            "is_reserved": r if isinstance(r, bool) else None,
            "renter_name": field_text(doc, "renterName"),
        }
    if key is None:
        return "null_key", fields
    if value is not None and not (ok and isinstance(doc, dict)):
        return "bad_json", fields
    return None, fields


def decide(held, holder, reserve, user):
    if not held:
        return "RESERVED" if reserve else "NOT_RESERVED"
    if reserve:
        return "ALREADY_YOURS" if user == holder else "HELD_BY_OTHER"
    return "RELEASED" if user == holder else "NOT_YOURS"


@dataclass
class KeyState:
    listed: bool | None = None  # None: no catalogue record yet
    has_request: bool = False
    user: str | None = None
    model: str | None = None
    time: datetime = SEED
    action: str | None = None
    request_seq: int | None = None
    requests: int = 0
    flag: bool | None = None
    renter: str | None = None
    car_model: str | None = None
    car_time: datetime | None = None
    commands: int = 0
    extra: dict = field(default_factory=dict)


def _literal(x):
    return json.dumps(x, ensure_ascii=False)


def iso(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M:%S")


def run(requests: list[dict], listings: list[dict], now: datetime):
    """Fold both topics. Rows are dicts with seq, key, value, ts.

    Returns a dict of result lists keyed by table name.
    """
    seen = set()
    records = []
    out = {
        "valid_requests": [],
        "request_quarantine": [],
        "catalog_quarantine": [],
        "changelog": [],
        "commands": [],
        "decisions": [],
        "listings": [],
        "request_events": [],
    }
    for r in requests:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        reason, f = classify_request(r["key"], r["value"])
        if reason:
            out["request_quarantine"].append({**r, "reason": reason})
        else:
            row = {**r, **f, "date_time": strict_time(f["date_time_text"]), "kind": "request"}
            out["valid_requests"].append(row)
            records.append(row)
    seen = set()
    for r in listings:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        reason, f = classify_listing(r["key"], r["value"])
        if reason:
            out["catalog_quarantine"].append({**r, "reason": reason})
        else:
            records.append({**r, **f, "kind": "listing", "is_tombstone": r["value"] is None})
    records.sort(key=lambda r: r["seq"])
    states: dict = {}
    for r in records:
        s = states.setdefault(r["key"], KeyState())
        emit = False
        if r["kind"] == "request":
            fresh = r["date_time"] > s.time
            s.user, s.model = r["user_name"], r["car_model"]
            if fresh:
                s.time, s.action = r["date_time"], r["required_action"]
            s.has_request = True
            s.request_seq = r["seq"]
            s.requests += 1
            out["changelog"].append(
                {"key": r["key"], "seq": r["seq"], "user_name": s.user, "car_model": s.model, "date_time": s.time, "required_action": s.action, "fresh": fresh}
            )
            emit = s.listed is True
            out["request_events"].append(
                {
                    "key": r["key"],
                    "seq": r["seq"],
                    "fresh": fresh,
                    "own_date_time": r["date_time"],
                    "prior_listing": s.listed,
                    "decided": emit,
                    "user_name": r["user_name"],
                    "stored_date_time": s.time,
                    "stored_action": s.action,
                }
            )
        else:
            out["listings"].append(
                {
                    **r,
                    "held_before": s.flag is True,
                    "holder_before": s.renter if s.flag is True else None,
                    "listed_model": r["car_model"],
                }
            )
            s.listed = not r["is_tombstone"]
            if s.listed:
                s.extra["listed_model"] = r["car_model"]
            emit = s.listed and s.has_request
        if not emit:
            continue
        cmd = {
            "listed_model": s.extra.get("listed_model"),
            "key": r["key"],
            "seq": r["seq"],
            "ts": r["ts"],
            "cause": r["kind"],
            "request_seq": s.request_seq,
            "user_name": s.user,
            "car_model": s.model,
            "date_time": s.time,
            "required_action": s.action,
        }
        out["commands"].append(cmd)
        holder = s.renter
        outcome = decide(s.flag is True, holder, s.action == "RESERVE", s.user)
        if outcome == "RESERVED":
            s.flag, s.renter, s.car_model, s.car_time = True, s.user, s.model, s.time
        elif outcome == "RELEASED":
            s.flag, s.renter, s.car_model, s.car_time = False, None, s.model, s.time
        elif s.car_time is None:
            s.car_time = now
        message = None
        if outcome not in ("RESERVED", "RELEASED"):
            templates = {
                "NOT_RESERVED": "User {u} tried to cancel reservation of not reserved car {m}",
                "ALREADY_YOURS": "User {u} already reserved this car {m}",
                "HELD_BY_OTHER": "User {u} tried to reserve car {m} already reserved by another user {h}",
                "NOT_YOURS": "User {u} tried to cancel car {m} reservation already reserved by another user {h}",
            }
            message = templates[outcome].format(u=_literal(s.user), m=_literal(s.model), h=_literal(holder))
        out["decisions"].append(
            {
                **cmd,
                "outcome": outcome,
                "holder_before": holder,
                "state_car_model": s.car_model,
                "renter_name": s.renter,
                "is_reserved": s.flag,
                "state_date_time": s.car_time,
                "message": message,
            }
        )
    out["states"] = states
    return out


def output_value(d):
    """Parsed output record of a decision, as the feeds carry it."""
    if d["outcome"] in ("RESERVED", "RELEASED"):
        return "rented", {"carModel": d["state_car_model"], "renterName": d["renter_name"], "isReserved": d["is_reserved"], "dateTime": iso(d["state_date_time"])}
    return "exception", {"message": d["message"], "dateTime": iso(d["state_date_time"])}
