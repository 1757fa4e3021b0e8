"""Report queries equal the same reports computed from the sequential model's output."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from rentflow import NOW_DEFAULT
from rentflow.plans import core, estimates, reports
from tests import model
from tests.conftest import data_root, read_rows
from tests.helpers import assert_close_rows, assert_same, dict_rows, norm, rows_of

NOW = datetime.fromisoformat(NOW_DEFAULT)
REJECTED = {"NOT_RESERVED", "ALREADY_YOURS", "HELD_BY_OTHER", "NOT_YOURS"}


def utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    folder = f"{data_root()}/{request.param}"
    reqs, lsts = read_rows(folder, "car_requests"), read_rows(folder, "car_listings")
    return folder, reqs, lsts, model.run(reqs, lsts, NOW)


def last_by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        out[r["key"]] = r
    return out


def catalog(exp):
    return {k: r for k, r in last_by_key(exp["listings"]).items() if not r["is_tombstone"]}


def states(exp):
    return last_by_key(exp["decisions"])


def periods(exp):
    out, open_ = [], {}
    for d in sorted(exp["decisions"], key=lambda r: r["seq"]):
        if d["outcome"] == "RESERVED":
            p = {"key": d["key"], "start_seq": d["seq"], "renter_name": d["renter_name"], "reserved_at": d["state_date_time"], "start_ts": d["ts"],
                 "end_seq": None, "released_at": None, "end_ts": None, "held_seconds": None}
            out.append(p)
            open_[d["key"]] = p
        elif d["outcome"] == "RELEASED":
            p = open_.pop(d["key"])
            p.update(end_seq=d["seq"], released_at=d["state_date_time"], end_ts=d["ts"], held_seconds=(d["ts"] - p["start_ts"]).total_seconds())
    return out


def test_tables(spark, case):
    folder, _, _, exp = case
    cat = [{"key": k, "seq": r["seq"], "car_model": r["car_model"], "is_reserved": r["is_reserved"], "renter_name": r["renter_name"]} for k, r in catalog(exp).items()]
    cols = ["key", "seq", "car_model", "is_reserved", "renter_name"]
    assert_same(rows_of(core.catalog_table(spark, folder), cols), dict_rows(cat, cols))
    counts = Counter(r["key"] for r in exp["changelog"])
    latest = [{**r, "requests": counts[k]} for k, r in last_by_key(exp["changelog"]).items()]
    cols = ["key", "seq", "user_name", "car_model", "date_time", "required_action", "requests"]
    assert_same(rows_of(core.latest_request(spark, folder), cols), dict_rows(latest, cols))
    listed = [r for r in latest if r["key"] in catalog(exp)]
    assert_same(rows_of(core.listed_latest_requests(spark, folder), cols[:-1]), dict_rows(listed, cols[:-1]))


def test_state_views(spark, case):
    folder, _, _, exp = case
    st = states(exp)
    rows = [{"key": k, "seq": d["seq"], "car_model": d["state_car_model"], "renter_name": d["renter_name"], "is_reserved": d["is_reserved"],
             "date_time": d["state_date_time"], "message": d["message"]} for k, d in st.items()]
    cols = ["key", "seq", "car_model", "renter_name", "is_reserved", "date_time", "message"]
    assert_same(rows_of(core.reservation_state(spark, folder), cols), dict_rows(rows, cols))
    avail = [{"key": k, "car_model": r["car_model"], "last_seq": st[k]["seq"] if k in st else None}
             for k, r in catalog(exp).items() if not (k in st and st[k]["is_reserved"] is True)]
    assert_same(rows_of(reports.available_cars(spark, folder), ["key", "car_model", "last_seq"]), dict_rows(avail, ["key", "car_model", "last_seq"]))
    since = {}
    for d in sorted(exp["decisions"], key=lambda r: r["seq"]):
        if d["outcome"] == "RESERVED":
            since[d["key"]] = d["seq"]
    holders = [{"key": k, "renter_name": d["renter_name"], "car_model": d["state_car_model"], "date_time": d["state_date_time"],
                "since_seq": since[k], "listed": k in catalog(exp)} for k, d in st.items() if d["is_reserved"] is True]
    cols = ["key", "renter_name", "car_model", "date_time", "since_seq", "listed"]
    assert_same(rows_of(reports.current_holders(spark, folder), cols), dict_rows(holders, cols))
    acc = [d for d in exp["decisions"] if d["outcome"] in ("RESERVED", "RELEASED")]
    last_acc = [{"key": k, "seq": d["seq"], "outcome": d["outcome"], "car_model": d["state_car_model"], "renter_name": d["renter_name"],
                 "is_reserved": d["is_reserved"], "date_time": d["state_date_time"]} for k, d in last_by_key(acc).items()]
    cols = ["key", "seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time"]
    assert_same(rows_of(reports.last_accepted_change(spark, folder), cols), dict_rows(last_acc, cols))
    assert reports.reservation_alternation_audit(spark, folder).count() == 0


def test_rejection_views(spark, case):
    folder, _, _, exp = case
    rej = [d for d in exp["decisions"] if d["outcome"] in REJECTED]
    rows = [{"key": d["key"], "seq": d["seq"], "message": d["message"], "date_time": d["state_date_time"]} for d in rej]
    cols = ["key", "seq", "message", "date_time"]
    assert_same(rows_of(core.exception_projection(spark, folder), cols), dict_rows(rows, cols))
    rows = [{"key": d["key"], "seq": d["seq"], "outcome": d["outcome"], "car_model": d["state_car_model"], "renter_name": d["renter_name"],
             "is_reserved": d["is_reserved"], "date_time": d["state_date_time"]} for d in rej]
    cols = ["key", "seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time"]
    assert_same(rows_of(core.rejection_state_carry(spark, folder), cols), dict_rows(rows, cols))


def test_periods_and_utilization(spark, case):
    folder, _, _, exp = case
    ps = periods(exp)
    cols = ["key", "start_seq", "renter_name", "reserved_at", "start_ts", "end_seq", "released_at", "end_ts", "held_seconds"]
    assert_same(rows_of(reports.reservation_periods(spark, folder), cols), dict_rows(ps, cols))
    horizon = datetime(2026, 5, 1)
    per_day = defaultdict(int)
    for p in ps:
        s, e = utc(p["start_ts"]), utc(p["end_ts"]) if p["end_ts"] else horizon
        day = datetime(s.year, s.month, s.day)
        while day < e:
            nxt = day + timedelta(days=1)
            overlap = (min(e, nxt) - max(s, day)) // timedelta(microseconds=1)
            if overlap > 0:
                per_day[(p["key"], day.date())] += overlap
            day = nxt
    rows = [{"key": k, "day": d, "held_seconds": v / 1e6, "utilization": v / 1e6 / 86400} for (k, d), v in per_day.items() if v > 0]
    cols = ["key", "day", "held_seconds", "utilization"]
    assert_same(rows_of(reports.car_utilization_daily(spark, folder), cols), dict_rows(rows, cols))


def test_user_hold_summary(spark, case):
    folder, _, _, exp = case
    per_user = defaultdict(list)
    for p in periods(exp):
        per_user[p["renter_name"]].append(p["held_seconds"])
    rows = []
    for u, held in per_user.items():
        closed = [h for h in held if h is not None]
        rows.append({"renter_name": u, "grants": len(held), "open_holds": len(held) - len(closed),
                     "held_seconds": sum(closed), "mean_held_seconds": sum(closed) / len(closed) if closed else None})
    assert_close_rows(reports.user_hold_summary(spark, folder), rows, ["renter_name"], ["grants", "open_holds", "held_seconds", "mean_held_seconds"])


def test_outcome_counts(spark, case):
    folder, _, _, exp = case
    dec = exp["decisions"]
    per_car = Counter((d["key"], d["outcome"]) for d in dec)
    assert_same(rows_of(reports.outcome_counts_per_car(spark, folder), ["key", "outcome", "commands"]), Counter({(k, o, n): 1 for (k, o), n in per_car.items()}))
    daily = Counter((utc(d["ts"]).date(), d["outcome"]) for d in dec)
    assert_same(rows_of(reports.outcome_counts_daily(spark, folder), ["day", "outcome", "commands"]), Counter({(k, o, n): 1 for (k, o), n in daily.items()}))
    hbo = Counter(d["key"] for d in dec if d["outcome"] == "HELD_BY_OTHER")
    top = sorted(hbo.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["rank"], r["key"], r["held_by_other"]) for r in reports.top_contested_cars(spark, folder).orderBy("rank").collect()] == [
        (i + 1, k, n) for i, (k, n) in enumerate(top)
    ]
    by_model = defaultdict(lambda: [0, 0])
    for d in dec:
        by_model[d["car_model"]][0] += 1
        by_model[d["car_model"]][1] += d["outcome"] in REJECTED
    rows = [{"car_model": m, "commands": c, "rejections": r, "rejection_rate": r / c} for m, (c, r) in by_model.items()]
    cols = ["car_model", "commands", "rejections", "rejection_rate"]
    assert_same(rows_of(reports.rejection_rate_by_model(spark, folder), cols), dict_rows(rows, cols))


def test_users(spark, case):
    folder, _, _, exp = case
    sent = Counter(r["user_name"] for r in exp["valid_requests"])
    stats = defaultdict(Counter)
    for d in exp["decisions"]:
        s = stats[d["user_name"]]
        s["commands"] += 1
        s["reserved"] += d["outcome"] == "RESERVED"
        s["released"] += d["outcome"] == "RELEASED"
        s["rejected"] += d["outcome"] in REJECTED
    rows = [{"user_name": u, "requests": n, **{c: stats[u][c] for c in ("commands", "reserved", "released", "rejected")}} for u, n in sent.items()]
    cols = ["user_name", "requests", "commands", "reserved", "released", "rejected"]
    assert_same(rows_of(reports.user_outcome_summary(spark, folder), cols), dict_rows(rows, cols))
    without = [{"user_name": u, "requests": n, "rejections": stats[u]["rejected"]} for u, n in sent.items()
               if u is not None and stats[u]["reserved"] + stats[u]["released"] == 0]
    cols = ["user_name", "requests", "rejections"]
    assert_same(rows_of(reports.users_without_success(spark, folder), cols), dict_rows(without, cols))
    names = [u for u in sent if u is not None]
    fold = defaultdict(list)
    for u in names:
        fold[u.strip().casefold()].append(u)
    variants = [{"folded": f, "user_name": u, "requests": sent[u]} for f, us in fold.items() if len(us) > 1 for u in us]
    cols = ["folded", "user_name", "requests"]
    assert_same(rows_of(reports.user_name_variants(spark, folder), cols), dict_rows(variants, cols))


def test_request_reports(spark, case):
    folder, _, _, exp = case
    ev = exp["request_events"]
    seed = datetime(1970, 1, 1)
    late = [{"key": e["key"], "seq": e["seq"], "user_name": e["user_name"], "own_date_time": e["own_date_time"],
             "stored_date_time": e["stored_date_time"], "stored_action": e["stored_action"],
             "kind": "before_seed" if e["own_date_time"] <= seed else ("tie" if e["own_date_time"] == e["stored_date_time"] else "late")}
            for e in ev if not e["fresh"]]
    cols = ["key", "seq", "user_name", "own_date_time", "stored_date_time", "stored_action", "kind"]
    assert_same(rows_of(reports.late_requests(spark, folder), cols), dict_rows(late, cols))
    upserted = {r["key"] for r in exp["listings"] if not r["is_tombstone"]}
    unlisted = [{"key": e["key"], "seq": e["seq"], "reason": "never_listed" if e["key"] not in upserted else ("not_yet_listed" if e["prior_listing"] is None else "delisted")}
                for e in ev if not e["decided"]]
    assert_same(rows_of(reports.unlisted_requests(spark, folder), ["key", "seq", "reason"]), dict_rows(unlisted, ["key", "seq", "reason"]))
    by_seq = {(d["key"], d["seq"]): d for d in exp["decisions"]}
    outcomes = [{"key": e["key"], "seq": e["seq"], "decided": e["decided"], "outcome": by_seq[(e["key"], e["seq"])]["outcome"] if e["decided"] else None, "fresh": e["fresh"]} for e in ev]
    cols = ["key", "seq", "decided", "outcome", "fresh"]
    assert_same(rows_of(reports.request_outcomes(spark, folder), cols), dict_rows(outcomes, cols))
    replays = [d for d in exp["decisions"] if d["cause"] == "listing"]
    cols = ["key", "seq", "request_seq", "user_name", "required_action", "outcome"]
    assert_same(rows_of(reports.replayed_commands(spark, folder), cols), dict_rows(replays, cols))
    total = len(exp["valid_requests"])
    per_key = Counter(r["key"] for r in exp["valid_requests"])
    hot = [{"key": k, "requests": n, "share": n / total} for k, n in per_key.items() if n / total >= 0.01]
    assert_same(rows_of(reports.hot_keys(spark, folder), ["key", "requests", "share"]), dict_rows(hot, ["key", "requests", "share"]))
    odd = Counter(r["required_action"] for r in exp["valid_requests"] if r["required_action"] not in ("RESERVE", "CANCEL_RESERVATION"))
    cmd = Counter(d["required_action"] for d in exp["decisions"])
    rel = Counter(d["required_action"] for d in exp["decisions"] if d["outcome"] == "RELEASED")
    rows = [{"required_action": a, "requests": n, "commands": cmd[a], "released": rel[a]} for a, n in odd.items()]
    cols = ["required_action", "requests", "commands", "released"]
    assert_same(rows_of(reports.nonstandard_actions(spark, folder), cols), dict_rows(rows, cols))


def test_listing_reports(spark, case):
    folder, _, _, exp = case
    lst = sorted(exp["listings"], key=lambda r: r["seq"])
    upserts = defaultdict(list)
    for r in lst:
        if not r["is_tombstone"]:
            upserts[r["key"]].append(r["seq"])
    delisted = [{"key": r["key"], "seq": r["seq"], "renter_name": r["holder_before"], "relisted": any(s > r["seq"] for s in upserts[r["key"]])}
                for r in lst if r["is_tombstone"] and r["held_before"]]
    cols = ["key", "seq", "renter_name", "relisted"]
    assert_same(rows_of(reports.delisted_while_held(spark, folder), cols), dict_rows(delisted, cols))
    conflicts = [{"key": r["key"], "seq": r["seq"], "claimed_reserved": r["is_reserved"], "claimed_renter": r["renter_name"],
                  "actual_reserved": r["held_before"], "actual_renter": r["holder_before"]}
                 for r in lst if not r["is_tombstone"] and r["is_reserved"] is not None and r["is_reserved"] != r["held_before"]]
    cols = ["key", "seq", "claimed_reserved", "claimed_renter", "actual_reserved", "actual_renter"]
    assert_same(rows_of(reports.listing_claim_conflicts(spark, folder), cols), dict_rows(conflicts, cols))
    history, churn, current = [], {}, {}
    prev, prev_up = {}, {}
    for r in lst:
        k = r["key"]
        c = churn.setdefault(k, {"key": k, "upserts": 0, "tombstones": 0, "repeat_upserts": 0, "relistings": 0})
        listed = prev.get(k) is False
        if r["is_tombstone"]:
            c["tombstones"] += 1
            if listed:
                current[k].update(to_seq=r["seq"], delisted_at=r["ts"])
                del current[k]
        else:
            c["upserts"] += 1
            c["repeat_upserts"] += prev_up.get(k) == r["value"]
            c["relistings"] += prev.get(k) is True
            if listed:
                current[k]["upserts"] += 1
            else:
                current[k] = {"key": k, "from_seq": r["seq"], "listed_from": r["ts"], "to_seq": None, "delisted_at": None, "upserts": 1}
                history.append(current[k])
            prev_up[k] = r["value"]
        prev[k] = r["is_tombstone"]
    cols = ["key", "from_seq", "listed_from", "to_seq", "delisted_at", "upserts"]
    assert_same(rows_of(reports.listing_history(spark, folder), cols), dict_rows(history, cols))
    for k, c in churn.items():
        c["listed_at_end"] = prev[k] is False
    cols = ["key", "upserts", "tombstones", "repeat_upserts", "relistings", "listed_at_end"]
    assert_same(rows_of(reports.listing_churn(spark, folder), cols), dict_rows(list(churn.values()), cols))
    granted = {d["key"] for d in exp["decisions"] if d["outcome"] == "RESERVED"}
    commands = Counter(d["key"] for d in exp["decisions"])
    never = [{"key": k, "upserts": len(v), "commands": commands[k]} for k, v in upserts.items() if k not in granted]
    assert_same(rows_of(reports.never_reserved_cars(spark, folder), ["key", "upserts", "commands"]), dict_rows(never, ["key", "upserts", "commands"]))


def _fold(x):
    return x.strip().casefold()


def test_model_mismatch(spark, case):
    folder, _, _, exp = case
    rows = [{"key": d["key"], "seq": d["seq"], "command_model": d["car_model"], "listed_model": d["listed_model"]} for d in exp["decisions"]
            if not ((d["car_model"] is None and d["listed_model"] is None)
                    or (d["car_model"] is not None and d["listed_model"] is not None and _fold(d["car_model"]) == _fold(d["listed_model"])))]
    cols = ["key", "seq", "command_model", "listed_model"]
    assert_same(rows_of(reports.model_mismatch(spark, folder), cols), dict_rows(rows, cols))


def test_held_as_of(spark, case):
    folder, reqs, lsts, _ = case
    cut = datetime(2026, 4, 1, tzinfo=timezone.utc)
    exp = model.run([r for r in reqs if r["ts"] < cut], [r for r in lsts if r["ts"] < cut], NOW)
    rows = [{"key": k, "renter_name": d["renter_name"], "car_model": d["state_car_model"], "date_time": d["state_date_time"], "seq": d["seq"]}
            for k, d in states(exp).items() if d["is_reserved"] is True]
    cols = ["key", "renter_name", "car_model", "date_time", "seq"]
    assert_same(rows_of(reports.held_as_of(spark, folder), cols), dict_rows(rows, cols))


def test_data_quality(spark, case):
    folder, reqs, lsts, exp = case
    dup = []
    for topic, rows in (("listings", lsts), ("requests", reqs)):
        c = Counter(r["seq"] for r in rows)
        keys = {r["seq"]: r["key"] for r in rows}
        dup += [{"topic": topic, "seq": s, "key": keys[s], "copies": n} for s, n in c.items() if n > 1]
    cols = ["topic", "seq", "key", "copies"]
    assert_same(rows_of(reports.duplicate_deliveries(spark, folder), cols), dict_rows(dup, cols))
    q = Counter(("requests", utc(r["ts"]).date(), r["reason"]) for r in exp["request_quarantine"])
    q.update(("listings", utc(r["ts"]).date(), r["reason"]) for r in exp["catalog_quarantine"])
    assert_same(rows_of(reports.quarantine_daily(spark, folder), ["topic", "day", "reason", "records"]), Counter({(*k, n): 1 for k, n in q.items()}))
    hours = defaultdict(list)
    for r in exp["valid_requests"]:
        ts = utc(r["ts"])
        hours[ts.replace(minute=0, second=0, microsecond=0)].append((ts - r["date_time"]).total_seconds())
    rows = [{"hour": h, "requests": len(v), "late_over_hour": sum(x > 3600 for x in v), "mean_lag_seconds": sum(v) / len(v), "max_lag_seconds": max(v)} for h, v in hours.items()]
    assert_close_rows(
        reports.request_lag_by_hour(spark, folder), rows, ["hour"], ["requests", "late_over_hour", "mean_lag_seconds", "max_lag_seconds"]
    )


def _rank_bounds(values, q):
    v = sorted(values)
    n = len(v)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return v[lo - 1], v[hi - 1]


def test_estimates(spark, case):
    folder, _, _, exp = case
    users = defaultdict(set)
    for r in exp["valid_requests"]:
        if r["user_name"] is not None:
            users[r["key"]].add(r["user_name"])
    est = {r["key"]: r["distinct_users"] for r in estimates.approx_distinct_users_per_car(spark, folder).collect()}
    close = 0
    for k, us in users.items():
        n = len(us)
        if n <= 100:
            assert est[k] == n, (k, est[k], n)
        assert abs(est[k] - n) <= 0.15 * n
        close += abs(est[k] - n) <= 0.05 * n
    assert close >= 0.95 * len(users)
    held = [p["held_seconds"] for p in periods(exp) if p["held_seconds"] is not None]
    for r in estimates.approx_hold_duration_quantiles(spark, folder).collect():
        lo, hi = _rank_bounds(held, r["q"])
        assert lo <= r["held_seconds"] <= hi
    lags = defaultdict(list)
    for r in exp["valid_requests"]:
        lags[utc(r["ts"]).date()].append((utc(r["ts"]) - r["date_time"]).total_seconds())
    for r in estimates.approx_request_lag_quantiles(spark, folder).collect():
        for q, col in ((0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds")):
            lo, hi = _rank_bounds(lags[r["day"]], q)
            assert lo - 1e-6 <= r[col] <= hi + 1e-6
    total = len(exp["valid_requests"])
    counts = Counter(r["user_name"] for r in exp["valid_requests"] if r["user_name"] is not None)
    got = {r["user_name"]: r["requests"] for r in estimates.approx_top_requesters(spark, folder).collect()}
    for u, n in counts.items():
        if n >= 0.005 * total:
            assert u in got
        if n < 0.0025 * total:
            assert u not in got
    for u, n in got.items():
        assert abs(n - counts[u]) <= 0.001 * total
    assert norm(1.0) == 1.0
