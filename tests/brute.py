"""Plain-Python restatements of the reports and lookups, for small inputs.

They loop over every event for every question, which is only feasible on
test-sized tables, and share no code with the Spark jobs.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

HOUR = dt.timedelta(hours=1)
FMT = "%Y-%m-%d %H:%M:%S"


def floor_hour(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def text(t: dt.datetime) -> str:
    return t.strftime(FMT)


def report_docs(events, H, visible=lambda e: True, k=20):
    """The three report documents of a refresh at hour ``H``."""
    start, end = H - 7 * HOUR, H - HOUR
    rows = [e for e in events if visible(e) and start <= e["dt"] < end]
    hours = []
    for i in range(6):
        h = start + i * HOUR
        counts = collections.Counter(e["domain"] for e in rows if e["hour_start"] == h)
        hours.append({"time_start": text(h), "time_end": text(h + HOUR),
                      "statistics": [{d: counts[d]} for d in sorted(counts)]})
    bots = collections.Counter(e["domain"] for e in rows if e["is_bot"])
    bot_doc = {"time_start": text(start), "time_end": text(end),
               "statistics": [{"domain": d, "created_by_bots": bots[d]} for d in sorted(bots)]}
    per_user = collections.defaultdict(list)
    for e in rows:
        per_user[e["user_name"]].append(e)
    ranked = sorted(per_user, key=lambda u: (-len(per_user[u]), u.encode("utf-8")))[:k]
    stats = []
    for u in ranked:
        mine = sorted(per_user[u], key=lambda e: (e["dt"], e["partition"], e["offset"]))
        stats.append({"user_name": u, "user_id": mine[0]["user_id"], "amount": len(mine),
                      "titles": [e["page_title"] for e in mine]})
    top_doc = {"time_start": text(start), "time_end": text(end), "statistics": stats}
    return {1: hours, 2: bot_doc, 3: top_doc}


def user_dates(events):
    """(user_id, dt, uri) -> last written user name."""
    table = {}
    for e in sorted(events, key=lambda e: (e["arrived"], e["partition"], e["offset"])):
        table[(e["user_id"], e["dt"], e["uri"])] = e["user_name"]
    return table


def activity(events, start, end):
    users = collections.defaultdict(list)
    for (uid, t, uri), name in user_dates(events).items():
        if start <= t <= end:
            users[uid].append((t, uri.encode("utf-8"), name))
    return [{"user_id": uid, "user_name": min(keys)[2], "count": len(keys)} for uid, keys in users.items()]


def lookup_rows(events, n, params):
    if n == 1:
        return sorted({e["domain"] for e in events})
    if n == 2:
        return sorted({e["uri"] for e in events if e["user_id"] == params["user_id"]}, key=lambda s: s.encode())
    if n == 3:
        return [len({e["uri"] for e in events if e["domain"] == params["domain"]})]
    if n == 4:
        return sorted({e["uri"] for e in events if e["page_id"] == params["page_id"]}, key=lambda s: s.encode())
    if n == 5:
        return activity(events, params["start"], params["end"])
    raise ValueError(n)


def parse_request(body: str):
    """(query number, params) of a valid request, else None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    n = doc.get("query_number")
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= 6:
        return None
    params = doc.get("params")
    params = params if isinstance(params, dict) else {}

    def ident(name):
        v = params.get(name)
        if not isinstance(v, str) or not re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
            return None
        i = int(v.strip(" "))
        return i if -(2**63) <= i < 2**63 else None

    def when(name):
        v = params.get(name)
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
            return None
        try:
            return dt.datetime.strptime(v, FMT)
        except ValueError:
            return None

    if n == 2:
        uid = ident("user_id")
        return None if uid is None else (n, {"user_id": uid})
    if n == 3:
        d = params.get("domain")
        return (n, {"domain": d}) if isinstance(d, str) else None
    if n == 4:
        pid = ident("page_id")
        return None if pid is None else (n, {"page_id": pid})
    if n == 5:
        s, e = when("start"), when("end")
        return None if s is None or e is None else (n, {"start": s, "end": e})
    return (n, {})
