"""A plain-Python statement of which log lines are usable and what they hold.

It decides line by line with the standard ``json`` module, so the Spark
operators can be checked against an independent, obviously-correct version
on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

NUMERIC = ("status_code", "size_bytes", "response_time_ms")
TEXT = ("timestamp", "endpoint")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\Z")


def _no_constants(name):
    raise ValueError(name)


def strict_object(line: str):
    """The decoded object if the line is exactly one strict JSON object, else None."""
    if line is None or line.strip() == "":
        return None
    try:
        value = json.loads(line, parse_constant=_no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def accepted(line: str):
    obj = strict_object(line)
    if obj is None:
        return None
    for k in NUMERIC:
        if obj.get(k) is not None and not is_number(obj[k]):
            return None
    for k in TEXT:
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return None
    return obj


def parse_ts(text):
    if not isinstance(text, str) or not TS.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def distinct_lines(rows):
    seen = {}
    for file_name, line_no, line in rows:
        seen.setdefault((file_name, line_no), line)
    return seen


def records(rows):
    out = []
    for (file_name, line_no), line in distinct_lines(rows).items():
        obj = accepted(line)
        if obj is None:
            continue

        def text(k):
            v = obj.get(k)
            return v if isinstance(v, str) else None

        def num(k):
            v = obj.get(k)
            return float(v) if is_number(v) else None

        out.append(
            {
                "file_name": file_name,
                "line_no": line_no,
                "timestamp": parse_ts(obj.get("timestamp")),
                "endpoint": text("endpoint"),
                "method": text("method"),
                "status_code": num("status_code"),
                "size_bytes": num("size_bytes"),
                "response_time_ms": num("response_time_ms"),
                "request_id": text("request_id"),
                "client": text("client"),
            }
        )
    return out


def hourly_error_metrics(rows):
    groups = {}
    for r in records(rows):
        if (r["status_code"] or 0) < 500:
            continue
        hour = r["timestamp"].replace(minute=0, second=0) if r["timestamp"] else None
        g = groups.setdefault((hour, r["endpoint"]), [0, [], []])
        g[0] += 1
        if r["size_bytes"] is not None:
            g[1].append(r["size_bytes"])
        if r["response_time_ms"] is not None:
            g[2].append(r["response_time_ms"])

    def mean(xs):
        return sum(xs) / len(xs) if xs else None

    return [(h, e, n, mean(s), mean(t)) for (h, e), (n, s, t) in groups.items()]


def malformed(rows):
    return [(f, n, line) for (f, n), line in distinct_lines(rows).items() if accepted(line) is None]
