"""Row-by-row Python versions of the jobs, used as test oracles on small inputs."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pytz

HHMM = re.compile(r"[0-9]{4}")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def split_line(line: str) -> list[str]:
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([text]), []) if text else []


def finite(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def inside(x, y, rings) -> bool:
    hits = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            a, b = ring[i], ring[(i + 1) % n]
            ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                hits += 1
    return hits % 2 == 1


def zone_at(x, y, polygons):
    best = None
    for p in polygons:
        if inside(x, y, p["rings"]) and (best is None or p["polygon_id"] < best["polygon_id"]):
            best = p
    return None if best is None else best["timezone"]


def airport_dimension(lines, polygons):
    """lines: iterable of (line_no, line); polygons: list of dicts."""
    chosen = {}
    for no, line in lines:
        if line.startswith("AIRPORT_SEQ_ID") or "United States" not in line:
            continue
        f = split_line(line)
        if len(f) < 27:
            continue
        lat, lon = finite(f[21]), finite(f[26])
        if lat is None or lon is None or not INTEGER.fullmatch(f[0]):
            continue
        sid = int(f[0])
        if sid not in chosen or chosen[sid][0] < no:
            chosen[sid] = (no, lat, lon)
    return {sid: (lat, lon, zone_at(lon, lat, polygons)) for sid, (no, lat, lon) in chosen.items()}


def known_zone(name):
    try:
        return pytz.timezone(name)
    except (pytz.UnknownTimeZoneError, ValueError, AttributeError):
        return None


def standard_offset(zone: str, day: dt.date) -> dt.timedelta:
    """The zone's offset without its daylight-saving part at midnight of the day."""
    midnight = pytz.timezone(zone).localize(dt.datetime.combine(day, dt.time()))
    return midnight.utcoffset() - midnight.dst()


def whole(v):
    return v is None or (isinstance(v, (int, float)) and math.isfinite(v) and float(v).is_integer())


def conform_row(r) -> bool:
    required = ["fl_date", "unique_carrier", "origin_airport_seq_id", "origin", "dest_airport_seq_id",
                "dest", "crs_dep_time", "crs_arr_time", "cancelled", "diverted"]
    if any(r[k] is None for k in required):
        return False
    return all(whole(r[k]) for k in ["dep_delay", "taxi_out", "taxi_in", "arr_delay"])


# The airport whose zone each clock is in, and the clock that decides whether
# that airport's offset is reported.
CLOCKS = {
    "origin": ("crs_dep_time", "dep_time", "wheels_off"),
    "dest": ("wheels_on", "crs_arr_time", "arr_time"),
}
OFFSETS = {"origin": ("dep_airport_tzoffset", "wheels_off"), "dest": ("arr_airport_tzoffset", "wheels_on")}


def correct_row(r, airports):
    """(reason or None, corrected dict or None) for one raw row with lower-case keys."""
    if not conform_row(r):
        return "invalid", None
    ends = {end: airports.get(r[f"{end}_airport_seq_id"]) for end in CLOCKS}
    if None in ends.values():
        return "unknown_airport", None
    out = {}
    for end, names in CLOCKS.items():
        zone = ends[end][2]
        usable = [n for n in names if zone and HHMM.fullmatch(r[n] or "")]
        if usable and known_zone(zone) is None:
            return "unknown_zone", None
        offset = standard_offset(zone, r["fl_date"]) if usable else dt.timedelta()
        midnight = dt.datetime.combine(r["fl_date"], dt.time())
        out |= {n: midnight + dt.timedelta(minutes=60 * int(r[n][:2]) + int(r[n][2:])) - offset if n in usable else None
                for n in names}
        column, decides = OFFSETS[end]
        out[column] = offset.total_seconds() if decides in usable else 0.0
    departure = out["dep_time"]
    overnight = [n for n in ("wheels_off", *CLOCKS["dest"]) if departure and out[n] and out[n] < departure]
    return None, out | {n: out[n] + dt.timedelta(days=1) for n in overnight}


def parse_rfc3339(text):
    try:
        t = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def json_object(text):
    import json

    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def delay_stats(messages, size=3600, slide=300, topics=("departed", "arrived")):
    """messages: iterable of dicts with message_id, topic, event_ts, body.

    Returns a Counter of (window_start, airport, avg_arr, avg_dep, n, start, end).
    """
    import collections

    seen = {}
    for m in messages:
        if m["topic"] in topics and m["message_id"] not in seen:
            seen[m["message_id"]] = m
    groups = collections.defaultdict(list)
    for m in seen.values():
        body = json_object(m["body"])
        ts = parse_rfc3339(m["event_ts"])
        if body is None or ts is None:
            continue
        airport = body.get("origin") if body.get("event_type") == "departed" else body.get("dest")
        epoch = int((ts - dt.datetime(1970, 1, 1)).total_seconds())
        last = epoch - epoch % slide
        for k in range(size // slide):
            start = last - k * slide
            if start <= epoch < start + size:
                groups[(start, airport)].append(body)
    out = collections.Counter()
    for (start, airport), bodies in groups.items():
        arr = [b.get("arr_delay") for b in bodies if b.get("event_type") == "arrived" and b.get("arr_delay") is not None]
        dep = [b.get("dep_delay") for b in bodies if b.get("event_type") == "departed" and b.get("dep_delay") is not None]
        times = [b.get("event_time") for b in bodies if b.get("event_time")]
        out[(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start), airport,
             round(sum(arr) / len(arr), 6) if arr else None, round(sum(dep) / len(dep), 6) if dep else None,
             len(bodies), min(times) if times else None, max(times) if times else None)] += 1
    return out


DOC_REQUIRED = ["fl_date", "unique_carrier", "origin_airport_seq_id", "origin", "dest_airport_seq_id",
                "dest", "crs_dep_time", "crs_arr_time", "cancelled", "diverted"]
DOC_TEXT = ["fl_date", "unique_carrier", "origin", "dest", "crs_dep_time", "dep_time", "wheels_off",
            "wheels_on", "crs_arr_time", "arr_time"]
DOC_WHOLE = ["origin_airport_seq_id", "dest_airport_seq_id", "dep_delay", "taxi_out", "taxi_in", "arr_delay"]


def lower_keys(doc: dict) -> dict:
    out = {}
    for k, v in doc.items():
        out[k.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))] = v
    return out


def _num(v):
    from decimal import Decimal, InvalidOperation

    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v)) if math.isfinite(v) else None
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        try:
            return Decimal(v)
        except InvalidOperation:
            return None
    return None


def conform_doc(text):
    """None when valid, else a short reason."""
    doc = json_object(text)
    if doc is None:
        return "not an object"
    d = lower_keys(doc)
    for k in DOC_REQUIRED:
        if d.get(k) is None:
            return f"{k} missing"
    for k in DOC_TEXT:
        if d.get(k) is not None and not isinstance(d[k], str):
            return f"{k} not text"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", d["fl_date"]):
        return "bad date"
    try:
        dt.datetime.strptime(d["fl_date"], "%Y-%m-%d")
    except ValueError:
        return "bad date"
    for k in DOC_WHOLE:
        if d.get(k) is not None:
            n = _num(d[k])
            if n is None or n != n.to_integral_value():
                return f"{k} not whole"
    for k in ["cancelled", "diverted"]:
        v = d[k]
        ok = isinstance(v, bool) or (not isinstance(v, bool) and isinstance(v, (int, float)) and v in (0, 1)) \
            or (isinstance(v, str) and v.lower() in ("true", "false", "0", "1"))
        if not ok:
            return f"{k} not flag"
    if d.get("distance") is not None and _num(d["distance"]) is None:
        return "distance not number"
    return None
