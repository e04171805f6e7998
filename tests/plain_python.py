"""Plain-Python statements of the line and payload rules.

These run row by row in the test process and exist only to check the Spark
operators on small inputs built by the tests (or on the small test tables).
"""

from __future__ import annotations

import math
import re

_DIGIT_PART = r"\d+(?:_\d+)*"
_INT_RE = re.compile(rf"[+-]?{_DIGIT_PART}\Z")
_FLOAT_RE = re.compile(
    rf"[+-]?(?:{_DIGIT_PART}(?:\.(?:{_DIGIT_PART})?)?|\.{_DIGIT_PART})(?:[eE][+-]?{_DIGIT_PART})?\Z"
)
_SPECIAL_RE = re.compile(r"[+-]?(?:nan|inf|infinity)\Z", re.IGNORECASE)

MIN_MS = -62135596800000  # 0001-01-01T00:00:00Z
MAX_MS = 253402300799999  # 9999-12-31T23:59:59.999Z


def parse_int(text: str):
    if not _INT_RE.match(text):
        return None
    try:
        return int(text)
    except ValueError:
        return None


def parse_float(text: str):
    if _SPECIAL_RE.match(text):
        return float(text)
    if not _FLOAT_RE.match(text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def decode(raw: bytes | None):
    if raw is None:
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def classify(raw: bytes | None):
    """Return (outcome, topic, ts_ms, value, source_id, sensor, data_type)."""
    line = decode(raw)
    if line is None:
        return ("bad_encoding",) + (None,) * 6
    parts = line.strip().split(",")
    if len(parts) != 3:
        return ("bad_field_count",) + (None,) * 6
    topic, ts_text, value_text = (p.strip() for p in parts)
    if "-analytics-" in topic:
        return ("analytics_feedback",) + (None,) * 6
    if not topic.startswith("sensors-"):
        return ("bad_prefix",) + (None,) * 6
    segs = topic.split("-")
    if len(segs) < 4:
        return ("short_topic",) + (None,) * 6
    ts = parse_int(ts_text)
    if ts is None or not (MIN_MS <= ts <= MAX_MS):
        return ("bad_timestamp",) + (None,) * 6
    value = parse_float(value_text)
    if value is None:
        return ("bad_value",) + (None,) * 6
    return ("accepted", topic, ts, value, segs[1], segs[2].upper(), "_".join(segs[3:]).lower())


def payload_value(raw: bytes | None):
    text = decode(raw)
    if text is None:
        return None
    return parse_float(text.strip())


def two_decimals(x: float) -> str:
    if math.isnan(x):
        return "nan"
    return f"{x:.2f}"
