"""Plain-Python model of the flight-line rules, used as a brute-force check."""

from __future__ import annotations

import json
import math

FIELDS = (("_id", "string"), ("dofW", "int"), ("carrier", "string"), ("origin", "string"),
          ("dest", "string"), ("crsdephour", "int"), ("crsdeptime", "double"), ("depdelay", "double"),
          ("crsarrtime", "double"), ("arrdelay", "double"), ("crselapsedtime", "double"), ("dist", "double"))
INT_MAX = 2**31 - 1


def _reject_constant(token):
    if token == "NaN":
        return float("nan")
    if token == "Infinity":
        return float("inf")
    if token == "-Infinity":
        return float("-inf")
    raise ValueError(token)


def parse_line(line: str):
    """(fields dict or None when not an object, bad_type flag); None for blank lines."""
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return None, False
    if not isinstance(obj, dict):
        return None, False
    out, bad = {}, False
    for name, kind in FIELDS:
        v = obj.get(name)
        val = None
        if v is not None:
            if kind == "int":
                if isinstance(v, int) and not isinstance(v, bool) and -INT_MAX - 1 <= v <= INT_MAX:
                    val = v
            elif kind == "double":
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    val = float(v)
            else:
                if isinstance(v, str):
                    val = v
                elif isinstance(v, bool):
                    val = "true" if v else "false"
                elif isinstance(v, (int, float)):
                    val = json.dumps(v)
            if val is None and kind != "string":
                bad = True
        out[name] = val
    return out, bad


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
