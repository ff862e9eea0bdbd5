"""Repair mistyped values and untidy codes of flight lines from their raw JSON members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.upsert import newest_per_id
from tarmac.sources.flight_json import FLIGHT_FIELDS, JSON_OPTIONS, flight_records

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
CODES = ("carrier", "origin", "dest")


def _member(name: str) -> Column:
    """A member's text: the one of this exact name if there is one, else the only one whose name differs in case alone."""
    alike = F.filter(F.map_entries("_m"), lambda e: F.lower(e["key"]) == name.lower())
    exact = F.filter(alike, lambda e: e["key"] == name)
    return F.when(F.size(exact) > 0, F.get(exact, 0)["value"]).when(F.size(alike) == 1, F.get(alike, 0)["value"])


def _number(text: Column, kind: str) -> Column:
    digits = r"^-?[0-9]+$" if kind == "int" else r"^-?[0-9]+(\.[0-9]*)?$"
    return F.when(text.rlike(digits), text.try_cast(kind))


def repaired(name: str, kind: str) -> Column:
    """The repaired value of one field, from its parsed value and the line's raw members `_m`."""
    value, text = F.col(name), F.btrim(_member(name), F.lit(" "))
    if name in CODES:
        code = F.upper(F.btrim(F.coalesce(value, _member(name)), F.lit(" ")))
        return F.when(code != "", code)
    if kind == "double":
        value = F.when(~F.isnan(value), value)
    read = _number(text, kind)
    if name == "dist":
        read = F.coalesce(read, _number(F.regexp_extract(text, r"^(.*\S) mi$", 1), kind))
    if name == "dofW":
        day = F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.lower(text)).cast("int")
        read = F.coalesce(read, F.when(day > 0, day))
    return F.coalesce(value, read)


def clean_flights(lines: DataFrame) -> DataFrame:
    """The current flights with repaired fields, and how many fields of each were repaired (`n_repaired`).

    The winning line of each flight is found first; only these lines are read again for their raw members.
    """
    current = newest_per_id(flight_records(lines))
    raw = lines.select("file", "line_no", F.from_json("line", "map<string,string>", JSON_OPTIONS).alias("_m")).dropDuplicates(["file", "line_no"])
    rows = current.join(raw, ["file", "line_no"])
    fields = {name: repaired(name, kind) for name, kind in FLIGHT_FIELDS if name != "_id"}
    both = rows.select("_id", "received_at", F.struct(*fields).alias("_old"), F.struct(*(c.alias(n) for n, c in fields.items())).alias("_new"))
    changes = sum((~F.col(f"_old.{n}").eqNullSafe(F.col(f"_new.{n}"))).cast("int") for n in fields)
    return both.select("_id", "_new.*", "received_at", changes.alias("n_repaired"))
