"""JSON-lines flight records read against the declared flight schema.

A landing row is (file, line_no, line, received_at).  Parsing keeps every
record as delivered: a member is taken only when its name matches exactly and
its JSON kind fits the declared type, otherwise the field is NULL; a line that
is not one JSON object becomes a row of NULL fields.  Blank lines are skipped.

Spark's JSON reader (``from_json``) does the parsing.  It already turns a
wrongly typed member into NULL; the one case it accepts beyond the declared
rules is a quoted special number such as ``"NaN"`` in a DOUBLE field, which is
caught by a second, string-typed parse that only runs for rows that need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import landing_period

# The declared flight record, in order.
FLIGHT_FIELDS: tuple[tuple[str, str], ...] = (
    ("_id", "string"),
    ("dofW", "int"),
    ("carrier", "string"),
    ("origin", "string"),
    ("dest", "string"),
    ("crsdephour", "int"),
    ("crsdeptime", "double"),
    ("depdelay", "double"),
    ("crsarrtime", "double"),
    ("arrdelay", "double"),
    ("crselapsedtime", "double"),
    ("dist", "double"),
)
FIELD_NAMES = tuple(name for name, _ in FLIGHT_FIELDS)
INT_FIELDS = tuple(name for name, kind in FLIGHT_FIELDS if kind == "int")
DOUBLE_FIELDS = tuple(name for name, kind in FLIGHT_FIELDS if kind == "double")
NUMERIC_FIELDS = INT_FIELDS + DOUBLE_FIELDS

# Quoted texts that Spark's JSON reader turns into special doubles; inside
# quotes they are strings, so a DOUBLE field holding one of them is NULL.
QUOTED_SPECIAL_DOUBLES = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")

_CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
}

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}


def flight_schema() -> T.StructType:
    """The declared 12-field flight schema, all nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in FLIGHT_FIELDS])


def _typed_schema() -> T.StructType:
    return T.StructType(flight_schema().fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def _raw_schema() -> T.StructType:
    fields = [T.StructField(n, T.StringType(), True) for n in NUMERIC_FIELDS]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def blank_line(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return line.rlike(r"^\s*$")


def _one_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object, with nothing after it.

    The line must parse as the only element of an array and as a member's
    value.  Text after the object breaks at least one of the two.
    """
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<_id:string>>", JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), f"v string, {_CORRUPT} string", JSON_OPTIONS)
    return (F.coalesce(F.size(elements), F.lit(0)) == 1) & member[_CORRUPT].isNull()


def _as_written(name: str, value: Column) -> Column:
    """A text field whose member is a JSON number, as written in the line: Spark's reader gives `12.50` as `12.5`."""
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    written = F.regexp_extract("line", rf'"{name}"\s*:\s*{number}\s*[,}}]', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"^-?[0-9][0-9.E+-]*$") & (written != "") & same, written).otherwise(value)


def parse_flight_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "received_at")) -> DataFrame:
    """Parse landing rows into flight records.

    Returns one row per non-blank line with the `keep` columns, the 12
    declared fields and two flags: ``_not_json`` (the line is not one JSON
    object) and ``_bad_type`` (a numeric field is present with a value of the
    wrong kind).  Catalyst prunes the flags when a caller does not use them.
    """
    line = F.col("line")
    typed = lines.where(~blank_line(line)).select(
        *keep, "line", F.from_json(line, _typed_schema(), JSON_OPTIONS).alias("_t")
    )
    # Spark flags a record as corrupt both for broken JSON and for a member
    # of the wrong kind.  A second parse with every numeric field typed as
    # text cannot fail on kinds, so its corrupt flag means "not one JSON
    # object".  It only runs for suspicious rows; clean records skip it.
    maybe_special = line.contains('NaN"') | line.contains('INF"') | line.contains('Infinity"')
    suspicious = F.col(f"_t.{_CORRUPT}").isNotNull() | maybe_special
    for name in NUMERIC_FIELDS:
        suspicious = suspicious | F.col(f"_t.{name}").isNull()
    staged = typed.select(
        *keep,
        "line",
        "_t",
        F.when(suspicious, F.from_json(line, _raw_schema(), JSON_OPTIONS)).alias("_r"),
    ).withColumn(
        "_not_json",
        # Spark's reader stops after the first complete value, so text after
        # the object is caught here: one JSON object ends in "}".
        F.coalesce(F.col(f"_r.{_CORRUPT}").isNotNull(), F.lit(False))
        | ~F.expr("endswith(trim(TRAILING ' \t\r\n' FROM line), '}')")
        | (line.rlike(r"\}\s*\S") & ~_one_object(line)),
    )
    fields: list[Column] = []
    bad = F.lit(False)
    for name, kind in FLIGHT_FIELDS:
        value = F.col(f"_t.{name}")
        if kind == "double":
            quoted_special = F.col(f"_r.{name}").isin(*QUOTED_SPECIAL_DOUBLES)
            value = F.when(quoted_special, F.lit(None).cast("double")).otherwise(value)
        if kind == "string":
            value = _as_written(name, value)
        value = F.when(~F.col("_not_json"), value)
        fields.append(value.alias(name))
        if kind != "string":
            bad = bad | (F.col(f"_r.{name}").isNotNull() & value.isNull())
    # The parsed fields leave through a generator (a one-element inline):
    # Catalyst cannot push a later filter on them below it, which would copy
    # the parse into the filter and ahead of any repartitioning.  Filters on
    # the kept raw columns (file, line_no, ...) still reach the scan.
    parsed = F.struct(
        *fields,
        F.col("_not_json"),
        (~F.col("_not_json") & F.coalesce(bad, F.lit(False))).alias("_bad_type"),
        F.col("line"),
    )
    return staged.select(*keep, F.inline(F.array(parsed)))


def flight_records(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "received_at")) -> DataFrame:
    """Parsed flight records with `keep` columns, the period (from the file path) and the 12 fields.

    The period is derived before parsing, so a filter on it runs ahead of the
    JSON parse.
    """
    if "file" in keep:
        lines = lines.withColumn("period", landing_period("file"))
        keep = keep + ("period",)
    return parse_flight_lines(lines, keep).select(*keep, *FIELD_NAMES)


def quarantine_reason() -> Column:
    """'not_json', 'bad_type' or NULL for a row of `parse_flight_lines`."""
    return F.when(F.col("_not_json"), F.lit("not_json")).when(F.col("_bad_type"), F.lit("bad_type"))


def flight_quarantine(lines: DataFrame) -> DataFrame:
    """Landing rows that cannot be loaded cleanly: file, line_no, reason, line."""
    parsed = parse_flight_lines(lines, ("file", "line_no"))
    return parsed.where(F.col("_not_json") | F.col("_bad_type")).select(
        "file", "line_no", quarantine_reason().alias("reason"), "line"
    )


def split_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `parse_flight_lines` output into (good records, quarantined lines)."""
    bad = F.col("_not_json") | F.col("_bad_type")
    good = parsed.where(~bad).drop("_not_json", "_bad_type", "line")
    rejected = parsed.where(bad).select("file", "line_no", quarantine_reason().alias("reason"), "line")
    return good, rejected
