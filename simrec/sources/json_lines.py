"""Raw JSON log lines: parsing into the job's string fields, quarantine and key profiling.

Lines come from daily files and are dirty: key case varies, ids are JSON
numbers or strings, lines are truncated or hold an array of objects. Parsing is
done with built-in `from_json` into maps, so key case can be ignored without a
per-row Python function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.codes import INT_TEXT, NUMBER_TEXT

JOB_FIELDS = ("userId", "cityId", "projectId")

_BLANK = r"^\s*\z"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Nulls set behind a text that is parsed as an array's first element, to see that the parser got past it.
_AFTER = 8


def only_value(text, schema: str):
    """The JSON value that makes up the whole text, null if there is none or anything follows it.

    The text is parsed as the first element of an array that ends in nulls. A
    second value adds an element, and a bracket that closes the array early,
    behind which the parser would read no further, cuts the nulls off.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",null" * _AFTER + "]")), f"array<{schema}>", _STRICT)
    return F.when(F.size(wrapped) == 1 + _AFTER, F.get(wrapped, 0))


def line_objects(line):
    """The objects of a line that is a JSON object or an array of objects, null for any other line."""
    one = only_value(line, "map<string,variant>")
    several = F.when(F.ltrim(line).startswith("["), only_value(line, "array<map<string,variant>>"))
    return F.when(one.isNotNull(), F.array(one)).when(F.forall(several, lambda m: m.isNotNull()), several)


def _field(m, name: str):
    """Text of the first key of map `m` equal to `name` ignoring case; numbers as plain decimals."""
    lowered = name.lower()
    v = F.try_element_at(F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == lowered)), F.lit(1))
    text = F.try_variant_get(v, "$", "string")
    plain = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    is_number = F.schema_of_variant(v).rlike("^(DOUBLE|FLOAT)")
    return F.when(is_number, plain).otherwise(text)


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse each raw line into userId, cityId and projectId (all strings).

    Blank lines give no row. An object gives one row, an array of objects one
    row per object and anything else one row of nulls flagged `malformed`.
    Keys match ignoring case; a JSON number becomes its literal text and a JSON
    null or missing key gives null. Other columns of `lines` pass through.
    """
    line = F.col(line_col)
    maps = F.coalesce(line_objects(line), F.array(F.lit(None).cast("map<string,variant>")))
    passthrough = [c for c in lines.columns if c != line_col]
    extra = [line_col] if keep_line else []
    exploded = lines.where(~line.rlike(_BLANK)).select(*passthrough, *extra, F.explode(maps).alias("_m"))
    return exploded.select(
        *passthrough,
        *extra,
        *[_field(F.col("_m"), f).alias(f) for f in JOB_FIELDS],
        F.col("_m").isNull().alias("malformed"),
    )


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """log_date, userId, cityId, projectId for every parsed row of a raw-line table."""
    return parse_log_lines(lines).select("log_date", *JOB_FIELDS)


def rejection_reason(prefix: str = "1"):
    """First reason a parsed row cannot become a visit, null when it can."""
    pid, city = F.col("projectId"), F.col("cityId")
    rest = F.substring(pid, 7, 1 << 30)
    bad_item = ~rest.rlike(NUMBER_TEXT) | F.regexp_extract(rest, NUMBER_TEXT, 1).try_cast("int").isNull()
    bad_city = city.isNull() | ~city.rlike(INT_TEXT) | city.try_cast("int").isNull()
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(pid.isNull(), F.lit("no_project"))
        .when(~pid.startswith(prefix), F.lit("wrong_prefix"))
        .when(bad_item, F.lit("bad_item"))
        .when(bad_city, F.lit("bad_city"))
    )


def quarantine_log_lines(lines: DataFrame, prefix: str = "1") -> DataFrame:
    """Parsed rows that cannot become visits, with their source line and first failing reason."""
    parsed = parse_log_lines(lines, keep_line=True)
    return (
        parsed.withColumn("reason", rejection_reason(prefix))
        .where(F.col("reason").isNotNull())
        .select("log_date", "line", "reason")
    )


def write_quarantine(lines: DataFrame, path: str, prefix: str = "1") -> DataFrame:
    """Write rejected lines with their reason to a Parquet table partitioned by log_date."""
    q = quarantine_log_lines(lines, prefix)
    q.write.mode("overwrite").partitionBy("log_date").parquet(path)
    return lines.sparkSession.read.schema("line string, reason string, log_date date").parquet(path).select("log_date", "line", "reason")


def _kind(v):
    """Kind of a variant value as JSON sees it."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lit("number"))
    )


def profile_log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Top-level keys of the JSON objects in raw lines: how many objects hold each, with which kinds.

    An array line contributes each of its object elements. Keys keep their case.
    """
    line = F.col(line_col)
    elements = F.when(F.ltrim(line).startswith("["), only_value(line, "array<variant>"))
    inside = F.transform(
        F.filter(elements, lambda v: F.schema_of_variant(v).startswith("OBJECT")),
        lambda v: F.try_variant_get(v, "$", "map<string,variant>"),
    )
    objects = lines.select(F.explode(F.coalesce(line_objects(line), inside)).alias("o"))
    fields = objects.select(F.explode("o").alias("field", "value"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.array_sort(F.collect_set(_kind(F.col("value")))).alias("kinds"),
    )
