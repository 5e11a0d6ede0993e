"""Listing codes, item keys and serving keys as built-in column expressions.

A listing code (`projectId`) looks like `1` + 5-digit city + 7-digit listing
number. The job ignores its first six characters and reads the rest as the
listing number. Raw log fields are untyped text, so every parse is strict and
returns null instead of failing: `\\z` anchors at the very end of the text, so a
trailing newline or tab never passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else.
INT_TEXT = r"^[+-]?[0-9]+\z"
# The same with an optional fraction, whose digits are dropped ('518.7' reads as 518).
NUMBER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Key prefix under which the recommendation lists are published.
SERVING_PREFIX = "recom_cid_andprojectid_to_hids"

_REST = 1 << 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Text to int: optional sign and digits within 32 bits ('03' is 3), else null."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def decode_item_id(project_id, skip: int = 6) -> Column:
    """Listing number: the code after its first `skip` characters, fraction cut off.

    Null when that text is empty, holds anything but a sign, digits and one
    fraction, or its integer part overflows a 32-bit int.
    """
    rest = F.substring(_col(project_id), skip + 1, _REST)
    return F.when(rest.rlike(NUMBER_TEXT), F.regexp_extract(rest, NUMBER_TEXT, 1).try_cast("int"))


def origin_item_id(project_id) -> Column:
    """Origin id: the code after its first seven characters as a 64-bit number, back to text."""
    rest = F.substring(_col(project_id), 8, _REST)
    return F.when(rest.rlike(INT_TEXT), rest.try_cast("bigint")).cast("string")


def compose_item_key(city_id, item_id) -> Column:
    """'<city>_<number>'; null when either part is null (concat, unlike concat_ws, keeps nulls)."""
    return F.concat(_col(city_id).cast("string"), F.lit("_"), _col(item_id).cast("string"))


def split_item_key(key) -> Column:
    """struct(city_id int, project_id string) from '<city>_<number>', split at the first '_'."""
    key = _col(key)
    pos = F.instr(key, "_")
    city_text = F.when(pos > 0, F.substring_index(key, "_", 1))
    number = F.when(pos > 0, key.substr(pos + 1, F.lit(_REST)))
    return F.struct(parse_int(city_text).alias("city_id"), number.alias("project_id"))


def serving_key(city_id, item_id, prefix: str = SERVING_PREFIX) -> Column:
    """Key-value store key '<prefix>^<city>^<number>' of an anchor's list."""
    return F.concat(
        F.lit(prefix), F.lit("^"), _col(city_id).cast("string"), F.lit("^"), _col(item_id).cast("string")
    )


# Expected-result SQL (DuckDB) for the code and key functions over the access log.
DECODE_ITEM_ID_SQL = """SELECT DISTINCT projectId,
  CASE WHEN regexp_full_match(substr(projectId, 7), '[+-]?[0-9]+([.][0-9]*)?')
       THEN try_cast(regexp_extract(substr(projectId, 7), '^[+-]?[0-9]+') AS INTEGER) END AS item_id
FROM accesslog WHERE projectId IS NOT NULL"""
ORIGIN_ITEM_ID_SQL = """SELECT DISTINCT projectId,
  CASE WHEN regexp_full_match(substr(projectId, 8), '[+-]?[0-9]+')
       THEN CAST(try_cast(substr(projectId, 8) AS BIGINT) AS VARCHAR) END AS origin_id
FROM accesslog WHERE projectId IS NOT NULL"""
SPLIT_ITEM_KEY_SQL = """WITH k AS (
  SELECT DISTINCT cityId || '_' || CAST(item_id AS VARCHAR) AS raw_key FROM (
    SELECT cityId, CASE WHEN regexp_full_match(substr(projectId, 7), '[+-]?[0-9]+([.][0-9]*)?')
                   THEN try_cast(regexp_extract(substr(projectId, 7), '^[+-]?[0-9]+') AS INTEGER) END AS item_id
    FROM accesslog WHERE starts_with(projectId, '1')) WHERE item_id IS NOT NULL)
SELECT raw_key,
  CASE WHEN regexp_full_match(split_part(raw_key, '_', 1), '[+-]?[0-9]+') THEN try_cast(split_part(raw_key, '_', 1) AS INTEGER) END AS city_id,
  CASE WHEN raw_key IS NOT NULL THEN substr(raw_key, strpos(raw_key, '_') + 1) END AS project_id
FROM k"""
