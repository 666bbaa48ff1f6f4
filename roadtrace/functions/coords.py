"""Coordinate text parsing as JVM-side column expressions.

GPS feeds carry positions as text such as ``[116.404000,39.915000]``. Every reader here trims
surrounding white space and reads a round-bracket tuple like a square-bracket list. The
expressions are plain regular expressions and casts, so they stay inside whole-stage codegen.

Two forms are offered. The single-expression functions (``parse_lonlat``, ``strict_lonlat``,
``coordinate_form``) suit small inputs. The ``with_*`` functions add each step as its own
column, so the optimizer does not inline the trimmed text or the extracted numbers into every
place that uses them, and each regular expression runs once per row; table jobs use those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as a Python or JSON literal would spell it.
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# A list item that is a number, or a missing value spelled null or None.
ITEM = rf"(?:{NUMBER}|null|None)"

_PAIR_SQUARE = rf"^\[\s*({NUMBER})\s*,\s*({NUMBER})\s*\]$"
_PAIR_ROUND = rf"^\(\s*({NUMBER})\s*,\s*({NUMBER})\s*\)$"
_PAIR_ANY = rf"^[\[(]\s*({NUMBER})\s*,\s*({NUMBER})\s*[\])]$"
_INNER = rf"\s*(?:{ITEM}(?:\s*,\s*{ITEM})*+)?\s*"
_ITEMS = rf"^(?:\[{_INNER}\]|\({_INNER}\))$"
# Strict form: at least two numbers, further items ignored.
_LEADING_PAIR = rf"^[\[(]\s*({NUMBER})\s*,\s*({NUMBER})\s*(?:,\s*{ITEM}\s*)*[\])]$"

COORDINATE_FORMS = ("null", "empty", "list", "tuple", "wrong_count", "null_item", "unreadable")


def trimmed(text: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _matched_bracket_pair(t: Column) -> Column:
    return t.rlike(_PAIR_SQUARE) | t.rlike(_PAIR_ROUND)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_lonlat(text: Column) -> Column:
    """Struct ``(lon, lat)`` for text holding exactly two finite numbers, else null.

    Accepts ``[a,b]`` and ``(a, b)`` with any spacing; rejects null, empty, ``nan``, other item
    counts, null items and other separators.
    """
    t = trimmed(text)
    lon = F.regexp_extract(t, _PAIR_ANY, 1).try_cast("double")
    lat = F.regexp_extract(t, _PAIR_ANY, 2).try_cast("double")
    ok = t.isNotNull() & _matched_bracket_pair(t) & _finite(lon) & _finite(lat)
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))


def strict_lonlat(text: Column, what: str = "coordinates") -> Column:
    """Struct ``(lon, lat)`` from items 0 and 1 of a bracketed list; raises on anything else.

    Used where a malformed value must abort the job instead of being dropped.
    """
    t = trimmed(text)
    lon = F.regexp_extract(t, _LEADING_PAIR, 1).try_cast("double")
    lat = F.regexp_extract(t, _LEADING_PAIR, 2).try_cast("double")
    ok = t.isNotNull() & t.rlike(_LEADING_PAIR) & _finite(lon) & _finite(lat)
    message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(text, F.lit("null")))
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat"))).otherwise(
        F.raise_error(message))


def _form_of(text: Column, t: Column, is_list: Column, is_tuple: Column) -> Column:
    inner = F.regexp_replace(t, r"^[\[(]|[\])]$", "")
    n_items = F.when(F.trim(inner) == "", F.lit(0)).otherwise(F.size(F.split(inner, ",")))
    items_ok = t.rlike(_ITEMS)
    return (F.when(text.isNull(), F.lit("null"))
            .when(t == "", F.lit("empty"))
            .when(is_list, F.lit("list"))
            .when(is_tuple, F.lit("tuple"))
            .when(items_ok & (n_items != 2), F.lit("wrong_count"))
            .when(items_ok & (n_items == 2) & t.rlike(r"null|None"), F.lit("null_item"))
            .otherwise(F.lit("unreadable")))


def coordinate_form(text: Column) -> Column:
    """The form of a coordinate text, one of ``COORDINATE_FORMS``."""
    t = trimmed(text)
    lon = F.regexp_extract(t, _PAIR_ANY, 1).try_cast("double")
    lat = F.regexp_extract(t, _PAIR_ANY, 2).try_cast("double")
    finite_pair = _finite(lon) & _finite(lat)
    return _form_of(text, t, t.rlike(_PAIR_SQUARE) & finite_pair,
                    t.rlike(_PAIR_ROUND) & finite_pair)


# The pair pattern once round brackets are read as square ones.
_PAIR_NORMALIZED = rf"^\[\s*({NUMBER})\s*,\s*({NUMBER})\s*\]$"
_STEP_COLUMNS = ["_c_t", "_c_kind", "_c_sq", "_c_lon", "_c_lat", "_c_ok"]


def _with_parse_steps(df: DataFrame, text_col: str) -> DataFrame:
    df = df.withColumn("_c_t", trimmed(F.col(text_col)))
    t = F.col("_c_t")
    first, last = F.substring(t, 1, 1), F.substring(t, -1, 1)
    df = df.withColumns({
        "_c_kind": F.when((first == "[") & (last == "]"), F.lit("list"))
                    .when((first == "(") & (last == ")"), F.lit("tuple")),
        "_c_sq": F.translate(t, "()", "[]"),
    })
    sq = F.col("_c_sq")
    df = df.withColumns({
        "_c_lon": F.regexp_extract(sq, _PAIR_NORMALIZED, 1).try_cast("double"),
        "_c_lat": F.regexp_extract(sq, _PAIR_NORMALIZED, 2).try_cast("double"),
    })
    return df.withColumn("_c_ok", F.col("_c_kind").isNotNull() & _finite(F.col("_c_lon"))
                         & _finite(F.col("_c_lat")))


def with_parsed_coordinates(df: DataFrame, text_col: str = "coordinates",
                            lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Adds ``lon``, ``lat``: the two numbers of the coordinate text when it holds exactly two
    finite numbers in matching square or round brackets, else null. Same rule as
    :func:`parse_lonlat`.

    The pair comes out of a one-row generator. A later filter on ``lon`` or ``lat`` therefore
    stays above the parsing steps instead of being pushed below them with every step inlined.
    """
    keep = list(df.columns)
    df = _with_parse_steps(df, text_col)
    ok = F.col("_c_ok")
    pair = F.struct(F.when(ok, F.col("_c_lon")).alias(lon), F.when(ok, F.col("_c_lat")).alias(lat))
    return df.select(*[F.col(c) for c in keep if c not in (lon, lat)],
                     F.inline(F.array(pair)))


def with_coordinate_form(df: DataFrame, text_col: str = "coordinates",
                         out: str = "form") -> DataFrame:
    """Adds ``out``, the form of the coordinate text (one of ``COORDINATE_FORMS``). Same rule
    as :func:`coordinate_form`."""
    df = _with_parse_steps(df, text_col)
    ok, kind = F.col("_c_ok"), F.col("_c_kind")
    form = _form_of(F.col(text_col), F.col("_c_t"), ok & (kind == "list"),
                    ok & (kind == "tuple"))
    return df.withColumn(out, form).drop(*_STEP_COLUMNS)


def with_strict_coordinates(df: DataFrame, text_col: str = "coordinates",
                            what: str = "coordinates") -> DataFrame:
    """Adds ``lon``, ``lat`` from items 0 and 1 of every row's bracketed list, further items
    ignored, and keeps only rows that pass a check no plan can prune: any unreadable value fails
    the job, even when only rows are counted. Same rule as :func:`strict_lonlat`."""
    df = df.withColumn("_c_t", trimmed(F.col(text_col)))
    t = F.col("_c_t")
    df = df.withColumns({
        "lon": F.regexp_extract(t, _LEADING_PAIR, 1).try_cast("double"),
        "lat": F.regexp_extract(t, _LEADING_PAIR, 2).try_cast("double"),
    })
    ok = t.isNotNull() & _finite(F.col("lon")) & _finite(F.col("lat"))
    message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(F.col(text_col), F.lit("null")))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))).drop("_c_t")
