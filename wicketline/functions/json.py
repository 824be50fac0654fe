"""Column functions over match documents held as VARIANT.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen
on the executors. Paths are case-sensitive; a missing path reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the loader reads as NULL: the empty string, the word null, and a
# backslash followed by n (two characters, as some exporters write a missing value).
NULL_TOKENS = ("", "null", "\\n")

# Typed views of the two large roots. Casting a VARIANT to these with try_variant_get
# reads each field once; a field of the wrong type becomes NULL without losing the rest.
INFO_TYPE = (
    "struct<match_type_number:bigint,"
    "event:struct<name:string,match_number:string,stage:string>,"
    "dates:array<string>,match_type:string,season:string,team_type:string,overs:bigint,"
    "city:string,venue:string,gender:string,teams:array<string>,"
    "outcome:struct<winner:string,result:string>,"
    "toss:struct<winner:string,decision:string>,"
    "officials:struct<match_referees:array<string>,reserve_umpires:array<string>,"
    "tv_umpires:array<string>,umpires:array<string>>>"
)

DELIVERY_TYPE = (
    "struct<batter:string,bowler:string,non_striker:string,"
    "runs:struct<batter:bigint,extras:bigint,total:bigint>,"
    "extras:map<string,bigint>,"
    "wickets:array<struct<player_out:string,kind:string,fielders:variant>>>"
)

INNINGS_TYPE = (
    "array<struct<team:string,overs:array<struct<over:bigint,deliveries:array<"
    + DELIVERY_TYPE
    + ">>>>>"
)

# The same with every delivery left as it is.
INNINGS_VALUES_TYPE = INNINGS_TYPE.replace(DELIVERY_TYPE, "variant")

PLAYERS_TYPE = "map<string,array<string>>"


def null_tokens_to_null(c: Column) -> Column:
    """NULL when the text is one of :data:`NULL_TOKENS`, else the text."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def text_at(v: Column, path: str) -> Column:
    """Text at a JSON path (numbers rendered as text), with null tokens read as NULL."""
    return null_tokens_to_null(F.try_variant_get(v, path, "string"))


# Members that don't fit the type asked for read as NULL. Asking for booleans therefore tells the
# kind of a value without copying what is in it.
def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,boolean>").isNotNull()


def is_array(v: Column) -> Column:
    """True when the VARIANT holds a JSON array."""
    return F.try_variant_get(v, "$", "array<boolean>").isNotNull()


def integer_at(v: Column, path: str) -> Column:
    """Integer at a JSON path: a JSON number, or numeric text; NULL otherwise."""
    return F.try_variant_get(v, path, "bigint")


def iso_date(text: Column) -> Column:
    """A DATE from text of the exact form YYYY-MM-DD that names a real day, else NULL."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def capitalize_first(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased ('field' -> 'Field')."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
