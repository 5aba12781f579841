"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is evaluated next to the data.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The modelled segment: gender-neutral, open seats, all-India or other-state quota.
SEGMENT_GENDER = "Gender-Neutral"
SEGMENT_SEAT_TYPE = "OPEN"
SEGMENT_QUOTAS = ("AI", "OS")

# Colleges whose name holds this phrase (ASCII case ignored) are left out of the history.
EXCLUDED_PHRASE = "indian institute of technology"

# Phrases that decide the college type of a lower-cased college name.
NIT_PHRASE = "national institute of technology"
IIIT_PHRASE = "indian institute of information technology"

# A run of Unicode white space, the no-break space included.
UNICODE_SPACE_RUN = r"(?U)\s+"


def in_segment(
    gender: str = SEGMENT_GENDER,
    seat_type: str = SEGMENT_SEAT_TYPE,
    quotas: tuple[str, ...] = SEGMENT_QUOTAS,
) -> Column:
    """Exact, case-sensitive segment test on gender, seat type and quota."""
    return (
        (F.col("gender") == gender)
        & (F.col("seat_type") == seat_type)
        & F.col("quota").isin(list(quotas))
    )


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def keeps_college(name: Column, phrase: str = EXCLUDED_PHRASE) -> Column:
    """True for a non-null name that lacks `phrase`, ASCII case ignored.

    A NULL name gives False, so the row is dropped as an SQL `NOT LIKE` would.
    """
    return name.isNotNull() & ~ascii_lower(name).contains(phrase.lower())


def college_type(name: Column) -> Column:
    """'NIT', 'IIIT' or 'GFTI' from the Unicode lower-cased name; NULL for NULL."""
    low = F.lower(name)
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(low.contains(NIT_PHRASE), F.lit("NIT"))
        .when(low.contains(IIIT_PHRASE), F.lit("IIIT"))
        .otherwise(F.lit("GFTI"))
    )


def matches_type(name: Column, wanted: Column) -> Column:
    """Independent type tests used to select chart series.

    NIT and IIIT test their own phrase; GFTI holds when neither phrase occurs.
    """
    low = F.lower(name)
    nit = low.contains(NIT_PHRASE)
    iiit = low.contains(IIIT_PHRASE)
    return (
        ((wanted == "NIT") & nit)
        | ((wanted == "IIIT") & iiit)
        | ((wanted == "GFTI") & ~nit & ~iiit)
    )


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def round_half_even_long(c: Column) -> Column:
    """Round half to even and cast to a 64-bit integer."""
    return F.bround(c, 0).cast("long")


def with_one_row(df, one_row):
    """Attach the columns of a one-row table (a fitted statistic, a count) to
    every row of ``df``.

    The one-row side is broadcast; Catalyst plans the constant-key join as a
    broadcast nested-loop join against that single row, linear in ``df``.
    Only call it with a global aggregate, whose size is one row by construction.
    """
    key = "_one_row_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))
