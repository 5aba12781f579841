"""Data-quality reports over the fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.functions.columns import UNICODE_SPACE_RUN, college_type, strip_ws

NATURAL_KEY = ("year", "round", "college_id", "academic_program_name_id", "quota", "seat_type",
               "gender")


def repeated_natural_keys(rankings: DataFrame) -> DataFrame:
    """Natural keys held by two or more fact rows, and how their closing ranks differ."""
    return (rankings.groupBy(*NATURAL_KEY)
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("closing_rank").alias("distinct_closing"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter(F.col("rows") >= 2))


def _fractional(c) -> F.Column:
    return F.coalesce(c != F.floor(c), F.lit(False))


def rank_quality_audit(rankings: DataFrame) -> DataFrame:
    """Per year: missing ranks, -1 sentinels, opening above closing, fractional ranks."""
    o, c = F.col("opening_rank"), F.col("closing_rank")
    return (rankings.groupBy("year")
            .agg(F.count("*").alias("rows"),
                 F.count_if(o.isNull()).alias("null_opening"),
                 F.count_if(c.isNull()).alias("null_closing"),
                 F.count_if(o == -1).alias("sentinel_opening"),
                 F.count_if(o.isNotNull() & c.isNotNull() & (o > c)).alias("inverted"),
                 F.count_if(_fractional(o) | _fractional(c)).alias("fractional")))


def orphan_ranking_rows(rankings: DataFrame, colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """Ids used by fact rows but absent from their dimension.

    The fact is aggregated per id first, so the anti-join sees one row per id.
    """
    def missing(kind: str, col: str, dim: DataFrame) -> DataFrame:
        used = (rankings.groupBy(F.col(col).alias("missing_id"))
                .agg(F.count("*").alias("rows"), F.min("year").alias("first_year"),
                     F.max("year").alias("last_year")))
        known = dim.select(F.col("id").alias("missing_id"))
        return (used.join(known, "missing_id", "left_anti")
                .select(F.lit(kind).alias("kind"), "missing_id", "rows", "first_year", "last_year"))

    return (missing("college", "college_id", colleges)
            .unionByName(missing("program", "academic_program_name_id", programs)))


def normal_name(name: F.Column) -> F.Column:
    """Unicode lower case, white-space runs as one space, ends trimmed."""
    return strip_ws(F.regexp_replace(F.lower(name), UNICODE_SPACE_RUN, " "))


def college_name_variants(colleges: DataFrame) -> DataFrame:
    """Normal forms of college names held by two or more ids."""
    named = colleges.filter(F.col("name").isNotNull())
    return (named.groupBy(normal_name(F.col("name")).alias("normal_name"))
            .agg(F.sort_array(F.collect_set("id")).alias("ids"),
                 F.sort_array(F.collect_set("name")).alias("names"))
            .filter(F.size("ids") >= 2))


def classify_institutes(colleges: DataFrame) -> DataFrame:
    """Every college with its type from phrases in its name."""
    return colleges.select("id", "name", college_type(F.col("name")).alias("college_type"))
