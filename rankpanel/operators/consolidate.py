"""One series per college and programme, whatever the spelling, and one row per observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.operators.quality import normal_name

OBSERVATION = ("year", "round", "college_id", "academic_program_name_id", "quota", "seat_type", "gender")
MAP_SCHEMA = ("kind", "id", "united_id", "united_name")


def united_ids(names: DataFrame, kind: str) -> DataFrame:
    """Old id to united id and name: ids whose names differ only in case and white space are one.

    They are known by the smallest of them and its name. An id with a NULL name stays by itself.
    """
    spelt = names.select("id", "name", normal_name(F.col("name")).alias("_normal"))
    first = (spelt.where("_normal IS NOT NULL").groupBy("_normal")
             .agg(F.min("id").alias("united_id"), F.min_by("name", "id").alias("united_name")))
    return (spelt.join(first, "_normal", "left")
            .select(F.lit(kind).alias("kind"), "id", F.coalesce("united_id", "id").alias("united_id"), "united_name"))


def id_map(colleges: DataFrame, programs: DataFrame) -> DataFrame:
    """``united_ids`` of both dimensions, by ``kind``: college or program."""
    return united_ids(colleges, "college").union(united_ids(programs, "program"))


def consolidate_rankings(rankings: DataFrame, ids: DataFrame) -> DataFrame:
    """Unite spellings by the map ``ids``, and keep each observation's latest correction.

    An observation is a year, round, college, programme, quota (in upper case),
    seat type and gender. Both ranks, NULLs included, come from its row with the
    highest id, ``last_id``; ``merged_rows`` rows were united. An id that the
    map lacks stands for itself and has no name.

    Rows are united per stored id first, so the maps are joined to few rows and
    many copies of one observation meet in the map-side aggregation.
    """
    latest = F.max_by(F.struct("opening_rank", "closing_rank"), "id")
    rows = (rankings.withColumn("quota", F.upper("quota")).groupBy(*OBSERVATION)
            .agg(latest.alias("_ranks"), F.max("id").alias("id"), F.count("*").alias("_n")))
    names = {}
    for kind, column in (("college", "college_id"), ("program", "academic_program_name_id")):
        names[column] = column.removesuffix("_id").removesuffix("_name") + "_name"
        one = ids.where(F.col("kind") == kind).select(F.col("id").alias(column), F.col("united_id").alias("_united"),
                                                      F.col("united_name").alias(names[column]))
        rows = rows.join(one, column, "left").withColumn(column, F.coalesce("_united", column)).drop("_united")
    return (rows.groupBy(*OBSERVATION)
            .agg(*[F.max(n).alias(n) for n in names.values()], F.max_by("_ranks", "id").alias("_ranks"),
                 F.max("id").alias("last_id"), F.sum("_n").alias("merged_rows"))
            .select("year", "round", "college_id", "college_name", "academic_program_name_id", "academic_program_name",
                    "quota", "seat_type", "gender", "_ranks.*", "last_id", "merged_rows"))
