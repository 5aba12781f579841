"""Deletion of runs of lines that occurred earlier, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpanel.llm.common import settled


def drop_repeated_runs(docs: DataFrame, window: int = 2, long_line: int = 200) -> DataFrame:
    """Delete lines of ``text`` that repeat a run of lines seen earlier.

    A run is ``window`` or more consecutive lines that are not blank, or one
    line of ``long_line`` characters or more. Earlier means a smaller
    ``doc_id``, or a higher place in the same text. Lines are compared without
    white space at their ends.

    Winnowing: of every window of line hashes the smallest is selected, so two
    texts that share a run share its fingerprint. Only selected lines are
    written, with their places and the lines around them. Where a fingerprint
    occurs again, its matches are extended left and right to whole windows, and
    each is compared with the first place of the same lines; overlapping windows
    make up longer runs. Groups are reduced to their first place before any
    shuffle, never gathered, and written, so that a frequent run can be split.

    Returns the columns of ``docs`` with the shortened ``text``, and
    ``lines_removed``. A null text stays null; an empty one stays empty; a text
    whose lines all repeat becomes empty. Rows equal in id and text are one
    document and get the same result. A column already called
    ``lines_removed`` is replaced.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    clean = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("place"), F.trim(F.regexp_replace(x, r"[\r\t]", " ")).alias("line"), F.length(x).alias("size")))
    shaped = F.transform(F.filter(clean, lambda x: x["line"] != ""), lambda x: F.struct(
        x["place"].alias("place"), F.xxhash64(x["line"]).alias("hash"), x["size"].alias("size")))
    texts = docs.where(F.col("text").isNotNull()).select(key.alias("doc"), shaped.alias("lines"))

    def least(s: F.Column) -> F.Column:
        """The smallest hash of the window from line ``s`` on, and where it is."""
        return F.array_min(F.transform(F.slice("lines", s + 1, window), lambda x, j: F.struct(x["hash"].alias("mark"), (s + j).alias("at"))))

    selected = F.when(F.size("lines") >= window, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("lines") - window), least))).otherwise(F.array())
    begin = lambda m: F.greatest(m["at"] - (window - 1), F.lit(0))
    around = lambda m: F.transform(F.slice("lines", begin(m) + 1, m["at"] + window - begin(m)),
                                   lambda x: F.struct(x["place"].alias("place"), x["hash"].alias("hash")))
    fingerprints = F.transform(selected, lambda m: F.struct(m["mark"].alias("mark"), F.lit(window).alias("size"), around(m).alias("lines")))
    long_lines = F.transform(F.filter("lines", lambda x: x["size"] >= long_line), lambda x: F.struct(
        x["hash"].alias("mark"), F.lit(1).alias("size"), F.array(F.struct(x["place"].alias("place"), x["hash"].alias("hash"))).alias("lines")))
    marks = settled(texts.select("doc", F.explode(F.concat(fingerprints, long_lines)).alias("m")).select("doc", "m.*"), "marks")
    often = settled(marks.groupBy("mark").count().where("count > 1").select("mark"), "often")

    windows = F.transform(F.sequence(F.lit(0), F.size("lines") - F.col("size")), lambda s: F.slice("lines", s + 1, F.col("size")))
    runs = settled(marks.join(often, "mark", "left_semi").select("doc", F.explode(windows).alias("run"))
                   .select("doc", F.col("run.place").alias("places"), F.xxhash64(F.size("run"), "run.hash").alias("content")), "runs")
    place = F.struct("doc", F.col("places")[0].alias("at"))
    firsts = settled(runs.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first != last").select("content", "first"), "firsts")
    repeats = (runs.join(firsts, "content").where(place > F.col("first"))
               .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("gone")))
    # The places that stay are a set difference, so that a text of very many lines takes linear time.
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    return (docs.drop("lines_removed").select(F.struct("*").alias("row"), key.alias("doc"))
            .join(repeats, "doc", "left")
            .withColumn("parts", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
            .select("row", F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"),
                    F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
                        F.array_join(F.transform(stay, lambda i: F.get("parts", i)), "\n")).alias("text"))
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns
                      if c != "lines_removed"], "lines_removed"))
