"""Loading of raw snapshot files into the flat cut-off table.

A snapshot file is ``<root>/<yyyy>/round<n>.psv``: a header line, then one
``#``-separated line per cut-off with Institute, Academic Program Name, Quota,
Seat Type, Gender, Opening Rank and Closing Rank. Year and round exist only in
the path. The input here is a table of lines (path, line_no, line, arrived_at);
:func:`lines_from_files` builds the same table from files on storage.

All parsing is done by built-in expressions: ``from_csv`` splits a line with
CSV quoting rules, regular expressions validate ranks and paths. Nothing is
collected, and no task reads the lines or the list of all files.
"""

from __future__ import annotations

from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rankpanel.functions.columns import strip_ws
from rankpanel.functions.running import in_ranges, running
from rankpanel.session import cut_lineage

# Header of a snapshot file after normalisation, in file order.
EXPECTED_COLUMNS = ("institute", "academic_program_name", "quota", "seat_type", "gender",
                    "opening_rank", "closing_rank")
TEXT_COLUMNS = EXPECTED_COLUMNS[:5]
FIELD_COUNT = 7

# Accepted path: a '.psv' file directly under a four-digit folder whose name,
# without '.psv', starts with 'round' in any letter case and a digit run.
PERIOD_PATTERN = r"(?:^|/)([0-9]{4})/[Rr][Oo][Uu][Nn][Dd]([0-9]+)[^/]*\.psv$"

# A rank: decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Rank text that loads as -1.
SENTINEL_RANK_TEXT = "Gender-Neutral"

# Appended to every line before splitting: when it lands among the first seven
# fields the line had fewer than seven.
_END = "\u0001\u0002\u0003"

# One field of a header line after its '#' (one is put before the line): quoted when it starts with a double quote that is closed
# before the next '#' or the end, else everything up to the next '#'.
_HEADER_FIELD = r'#("(?:[^"]|"")*"(?=#|$)|[^#]*)'

# Bits left for the line number in a load id.
_LINE_BITS = 32
# Lines per block when numbering a file's rows without gaps.
BLOCK_LINES = 1 << 16
# Rows that a task numbers, on average.
ROWS_PER_TASK = 200_000


def lines_from_files(spark: SparkSession, root: str, whole_files: bool = False) -> DataFrame:
    """Read all snapshot files at any depth under ``root`` as a table of numbered
    lines (path, line_no, line, arrived_at).

    ``root`` is an absolute path or a URI. ``path`` is relative to it and spelt
    as the file is named. Bytes that are not valid UTF-8 are replaced; a carriage
    return before a newline stays in the line.

    By default files are read line by line, so a file of any size is split
    over many tasks: rows of one split arrive in order, so a line's number is
    the lines of the file's earlier splits plus its position in its split.
    Those counts come from one aggregate per split and a running sum over the
    splits of a file. ``whole_files=True`` reads each file as one value
    instead, which suits many small files.
    """
    if whole_files:
        return _lines_of_whole_files(spark, root)
    raw = (spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.psv", lineSep="\n")
           .select(_relative_path(root).alias("path"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.col("_metadata.file_modification_time").alias("arrived_at"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.make_valid_utf8("value").alias("line")))
    splits = raw.groupBy("path", "_split").agg(F.count("*").alias("_n"),
                                               F.min("_pos").alias("_first"))
    w = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_split", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (raw.join(offsets, ["path", "_split"])
            .select("path", (F.col("_before") + F.col("_pos") - F.col("_first") + 1)
                    .cast("int").alias("line_no"), "line", "arrived_at"))


def _relative_path(root: str) -> Column:
    """Path of a row's file below ``root``; Spark reports it as a URI, with escapes."""
    base = urlsplit(root).path.rstrip("/") + "/"
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(whole, F.locate(base, whole) + len(base), F.length(whole))


def _lines_of_whole_files(spark: SparkSession, root: str) -> DataFrame:
    raw = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.psv")
           .select(_relative_path(root).alias("path"),
                   F.col("_metadata.file_modification_time").alias("arrived_at"),
                   F.make_valid_utf8("value").alias("value")))
    arr = raw.select("path", "arrived_at", F.split(F.col("value"), "\n").alias("_lines"),
                     F.col("value").endswith("\n").alias("_nl"))
    parts = arr.select("path", "arrived_at", "_nl", F.size("_lines").alias("_n"),
                       F.posexplode("_lines").alias("pos", "line"))
    # A final newline leaves one empty element that is not a line.
    parts = parts.filter(~(F.col("_nl") & (F.col("pos") == F.col("_n") - 1)))
    return parts.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "arrived_at")


def with_period(df: DataFrame) -> DataFrame:
    """Add ``accepted``, ``year`` and ``round`` from the path of every row."""
    ok = F.col("path").rlike(PERIOD_PATTERN)
    return df.select(
        "*", ok.alias("accepted"),
        F.when(ok, F.regexp_extract("path", PERIOD_PATTERN, 1).try_cast("int")).alias("year"),
        F.when(ok, F.regexp_extract("path", PERIOD_PATTERN, 2).try_cast("int")).alias("round"),
    )


def file_periods(lines: DataFrame) -> DataFrame:
    """One row per distinct path: whether the loader accepts it, and its period."""
    return with_period(lines.select("path").distinct())


def loading_rows(lines: DataFrame) -> DataFrame:
    """Row-by-row parse of data lines of accepted paths, with no per-file step,
    so it also runs on a stream: every input column is kept."""
    data = with_period(lines).filter(F.col("accepted") & (F.col("line_no") > 1)).drop("accepted")
    return parse_data_lines(data)


def accepted_files(lines: DataFrame) -> DataFrame:
    """Distinct accepted paths with their periods."""
    return file_periods(lines).filter("accepted").drop("accepted")


def before_in_load_order(files: DataFrame, **sizes: Column) -> DataFrame:
    """Add the total of each of ``sizes`` over the files that load earlier: by year, round, then path.

    Files are summed up in ranges and the ranges among themselves, so no task reads the whole list.
    """
    order = [F.col(c) for c in ("year", "round", "path")]
    ranked = running(in_ranges(files.withColumn("_all", F.lit(0)), "_all", order), "_all", order, F.sum, **sizes)
    return ranked.withColumns({k: F.col(k) - v for k, v in sizes.items()}).drop("_all", "part")


def without_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """First eight fields of a line with CSV quoting on '#', plus the end mark.

    A field that starts with a double quote is quoted and may hold '#'; '""'
    inside it is one quote. Empty fields come back NULL.
    """
    schema = ", ".join(f"f{i} string" for i in range(FIELD_COUNT + 1))
    return F.from_csv(F.concat(line, F.lit("#" + _END)), F.lit(schema),
                      {"sep": "#", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def _field(i: int) -> Column:
    return F.col("_f").getField(f"f{i}")


def _once(c: Column, name: str) -> Column:
    """Evaluate ``c`` once per row: a one-element explode is a generator, so
    later filters and projections refer to its output instead of copying the
    expression into every use."""
    return F.explode(F.array(c)).alias(name)


def parse_data_lines(data: DataFrame, line_col: str = "line") -> DataFrame:
    """Split, validate and parse data lines, keeping every input column.

    Adds the five stripped text fields, both ranks (NULL unless the line
    loads), ``reason`` ('short', 'blank', 'bad_rank' or NULL when the line
    loads), ``well_formed``, ``rejected`` and ``loads``.
    """
    keep = data.columns
    split = data.select(*keep, _once(split_fields(without_cr(F.col(line_col))), "_f"))
    short = F.lit(False)
    for i in range(FIELD_COUNT):
        short = short | _field(i).eqNullSafe(_END)
    stripped = F.array(*[strip_ws(F.coalesce(_field(i), F.lit(""))) for i in range(FIELD_COUNT)])
    fields = split.select(*keep, _once(F.struct(short.alias("short"), stripped.alias("s")), "_g"))
    s = F.col("_g.s")
    short = F.col("_g.short")
    blank = F.forall(s, lambda x: x == "")
    rank_txt = [s[5], s[6]]

    def numeric(t: Column) -> Column:
        return t.rlike(NUMBER_PATTERN)

    def rank_bad(t: Column) -> Column:
        return ~((t == SENTINEL_RANK_TEXT) | (t == "") | numeric(t))

    def rank_value(t: Column) -> Column:
        return (F.when(t == SENTINEL_RANK_TEXT, F.lit(-1.0))
                .when(t == "", F.lit(None).cast("double"))
                .otherwise(t.try_cast("double")))

    bad = rank_bad(rank_txt[0]) | rank_bad(rank_txt[1])
    checked = fields.select(*keep, "_g", _once(
        F.when(short, F.lit("short")).when(blank, F.lit("blank"))
        .when(bad, F.lit("bad_rank")), "reason"))
    reason = F.col("reason")
    ok = reason.isNull()
    return checked.select(
        *keep,
        *[s[i].alias(n) for i, n in enumerate(TEXT_COLUMNS)],
        F.when(ok, rank_value(rank_txt[0])).alias("opening_rank"),
        F.when(ok, rank_value(rank_txt[1])).alias("closing_rank"),
        reason,
        (reason.isNull() | (reason == "bad_rank")).alias("well_formed"),
        F.coalesce(reason == "bad_rank", F.lit(False)).alias("rejected"),
        ok.alias("loads"),
    )


def drop_malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines dropped before parsing: fewer than seven fields, or all blank."""
    c = loading_rows(lines)
    return c.filter(~F.col("well_formed")).select("path", "line_no", "reason")


def parse_rank_fields(lines: DataFrame) -> DataFrame:
    """Ranks of every well-formed data line; a non-number rejects the line."""
    c = loading_rows(lines)
    return c.filter("well_formed").select("path", "line_no", "opening_rank", "closing_rank",
                                          "rejected")


def loaded_rows(lines: DataFrame) -> DataFrame:
    """Typed flat cut-off rows, one per loading line, each found by itself."""
    return loading_rows(lines).filter("loads").select(
        *TEXT_COLUMNS, "opening_rank", "closing_rank", "year", "round",
        F.col("path").alias("source_path"), F.col("line_no").alias("source_line"))


def load_snapshots(lines: DataFrame) -> DataFrame:
    """``loaded_rows`` with an ``id`` that is unique and increases with the line within a file.

    It is made of the file's place in load order and the line number, so lines are not numbered.
    """
    places = before_in_load_order(accepted_files(lines), file_no=F.lit(1)).select(F.col("path").alias("source_path"), "file_no")
    rows = loaded_rows(lines)
    return rows.join(places, "source_path").select(
        (F.col("file_no") * F.lit(1 << _LINE_BITS) + F.col("source_line")).alias("id"), *rows.columns)


def loaded_with_arrival(lines: DataFrame) -> DataFrame:
    """Loaded rows with their file's arrival time, for merges by recency."""
    return loading_rows(lines).filter("loads").select(
        *TEXT_COLUMNS, "opening_rank", "closing_rank", "year", "round",
        F.col("path").alias("source_path"), F.col("line_no").alias("source_line"), "arrived_at")


def assign_load_ids(loaded: DataFrame, block_lines: int = BLOCK_LINES,
                    rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Gapless 1-based ids in load order: files by (year, round, path), lines by number.

    Lines are cut into blocks of ``block_lines``; prefix sums run over the
    per-file and per-block counts, and rows are numbered only inside a block,
    so a very large file is spread over many small window partitions. A task
    sorts its rows for this, so they are counted and dealt out by block: more
    rows make more tasks. ``loaded`` should be stored, as it is read three times.
    """
    tasks = max(8, -(-loaded.count() // rows_per_task))
    rows = loaded.withColumn("_block", F.floor(F.col("source_line") / F.lit(block_lines)))
    blocks = rows.groupBy("year", "round", "source_path", "_block").agg(F.count("*").alias("_n"))
    per_file = blocks.groupBy("year", "round", F.col("source_path").alias("path")).agg(F.sum("_n").alias("_fn"))
    file_off = before_in_load_order(per_file, _file_off=F.col("_fn")).select(F.col("path").alias("source_path"), "_file_off")
    w_blocks = (Window.partitionBy("source_path").orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    block_off = blocks.select("source_path", "_block",
                              F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_block_off"))
    block = ["source_path", "_block"]
    w_rows = Window.partitionBy(*block).orderBy("source_line")
    offsets = block_off.join(file_off, "source_path").repartition(tasks, *block)
    return (rows.repartition(tasks, *block).join(offsets, block)
            .withColumn("id", (F.col("_file_off") + F.col("_block_off")
                               + F.row_number().over(w_rows)).cast("long"))
            .drop("_block", "_file_off", "_block_off"))


def load_report(lines: DataFrame) -> DataFrame:
    """Inserted and skipped data lines per accepted file with any data line."""
    c = loading_rows(lines)
    return (c.groupBy("path", "year", "round")
            .agg(F.count_if("loads").alias("rows_inserted"),
                 F.count_if(~F.col("loads")).alias("rows_skipped")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every skipped data line of an accepted file, with its reason and original text."""
    c = loading_rows(lines)
    return c.filter(~F.col("loads")).select("path", "line_no", "line", "reason")


def normalize_headers(lines: DataFrame) -> DataFrame:
    """Normalised header fields of every accepted file and whether they match."""
    files = accepted_files(lines).select("path")
    head = lines.filter(F.col("line_no") == 1).join(files, "path", "inner")
    fields = F.regexp_extract_all(F.concat(F.lit("#"), without_cr(F.col("line"))),
                                  F.lit(_HEADER_FIELD), F.lit(1))

    def unquote(x: Column) -> Column:
        inner = F.regexp_extract(x, r'^"(.*)"$', 1)
        return F.when(x.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    def norm(x: Column) -> Column:
        return F.translate(F.lower(unquote(x)), " -.", "__")

    cols = F.transform(fields, norm)
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    return head.select("path", cols.alias("columns"),
                       ((F.size(cols) >= FIELD_COUNT)
                        & (F.slice(cols, 1, FIELD_COUNT) == expected)).alias("matches"))


def header_schema(columns: list[str]) -> StructType:
    """Typed schema for normalised header names: a name containing 'rank' is a
    double, any other a string."""
    return StructType([StructField(c, DoubleType() if "rank" in c else StringType())
                       for c in columns])


def duplicate_file_copies(lines: DataFrame) -> DataFrame:
    """Accepted files that are line-for-line copies of each other.

    Files are grouped by line count and two order-aware 64-bit fingerprints;
    every member is then checked line by line against its group's first path,
    so no pairs of files are formed. Members that fail the check (a
    fingerprint collision) are grouped again among themselves and checked
    against their own first path, until every member passes; the result is
    exact.
    """
    files = accepted_files(lines).select("path")
    ln = lines.join(files, "path", "inner").select("path", "line_no", "line")
    prints = (ln.groupBy("path")
              .agg(F.count("*").alias("lines"),
                   F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
                   F.bit_xor(F.xxhash64(F.lit(1), "line", "line_no")).alias("_h2")))
    key = ["lines", "_h1", "_h2", "_pass"]
    pending = prints.withColumn("_pass", F.lit(0))
    verified = None
    for attempt in count(1):
        groups = (pending.groupBy(*key)
                  .agg(F.min("path").alias("first_path"), F.count("*").alias("_members"))
                  .filter(F.col("_members") > 1))
        members = pending.join(groups, key).select("path", "first_path", "lines", "_h1", "_h2")
        others = members.filter(F.col("path") != F.col("first_path"))
        first_lines = ln.select(F.col("path").alias("first_path"), "line_no",
                                F.col("line").alias("_first_line"))
        # One row per member; written once, as it is read by the check and the result.
        checked = cut_lineage(
            others.join(ln, "path")
            .join(first_lines, ["first_path", "line_no"], "left")
            .groupBy("path", "first_path", "lines", "_h1", "_h2")
            .agg(F.count_if(F.col("line") == F.col("_first_line")).alias("_equal")))
        same = checked.filter(F.col("_equal") == F.col("lines")).select("path", "first_path", "lines")
        verified = same if verified is None else verified.unionByName(same)
        failed = checked.filter(F.col("_equal") != F.col("lines"))
        if failed.limit(1).count() == 0:
            break
        pending = failed.select("path", "lines", "_h1", "_h2", F.lit(attempt).alias("_pass"))
    return (verified.groupBy("first_path", "lines")
            .agg(F.sort_array(F.collect_list("path")).alias("copies"))
            .select("first_path", "copies", F.col("lines").cast("int")))
