"""Loading the raw catalog feed into the typed catalog and its quarantine.

The feed holds one row per line of a landed comma-separated file.  Line 1 of
each file is that file's header, and every line of the file equal to it is a
header, however often it recurs.  Every other line is validated: it must split,
honoring double quotes, into exactly 13 fields whose price, year and sales are
plain decimal integers fitting BIGINT, INT and BIGINT.  Valid lines become typed
catalog rows; the rest go to the quarantine with a reason.

Headers are matched by joining each line to its file's line 1.  The header table
has one row per file; it is checkpointed, counted, and broadcast only when that
count is within bounds, so a feed of many small files or of a few huge ones is joined
without shuffling the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.functions.csvline import is_integer, split_fields, well_formed
from lapis.functions.schema import CATALOG_FIELDS
from lapis.functions.small import materialize
from lapis.sources.commits import commit, committed, new_attempt_id, read_existing

TYPED_COLUMNS = ("source_file", "line_no") + tuple(n for n, _ in CATALOG_FIELDS)
QUARANTINE_COLUMNS = ("source_file", "line_no", "line", "reason")

# The non-header lines of a feed: each file's header is its own line 1.
DROP_HEADER_LINES_SQL = """
SELECT l.source_file, l.line_no, l.line, l.arrived_at
FROM listing_lines AS l
LEFT JOIN (
    SELECT source_file, min(line) AS header
    FROM listing_lines
    WHERE line_no = 1
    GROUP BY source_file
) AS h USING (source_file)
WHERE h.header IS NULL OR l.line <> h.header
"""

# Outcomes of a line.
HEADER = "header"
VALID = "valid"
REJECTED = "rejected"

_INT_RANGE = (-(2**31), 2**31 - 1)


def _with_file_header(lines: DataFrame) -> DataFrame:
    """The lines with their file's line 1 as ``_header`` (null if it has none).

    Copies of a file's line 1 are one header: the header table is distinct,
    one row per file, so the join never repeats a line.  (A distinct on both
    columns is a hash aggregate; a string ``min`` would sort.)  Finding line 1
    reads the whole feed, since every row group holds some file's first line, so
    the table is checkpointed once rather than recomputed for its size check and
    again for the join.
    """
    headers = materialize(
        lines.where(F.col("line_no") == 1)
        .select("source_file", F.col("line").alias("_header"))
        .distinct()
    )
    return lines.join(headers.side(), on="source_file", how="left")


def _is_header(line: Column, header: Column) -> Column:
    return F.coalesce(line == header, F.lit(False))


def drop_header_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """The feed lines that are not headers; repeated data lines all stay.

    Without ``header``, each file's header is its own line 1, and every line of
    that file equal to it is dropped wherever it recurs.  With ``header``, every
    line equal to that text is dropped in every file.  Data lines are never
    de-duplicated: a set difference would drop repeated rows, and removing one
    copy of the header would leave its later repeats in.
    """
    if header is not None:
        return lines.where(~_is_header(F.col("line"), F.lit(header)))
    return (
        _with_file_header(lines)
        .where(~_is_header(F.col("line"), F.col("_header")))
        .drop("_header")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its outcome, rejection reason and typed fields.

    Output columns: source_file, line_no, line, arrived_at, outcome, reason and
    the 13 catalog fields (typed, null unless the line is valid).
    """
    joined = _with_file_header(lines)
    # Each stage refers to the previous one's columns by name, so every
    # expensive expression (regex match, split, checks) is evaluated once.
    formed = joined.select(
        "source_file",
        "line_no",
        "line",
        "arrived_at",
        _is_header(F.col("line"), F.col("_header")).alias("_is_header"),
        well_formed(F.col("line")).alias("_formed"),
    )
    split = formed.withColumn("_f", F.when(F.col("_formed"), split_fields(F.col("line"))))
    f = F.col("_f")
    n = F.size(f)
    price, year, sales = f.getItem(10), f.getItem(11), f.getItem(12)
    price_ok = is_integer(price) & price.try_cast("long").isNotNull()
    year_ok = is_integer(year) & F.coalesce(
        year.try_cast("long").between(*_INT_RANGE), F.lit(False)
    )
    sales_ok = is_integer(sales) & sales.try_cast("long").isNotNull()
    reason = (
        F.when(F.col("_is_header"), F.lit(None))
        .when(F.length("line") == 0, F.lit("blank line"))
        .when(~F.col("_formed"), F.lit("malformed quoting"))
        .when(n != 13, F.concat(F.lit("expected 13 fields, found "), n.cast("string")))
        .when(~price_ok, F.lit("price is not an integer"))
        .when(~year_ok, F.lit("year is not an integer"))
        .when(~sales_ok, F.lit("sales is not an integer"))
    )
    judged = split.withColumn("reason", reason).withColumn(
        "outcome",
        F.when(F.col("_is_header"), F.lit(HEADER))
        .when(F.col("reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(REJECTED)),
    )
    valid = F.col("outcome") == VALID
    typed = []
    for i, (name, dtype) in enumerate(CATALOG_FIELDS):
        value = f.getItem(i)
        if name in ("price", "year", "sales"):
            value = value.try_cast(dtype)
        typed.append(F.when(valid, value).alias(name))
    return judged.select(
        "source_file",
        "line_no",
        "line",
        "arrived_at",
        "outcome",
        "reason",
        *typed,
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """The valid lines as typed catalog rows."""
    return classified.where(F.col("outcome") == VALID).select(*TYPED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """The invalid non-header lines with their reason."""
    return classified.where(F.col("outcome") == REJECTED).select(*QUARANTINE_COLUMNS)


def strict_rows(classified: DataFrame) -> DataFrame:
    """The typed catalog rows, failing the job at the first invalid line.

    The check is part of the plan (``raise_error``), so it runs inside the tasks
    that read the lines and names the file, line number and reason.
    """
    failure = F.concat(
        F.lit("invalid catalog line "),
        F.col("source_file"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    guard = F.when(F.col("outcome") == REJECTED, F.raise_error(failure))
    return (
        classified.where(F.col("outcome") != HEADER)
        .where(guard.isNull())
        .select(*(n for n, _ in CATALOG_FIELDS))
    )


def csv_scan(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed comma-separated files as the 13 typed catalog columns.

    Header lines are dropped per file, quoted fields may hold commas, and any
    other line that is not a valid catalog row stops the job with an error.
    Use :func:`ingest` to set such lines aside instead.
    """
    return strict_rows(classify_lines(read_text_feed(spark, paths)))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """The typed catalog rows of a feed: headers dropped, invalid lines left out."""
    return typed_rows(classify_lines(lines))


def rejected_catalog_lines(lines: DataFrame) -> DataFrame:
    """Every invalid non-header line of a feed, with the reason it failed."""
    return quarantine_rows(classify_lines(lines))


def catalog_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines by outcome and the units its valid rows carry."""
    classified = classify_lines(lines)
    outcome = F.col("outcome")
    return classified.groupBy("source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(outcome == HEADER, 1)).alias("header_lines"),
        F.count(F.when(outcome == VALID, 1)).alias("valid_rows"),
        F.count(F.when(outcome == REJECTED, 1)).alias("rejected_lines"),
        F.coalesce(F.sum("sales"), F.lit(0).cast("long")).alias("units"),
    )


def read_text_feed(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Landed text files as feed lines: source_file, line_no, line, arrived_at.

    Only a line feed ends a line, and a byte order mark at the start of a file is not part
    of its first line; the file's modification time is its arrival time.
    Files of any length are read in splits.  A line's number is its place in its split
    after the lines of the file's earlier splits, which a first pass counts; both passes
    deal out the same files in the same way.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(
        lines.groupBy("source_file", "_split")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .drop("_lines")
    )
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(splits.side(), on=["source_file", "_split"]).select(
        "source_file", line_no.alias("line_no"), "line", "arrived_at"
    )


def write_outcomes(classified: DataFrame, path: str) -> None:
    """Write valid and rejected lines in one pass, one folder per outcome.

    The text of a line is kept only if it was rejected.
    """
    text = F.when(F.col("outcome") == REJECTED, F.col("line")).alias("line")
    fields = [n for n, _ in CATALOG_FIELDS]
    (
        classified.where(F.col("outcome") != HEADER)
        .select("source_file", "line_no", text, "reason", *fields, "outcome")
        .write.partitionBy("outcome").parquet(path)
    )


def read_outcomes(spark: SparkSession, path: str, step: str | None = None) -> DataFrame | None:
    """What :func:`write_outcomes` wrote, or None before the first write.

    ``step`` names the partition column of a folder that holds several writes.
    Select from it with :func:`typed_rows` or :func:`quarantine_rows`, which read
    only their own outcome's files.
    """
    schema = T.StructType().add("source_file", "string").add("line_no", "long").add("line", "string").add("reason", "string")
    for name, kind in (*CATALOG_FIELDS, *([(step, "string")] if step else []), ("outcome", "string")):
        schema.add(name, kind)
    return read_existing(spark, path, schema)


def ingest(lines: DataFrame, root: str) -> DataFrame:
    """Load a feed as a new version of the typed catalog and its quarantine.

    The load writes ``lines/load=<id>`` under ``root`` and then commits the id; readers
    see the latest committed load, so a new load replaces an earlier one without
    removing it.  Returns the typed catalog of this load.
    """
    load = new_attempt_id()
    write_outcomes(classify_lines(lines), f"{root}/lines/load={load}")
    commit(lines.sparkSession, f"{root}/_loads", load, load)
    return loaded_catalog(lines.sparkSession, root)


def _latest_load(spark: SparkSession, root: str) -> str | None:
    log = committed(spark, f"{root}/_loads")
    if log is None:
        return None
    return log.agg(F.max("attempt")).first()[0]


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    load = _latest_load(spark, root)
    if load is None:
        raise FileNotFoundError(f"no committed catalog load under {root}")
    return read_outcomes(spark, f"{root}/lines/load={load}")


def loaded_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalog of the latest committed load under ``root``."""
    return typed_rows(_loaded(spark, root))


def loaded_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the latest committed load under ``root``."""
    return quarantine_rows(_loaded(spark, root))


def load_text_files(spark: SparkSession, paths: list[str] | str, root: str) -> DataFrame:
    """Load landed comma-separated files under ``root``; returns the 13 catalog columns.

    Invalid lines are set aside in the load's quarantine (:func:`loaded_quarantine`).
    """
    return ingest(read_text_feed(spark, paths), root).select(*(n for n, _ in CATALOG_FIELDS))
