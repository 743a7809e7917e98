"""The scorer's CSV export folder: listing, choosing and parsing its files.

A folder is handled as a DataFrame of files with the ``binaryFile`` source's
columns (path, modificationTime, length, content). Listings select only the
first three, so Spark never reads file bodies to rank or count files.

Lines are parsed with JVM-side expressions rather than the CSV reader,
because the report must keep the good lines of a damaged file and drop only
the bad ones: zero-byte and header-only files give nothing, a file cut off
mid-line loses its last line, a ``;``-separated file or one with binary junk
gives no rows, and nothing fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.config import EXPORT_COLUMNS
from cartlens.functions.money import export_double
from cartlens.functions.time import parse_export_time
from cartlens.schemas import BINARY_FILE

CSV_SUFFIX = ".csv"

# One CSV field: double-quoted with "" as an escaped quote, or bare text
# without commas or quotes. Possessive, so a field of any length is matched in
# a loop and an unclosed quote fails without backtracking or deep recursion.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
LINE_PATTERN = "^" + ",".join(f"({FIELD})" for _ in EXPORT_COLUMNS) + r"\z"
# The same field, followed by its separator or the end of the line.
FIELD_TOKEN = rf"({FIELD})(?:,|\z)"
INTEGER_PATTERN = r"^[+-]?\d+\z"

# Broadcast the commit log's paths only when a bounded count proves at most
# this many (about 50 MB of path text); beyond it the join shuffles instead.
MAX_BROADCAST_PATHS = 500_000


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the export folder, committed or not; bodies are read only where used.

    The folder is read through a glob, so a file sink's commit log does not
    hide uncommitted files: the dashboard counts them and they take slots
    among the newest files. :func:`read_sink_log` lists the committed ones.
    """
    return (
        spark.read.format("binaryFile")
        .load(f"{folder.rstrip('/')}/*")
        .select(*BINARY_FILE.fieldNames())
    )


def read_sink_log(spark: SparkSession, folder: str) -> DataFrame:
    """The files a Spark file sink has committed to ``folder``, as a manifest.

    Reading a sink's folder as a directory goes through its commit log
    (``_spark_metadata``), so the listing holds committed files only; no
    body is read. Columns: path, size, modification_time. Paths have the
    same form as :func:`read_export_folder` lists them, so they match exactly.
    """
    listing = spark.read.format("binaryFile").load(folder)
    return listing.select(
        "path",
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modification_time"),
    )


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Export files stored as a table with the ``binaryFile`` columns."""
    return spark.read.schema(BINARY_FILE).parquet(path)


def csv_files(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.csv`` (case-sensitive)."""
    return files.where(F.col("path").endswith(CSV_SUFFIX))


def list_exports(files: DataFrame) -> DataFrame:
    """The CSV files with modification time and size, without reading bodies."""
    return csv_files(files).select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size"),
    )


def with_file_count(listing: DataFrame) -> DataFrame:
    """Repeat the number of listed files on every row (one scalar subquery)."""
    return listing.withColumn("file_count", listing.agg(F.count(F.lit(1))).scalar())


def latest_exports(files: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` newest CSV files, newest first; equal times rank by path. None ranks every file.

    A top-n sort keeps at most ``n`` rows per partition before one small
    merge, so only ``n`` rows are ranked together.
    """
    order = [F.col("modification_time").desc(), F.col("path").asc()]
    listing = list_exports(files)
    top = listing if n is None else listing.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.withColumn("rank", rank.cast("int"))


def latest_paths(files: DataFrame, n: int = 100) -> list[str]:
    """Paths of the ``n`` newest files: at most ``n`` short strings reach the driver."""
    return [row.path for row in latest_exports(files, n).select("path").collect()]


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undo ``""`` escapes; bare text is unchanged."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _text_field(field: Column) -> Column:
    """An empty field is null; ``""`` is the empty string."""
    return F.when(field == F.lit(""), F.lit(None).cast("string")).otherwise(unquote(field))


def _integer_field(field: Column, type_name: str) -> Column:
    text = unquote(field)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def split_fields(line: Column) -> Column:
    """The line's fields as an array, in one pass of the tokenizer.

    Only meaningful for a line that matches ``LINE_PATTERN``; for such a line
    the first eight tokens are exactly its eight fields.
    """
    return F.regexp_extract_all(line, F.lit(FIELD_TOKEN), 1)


def typed_fields(fields: Column, shaped: Column) -> dict[str, Column]:
    """Typed export columns from the raw fields, plus ``_ok`` telling whether the line is kept."""
    raw = {name: fields.getItem(i) for i, name in enumerate(EXPORT_COLUMNS)}
    value_text = unquote(raw["total_cart_value"])
    cols = {
        "window_start": parse_export_time(unquote(raw["window_start"])),
        "user_id": _text_field(raw["user_id"]),
        "user_session": _text_field(raw["user_session"]),
        "cart_count": _integer_field(raw["cart_count"], "bigint"),
        "view_count": _integer_field(raw["view_count"], "bigint"),
        "total_cart_value": F.when(raw["total_cart_value"] != F.lit(""), export_double(value_text)),
        "propensity_score": _integer_field(raw["propensity_score"], "int"),
        "processed_at": parse_export_time(unquote(raw["processed_at"])),
    }
    ok = (
        shaped
        & cols["window_start"].isNotNull()
        & cols["cart_count"].isNotNull()
        & cols["view_count"].isNotNull()
        & cols["propensity_score"].isNotNull()
        & cols["processed_at"].isNotNull()
        & ((raw["total_cart_value"] == F.lit("")) | cols["total_cart_value"].isNotNull())
    )
    cols["_ok"] = F.coalesce(ok, F.lit(False))
    return cols


def parse_line(line: Column) -> dict[str, Column]:
    """Typed export columns of one line, plus ``_ok`` telling whether the line is kept."""
    return typed_fields(split_fields(line), line.rlike(LINE_PATTERN))


def _lines(files: DataFrame) -> DataFrame:
    """Data lines of each file: UTF-8 text split at line feeds, header and empty lines dropped."""
    text = F.col("content").cast("string")
    return (
        files.select("path", F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
        .where((F.col("line_no") > 0) & (F.col("line") != F.lit("")))
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """One scored-cart row per good line of each file, with the file's path.

    Repeats are kept: a line in two files gives two rows. Each file is
    parsed where it is read; there is no shuffle.
    """
    tokens = _lines(files).select(
        "path",
        F.col("line").rlike(LINE_PATTERN).alias("shaped"),
        split_fields(F.col("line")).alias("fields"),
    )
    cols = typed_fields(F.col("fields"), F.col("shaped"))
    parsed = tokens.select("path", *[c.alias(name) for name, c in cols.items()])
    return parsed.where(F.col("_ok")).select("path", *EXPORT_COLUMNS)


def good_line_count(content: Column) -> Column:
    """How many lines of a file body the parser keeps, computed within the row."""
    lines = F.split(content.cast("string"), "\n", -1)
    return F.size(
        F.filter(lines, lambda line, i: (i > 0) & (line != F.lit("")) & parse_line(line)["_ok"])
    ).cast("bigint")


def scan_exports(files: DataFrame) -> DataFrame:
    """Good lines of every CSV file."""
    return parse_export_files(csv_files(files))


def scan_latest_exports(files: DataFrame, n: int | None = 100) -> DataFrame:
    """Good lines of the ``n`` newest CSV files: list first, then read only those files.

    Empty and bad files keep their slots, so fewer than ``n`` files may give
    rows. An empty folder gives no rows. None reads every file.
    """
    if n is None:
        return scan_exports(files)
    chosen = latest_paths(files, n)
    return parse_export_files(csv_files(files).where(F.col("path").isin(chosen)))


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of export row frames aligned by column name; duplicates are kept.

    A frame missing a column (an older export layout) gets nulls for it.
    Files of one layout are better read as one multi-path scan.
    """
    if not frames:
        raise ValueError("union_exports needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when a bounded count proves it has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def committed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files whose path is in the sink's commit log, by exact text match."""
    paths = manifest.select("path")
    return files.join(bounded_broadcast(paths, MAX_BROADCAST_PATHS), "path", "left_semi")


def uncommitted_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files absent from the commit log: leftovers of failed or retried writes."""
    paths = manifest.select("path")
    return files.join(bounded_broadcast(paths, MAX_BROADCAST_PATHS), "path", "left_anti")


def committed_exports(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Good lines of every committed CSV file, not only the newest."""
    return scan_exports(committed_files(files, manifest))


def orphan_export_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Uncommitted files with the number of lines a plain folder read would keep."""
    orphans = uncommitted_files(files, manifest)
    good = F.when(F.col("path").endswith(CSV_SUFFIX), good_line_count(F.col("content"))).otherwise(
        F.lit(0).cast("bigint")
    )
    return orphans.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size"),
        good.alias("good_lines"),
    )
