"""Monthly flight CSV exports as edge lists.

Input is a table of text lines ``(file, line_no, line)`` -- one row per
physical line, ``line_no`` zero-based, line 0 being the header -- or real CSV
files read with :func:`read_flight_files`.  Fields are split at every comma:
quotes are not special, so a quoted ``"City, XX"`` name occupies two fields,
exactly as the consuming jobs have always split them.  Each field is trimmed
of characters up to U+0020.  Field 3 is the origin airport id and field 4
the destination.

Lines that cannot give an edge are never turned into nulls silently: they
are returned by :func:`rejected_lines` with a reason, for a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import int32_or_null, jvm_trim, month_folder

SRC_FIELD = 3
DST_FIELD = 4
MIN_FIELDS = 5


def without_header(lines: DataFrame) -> DataFrame:
    """Drop each file's first line by position, whatever it holds."""
    return lines.where(F.col("line_no") != 0)


def without_header_copies(lines: DataFrame) -> DataFrame:
    """Drop every line equal (byte for byte) to its own file's header line.

    The header table has one row per file; the planner broadcasts it at run
    time when it is small, otherwise both sides shuffle by file.
    """
    headers = lines.where(F.col("line_no") == 0).select("file", F.col("line").alias("_header"))
    joined = lines.join(headers, "file", "left")
    return joined.where(F.col("_header").isNull() | (F.col("line") != F.col("_header"))).drop("_header")


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of files directly under ``folder`` (e.g. ``2030-12``)."""
    return lines.where(F.col("file").startswith(folder.rstrip("/") + "/"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's first and blank ones."""
    return without_header(lines).where(jvm_trim("line") != "")


def _fields(lines: DataFrame) -> DataFrame:
    """Split, trim and measure each line."""
    parts = F.split(F.col("line"), ",", -1)
    return (
        lines.withColumn("_n_fields", F.size(parts))
        .withColumn("_f3", jvm_trim(F.get(parts, SRC_FIELD)))
        .withColumn("_f4", jvm_trim(F.get(parts, DST_FIELD)))
    )


def _int_reason() -> Column:
    return (
        F.when(F.col("_n_fields") < MIN_FIELDS, F.lit("short"))
        .when(int32_or_null("_f3").isNull(), F.lit("bad_src"))
        .when(int32_or_null("_f4").isNull(), F.lit("bad_dst"))
    )


def _text_reason() -> Column:
    return (
        F.when(F.col("_n_fields") < MIN_FIELDS, F.lit("short"))
        .when(F.col("_f3") == "", F.lit("empty_src"))
        .when(F.col("_f4") == "", F.lit("empty_dst"))
    )


def classified_lines(lines: DataFrame, id_type: str = "int") -> DataFrame:
    """Every data line with ``src``, ``dst`` and ``reason`` (null when valid).

    ``id_type="int"`` parses 32-bit integer ids, so ``012345`` and ``12345``
    are one airport; ``id_type="string"`` keeps the trimmed text, so they
    differ and ``NA`` is an id.  One pass classifies each line, so the valid
    edges and the quarantine come from the same scan when the result is
    persisted.
    """
    return _classified(_data_lines(lines), id_type)


def _classified(lines: DataFrame, id_type: str, *more: str) -> DataFrame:
    fielded = _fields(lines)
    if id_type == "int":
        reason, src, dst = _int_reason(), int32_or_null("_f3"), int32_or_null("_f4")
    elif id_type == "string":
        reason, src, dst = _text_reason(), F.col("_f3"), F.col("_f4")
    else:
        raise ValueError(f"id_type must be 'int' or 'string', not {id_type!r}")
    return fielded.select(
        "file", "line_no", "line",
        F.when(reason.isNull(), src).alias("src"),
        F.when(reason.isNull(), dst).alias("dst"),
        reason.alias("reason"),
        *more,
    )


def edges_from_lines(lines: DataFrame, id_type: str = "int") -> DataFrame:
    """Valid lines as edges ``(file, line_no, src, dst)``; repeats kept."""
    return (
        classified_lines(lines, id_type)
        .where(F.col("reason").isNull())
        .select("file", "line_no", "src", "dst")
    )


def rejected_lines(lines: DataFrame, id_type: str = "int") -> DataFrame:
    """Lines that give no edge: ``(file, line_no, line, reason)``.

    Reasons, first that applies: ``short`` (fewer than five fields), then
    ``bad_src``/``bad_dst`` for integer ids or ``empty_src``/``empty_dst``
    for text ids.  A header copy inside a file is ``bad_src``.
    """
    return (
        classified_lines(lines, id_type)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "line", "reason")
    )


def stage_text_files(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Classify every line of the text files under ``folder``, once, into a table at ``path``.

    Returns its data lines ``(file, line_no, line, src, dst, reason)``; ``line``
    is kept only where there is a reason.  A file may be cut anywhere for
    reading, and its lines may end at LF, CR LF or CR.  ``line_no`` rises within
    a file but has gaps.  The first line goes by position, whatever it holds: it
    is the lowest of the lines read from the part that starts the file.  Those
    lines, one a file, are written beside the table: every read of the result
    leaves them out, and joining so few stored rows need not shuffle the others.
    Blank lines go after that, so a blank first line takes no other with it.
    """
    text = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_part"),
    )
    read = _classified(lines, "int", "in_first_part").withColumn("blank", jvm_trim("line") == "")
    read.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(path)
    staged = spark.read.parquet(path)
    first = staged.where("in_first_part").groupBy("file").agg(F.min("line_no").alias("line_no"))
    first.write.parquet(f"{path}-first")
    first = spark.read.parquet(f"{path}-first")
    kept = staged.join(first, ["file", "line_no"], "left_anti").where("NOT coalesce(blank, false)")
    return kept.select("file", "line_no", "line", "src", "dst", "reason")


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``: the ``YYYY-MM`` folder of each row's file."""
    return df.withColumn("month", month_folder("file"))


def read_flight_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw CSV exports as ``(file, line)`` rows, each file's first line dropped.

    The CSV reader skips one header per file (only in the split that starts
    the file), so a year of monthly files reads as one scan that keeps every
    duplicate.  A separator that never occurs keeps each line whole and
    quoting is off, so the text reaches :func:`classified_lines` untouched;
    blank lines are skipped by the reader.  Files carry no line numbers, so
    ``line_no`` is null; pass the result to the same classifiers.
    """
    reader = (
        spark.read.schema("line STRING")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.coalesce(F.col("line"), F.lit("")).alias("line"),
    )


def data_lines_from_files(files: DataFrame) -> DataFrame:
    """Rows from :func:`read_flight_files` ready for :func:`classified_lines`.

    The reader already dropped the headers; a sentinel ``line_no`` of -1
    keeps :func:`without_header` from dropping anything else.
    """
    return files.withColumn("line_no", F.coalesce(F.col("line_no"), F.lit(-1).cast("bigint")))
