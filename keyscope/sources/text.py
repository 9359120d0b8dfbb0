"""Log text in and out: one row per physical line, newline-terminated output.

Reading keeps each line's file and 1-based position. The text source has
no row index, so positions are rebuilt from the order rows leave each input
split: ``monotonically_increasing_id`` is consecutive within a task and no
shuffle comes before it, so a re-run task yields the same values. A small
table of per-split counts (one row per split) gives each split its offset in
its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyscope.operators.numbering import rank_within_groups
from keyscope.session import maybe_broadcast, spread
from keyscope.sources import published

LINE_BREAK = "\r\n|\r|\n"


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files into ``file_name, line_no, line``.

    Folders are read with all folders below them. Lines end at LF, CRLF or a
    lone CR; a final line break adds no line. Blank lines are kept. ``line_no``
    counts from 1 within each file. A large file is read by many tasks.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_rid"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("file_name", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = raw.join(maybe_broadcast(splits, ("file_name",)),
                      ["file_name", "_block"])
    line_no = F.col("_offset") + (F.col("_rid") - F.col("_first")) + 1
    numbered = joined.select("file_name", line_no.cast("bigint").alias("line_no"), "line")
    return restore_byte_order_marks(numbered)


def restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Put back the byte-order mark the line reader drops from a file's start.

    Only the first three bytes of each file are read, once per distinct
    file, so the cost grows with the number of files, not their size. Files in
    stores that pyarrow can't read here, such as ``s3a``, stay without marks.
    """
    bom = b"\xef\xbb\xbf"

    def files_with_bom(batches):
        # Defined here so that it travels to the executors by value.
        import pandas as pd
        from pyarrow import ArrowInvalid, fs

        def has_bom(name):
            try:
                filesystem, path = fs.FileSystem.from_uri(name)
            except (ArrowInvalid, OSError):
                return False
            with filesystem.open_input_stream(path) as stream:
                return stream.read(3) == bom

        for pdf in batches:
            yield pd.DataFrame({"file_name": pdf["file_name"],
                                "has_bom": [has_bom(name) for name in pdf["file_name"]]})

    files = lines.select("file_name").distinct()
    marked = (files.mapInPandas(files_with_bom, "file_name string, has_bom boolean")
              .filter("has_bom"))
    joined = lines.join(maybe_broadcast(marked, ("file_name",)), "file_name", "left")
    first = (F.col("line_no") == 1) & F.coalesce(F.col("has_bom"), F.lit(False))
    return joined.select(
        "file_name", "line_no",
        F.when(first, F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line"))
        .alias("line"))


@dataclass(frozen=True)
class TextLines:
    """The lines of many text files.

    ``lines`` has ``file_id, file_name, line_no, line`` of all files in valid
    UTF-8, and ``rejected`` has ``file_id, file_name`` of the others.
    """

    lines: DataFrame
    rejected: DataFrame


def lines_in_folder(spark: SparkSession, folder: str) -> TextLines:
    """The lines of every file below ``folder``; ids follow the files' names.

    A file is valid if all its lines are, as no character spans a line break.
    """
    found = read_log_text(spark, folder)
    files = found.groupBy("file_name").agg(
        F.bool_and(F.is_valid_utf8("line")).alias("valid"))
    files = rank_within_groups(files, ["file_name"], rank_col="file_id", start=0)
    # The reader gives names as encoded URIs, where a plus sign stands for itself.
    plain = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    lines = (found.join(maybe_broadcast(files, ("file_name",)), "file_name").where("valid")
             .select("file_id", plain, "line_no", "line"))
    return TextLines(lines, files.where("not valid").select("file_id", plain))


def lines_in_table(files: DataFrame) -> TextLines:
    """The lines of files that lie in the rows ``file_id, file_name, content``."""
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    # The last break ends a line and begins none.
    body = F.regexp_replace(text, f"({LINE_BREAK})\\z", "")
    lines = (spread(files).where(valid & (F.length("content") > 0))
             .select("file_id", "file_name",
                     F.posexplode(F.split(body, LINE_BREAK)).alias("at", "line"))
             .select("file_id", "file_name", (F.col("at") + 1).cast("bigint").alias("line_no"),
                     "line"))
    return TextLines(lines, files.where(~valid).select("file_id", "file_name"))


@dataclass(frozen=True)
class WriteReport:
    """What a text write produced."""

    n_lines: int
    n_bytes: int
    path: str


def write_log_text(df: DataFrame, location: str, order_cols: list[str],
                   line_col: str = "line") -> WriteReport:
    """Write ``line_col`` as UTF-8 text, one LF-terminated line per row.

    Rows are globally sorted by ``order_cols`` (a range shuffle), so part
    files in name order hold the lines in order. The text goes to a new
    generation folder below ``location``, which is then committed as the
    current output, in place of any earlier one. Line and byte
    counts are observed in the same job as the write and saved beside the text
    as the table ``report``. Earlier text is removed where this process wrote it.
    """
    spark = df.sparkSession
    gen = published.new_generation()
    path = published.generation_path(location, gen, "text")
    obs = Observation("text_write")
    ordered = df.orderBy(*order_cols).select(line_col)
    observed = ordered.observe(
        obs,
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.octet_length(line_col) + 1), F.lit(0)).alias("n_bytes"))
    observed.write.mode("errorifexists").text(path)
    report = WriteReport(int(obs.get["n_lines"]), int(obs.get["n_bytes"]), path)
    (spark.createDataFrame([(report.n_lines, report.n_bytes)], "n_lines bigint, n_bytes bigint")
     .coalesce(1).write.parquet(published.generation_path(location, gen, "report")))
    published.commit(spark, location, gen)
    published.release(spark, location)
    return report


def current_text_path(spark: SparkSession, location: str) -> str:
    """The folder of the text last committed at ``location``."""
    return published.generation_path(
        location, published.latest_generation(spark, location), "text")
