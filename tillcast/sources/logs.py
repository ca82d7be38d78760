"""Discovery and reading of point-of-sale log files.

A feed root holds ``.txt`` files (suffix in any case) at any depth. Two entry
points return the same ``(path, line_no, line)`` table:

* :func:`read_log_tree` reads the files themselves with Spark's text source;
* :func:`log_lines_table` reads a table that already holds one row per line
  of each delivered file, as a line reader returns it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "path STRING, line_no INT, line STRING"


SCAN_TASKS_CONF = "spark.tillcast.scan.tasks"


def is_text_log(path: Column) -> Column:
    """True for paths ending in ``.txt`` compared without case (not ``.csv`` or ``.txt.bak``)."""
    return F.lower(path).endswith(".txt")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI Spark reports in ``_metadata.file_path`` for ``path``."""
    fs, p = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


# Reader options for a feed tree: whole files, any depth, .txt in any case.
TEXT_TREE_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[tT][xX][tT]",
    "ignoreCorruptFiles": "true",
}


def relative_path(prefix: str, file: Column | None = None):
    """Path of a text source's row below ``prefix``, as it stands in the file system.

    The source reports paths as URLs, with spaces and other characters encoded.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path") if file is None else file, F.lit("+"), F.lit("%2B")))
    return _below(path, prefix)


def _below(path, prefix: str):
    # The text source writes file:///a where the file system writes file:/a.
    path = F.regexp_replace(path, "^file:/+", "file:/")
    prefix = re.sub("^file:/+", "file:/", prefix)
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def file_lines(files: DataFrame, prefix: str) -> DataFrame:
    """``(path, line_no, line)`` from whole-file rows of the text source.

    ``prefix`` (the root's URI plus ``/``) is cut from file paths. Works on
    batch and streaming frames alike: it is a projection and an explode.
    """
    # Whatever stands beside an explode is worked out again for every line, so this comes before it.
    whole = files.select(relative_path(prefix).alias("path"), F.split("value", "\n", -1).alias("parts"))
    # The piece after a final line break is not a line.
    n = F.size("parts") - (F.element_at("parts", -1) == "").cast("int")
    return whole.select("path", F.posexplode(F.slice("parts", 1, n)).alias("pos", "line")).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def numbered_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """``(file, line_no, line)`` of text files, which many tasks can read at once, however large.

    Spark hands out byte ranges of the files, and a task doesn't know how many lines lie
    before its own. So a first pass counts the lines of each range. Their running sums, one
    row per range, give every range its first line number.
    """
    raw = spark.read.format("text").options(**options).load(path)
    at = F.monotonically_increasing_id().alias("at")  # counts up along a range
    lines = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), at, F.col("value").alias("line"))
    ranges = lines.groupBy("file", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("range")) - F.col("n")
    # Sent to every task: a join by range would bring all lines of one together, and share out those of few ranges badly.
    numbered = lines.join(F.broadcast(ranges.select("file", "range", "first", before.alias("before"))), ["file", "range"])
    return numbered.select("file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def read_large_file(spark: SparkSession, path: str) -> DataFrame:
    """Every line of one text file as ``(path, line_no, line)``, read by many tasks.

    A line ends at a newline, a carriage return, or both together.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"log file does not exist: {path}")
    return numbered_lines(spark, path).select(F.lit(path).alias("path"), "line_no", "line")


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``.txt`` file below ``root``, numbered from 1 per file.

    Lines end at ``\\n``; a trailing ``\\r`` stays on its line, and a final line without a line
    break is kept. Large files are read by many tasks. Files that cannot be read are skipped
    from there on (see :func:`unreadable_files`).
    Raises ``FileNotFoundError`` for a missing root and ``ValueError`` when it
    holds no text file.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(f"log root does not exist: {root}")
    lines = numbered_lines(spark, root, lineSep="\n", **{k: v for k, v in TEXT_TREE_OPTIONS.items() if k != "wholetext"})
    out = lines.select(relative_path(qualified_uri(spark, root) + "/", F.col("file")).alias("path"), F.col("line_no").cast("int").alias("line_no"), "line")
    _require_rows(out, f"no .txt file below {root}")
    return out


def log_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the ``.txt`` files in a line table at ``path`` (parquet).

    Raises ``FileNotFoundError`` for a missing table and ``ValueError`` when it
    holds no line of a ``.txt`` file.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"line table does not exist: {path}")
    lines = spark.read.parquet(path).select("path", "line_no", "line")
    lines = lines.where(is_text_log(F.col("path")))
    _require_rows(lines, f"no line of a .txt file in {path}")
    return spread(lines)


def spread(df: DataFrame, column: str = "line") -> DataFrame:
    """Deal the rows to as many tasks as the setting ``spark.tillcast.scan.tasks`` names, if it is set.

    Parsing lines is string work for processors, and a small table in one file is read by
    one task. A session that reads such tables can ask for more. Without the setting rows
    stay where they are read. ``column`` passes through a projection that reads
    ``spark_partition_id()``, so later filters that parse it stay behind the exchange.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS_CONF, None)
    if tasks is None:
        return df
    held = F.when(F.spark_partition_id() >= 0, F.col(column))
    return df.repartition(int(tasks)).withColumn(column, held)


def _require_rows(df: DataFrame, message: str) -> None:
    # One-row probe: stops at the first row found.
    if not df.limit(1).take(1):
        raise ValueError(message)


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the ``.txt`` files below ``root``: relative path and size in bytes."""
    prefix = qualified_uri(spark, root) + "/"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[tT][xX][tT]")
        .load(root)
        .select(
            _below(F.col("path"), prefix).alias("path"),
            F.col("length").alias("size_bytes"),
        )
    )


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the listing that the text reader skipped as unreadable."""
    raw = spark.read.format("text").options(**TEXT_TREE_OPTIONS).load(root)
    prefix = qualified_uri(spark, root) + "/"
    read = raw.select(relative_path(prefix).alias("path")).distinct()
    return listed_files(spark, root).select("path").join(read, "path", "left_anti")


def incomplete_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed ``.txt`` files whose delivered bytes differ from the listed size.

    Delivered bytes are the UTF-8 length of every line plus one line break;
    a listed file with no line delivered 0 bytes. Files that only appear in
    ``lines`` are not reported. The per-file byte sums are a partial/final
    aggregate, so a huge file never lands whole in one task.
    """
    delivered = lines.groupBy("path").agg(F.sum(F.octet_length("line") + 1).alias("delivered"))
    listed = listing.where(is_text_log(F.col("path"))).select("path", "size_bytes")
    return (
        listed.join(delivered, "path", "left")
        .where(F.col("size_bytes") != F.coalesce("delivered", F.lit(0)))
        .select("path")
        .distinct()
    )
