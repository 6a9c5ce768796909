"""Text files as lines with their file name and 1-based line number.

Spark splits large files into blocks read by different tasks.  Each row keeps
its file, the start offset of its block and a per-task position; line numbers
come from the number of lines in the earlier blocks of the same file (a small
per-block table) plus the position inside the block.  No file is ever read
whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate|xz)$"


def read_lines(spark: SparkSession, paths: "str | list[str]") -> DataFrame:
    """``src_file``, ``line_no`` and ``line`` (without the line feed) of text files.

    Lines end at line feeds only, so a carriage return before one stays part
    of the line, as it is in the raw text.  Hadoop's line reader drops a UTF-8
    byte-order mark at the very start of a file.  An uncompressed file that is three
    bytes longer than its lines had one, and its first line gets it back.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("pos"),
    )
    blocks = raw.groupBy("src_file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"), F.max("size").alias("size"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "src_file", "block", "first_pos", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        # The last line may lack its line feed.
        (F.col("size") - F.sum("bytes").over(Window.partitionBy("src_file"))).isin(2, 3).alias("marked"),
    )
    numbered = raw.drop("size").join(offsets, ["src_file", "block"])
    opens = F.col("marked") & (F.col("before") == 0) & (F.col("pos") == F.col("first_pos")) & ~F.col("src_file").rlike(COMPRESSED)
    return numbered.select(
        "src_file",
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        F.when(opens, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )
