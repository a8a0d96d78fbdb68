"""Web pages as WARC files, and an index of the records that such files hold.

Both directions are plain Spark text files with another line separator: a WARC
record ends with two line breaks and begins with a version line. Large files
are therefore read in parallel, and no task holds more than one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_LINE = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
#: Spark puts the id of the writing job into file names; copies of a file are matched without it.
JOB_ID = "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as uncompressed WARC files, one for each partition of ``pages``.

    Records carry ``date``. A null text is an empty record, a null address has
    no target line, and white space in an address is escaped.
    """
    body = F.coalesce("html", F.lit(""))
    address = F.regexp_replace("url", r"\s", "%20")
    record = F.concat(
        F.lit(f"{VERSION_LINE}WARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), address, F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(RECORD_END), body)
    pages.select(record).write.option("lineSep", RECORD_END).text(folder)


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: ``archive``, ``offset``, ``n_bytes``, ``record_id``, ``url`` and ``sha256``.

    Records are told apart by their version lines, whatever lengths they
    state, so damaged files can be read too. A page that quotes a version line
    has an entry for each part. ``archive`` is the name of the file.
    """
    lines = (spark.read.schema("value string").option("lineSep", VERSION_LINE).text(folder)
             .select("value", F.regexp_replace("_metadata.file_name", JOB_ID, "").alias("archive"),
                     F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line")))
    header = F.substring_index("value", RECORD_END, 1)
    found = lines.select("archive", "split", "line", F.octet_length("value").cast("bigint").alias("n_bytes"),
                         F.regexp_extract(header, r"WARC-Record-ID: <([^>\r\n]*)>", 1).alias("record_id"),
                         F.regexp_extract(header, r"WARC-Target-URI: ([^\r\n]*)", 1).alias("url"),
                         F.sha2(F.col("value").cast("binary"), 256).alias("sha256"))
    before = (Window.partitionBy("archive").orderBy("split", "line")
              .rowsBetween(Window.unboundedPreceding, -1))
    passed = F.coalesce(F.sum(F.col("n_bytes") + len(VERSION_LINE)).over(before), F.lit(0))
    # What stands before the first version line is empty in a sound file.
    return (found.withColumn("offset", F.greatest(passed - len(VERSION_LINE), F.lit(0))).where("n_bytes > 0")
            .select("archive", "offset", "n_bytes", "record_id", "url", "sha256"))
