"""Reading comma-separated feed files into typed DataFrames.

Fields bind by position under the declared schema (the header line is
skipped, its names ignored), quotes are ordinary characters, spaces are kept
and empty fields are NULL. ``ingest_csv`` fails the load on a malformed line;
``ingest_csv_tolerant`` routes malformed lines to a rejects table with their
line number instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Formats of date and timestamp fields in the feed files.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "escape": "",
    "nullValue": "",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read a feed file (or folder of files) positionally into ``schema``.

    In ``FAILFAST`` mode a line that does not convert fails the action that
    reads it, so errors surface during the full-width write of the load.
    """
    return spark.read.options(**CSV_OPTIONS).option("mode", mode).schema(schema).csv(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its 0-based number within its file.

    Splits of one file are read in parallel; each line's number is its position
    within its split plus the line counts of the file's earlier splits, found
    from a table of one row per split. Split boundaries and record order are
    deterministic, so recomputation after a lost task reproduces the numbers.
    ``data_line`` counts on through a feed of several part files, in the order of their names: from 1, without
    the header line that each of them has. Columns: ``file``, ``line_index``, ``data_line``, ``value``.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_rid"))
    splits = raw.groupBy("file", "_start").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("file")  # one row per split
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    before = F.sum("_n").over(files) - F.sum("_n").over(Window.partitionBy("file")) - F.dense_rank().over(files) + 1
    splits = splits.select("file", "_start", "_first", "_offset", before.alias("_before"))
    joined = raw.join(F.broadcast(splits), ["file", "_start"])
    index = F.col("_offset") + F.col("_rid") - F.col("_first")
    return joined.select("file", index.alias("line_index"), (F.col("_before") + index).alias("data_line"), "value")


def _parsed(text: Column, kind: T.DataType) -> Column:
    """A date or timestamp field, or NULL if it does not parse."""
    form = DATE_FORMAT if isinstance(kind, T.DateType) else TIMESTAMP_FORMAT
    return F.try_to_timestamp(text, F.lit(form)).cast(kind)


_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def ingest_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split a feed into typed rows of well-formed lines and rejected lines.

    A data line is malformed when its field count differs from the schema or a
    non-empty integer or date field does not parse. Returns ``(rows, rejects)``; rejects
    have ``line_number`` (1-based without headers, through all part files), ``raw_line`` and ``reason``.
    """
    lines = numbered_lines(spark, path).where(F.col("line_index") > 0)
    n = len(schema.fields)
    fields = F.split(F.col("value"), ",", -1)
    problems = [F.when(F.size(fields) != n, F.concat(F.lit(f"expected {n} fields, found "),
                                                      F.size(fields).cast("string")))]
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, _INTEGRAL):
            v = F.get(fields, i)
            bad = (F.size(fields) > i) & (v != "") & v.try_cast(f.dataType).isNull()
            problems.append(F.when(bad, F.lit(f"{f.name} is not an integer")))
        elif isinstance(f.dataType, (T.DateType, T.TimestampNTZType)):
            v = F.get(fields, i)
            problems.append(F.when((v != "") & _parsed(v, f.dataType).isNull(), F.lit(f"{f.name} is not a date")))
    checked = lines.withColumn("reason", F.concat_ws("; ", *problems))
    rejects = checked.where(F.col("reason") != "").select(
        F.col("data_line").cast("long").alias("line_number"), F.col("value").alias("raw_line"), "reason")
    good = checked.where(F.col("reason") == "")
    typed = []
    for i, f in enumerate(schema.fields):
        text = F.when(F.get(fields, i) != "", F.get(fields, i))
        if isinstance(f.dataType, (T.DateType, T.TimestampNTZType)):
            typed.append(_parsed(text, f.dataType).alias(f.name))
        else:
            typed.append(text.cast(f.dataType).alias(f.name))
    return good.select(*typed), rejects
