"""Result sinks: JSON Lines records and RFC-4180 style CSV, with readers that round-trip them.

CSV fields are rendered in Spark SQL so the quoting rule is exact: a field is
quoted when it holds a comma, quote, CR or LF, starts or ends with white space,
or is the empty string; inner quotes are doubled; null is an empty unquoted
field; nothing is trimmed.  Every part file starts with the header line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.functions.timefmt import utc_iso_text

# Read-side marker for "no value": an empty unquoted field is read as this
# marker and then as null, while a quoted empty field stays the empty string.
_NULL_MARK = "\u0000\u0001null"
_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _field_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        text = utc_iso_text(col)
        us = F.pmod(F.unix_micros(col), F.lit(1_000_000))
        text = F.when(us == 0, F.concat(text, F.lit(".000000"))).otherwise(text)
        return F.concat(text, F.lit("Z"))
    if isinstance(dtype, T.StringType):
        needs_quotes = (F.length(col) == 0) | col.rlike(r'[,"\r\n]') | col.rlike(r"(?U)^\s|\s$")
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(needs_quotes, quoted).otherwise(col)
    return col.cast("string")


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: the row rendered as a CSV line."""
    fields = [F.coalesce(_field_text(F.col(f"`{f.name}`"), f.dataType), F.lit("")) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each starting with the header line; an empty result has one with only that."""
    spark, header = df.sparkSession, ",".join(f.name for f in df.schema.fields)
    schema = T.StructType([T.StructField("value", T.StringType())])

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if not started:
                yield pa.RecordBatch.from_arrays([pa.array([header], type=batch.schema.field(0).type)], schema=batch.schema)
                started = True
            yield batch

    csv_lines(df).mapInArrow(prepend_header, schema).write.mode("overwrite").option("lineSep", "\n").text(path)
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([(header,)], schema).coalesce(1).write.mode("append").option("lineSep", "\n").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema, multi-line records allowed."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", _ISO_MICROS)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines, one object per row."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`write_json` with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_texts(spark: SparkSession, source: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Load a collection of posts from Parquet, JSON Lines or CSV (header, quoted multi-line fields).

    CSV and JSON are read with the given schema, never inferred.
    """
    if fmt == "parquet":
        return spark.read.parquet(source)
    if schema is None:
        raise ValueError("a schema is required for text formats")
    if fmt == "csv":
        return read_csv(spark, source, schema)
    if fmt == "json":
        return read_json(spark, source, schema)
    raise ValueError(f"unknown format {fmt}")
