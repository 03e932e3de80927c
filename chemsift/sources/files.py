"""Catalog files: the vendor's compressed TSV listing and the numbered gzip CSV.

Both are read with every column as text and bound by header name, never by
position (an explicit CSV schema binds by position and silently swaps columns
when the vendor reorders them).  The compression codec follows from the file
name extension (``.bz2``, ``.gz``).  Writers keep values byte-for-byte:
leading/trailing spaces are not trimmed and quotes are doubled, so SMILES
with commas, quotes, '|' suffixes or stereo slashes survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.functions.keys import parse_key

_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _nullify_empty(df: DataFrame, cols) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def read_delimited(spark: SparkSession, path: str, sep: str, keep_empty: bool = False) -> DataFrame:
    """All columns as text, names from the header.

    By default empty text is null (the vendor files' convention).  With
    ``keep_empty`` a quoted empty field reads back as an empty string and only
    an unquoted empty field is null, matching :func:`write_delimited` with
    ``keep_empty``.
    """
    df = spark.read.options(**_TEXT_OPTIONS).csv(path, sep=sep, header=True, inferSchema=False)
    return df if keep_empty else _nullify_empty(df, df.columns)


def scan_listing(spark: SparkSession, path: str) -> DataFrame:
    """The vendor's tab-separated listing (bz2 or plain): ``id, smiles`` by header name."""
    return read_delimited(spark, path, "\t").select("id", "smiles")


def write_delimited(df: DataFrame, path: str, sep: str, compression: str | None,
                    single_file: bool = False, keep_empty: bool = False) -> None:
    """Write columns with a header, overwriting ``path``.

    ``single_file`` merges the (already ordered) partitions into one part
    without a shuffle, for consumers that expect one file.  ``keep_empty``
    writes empty strings as a quoted empty field so they stay distinct from
    nulls.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_TEXT_OPTIONS)
    if not keep_empty:
        writer = writer.option("emptyValue", "")
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path, sep=sep, header=True)


def write_numbered_csv(numbered: DataFrame, path: str, single_file: bool = False) -> None:
    """The numbered catalog as gzip CSV with header ``db_index,id,smiles``."""
    write_delimited(numbered.select("db_index", "id", "smiles"), path, ",", "gzip", single_file)


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Numbered catalog back from CSV; db_index as long (null if not an integer)."""
    df = read_delimited(spark, path, ",")
    return df.select(parse_key("db_index").alias("db_index"), "id", "smiles")
