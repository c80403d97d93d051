"""Typed scans of the ledger tables.

Every table has a fixed positional schema (``ledgerlens.model``).  Parquet
tables are read by column name and cast to that schema, so the scan keeps
column pruning and filter pushdown.  Headerless tab-separated exports are read
with the same schema in PERMISSIVE mode by default: a field that does not parse
becomes null, blank lines are skipped and extra trailing fields are ignored;
``mode="FAILFAST"`` makes a bad field an error instead.

A ledger is named by its folder, which holds ``<table>.parquet``, or by a mapping
from each table's name to its own path.  Paths ending in ``.parquet`` are Parquet;
any other path is text, unless the mapping gives a (path, format) pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlens.model import (
    ADDRESS_USERS,
    EDGES,
    TABLE_SCHEMAS,
    Ledger,
)


LedgerSource = str | Mapping[str, str | tuple[str, str]]

# Stands for fields without any text while a file is read; no export holds it.
NULL_MARKER = "\x00"


# A text keeps to one line of an export: each line break, and this mark itself, is
# written as the mark and a letter.  Exports without the mark are read as they are.
LINE_MARK = "\x01"
ONE_LINE = {"\n": "n", "\r": "r", LINE_MARK: "m"}


def on_one_line(text: Column) -> Column:
    """The text with its line breaks written out."""
    written = text
    for character, letter in reversed(ONE_LINE.items()):
        written = F.replace(written, F.lit(character), F.lit(LINE_MARK + letter))
    return F.when(text.rlike("[\n\r\x01]"), written).otherwise(text)


def with_line_breaks(text: Column) -> Column:
    """The text that ``on_one_line`` was given."""
    read = text
    for character, letter in ONE_LINE.items():
        read = F.replace(read, F.lit(LINE_MARK + letter), F.lit(character))
    return F.when(F.contains(text, F.lit(LINE_MARK)), read).otherwise(text)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_tsv(
    spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read headerless tab-separated text with a fixed positional schema.

    Timestamps use Spark's lenient default parsing: ISO text with a 'T' or a
    space, fractions up to microseconds, an optional zone (session zone else).
    """
    rows = spark.read.csv(
        path, schema=schema, sep="\t", header=False, mode=mode, nullValue=NULL_MARKER
    )
    texts = [field.name for field in schema.fields if isinstance(field.dataType, StringType)]
    return rows.withColumns({name: with_line_breaks(F.col(name)) for name in texts}) if texts else rows


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read one table as Parquet or headerless TSV with a fixed schema."""
    fmt = fmt or ("parquet" if _is_parquet(path) else "tsv")
    if fmt == "parquet":
        frame = spark.read.parquet(path)
        return frame.select(
            [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields]
        )
    if fmt == "tsv":
        return read_tsv(spark, path, schema, mode)
    raise ValueError(f"unknown table format {fmt!r}")


def scan_tx_inputs(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["tx_inputs"], **options)


def scan_tx_outputs(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["tx_outputs"], **options)


def scan_tx_headers(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["tx_headers"], **options)


def scan_tx_hashes(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["tx_hashes"], **options)


def scan_addresses(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["addresses"], **options)


def scan_blocks(spark: SparkSession, path: str, **options) -> DataFrame:
    return scan_table(spark, path, TABLE_SCHEMAS["blocks"], **options)


def scan_edges(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read an edge list written by the edge-construction job."""
    return read_tsv(spark, path, EDGES, mode)


def scan_address_users(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read an address-to-user mapping written by the clustering job."""
    return read_tsv(spark, path, ADDRESS_USERS, mode)


def table_file(source: LedgerSource, name: str, fmt: str = "parquet") -> tuple[str, str | None]:
    """Path of one table and its format, None where the path tells it."""
    if isinstance(source, str):
        return f"{source.rstrip('/')}/{name}.{fmt}", fmt
    if name not in source:
        raise KeyError(f"no path given for table {name!r}")
    entry = source[name]
    return (entry, None) if isinstance(entry, str) else (entry[0], entry[1])


def table_path(source: LedgerSource, name: str) -> str:
    return table_file(source, name)[0]


def load_ledger(
    spark: SparkSession, source: LedgerSource, fmt: str = "parquet", mode: str = "PERMISSIVE"
) -> Ledger:
    """The ledger at ``source``; ``fmt`` is the format of a folder's tables.  Loaded lazily."""

    def loader(name: str) -> DataFrame:
        path, table_format = table_file(source, name, fmt)
        return scan_table(spark, path, TABLE_SCHEMAS[name], table_format, mode)

    return Ledger(loader=loader)
