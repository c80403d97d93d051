"""Sinks: headerless TSV tables and metric-line reports.

Writers keep Spark's default ``errorifexists`` mode, so writing to a path that
already exists fails and leaves that path untouched; nothing is ever appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerlens.session import new_path
from ledgerlens.sources.ledger import on_one_line, read_tsv

REPORT_LINES = StructType(
    [StructField("metric", StringType(), True), StructField("value", StringType(), True)]
)


def from_one_task(df: DataFrame) -> DataFrame:
    """``df``, stored under the shared folder and read back by a single task."""
    spark = df.sparkSession
    stored = new_path(spark, "one-file")
    df.write.parquet(stored, compression="zstd")
    return spark.read.schema(df.schema).parquet(stored).coalesce(1)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headerless tab-separated part files at a new path.

    Nulls are written as empty fields and read back as null; an empty text is
    quoted, white space is kept and line breaks are written out, so texts come
    back as they were and files can still be split between tasks.  With
    ``single_file`` the rows pass through one writer task so that the folder
    holds exactly one data file.  All tasks first store them in compressed columns,
    which are much less to read for that task than shuffled rows.
    """
    texts = [field.name for field in df.schema.fields if isinstance(field.dataType, StringType)]
    df = df.withColumns({name: on_one_line(F.col(name)) for name in texts}) if texts else df
    out = from_one_task(df) if single_file else df
    out.write.mode("errorifexists").csv(
        path,
        sep="\t",
        header=False,
        nullValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def round_trip_tsv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as TSV at a new path and return the rows read back."""
    write_tsv(df, path, single_file=single_file)
    return read_tsv(df.sparkSession, path, df.schema)


def report_lines(report: DataFrame) -> DataFrame:
    """One (metric, value) text line per column of a one-row report."""
    columns = report.columns
    stacked = report.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("string").alias("value"))
                    for name in columns
                ]
            )
        ).alias("line")
    )
    return stacked.select("line.metric", "line.value")


def write_report(report: DataFrame, path: str) -> None:
    """Store a one-row report as metric lines in one file at a new path."""
    write_tsv(report_lines(report).repartition(1), path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Metric lines of a stored report, values as numbers (null where empty or text)."""
    lines = read_tsv(spark, path, REPORT_LINES)
    return lines.select("metric", F.col("value").try_cast(DoubleType()).alias("value"))


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored report read back as one typed row with the given columns."""
    lines = read_tsv(spark, path, REPORT_LINES)
    row = lines.agg(
        *[
            F.max(F.when(F.col("metric") == field.name, F.col("value"))).alias(field.name)
            for field in schema.fields
        ]
    )
    return row.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields]
    )
