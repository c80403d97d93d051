"""Small helpers shared by the tests."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import TABLE_SCHEMAS, Ledger


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def bag(records) -> list:
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def ledger_of(spark: SparkSession, **rows) -> Ledger:
    """A ledger of in-memory tables; missing tables are empty."""
    frames = {name: table(spark, name, rows.get(name, [])) for name in TABLE_SCHEMAS}
    return Ledger.of(**frames)
