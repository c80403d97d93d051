"""Schemas of the ledger tables and of the tables the jobs derive.

Column order is the positional order of the headerless text exports.  Ids are
64-bit, positions and per-transaction counts 32-bit, amounts 64-bit integer
base units; no floating point is used before a final ratio.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sentinel address of outputs whose script names no standard address.  It is
# an ordinary key in address statistics but never links addresses into users.
UNKNOWN_ADDRESS = -1


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TX_INPUTS = _schema(
    ("tx_id", LongType()),
    ("input_seq", IntegerType()),
    ("prev_tx_id", LongType()),
    ("prev_output_seq", IntegerType()),
    ("addr_id", LongType()),
    ("amount", LongType()),
)
TX_OUTPUTS = _schema(
    ("tx_id", LongType()),
    ("output_seq", IntegerType()),
    ("addr_id", LongType()),
    ("amount", LongType()),
)
TX_HEADERS = _schema(
    ("tx_id", LongType()),
    ("block_id", LongType()),
    ("n_inputs", IntegerType()),
    ("n_outputs", IntegerType()),
)
TX_HASHES = _schema(("tx_id", LongType()), ("tx_hash", StringType()))
ADDRESSES = _schema(("addr_id", LongType()), ("addr_hash", StringType()))
BLOCKS = _schema(
    ("block_id", LongType()),
    ("block_hash", StringType()),
    ("block_time", TimestampType()),
    ("n_tx", IntegerType()),
)
EDGES = _schema(("src", LongType()), ("dst", LongType()), ("tx_id", LongType()))
ADDRESS_USERS = _schema(("addr_id", LongType()), ("user_id", LongType()))
MEMBERS = _schema(
    ("tx_id", LongType()),
    ("side", IntegerType()),
    ("seq", IntegerType()),
    ("addr_id", LongType()),
)

TABLE_SCHEMAS = {
    "tx_inputs": TX_INPUTS,
    "tx_outputs": TX_OUTPUTS,
    "tx_headers": TX_HEADERS,
    "tx_hashes": TX_HASHES,
    "addresses": ADDRESSES,
    "blocks": BLOCKS,
}

# Member sides: inputs (joint control) sort before the single output (serial control).
SIDE_INPUT = 0
SIDE_OUTPUT = 1


@dataclass
class Ledger:
    """The six base tables.  Tables are loaded on first use through ``loader``."""

    loader: object = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.loader is None:
                raise KeyError(f"ledger has no table {name!r}")
            self.frames[name] = self.loader(name)
        return self.frames[name]

    @property
    def tx_inputs(self) -> DataFrame:
        return self.table("tx_inputs")

    @property
    def tx_outputs(self) -> DataFrame:
        return self.table("tx_outputs")

    @property
    def tx_headers(self) -> DataFrame:
        return self.table("tx_headers")

    @property
    def tx_hashes(self) -> DataFrame:
        return self.table("tx_hashes")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @classmethod
    def of(cls, **frames: DataFrame) -> "Ledger":
        """A ledger over DataFrames already in hand (tests, derived batches)."""
        return cls(loader=None, frames=dict(frames))
