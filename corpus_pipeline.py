"""From raw documents to packed token sequences, in four stages.

Each stage takes all documents that the one before it kept.  ``run`` stores every
stage's rows in the shared folder before the next one starts, so a lost executor
costs at most the work of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import stored, table
from ledgerlens.llm.language_id import keep_identified
from ledgerlens.llm.near_duplicates import keep_one_of_each
from ledgerlens.llm.token_packing import pack_documents
from ledgerlens.llm.toxicity import drop_toxic


def pack_kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_identified),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
