"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.plans.workspace import fresh_path
from boardlens.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: White space as every operator here understands it, for use inside ``[...]``.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The rows no longer depend on the steps before, so a lost executor costs a
    reread and not a recomputation, and everything derived from them agrees.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
