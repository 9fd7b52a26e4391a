"""Removing single rows from a table whose keys may repeat or be NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import fresh_name
from starmart.storage import save


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows saved with a number of their own, and the new column's name.

    The numbers are written with the rows, so every later pass sees the same
    ones, also after an executor is lost.
    """
    name = fresh_name(docs, "row_number")
    return save(docs.withColumn(name, F.monotonically_increasing_id())), name


def without_rows(docs: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers ``dropped`` lists under the same name."""
    return docs.join(save(dropped.select(number)), number, "left_anti").drop(number)
