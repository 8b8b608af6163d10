"""Numbers for the rows of a table, by which one of several equal rows can be told."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.sources.sinks import materialize


def numbered(table: DataFrame) -> tuple[DataFrame, str]:
    """The table with a number of its own for each row, written so that the numbers stay, and the new column's name."""
    taken, name = {column.lower() for column in table.columns}, "row_number"
    while name in taken:
        name = f"_{name}"
    return materialize(table.withColumn(name, F.monotonically_increasing_id()), "numbered_rows"), name
