"""Dense ranking over a whole table without a single-partition window.

``dense_rank() over (order by v desc)`` on a whole table runs in one task.
The dense rank of a value is its position among the distinct values, so the
distinct values are numbered with the range-partitioned numbering of
:mod:`tillroll.operators.keys` and joined back.  Null values rank last and
share one rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import number_rows


def dense_rank_desc(df: DataFrame, value: str, rank: str, lazy: bool = False) -> DataFrame:
    """Append ``rank``: dense rank of ``value`` descending, nulls last sharing a rank.

    Numbering large tables runs jobs at once.  With ``lazy`` it does not, and one task numbers
    the distinct values, which suits a value per member of a dimension.
    """
    distinct = df.select(F.col(value).alias("_v")).distinct()
    order = F.col("_v").desc_nulls_last()
    numbered = distinct.withColumn(rank, F.row_number().over(Window.orderBy(order))) if lazy else number_rows(distinct, [order], rank)
    return df.join(numbered, df[value].eqNullSafe(numbered["_v"]), "left").drop("_v")
