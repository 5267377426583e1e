"""Name the typed tables for ad-hoc SQL and describe them.

``register_views`` makes ``posts``, ``passengers``, ``medals`` and ``tweets``
queryable with ``spark.sql``; ``view_schemas`` reports each view's columns
in table order with their Spark SQL type names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIEW_ORDER = ("posts", "passengers", "medals", "tweets")
_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("view", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def register_views(spark: SparkSession, **tables: DataFrame) -> list[str]:
    """Register each keyword argument as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def view_schemas(spark: SparkSession, names: tuple[str, ...] = VIEW_ORDER) -> DataFrame:
    """One row per view and column: ``view, position, column_name, data_type``.

    This describes the catalog, not the data: its size is the number of
    columns, whatever the tables hold.
    """
    rows = []
    for name in names:
        for pos, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, _REPORT_SCHEMA)
