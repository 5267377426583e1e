"""Where results go: written tables, or a console preview when no path is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` with one task per partition, never through the Spark driver."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_report(df: DataFrame, path: str | None = None, fmt: str = "parquet", preview: int = 20) -> str | None:
    """Write a result to ``path``; with no path, print its first ``preview`` rows."""
    if path is None:
        df.show(preview, truncate=False)
        return None
    return write_table(df, path, fmt)
