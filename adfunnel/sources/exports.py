"""Exports that are fully overwritten on each run.

Each export is written to a subdirectory with a fixed name, so the rest of the output directory is left untouched.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adfunnel.files import Location


def _resolve_export_path(df: DataFrame, output_dir: str, name: str) -> str:
    """Return the export path, raising ``FileExistsError`` if it contains anything other than Spark output."""
    export_dir = Location(df.sparkSession, output_dir) / name
    unexpected = [
        entry
        for entry in export_dir.names()
        if not entry.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"{export_dir.path} holds {unexpected[0]}, which is not part of an earlier export"
        )
    return export_dir.path


def export_parquet(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir/name`` and read it back."""
    path = _resolve_export_path(df, output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_lines(lines: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a single text column to ``output_dir/name``, one line per row, and read it back."""
    path = _resolve_export_path(lines, output_dir, name)
    (column,) = lines.columns
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).select(col("value").alias(column))
