"""Writers of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``. By default an existing table there is an error;
    a caller that means to replace its own earlier output passes
    ``mode="overwrite"``.

    CSV output gets a header row, leaves missing values empty and keeps
    surrounding whitespace of text (Spark trims it by default). Parquet is
    the format to use at scale: columnar, typed and splittable.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        (writer.option("header", True).option("emptyValue", "").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    else:
        writer.format(fmt).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.format(fmt).load(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     columns: list[str] | None = None, **kwargs) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the table as stored."""
    write_table(df, path, **kwargs)
    out = read_table(spark, path, kwargs.get("fmt", "parquet"))
    return out.select(*(columns or df.columns))
