"""Read and write Parquet tables, each stored in a data folder as ``<name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.cleaning import cast_columns
from epitally.sources.schemas import TABLE_SCHEMAS, CsvLayout
from epitally.storage import join_path, first_data_file


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Check whether the location, or the first data file in it, has a ``.parquet`` extension."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    return (first_data_file(spark, location) or "").endswith(".parquet")


def cast_to_layout(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast externally written data to the layout's types, e.g. when counts are stored as strings."""
    actual_types = dict(df.dtypes)
    target_types = {
        field.name: field.kind.sql_type
        for field in layout
        if field.name in actual_types
    }
    return cast_columns(
        df,
        {
            name: dtype
            for name, dtype in target_types.items()
            if actual_types[name] != dtype
        },
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
