"""Read and write the Parquet tables used as job inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablewash.sources.filesystem import count_entries, exists, is_folder, literal_glob


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``. It may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from ``data_dir``."""
    return spark.read.parquet(literal_glob(table_path(data_dir, name)))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer without dictionary encoding for doubles: measurements rarely repeat, and this halves write time."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_cols}
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *folders: str
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(*map(literal_glob, folders))


def check_replaceable(spark: SparkSession, folder: str, extension: str) -> None:
    """Raise ``FileExistsError`` if the output path contains anything but previous output in the same format.

    Spark's overwrite mode deletes everything at the target, so this guards against data loss from a wrong path.
    """
    if not exists(spark, folder):
        return
    if not is_folder(spark, folder):
        raise FileExistsError(f"{folder} is a file; output is written to a folder")
    if count_entries(spark, folder) != count_entries(
        spark, folder, f"part-*.{extension}*"
    ):
        raise FileExistsError(
            f"{folder} holds files that are not earlier {extension} output"
        )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    check_replaceable(df.sparkSession, folder, "parquet")
    parquet_writer(df).mode("overwrite").save(folder)
    return read_parquet(df.sparkSession, df.schema, folder)
