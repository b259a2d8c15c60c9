"""Tab-separated dumps with a header line, read with declared schemas.

The dumps use no quoting: a text field may begin with a double quote that
never closes. Quoting is therefore switched off, so such a field and the
fields after it load intact. The header is checked against the declared
schema, so a file whose columns differ fails instead of loading by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.functions.aggregates import row_digest
from filingframe.schemas import RAW_TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A folder of tab-separated files with headers as one table.

    With a schema, every file's header must name the schema's columns in
    order; without one, types are inferred (an extra pass over the data).
    """
    reader = (spark.read.option("sep", "\t").option("header", True)
              .option("quote", "").option("escape", "")
              .option("nullValue", "").option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a table as tab-separated text with a header, no quoting, empty for NULL."""
    (df.write.mode(mode).option("sep", "\t").option("header", True)
     .option("quote", "").option("escapeQuotes", False).option("nullValue", "")
     .option("emptyValue", "").option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _counted(saved: DataFrame, name: str) -> DataFrame:
    """Rows and distinct whole rows; as many tasks tell rows apart as read the table, by digest."""
    rows = saved.select(row_digest(saved.columns).alias("digest"))
    return rows.repartition(rows.rdd.getNumPartitions(), "digest").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("digest").alias("distinct_rows"))


def convert_tsv_folders(spark: SparkSession, src_root: str, dst_root: str,
                        schemas: Mapping[str, T.StructType] = RAW_TABLES,
                        mode: str = "errorifexists") -> DataFrame:
    """Load ``<src_root>/<table>/`` for each table, save it as Parquet, and count it.

    Returns one row per table with rows loaded and distinct whole rows,
    counted from the saved Parquet copy.
    """
    parts = []
    for name, schema in schemas.items():
        out = f"{dst_root.rstrip('/')}/{name}"
        scan_tsv(spark, f"{src_root.rstrip('/')}/{name}", schema).write.mode(mode).parquet(out)
        parts.append(_counted(spark.read.parquet(out), name))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
