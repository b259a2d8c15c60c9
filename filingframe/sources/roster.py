"""The index-membership roster, delivered as comma-separated text.

The file's header is ``CIK,Name,Start Date,End Date``. Spaced names are
awkward in Spark and ``CIK`` clashes with the filings' ``cik`` in a
case-insensitive session, so columns are renamed on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filingframe.operators.membership import parse_roster

ROSTER_FILE_SCHEMA = T.StructType([
    T.StructField("CIK", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Start Date", T.StringType()),
    T.StructField("End Date", T.StringType()),
])
RENAMES = {"CIK": "cik", "Name": "member_name", "Start Date": "start_text", "End Date": "end_text"}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Comma-separated text with a header; declared types if given, else inferred."""
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster as ``cik, member_name, start_text, end_text``.

    Names are quoted where they hold commas or quotes, a quote inside written
    twice; an empty field is NULL. Names keep their exact text.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("nullValue", "").option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", False)
          .schema(ROSTER_FILE_SCHEMA).csv(path))
    for old, new in RENAMES.items():
        df = df.withColumnRenamed(old, new)
    return df


def write_roster_csv(roster: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a roster as one comma-separated file with the spaced header."""
    out = roster.select(*[roster[new].alias(old) for old, new in RENAMES.items()])
    (out.coalesce(1).write.mode(mode).option("header", True).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def load_roster(spark: SparkSession, path: str, out_path: str,
                mode: str = "overwrite") -> DataFrame:
    """Read the roster text, parse its dates, save it, and return the saved table."""
    parsed = parse_roster(scan_roster_csv(spark, path)).select(
        "cik", "member_name", "start_date", "end_date")
    parsed.write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)
