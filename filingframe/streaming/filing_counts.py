"""Running filing and company counts per delivery batch and form.

One streaming aggregation over two branches of the same stream: every filing
row counts towards ``filings``, and the rows that survive a streaming
de-duplication on (batch, form, cik) count towards ``companies``. Both
states are keyed and partitioned by Spark's state store, and counts only
grow. Each epoch's complete result is saved as a committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.plans.store import VersionedTable
from filingframe.schemas import SUB
from filingframe.session import stream_token


def filing_counts(filings: DataFrame) -> DataFrame:
    """The streaming aggregation: filings and distinct companies per batch and form."""
    every = filings.select("batch", "form", F.lit(1).alias("f"), F.lit(0).alias("c"))
    firsts = (filings.dropDuplicates(["batch", "form", "cik"])
              .select("batch", "form", F.lit(0).alias("f"), F.lit(1).alias("c")))
    return (every.unionByName(firsts).groupBy("batch", "form")
            .agg(F.sum("f").cast("bigint").alias("filings"),
                 F.sum("c").cast("bigint").alias("companies")))


def start_filing_counts(spark: SparkSession, landing: str, result_root: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True):
    """Start the counting stream over filing headers landing in a folder."""
    filings = (spark.readStream.schema(SUB).option("maxFilesPerTrigger", files_per_trigger)
               .parquet(landing))
    table = VersionedTable(spark, result_root)

    def save(batch: DataFrame, epoch_id: int) -> None:
        # A replayed epoch must run even if its result is saved: running it saves the counts' state.
        if not table.commit(stream_token(spark, checkpoint, epoch_id), lambda _: batch):
            batch.write.format("noop").mode("overwrite").save()

    writer = (filing_counts(filings).writeStream.outputMode("complete").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, result_root: str) -> DataFrame:
    return VersionedTable(spark, result_root).read()
