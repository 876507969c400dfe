"""Write a corpus as randomly ordered shards of equal row counts.

A two-pass external shuffle. The first pass scatters rows over buckets by a seeded hash of the whole
document, so each bucket is a uniform sample small enough for memory, however often one text, id or
source repeats. The second pass shuffles each bucket (Fisher-Yates) and lays the buckets end to end;
rows then go to the shards in turn, so shard sizes differ by at most one row.

The place of a bucket is the number of rows before it: those of earlier runs of ``2 ** RUN_BITS`` buckets, and those of
earlier buckets in its own run. So no task numbers all buckets, and their places are joined like any table.

Defined results for odd input: a null text is an empty one; a text of any length stays whole; repeated
rows are separate rows with places of their own; an empty table gives no rows; further columns pass
through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import boxed
from tidemark.sources.tables import read_table

N_SHARDS = 8
BUCKET_BYTES = 8 << 20
#: Buckets that one task shuffles on average.
TASK_BUCKETS = 16
#: Buckets are counted up in runs of two to the power of this.
RUN_BITS = 12


def sharded(documents: DataFrame, n_shards: int = N_SHARDS, text: str = "text", seed: int = 0) -> DataFrame:
    """Every document as ``row`` with its ``shard`` and its ``slot`` there, counted from 0."""
    n_bytes = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = n_bytes // BUCKET_BYTES + 1
    content = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row")[text])
    # Spark takes pmod for nullable and would add null filters that keep it from reusing the counts.
    bucket = F.coalesce(F.pmod(content, F.lit(n_buckets)), F.lit(0))
    rows = boxed(documents).select("row", bucket.alias("bucket"), content.alias("order"))

    counts = rows.groupBy("bucket").count().withColumn("run", F.shiftright("bucket", RUN_BITS))
    earlier = lambda window: F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = counts.groupBy("run").agg(F.sum("count").alias("count")).select("run", earlier(Window.orderBy("run")).alias("before"))
    in_run = earlier(Window.partitionBy("run").orderBy("bucket"))
    starts = counts.withColumn("within", in_run).join(runs, "run").select("bucket", (F.col("before") + F.col("within")).alias("first"))

    by_order = "(a, b) -> CASE WHEN a.order < b.order THEN -1 WHEN a.order > b.order THEN 1 ELSE 0 END"
    n_tasks = max(n_buckets // TASK_BUCKETS, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shuffled = (rows.repartition(n_tasks, "bucket")
                .groupBy("bucket").agg(F.collect_list(F.struct("order", "row")).alias("rows"))
                .withColumn("rows", F.shuffle(F.expr(f"array_sort(rows, {by_order})"), F.lit(seed))))
    return (shuffled.join(starts, "bucket")
            .select("first", F.posexplode("rows").alias("at", "item"))
            .withColumn("place", F.col("first") + F.col("at"))
            .select("item.row", F.pmod("place", F.lit(n_shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / n_shards).alias("slot")))


def write_shards(documents: DataFrame, folder: str, n_shards: int = N_SHARDS, text: str = "text", seed: int = 0) -> None:
    """Write the shards as Parquet below ``folder``, one subfolder ``shard=<n>`` each; ``slot`` gives the order."""
    (sharded(documents, n_shards, text, seed).select("row.*", "shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in eight shards of equal row counts."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return sharded(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
