"""Mix document sources to target shares of words.

Each source gets a word budget from its weight. A budget larger than the source is filled with whole
passes over it (epochs) first; the rest is a weighted sample without replacement: every document draws
an exponential key divided by its quality weight (Efraimidis-Spirakis), and documents are taken from the smallest
key on while their words fit the budget. One that doesn't fit is left out, and later ones are taken.

Texts are never shuffled or sorted. Keys are counted in narrow ranges, the budget's end is located in
one range per source, and only that range is sorted; what comes out is one cut-off per source, which
every document can be compared with where it lies. A source holding most of the corpus is therefore no
slower than any other. Keys come from a hash of the document, so reruns choose alike.

Defined results for odd input: null and blank texts have size zero; a null source is a source of its
own, ordered last; texts of any length count whole; rows that are equal in id and text tie and are
taken or left together; an empty table gives an empty mix; further columns pass through unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.llm.texts import WORD, boxed
from tidemark.sources.tables import read_table

#: Weights of the sources in name order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: No source is used more often than this.
MAX_EPOCHS = 3
#: Documents in one key range, at most about so many.
RANGE_ROWS = 4096


def quality_weight(text: Column) -> Column:
    """Share of a text that is not markup or symbol noise, from 0.1 to 1."""
    noise = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\\^~_=]"))
    return F.greatest(F.lit(0.1), 1.0 - F.coalesce(F.try_divide(noise, F.length(text)), F.lit(0.0)))


def drawn(documents: DataFrame, text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """``row``, ``source``, ``size`` in words and the exponential ``key`` (with ``tie`` to order equal keys)."""
    content = F.coalesce(F.col("row")[text], F.lit(""))
    tie = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row")[text])
    uniform = (F.shiftrightunsigned("tie", 11) + 0.5) * F.lit(2.0 ** -53)
    return (boxed(documents)
            .withColumns({"source": F.col("row")[source], "size": F.regexp_count(content, F.lit(WORD)).cast("long"), "tie": tie})
            .withColumn("key", -F.log(uniform) / quality_weight(content)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``: the words each source gives to a mix as large as the corpus.

    Targets are ``level * weight``, but at most ``max_epochs`` times the source. The level follows from
    ordering the sources by how soon they reach that limit: at the first source that stays below it,
    what the limited ones leave over is shared by the remaining weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    soonest = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("limited", F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.col("limited")) / F.col("open_weight"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def key_range() -> Column:
    """The range that a document's key falls in, for rows with their source's number of ``documents``.

    Ranges are evenly wide in the logarithm of the key. No range then holds more than about ``RANGE_ROWS`` documents,
    whatever their quality weights. A source with no more documents than that has a single range.
    """
    n_ranges = F.col("documents") / F.lit(float(RANGE_ROWS))
    return F.when(n_ranges <= 1, 0).otherwise(F.floor(F.log("key") * n_ranges / F.lit(math.e))).cast("long")


def cut_offs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs``, the words left for a partial pass (``rest``) and where that pass ends.

    It takes all documents before the first one ``left_out`` in ``last_range`` and those of this range that still fit
    ``later``. Documents larger than the rest take no part.
    """
    budgets = (targets
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    fitting = (_by_source(budgets.select("source", "documents", "rest"), keys).where(F.col("size") <= F.col("rest"))
               .select("source", "rest", "size", "key", "tie", key_range().alias("key_range")))
    along = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    last = (fitting.groupBy("source", "rest", "key_range").agg(F.sum("size").alias("range_size"))
            .withColumn("before", F.coalesce(F.sum("range_size").over(along), F.lit(0)))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
            .select("source", F.col("key_range").alias("last_range"), (F.col("rest") - F.col("before")).alias("room")))
    offered = (_by_source(last, fitting.select("source", "key_range", "size", "key", "tie")).where((F.col("key_range") == F.col("last_range")) & (F.col("size") > 0))
               .groupBy("source", "last_range", "room", "key", "tie").agg(F.sum("size").alias("size"))
               .groupBy("source", "last_range", "room").agg(F.array_sort(F.collect_list(F.struct("key", "tie", "size"))).alias("offered")))
    # Up to the first document that doesn't fit all are taken, so only the few taken after it are listed.
    state = lambda room, left_out, later: F.struct(room.alias("room"), left_out.alias("left_out"), later.alias("later"))
    nothing = state(F.col("room"), F.lit(None).cast("struct<key: double, tie: long>"), F.array().cast("array<long>"))
    take = lambda taken, document: F.when(document["size"] > taken["room"], state(
        taken["room"], F.coalesce(taken["left_out"], F.struct(document["key"].alias("key"), document["tie"].alias("tie"))), taken["later"])).otherwise(state(
            taken["room"] - document["size"], taken["left_out"],
            F.when(taken["left_out"].isNull(), taken["later"]).otherwise(F.array_append(taken["later"], document["tie"]))))
    chosen = offered.select("source", "last_range", F.aggregate("offered", nothing, take).alias("end")).select("source", "last_range", "end.left_out", "end.later")
    return _by_source(budgets, chosen, "left")


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mixed(documents: DataFrame, text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS,
          max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Every document as ``row`` with ``size``, ``source_size``, ``target`` and how many ``times`` the mix takes it."""
    settings.checkpoint_root(documents.sparkSession)
    all_drawn = drawn(documents, text, source, seed)
    keys = all_drawn.select("source", "size", "key", "tie").checkpoint()
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ends = cut_offs(keys, _by_source(source_targets(sizes.drop("documents"), weights, max_epochs), sizes.drop("source_size"))).checkpoint()
    before_end = F.col("left_out").isNull() | (F.struct("key", "tie") < F.col("left_out")) | F.array_contains("later", F.col("tie"))
    in_rest = (F.col("size") == 0) | (F.col("size") <= F.col("rest")) & (
        F.col("last_range").isNull() | (key_range() < F.col("last_range")) | (key_range() == F.col("last_range")) & before_end)
    return (_by_source(all_drawn, ends)
            .select("row", "size", "source_size", "target",
                    F.least(F.col("epochs") + F.coalesce(in_rest, F.lit(False)).cast("int"), F.lit(max_epochs)).alias("times")))


def mix(documents: DataFrame, text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with all columns as they came."""
    taken = mixed(documents, text, source, weights, max_epochs, seed).where(F.col("times") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix as large as the corpus."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
