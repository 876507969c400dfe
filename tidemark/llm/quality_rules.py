"""Rule-based quality filter for web text.

``RULES`` is a table of bounds on simple ratios. ``verdict`` compiles it into one boolean
expression, so the filter is a plain projection inside the scan: no shuffle, no user function, and a
new rule is a new line in the table.

Defined results for odd input: a null or blank text has no words and fails the length rule; a text
of any length is measured whole; repeated rows and tied values are judged one by one, each like the
other; an empty table stays empty; further columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import boxed, words
from tidemark.sources.tables import read_table

MIN_WORDS = 20
#: A text fails when more than this percentage of its words lies in word sequences it repeats.
MAX_REPEATED_PERCENT = 30
#: Length of the repeated word sequences.
WINDOW = 8

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of the corpus languages: English, German, French, Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "in", "ist", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "es", "los", "las", "no", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= measure <= high``."""

    measure: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("n_words", low=MIN_WORDS),
    Rule("chars_per_word", low=2.0, high=20.0),
    Rule("symbols_per_word", high=0.10),
    Rule("exclamations_per_word", high=0.50),
    Rule("stop_words_per_word", low=0.02),
    Rule("repeated_lines_per_line", high=0.50),
)


def _bound(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def repeated_words(words: str) -> str:
    """SQL for the number of words that lie in a window of words found at least twice.

    Windows are compared by 64-bit hashes, and only texts that repeat one go on to locate the repeats.
    """
    window = ", ".join(f"get(hashes, i + {k})" for k in range(WINDOW))
    starts = ("sort_array(transform(filter(sorted, (x, k) -> x.h <=> get(sorted, k - 1).h or x.h <=> get(sorted, k + 1).h),"
              " x -> x.i))")
    covered = (f"aggregate({starts}, struct(-{WINDOW} as last, 0L as covered), (seen, start) -> struct(start as last,"
               f" seen.covered + least({WINDOW}, start - seen.last) as covered), seen -> seen.covered)")
    located = _bound("sorted", "sort_array(transform(windows, (h, i) -> struct(h, i)))", covered)
    counted = f"if(size(array_distinct(windows)) = size(windows), 0L, {located})"
    windows = _bound("windows", f"transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({window}))", counted)
    hashed = _bound("hashes", f"transform({words}, word -> xxhash64(word))", windows)
    return f"if(size({words}) < {WINDOW}, 0L, {hashed})"


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document) and the counts that the rules are made of."""
    return (
        boxed(documents)
        .withColumn("_text", F.coalesce(F.col("row")[text], F.lit("")))
        .withColumn("_words", words(F.col("_text")))
        .withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "row",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count("_text", F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(F.filter("_words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size("_lines").cast("long").alias("n_text_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.expr(repeated_words("_words")).alias("n_repeat_words"),
        )
    )


def base_failed() -> Column:
    """Too short, or too much of the text is word sequences that it repeats."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one expression over the columns of ``measured``: true if all rules hold."""
    per_word = {
        "chars_per_word": "word_chars", "symbols_per_word": "n_symbols",
        "exclamations_per_word": "n_exclamations",
    }
    measures = {name: F.coalesce(F.try_divide(count, "n_words"), F.lit(0.0)) for name, count in per_word.items()}
    measures["n_words"] = F.col("n_words")
    # One stop word for free: a short text may have none by chance.
    measures["stop_words_per_word"] = F.coalesce(F.try_divide(F.col("n_stop_words") + 1, "n_words"), F.lit(0.0))
    measures["repeated_lines_per_line"] = F.coalesce(F.try_divide("n_dup_lines", "n_text_lines"), F.lit(0.0))
    keep = ~base_failed()
    for rule in rules:
        keep = keep & measures[rule.measure].between(rule.low, rule.high)
    return keep


def keep_good(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns as they came."""
    # Spark would repeat the counting for every rule in a filter that it pushes down; a column that is
    # only known at run time keeps the filter above the counts.
    counted = measured(documents, text).withColumn("_number", F.monotonically_increasing_id())
    return counted.where(verdict(rules) & (F.col("_number") >= 0)).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return measured(read_table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", base_failed().alias("base_failed"), verdict().alias("kept"))
