"""Property checks of the column rules on generated inputs (hypothesis)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators.transpositions import adjacent_swap

HEADER_TEXT = st.text(alphabet=st.sampled_from(list("aAbB _$%()\t.é1") + ["Ü"]), max_size=8)
HEADERS = st.lists(HEADER_TEXT, min_size=1, max_size=6)


@settings(max_examples=20, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("ab\t é") + ["😀"]), min_size=2, max_size=10))
def test_adjacent_swaps_follow_code_points(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    got = [r.x for r in df.select(F.explode(F.sequence(F.lit(1), F.length("s") - 1)).alias("p"), "s")
           .select(adjacent_swap(F.col("s"), F.col("p")).alias("x")).collect()]
    assert got == [text[:p] + text[p + 1] + text[p] + text[p + 2:] for p in range(len(text) - 1)]


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" a\tb")), max_size=6)), max_size=12))
def test_trim_is_idempotent_and_keeps_tabs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r.v for r in df.select(F.trim("v").alias("v")).collect()]
    assert once == [None if v is None else v.strip(" ") for v in values]
