from pyspark.sql import functions as F

from tidemark.operators.ranking import with_global_position


def test_global_positions_move_rows_once(spark, written):
    # made-up rows: nulls come first, equal values in order of their key
    values = [None if k % 11 == 0 else k * 37 % 10 for k in range(300)]
    rows = spark.createDataFrame(list(enumerate(values)), "key long, value long").repartition(7)
    got = {r.key: r.position for r in with_global_position(rows, [F.asc("value"), F.asc("key")], partitions=5).collect()}
    in_order = sorted(range(300), key=lambda k: (values[k] is not None, values[k] or 0, k))
    assert got == {k: place for place, k in enumerate(in_order, 1)}
    plan = written[0]._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan
    assert with_global_position(rows.where("key < 0"), [F.asc("key")]).count() == 0
