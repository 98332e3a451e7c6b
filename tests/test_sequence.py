"""The range-split neighbour lookup equals a plain window over each key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators.sequence import previous_value


def test_hot_key_across_ranges_matches_window(spark):
    # One key holds most rows, so it spans several ranges.
    rows = [("hot", i, i % 7) for i in range(2000)] + [(f"k{i}", j, j) for i in range(50)
                                                        for j in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    for descending in (False, True):
        got = previous_value(df, ["k"], ["t"], F.col("v"), "p", descending=descending)
        order = F.col("t").desc() if descending else F.col("t")
        want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy(order)))
        assert sorted(map(tuple, got.select("k", "t", "v", "p").collect()), key=str) == \
            sorted(map(tuple, want.collect()), key=str)
    ranges = (df.repartitionByRange(8, "k", "t").withColumn("r", F.spark_partition_id())
              .where(F.col("k") == "hot").select("r").distinct().count())
    assert ranges > 1
