import random

from pyspark.sql import Window, functions as F

from murmur.operators.ordering import positions_within


def test_positions_match_row_number_under_skew(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of the rows; ties on ts are common.
        g = "hot" if rnd.random() < 0.35 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 50), f"id{i:05d}"))
    df = spark.createDataFrame(rows, "g string, ts int, id string")
    got = positions_within(df, "g", ["ts", "id"], partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("ts", "id")))
    joined = got.join(want, ["g", "ts", "id"])
    assert joined.count() == 3000
    assert joined.where(F.col("position") != F.col("want")).count() == 0
