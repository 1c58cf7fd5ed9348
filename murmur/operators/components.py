"""Connected components of a table of links, by repeated minimum labels and label jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of the columns `a` and `b`; component: least id reached.

    Every step takes the least label among an id's neighbours, then the label of that label, so a
    chain shortens by half each time. Labels are written to the shared checkpoint folder after a
    step, and only their changes are counted on the driver.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("far"))
        after = least.join(jump, "new", "left").select(
            "id", "old", F.least("new", "far").alias("component")).checkpoint()
        changed = after.where("old != component").limit(1).count()
        labels = after.select("id", "component")
        if not changed:
            return labels
