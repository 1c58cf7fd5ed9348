"""Publishing new comments to a message folder and what hand-computed rows of reports give."""

import os

import pytest
from pyspark.errors import AnalysisException

from murmur.operators import reports as R
from murmur.plans import exports
from murmur.sources import messages as M


def test_published_messages_can_be_read_back(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "shared_dir", lambda *_: str(tmp_path / "topic"))
    sent = exports.encode_comment_messages(spark, sf001)
    assert spark.read.parquet(str(tmp_path / "topic")).count() == sent.count() > 0


def test_faulty_schema_is_not_taken_for_an_outage(spark, tmp_path):
    twice = spark.sql("SELECT 't' AS topic, 1 AS a, 2 AS a")
    with pytest.raises(AnalysisException):
        M.publish_messages(twice, os.path.join(tmp_path, "x"))


def test_category_extremes_ties_go_to_the_smaller_id(spark):
    rows = [("v3", "a", 0.5), ("v2", "a", 0.5), ("v1", "a", -0.1), ("v0", "a", -0.1), ("v9", None, 1.0), ("v8", "a", None)]
    stats = spark.createDataFrame(rows, "video_id string, category string, avg_sentiment double")
    row = R.category_extremes(stats).first()
    assert (row["best_video"], row["worst_video"]) == ("v2", "v0")


def test_distinct_authors_of_many_small_videos(spark):
    df = spark.range(4000 * 15).selectExpr("CAST(id % 4000 AS string) AS video_id", "CAST(id AS string) AS author")
    assert R.approx_distinct_authors(df).where("abs(authors - 15) > 0.75").count() == 0
