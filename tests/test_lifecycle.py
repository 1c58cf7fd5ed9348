"""Histories of comments and comments deleted at the source, on small crawls made up for the tests."""

import datetime as dt

from murmur.operators import lifecycle as C
from murmur.plans.lifecycle import remove_from_store
from murmur.schemas import COMMENTS
from murmur.session import shared_dir
from murmur.sources.table_store import TableStore

STATE = ("comment_id string, version int, video_id string, crawl_id int, valid_from timestamp, cleaned_text string, "
         "like_count int, reply_count int")
RECORDS = "video_id string, crawl_id int, page_no int, comment_id string, published_at_text string"


def day(n):
    return dt.datetime(2025, 7, n)


def state(cid, crawl, text, likes, at):
    return (cid, None, "v", crawl, day(at), text, likes, 0)


STORED = [state("a", None, "x", 1, 1), state("b", None, "y", None, 1)]
CRAWLS = {1: [state("a", 1, "x", 2, 2), state("b", 1, "y", None, 2), state("n", 1, "z", 0, 2)],
          2: [state("a", 2, "x", 1, 3), state("n", 2, "z", None, 3)]}
WANTED = {
    ("a", 1): (None, 1, 1, 2), ("a", 2): (1, 2, 2, 3), ("a", 3): (2, 1, 3, None),  # changed and back
    ("b", 1): (None, None, 1, None),  # nothing changed, null likes included
    ("n", 1): (1, 0, 2, 3), ("n", 2): (2, None, 3, None),  # first seen in a crawl
}


def shown(history):
    return {(r.comment_id, r.version): (r.crawl_id, r.like_count, r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in history.collect()}


def test_versions_open_on_change_only(spark):
    states = spark.createDataFrame(STORED + CRAWLS[1] + CRAWLS[2], STATE)
    assert shown(C.comment_versions(states)) == WANTED


def test_history_extended_crawl_by_crawl_is_the_same(spark):
    history = C.comment_versions(spark.createDataFrame(STORED, STATE))
    for crawl in CRAWLS.values():
        history = C.extend_history(history, spark.createDataFrame(crawl, STATE))
    assert shown(history) == WANTED


def test_last_record_of_a_crawl_is_its_state(spark):
    valid = spark.createDataFrame(
        [("v", 1, 1, 2, "a", "old", 1, 0), ("v", 1, 2, 1, "a", "new", 2, 0), ("v", 1, 2, 1, "b", "b", 1, 0)],
        "video_id string, crawl_id int, page_no int, item_pos int, comment_id string, cleaned_text string, like_count int, reply_count int")
    pages = spark.createDataFrame([("v", 1, 1, day(1)), ("v", 1, 2, day(2)), ("v", 1, 2, day(2))],
                                  "video_id string, crawl_id int, page_no int, fetched_at timestamp")
    states = {r.comment_id: (r.cleaned_text, r.valid_from) for r in C.crawled_states(valid, pages).collect()}
    assert states == {"a": ("new", day(2)), "b": ("b", day(2))}


def stored(cid, at, video="v"):
    return (cid, video, "demos", "ann", "t", "t", 0, 0, day(at), None, day(at), "neutral", 0.0, [], day(at))


def record(crawl, page, cid, at, video="v"):
    return (video, crawl, page, cid, f"2025-07-{at:02d}T00:00:00Z")


def test_only_covered_comments_can_be_removed(spark):
    comments = spark.createDataFrame(
        [stored("gone", 5), stored("kept", 6), stored("back", 7), stored("edge", 2), stored("gap", 12), stored("late", 16),
         stored("failed", 5, "w"), stored("old", 1)], COMMENTS)
    records = spark.createDataFrame(
        [record(1, 1, "p", 2), record(1, 1, "kept", 6), record(1, 1, "q", 10), record(1, 1, None, 9),  # 2 to 10 July
         record(1, 2, "r", 14), record(1, 2, "late", 16), record(1, 2, "s", 20),  # 14 to 20 July
         record(2, 1, "p", 2), record(2, 1, "kept", 6), record(2, 1, "back", 7), record(2, 1, "q", 30),
         record(1, 1, "x", 1, "w"), record(1, 1, "y", 9, "w")], RECORDS)
    success = spark.createDataFrame([("v", 1), ("v", 2)], "video_id string, crawl_id int")
    found = {r.comment_id: r.missing_since for r in C.removed_comments(comments, records, success).collect()}
    # Crawl 2 covers 12 and 16 July as well; "edge" lies on the edge of both pages.
    assert found == {"gone": 1, "gap": 2, "late": 2}


def test_removal_commits_a_version_without_them(spark):
    comments = spark.createDataFrame([stored("a", 5), stored("b", 6)], COMMENTS)
    store = TableStore(spark, shared_dir(spark, "removal"))
    store.import_table(comments)
    remove_from_store(store, comments.where("comment_id = 'a'").select("comment_id", "published_at"))
    assert [r.comment_id for r in store.read().collect()] == ["b"]
    remove_from_store(store, comments.where("false").select("comment_id", "published_at"))
    assert store.read().count() == 1
