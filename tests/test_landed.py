import datetime as dt

from murmur.operators.ingest import normalize_comments
from murmur.schemas import COMMENT_PAGES, VIDEO_CATALOG, VIDEO_RESPONSES
from murmur.sources.landed import (
    catalog_videos, fetch_outcomes, flatten_comment_pages, successful_crawls, video_metadata,
    video_titles,
)

T1 = dt.datetime(2025, 11, 20, 2, 0)
T2 = dt.datetime(2025, 11, 20, 3, 0)


def _item(cid, author="ann", likes=1, when="2025-11-01T00:00:00Z", text="hi"):
    return (cid, (0, ((author, text, likes, when),)))


def _responses(spark, rows):
    return spark.createDataFrame(rows, VIDEO_RESPONSES)


def _pages(spark, rows):
    return spark.createDataFrame(rows, COMMENT_PAGES)


def test_fetch_outcomes_rules(spark):
    responses = _responses(spark, [
        ("ok", 1, T1, 200, [(("Title", "Chan"),)]),
        ("gone", 1, T1, 200, []),
        ("quota", 1, T1, 403, None),
        ("pagefail", 1, T1, 200, [(("T", "C"),)]),
        ("later", 1, T1, 403, None),
        ("later", 1, T2, 200, [(("T", "C"),)]),
    ])
    pages = _pages(spark, [
        ("ok", 1, 1, 200, T1, None, [_item("a"), _item("b")]),
        ("ok", 1, 1, 200, T1, None, [_item("a"), _item("b")]),
        ("pagefail", 1, 1, 200, T1, "t", [_item("c")]),
        ("pagefail", 1, 2, 403, T1, None, None),
        ("orphan", 1, 1, 200, T1, None, [_item("d")]),
    ])
    got = {r.video_id: r for r in fetch_outcomes(responses, pages).collect()}
    assert got["ok"].outcome == "success" and got["ok"].pages == 1 and got["ok"].comments == 2
    assert got["gone"].outcome == "Video not found"
    assert got["quota"].outcome == "Quota/Disabled"
    assert got["pagefail"].outcome == "Quota/Disabled" and got["pagefail"].pages == 2
    assert got["later"].outcome == "success"
    assert got["orphan"].outcome == "error"
    # Records of a failed crawl never reach the batch, even from its good pages.
    catalog = spark.createDataFrame([("ok", "demos", 1), ("pagefail", "demos", 2)],
                                    VIDEO_CATALOG)
    valid, _ = normalize_comments(flatten_comment_pages(pages), catalog_videos(catalog))
    kept = valid.join(successful_crawls(fetch_outcomes(responses, pages)),
                      ["video_id", "crawl_id"], "left_semi")
    assert sorted(r.comment_id for r in kept.collect()) == ["a", "b"]


def test_metadata_and_titles(spark):
    responses = _responses(spark, [
        ("v1", 1, T1, 200, [((" Old title ", "Chan"),)]),
        ("v1", 2, T1, 200, [((None, "Chan"),)]),
        ("v2", 1, T1, 200, []),
        ("v3", 1, T1, 403, None),
    ])
    meta = {(r.video_id, r.crawl_id): r for r in video_metadata(responses).collect()}
    assert meta[("v1", 1)].found is True and meta[("v1", 1)].title == " Old title "
    assert meta[("v2", 1)].found is False and meta[("v3", 1)].found is None
    catalog = spark.createDataFrame([("v4", "demos", 1)], VIDEO_CATALOG)
    comments = spark.createDataFrame([("v5",)], "video_id string")
    titles = {r.video_id: r.title for r in video_titles(catalog, responses, comments).collect()}
    assert titles == {"v1": " Old title ", "v2": "v2", "v3": "v3", "v4": "v4", "v5": "v5"}


def test_catalog_first_category_and_listings(spark):
    catalog = spark.createDataFrame([("v1", "reviews", 1), ("v1", "demos", 4), ("v2", "news", 1)],
                                    VIDEO_CATALOG)
    got = {r.video_id: (r.category, r.listings) for r in catalog_videos(catalog).collect()}
    assert got == {"v1": ("demos", 2), "v2": ("news", 1)}
