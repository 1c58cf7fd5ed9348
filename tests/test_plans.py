"""Physical-plan properties the jobs rely on to scale."""

from murmur.operators.sentiment import score_sentiment
from murmur.operators.wordlists import WordLists
from murmur.plans import landing, reports, text
from murmur.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_workers_in_text_jobs(spark, sf001):
    for df in (text.score_sentiment(spark, sf001), text.key_phrases(spark, sf001),
               text.cloud_terms(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lexicon_join_is_broadcast(spark, sf001):
    t = Tables(spark, sf001)
    df = score_sentiment(t.comments.select("comment_id", "cleaned_text"), t.lexicon,
                         WordLists.from_table(t.word_lists))
    assert "BroadcastHashJoin" in _plan(df)


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(reports.sentiment_kpis(spark, sf001, category="demos"))
    assert "PushedFilters: [IsNotNull(sentiment_label), IsNotNull(category), " \
           "EqualTo(category,demos)]" in plan or "EqualTo(category,demos)" in plan
    assert "ReadSchema: struct<category:string,sentiment_label:string,sentiment_score:double>" \
        in plan
    flat = _plan(landing.flatten_comment_pages(spark, sf001))
    assert "EqualTo(http_status,200)" in flat


def test_text_work_reuses_comment_partitioning(spark, sf001):
    from pyspark import StorageLevel

    from murmur.operators.phrases import key_phrases

    t = Tables(spark, sf001)
    words = WordLists.from_table(t.word_lists)
    keyed = (t.comments.select("comment_id", "cleaned_text").repartition(5, "comment_id")
             .persist(StorageLevel.MEMORY_AND_DISK))
    keyed.count()
    try:
        both = score_sentiment(keyed, t.lexicon, words).join(key_phrases(keyed, words),
                                                              "comment_id")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(both)
        assert "ENSURE_REQUIREMENTS" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        keyed.unpersist()
