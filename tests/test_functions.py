import datetime as dt

from pyspark.sql import functions as F

from murmur.functions.text import (
    clean_text, format_count, format_pct, format_score, iso_timestamp, sentiment_label,
    truncate_title,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


def test_clean_text_cases(spark):
    assert _one(spark, clean_text, None) == ""
    assert _one(spark, clean_text, "") == ""
    assert _one(spark, clean_text, " \t\n") == ""
    assert _one(spark, clean_text, "  Hi\n\nthere YOU!! ") == "Hi there YOU!!"
    assert _one(spark, clean_text, "a \u001fb") == "a b"
    assert _one(spark, clean_text, "a\u200bb") == "a\u200bb"
    assert _one(spark, clean_text, "x\u3000 y\u0085z") == "x y z"


def test_clean_text_matches_python_split(spark):
    # Every character Python's str.split() treats as white space.
    ws = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    text = "a" + "b".join(ws) + "c"
    assert _one(spark, clean_text, text) == " ".join(text.split())


def test_iso_timestamp_forms(spark):
    utc = dt.timezone.utc
    cases = {
        "2025-11-17T20:49:40Z": dt.datetime(2025, 11, 17, 20, 49, 40),
        "2025-11-17T20:49:40.123Z": dt.datetime(2025, 11, 17, 20, 49, 40, 123000),
        "2025-11-17T20:49:40+00:00": dt.datetime(2025, 11, 17, 20, 49, 40),
        "2025-11-17 20:49:40": dt.datetime(2025, 11, 17, 20, 49, 40),
        "2025-11-17T20:49:40+05:30": dt.datetime(2025, 11, 17, 15, 19, 40),
    }
    for text, want in cases.items():
        got = _one(spark, iso_timestamp, text)
        assert got.replace(tzinfo=None) == want, text
    for bad in ["yesterday", "", "2025-13-17T20:49:40Z", "2025-11-17", None]:
        assert _one(spark, iso_timestamp, bad) is None, bad
    del utc


def test_sentiment_label_thresholds(spark):
    got = [_one(spark, sentiment_label, v, "double") for v in (0.05, 0.0499, -0.0499, -0.05)]
    assert got == ["positive", "neutral", "neutral", "negative"]


def test_truncate_title(spark):
    assert _one(spark, truncate_title, "x" * 60) == "x" * 60
    assert _one(spark, truncate_title, "x" * 61) == "x" * 60 + "..."
    assert _one(spark, truncate_title, "a" * 59 + " bbb") == "a" * 59 + "..."
    assert _one(spark, truncate_title, "😀" * 61) == "😀" * 60 + "..."


def test_formats_round_half_even(spark):
    assert _one(spark, format_count, 12345, "bigint") == "12,345"
    assert _one(spark, format_pct, 6.25, "double") == "6.2%"
    assert _one(spark, format_score, 0.0915, "double") == f"{0.0915:.3f}"
    assert _one(spark, format_score, -0.5, "double") == "-0.500"


def test_phrases_json_round_trip(spark):
    from murmur.functions.text import phrases_from_json, phrases_to_json

    df = spark.createDataFrame([(["robot arm", 'say "hi"', "é"],), ([],), (None,)],
                               "p array<string>")
    back = [r[0] for r in df.select(phrases_from_json(phrases_to_json("p"))).collect()]
    assert back == [["robot arm", 'say "hi"', "é"], [], None]
    bad = spark.createDataFrame([('["a", 1]',), ("[broken",)], "j string")
    assert [r[0] for r in bad.select(phrases_from_json("j")).collect()] == [["a", "1"], None]


def test_word_count_and_strip_use_unicode_white_space(spark):
    from murmur.functions.text import strip_ws, word_count

    df = spark.createDataFrame([("robot arm",), ("　Looks like ",), ("   ",), ("one",)],
                               "p string")
    got = df.select(word_count("p"), strip_ws("p")).collect()
    assert [r[0] for r in got] == [2, 2, 0, 1]
    assert [r[1] for r in got] == ["robot arm", "Looks like", "", "one"]


def test_utc_dates_do_not_depend_on_session_zone(spark):
    import datetime as dt

    from murmur.functions.text import utc_date

    ts = dt.datetime(2025, 7, 1, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == dt.date(2025, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
