"""Key phrases (after Rose, Engel, Cramer and Cowley, 2010) and phrase reports.

Ranking, per comment:

1. Lower-case. Tokens are runs of word characters or runs of other
   non-space characters. A sentence ends after a token ending in '.', '!' or
   '?' that is followed by a space.
2. Candidate phrases are the runs of tokens between stop words, single ASCII
   punctuation marks and sentence ends. Runs of 2 to 4 tokens are kept;
   longer runs are dropped, not cut. Repeated phrases stay.
3. Over the kept runs of that comment, freq(w) counts occurrences of w and
   deg(w) adds the run length for each occurrence.
4. A phrase scores the sum of deg(w) / freq(w) over its words; phrases are
   ordered by score, then phrase, both descending.

Selection keeps, in rank order, the first five phrases that are not an
extraction filler, have at least 5 characters, are not only digits once
spaces are removed, and were not kept before.

Distributed plan: sentence and stop-word splitting run inside each row's
arrays; runs and words are then exploded and word statistics computed with
windows keyed by comment_id. Once the input is partitioned by comment_id
every later window and aggregate reuses that partitioning, so ranking costs
no further shuffle and any one comment's work stays in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from murmur.functions.text import clean_text
from murmur.operators.wordlists import WordLists

MIN_WORDS, MAX_WORDS = 2, 4
MAX_KEY_PHRASES = 5
MIN_PHRASE_CHARS = 5
SCORE_DECIMALS = 9

_TOKEN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_\x{01}]+|\x{01}"
_BREAK = "\u0001"


def candidate_runs(text: Column, stop_words: list[str]) -> Column:
    """array<array<string>>: the kept candidate runs of a text, in text order."""
    lowered = F.lower(F.regexp_replace(clean_text(text), r"[\x{00}-\x{08}]", ""))
    # A sentence end becomes a break token of its own, so one pass over the
    # tokens splits at stop words, single punctuation marks and sentence ends.
    marked_text = F.regexp_replace(lowered, r"(?<=[.!?]) ", f" {_BREAK} ")
    stops = sorted(set(stop_words))
    toks = F.regexp_extract_all(marked_text, F.lit(_TOKEN), 0)
    marked = F.transform(
        toks, lambda t: F.when(t.isin(stops) | t.rlike(r"^\p{Punct}$") | (t == _BREAK),
                               F.lit(_BREAK)).otherwise(t))
    pieces = F.split(F.array_join(marked, " "), f" ?{_BREAK}( ?{_BREAK})* ?")
    runs = F.transform(pieces, lambda p: F.split(F.trim(p), " "))
    return F.filter(runs, lambda r: (F.size(r) >= MIN_WORDS) & (F.size(r) <= MAX_WORDS)
                    & ~F.array_contains(r, ""))


def rank_phrases(comments: DataFrame, stop_words: list[str],
                 text_col: str = "cleaned_text") -> DataFrame:
    """(comment_id, ranked) with every candidate phrase, best first.

    A comment without candidates gets an empty list.
    """
    runs = comments.select("comment_id", candidate_runs(F.col(text_col), stop_words).alias("_r"))
    per_run = runs.select("comment_id", F.posexplode("_r").alias("run_idx", "words"))
    per_word = per_run.select("comment_id", "run_idx",
                              F.array_join("words", " ").alias("phrase"),
                              F.size("words").alias("run_len"),
                              F.explode("words").alias("word"))
    w = Window.partitionBy("comment_id", "word")
    stats = per_word.select("comment_id", "run_idx", "phrase",
                            (F.sum("run_len").over(w) / F.count(F.lit(1)).over(w)).alias("_r"))
    scored = stats.groupBy("comment_id", "run_idx", "phrase").agg(
        F.round(F.sum("_r"), SCORE_DECIMALS).alias("score"))
    ranked = scored.groupBy("comment_id").agg(
        F.sort_array(F.collect_list(F.struct("score", "phrase")), asc=False).alias("_s"))
    ranked = ranked.select("comment_id", F.col("_s.phrase").alias("ranked"))
    return (comments.select("comment_id").join(ranked, "comment_id", "left")
            .select("comment_id", F.coalesce("ranked", F.array().cast("array<string>"))
                    .alias("ranked")))


def select_key_phrases(ranked: Column, fillers: list[str],
                       limit: int = MAX_KEY_PHRASES) -> Column:
    """The first `limit` usable distinct phrases of a ranked list, in order."""
    fill = sorted(set(fillers))
    usable = F.filter(ranked, lambda p: p.isNotNull() & ~p.isin(fill)
                      & (F.length(p) >= MIN_PHRASE_CHARS)
                      & ~F.replace(p, F.lit(" "), F.lit("")).rlike(r"^\p{Nd}+$"))
    return F.slice(F.array_distinct(usable), 1, limit)


def key_phrases(comments: DataFrame, words: WordLists,
                text_col: str = "cleaned_text") -> DataFrame:
    """(comment_id, phrases): up to five key phrases per comment."""
    ranked = rank_phrases(comments, words.stop, text_col)
    return ranked.select("comment_id",
                         select_key_phrases(F.col("ranked"), words.extract_filler)
                         .alias("phrases"))


def reselect_stored_phrases(comments: DataFrame, fillers: list[str]) -> DataFrame:
    """Apply the selection rules again to every stored (non-null) phrase list."""
    return (comments.where(F.col("phrases").isNotNull())
            .select("comment_id", select_key_phrases(F.col("phrases"), fillers)
                    .alias("phrases")))
