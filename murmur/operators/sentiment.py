"""Lexicon and rule based sentiment (after Hutto and Gilbert, ICWSM 2014).

The score of a comment is the sum of its tokens' valences, each adjusted by
the tokens just before it, normalised to (-1, 1):

1. Tokens are the white-space separated words of the text longer than one
   character; leading and trailing punctuation is stripped from words but
   emoticons such as ':)' stay whole. Case is kept.
2. A token's valence is the lexicon value of its lower-case form. Booster
   words, and 'kind' before 'of', score 0.
3. If some but not all tokens are ALL CAPS, an all-caps lexicon word moves
   0.733 further from zero.
4. Looking back 1, 2 and 3 tokens (a token that is itself in the lexicon is
   skipped): a booster adds 0.293 in the valence's direction (a dampener
   subtracts it), plus 0.733 more if it is all caps under rule 3, scaled by
   1, 0.95 and 0.9 with distance; then a negator ('not', any "n't", ...)
   multiplies by -0.74, while 'never so' / 'never this' multiply by 1.5 at
   distance 2 and 1.25 at distance 3.
5. An idiom ('yeah right') has a valence of its own, which stands at its last
   word in place of those of its words. A preceding 'least' multiplies by -0.74
   unless it follows 'at' or 'very'.
6. Around the first 'but', earlier valences are halved and later ones
   multiplied by 1.5.
7. A non-zero sum moves 0.292 away from zero per '!' (at most 4), and by 0.18
   per '?' for two or three of them, 0.96 for more.
8. score = round(s / sqrt(s^2 + 15), 4); label positive from 0.05, negative
   up to -0.05, else neutral.

Distributed plan: tokens are built in arrays inside each comment's row (no
shuffle); each token is emitted with its three predecessors so that rule 4
needs no self-join; an inner broadcast join with the fixed-size lexicon keeps
only sentiment-bearing tokens; partial sums are combined map-side per
comment_id; comments without any hit score 0. Nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from murmur.functions.text import clean_text, sentiment_label
from murmur.operators.wordlists import WordLists

# Rule constants of the scoring model.
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION = -0.74
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALIZER_ALPHA = 15.0
DISTANCE_SCALE = (1.0, 0.95, 0.9)
NEVER_SCALE = {2: 1.5, 3: 1.25}
BUT_BEFORE, BUT_AFTER = 0.5, 1.5

# Idioms of two or three words and their valences.
IDIOMS = {"the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0, "cut the mustard": 2.0, "kiss of death": -1.5,
          "hand to mouth": -2.0}

# A lexicon is a bounded resource (the published one has about 7,500 entries).
MAX_LEXICON_ROWS = 1_000_000

_PUNCT_EDGES = r"^\p{Punct}+|\p{Punct}+$"


def _is_upper(c: Column) -> Column:
    return (F.upper(c) == c) & (F.lower(c) != c)


def sentiment_tokens(text: Column) -> Column:
    """Scoring tokens of a text (rule 1)."""
    raw = F.filter(F.split(clean_text(text), " "), lambda x: F.length(x) > 1)

    def strip(x):
        s = F.regexp_replace(x, _PUNCT_EDGES, "")
        return F.when(F.length(s) > 1, s).otherwise(x)

    return F.transform(raw, strip)


def _idiom(*words: Column) -> Column:
    """Valence of the idiom that these words form, NULL if they form none."""
    phrase = F.lower(F.concat_ws(" ", *words))
    known = [F.when(phrase == idiom, F.lit(v)) for idiom, v in IDIOMS.items() if idiom.count(" ") == len(words) - 1]
    return F.coalesce(*known)


def _count_char(text: Column, ch: str) -> Column:
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def score_sentiment(comments: DataFrame, lexicon: DataFrame, words: WordLists,
                    text_col: str = "cleaned_text") -> DataFrame:
    """(comment_id, sentiment_score, sentiment_label) for every input comment.

    `comments` needs comment_id and `text_col`. Partition it by comment_id
    beforehand to keep every step of this plan free of further shuffles.
    """
    boosters = sorted(set(words.booster_up) | set(words.booster_down))
    negators = sorted(set(words.negator))
    lex = lexicon.select(F.col("token").alias("_lw"), F.col("valence").alias("_val"))
    # Role words whose own lexicon entry blocks them as modifiers (rule 4).
    role_words = sorted(set(boosters) | set(negators) | {"never", "so", "this", "least"})
    role_in_lex = sorted(
        r.token for r in lexicon.where(F.col("token").isin(role_words)).select("token").collect())

    toks = sentiment_tokens(F.col(text_col))
    base = comments.select(
        "comment_id",
        toks.alias("_toks"),
        _count_char(F.col(text_col), "!").alias("_ep"),
        _count_char(F.col(text_col), "?").alias("_qm"),
    )
    n_caps = F.size(F.filter("_toks", _is_upper))
    # Tokens hold no spaces, so the lower-cased tokens are a join, a lower and
    # a split away (compiled functions, no per-token lambda).
    lowered = F.split(F.lower(F.array_join("_toks", " ")), " ")
    feats = base.select(
        "comment_id", "_toks", "_ep", "_qm",
        ((n_caps > 0) & (n_caps < F.size("_toks"))).alias("_capdiff"),
        (F.array_position(lowered, "but") - 1).alias("_but"),
        # Few comments hold an idiom, so only their tokens are searched for one.
        F.lower(F.array_join("_toks", " ")).rlike("|".join(IDIOMS)).alias("_idioms"),
    )

    def ctx(x, i):
        def prev(k):
            return F.get(F.col("_toks"), i - k)
        return F.struct(
            i.alias("pos"), x.alias("tok"),
            prev(1).alias("p1"), prev(2).alias("p2"), prev(3).alias("p3"),
            F.get(F.col("_toks"), i + 1).alias("nx"), F.get(F.col("_toks"), i + 2).alias("nx2"))

    hits = (feats.select("comment_id", "_capdiff", "_but", "_idioms",
                         F.inline(F.transform("_toks", ctx)))
            .withColumn("_lw", F.lower("tok")))
    # The lexicon is a resource, not data, but its size is checked before it
    # is broadcast; beyond the bound it is joined by token and adaptive
    # execution splits the partitions of very common tokens.
    small_lexicon = lexicon.count() <= MAX_LEXICON_ROWS
    p2, p1, tok, nx, nx2 = (F.col(c) for c in ("p2", "p1", "tok", "nx", "nx2"))
    idiom = F.when(F.col("_idioms"), F.coalesce(_idiom(p2, p1, tok), _idiom(p1, tok)))
    begun = F.when(F.col("_idioms"), F.coalesce(_idiom(tok, nx), _idiom(tok, nx, nx2), _idiom(p1, tok, nx)))
    hits = hits.withColumn("_idiom", idiom).where(begun.isNull())
    hits = hits.join(F.broadcast(lex) if small_lexicon else lex, "_lw", "left")
    valued = (F.col("_val").isNotNull() & ~F.col("_lw").isin(boosters)
              & ~((F.col("_lw") == "kind") & (F.coalesce(F.lower("nx"), F.lit("")) == "of")))
    hits = hits.where(F.col("_idiom").isNotNull() | valued).withColumn("_val", F.coalesce("_idiom", "_val"))

    capdiff = F.col("_capdiff")
    v = F.col("_v")
    # Each rule reads the running valence several times, so every step is its
    # own projection; a single nested expression would grow exponentially.
    hits = hits.withColumn(
        "_v", F.when(_is_upper(F.col("tok")) & capdiff,
                     F.when(F.col("_val") > 0, F.col("_val") + CAPS_BOOST)
                     .otherwise(F.col("_val") - CAPS_BOOST)).otherwise(F.col("_val")))

    def negated(w: Column) -> Column:
        lw = F.lower(w)
        return lw.isin(negators) | lw.contains("n't")

    for k in (1, 2, 3):
        pk = F.col(f"p{k}")
        lpk = F.lower(pk)
        active = pk.isNotNull() & ~lpk.isin(role_in_lex)
        scalar = (F.when(lpk.isin(words.booster_up), F.lit(BOOST))
                  .when(lpk.isin(words.booster_down), F.lit(-BOOST))
                  .otherwise(F.lit(0.0)))
        scalar = F.when(v < 0, -scalar).otherwise(scalar)
        scalar = F.when((scalar != 0) & _is_upper(pk) & capdiff,
                        F.when(v > 0, scalar + CAPS_BOOST).otherwise(scalar - CAPS_BOOST)
                        ).otherwise(scalar)
        hits = hits.withColumn("_s", scalar * DISTANCE_SCALE[k - 1])
        stepped = v + F.col("_s")
        if k == 1:
            stepped = F.when(negated(pk), stepped * NEGATION).otherwise(stepped)
        else:
            closer = F.lower(F.col(f"p{k - 1}"))
            never = (lpk == "never") & closer.isin("so", "this")
            stepped = (F.when(never, stepped * NEVER_SCALE[k])
                       .when(negated(pk), stepped * NEGATION).otherwise(stepped))
        hits = hits.withColumn("_v", F.when(active, stepped).otherwise(v))

    p1l, p2l = F.lower("p1"), F.lower("p2")
    least = (p1l == "least") & ~p1l.isin(role_in_lex) & (p2l.isNull() | ~p2l.isin("at", "very"))
    hits = hits.withColumn("_v", F.when(least, v * NEGATION).otherwise(v))
    but = F.col("_but")
    v = (F.when((but >= 0) & (F.col("pos") < but), v * BUT_BEFORE)
         .when((but >= 0) & (F.col("pos") > but), v * BUT_AFTER).otherwise(v))

    # Decimal sums do not depend on the order in which partial sums arrive.
    sums = (hits.select("comment_id", v.cast("decimal(24,12)").alias("_v"))
            .groupBy("comment_id").agg(F.sum("_v").cast("double").alias("_sum")))

    s = F.coalesce(F.col("_sum"), F.lit(0.0))
    qm = F.col("_qm")
    amp = (F.least(F.col("_ep"), F.lit(EXCLAIM_MAX)) * EXCLAIM_STEP
           + F.when(qm > 3, QUESTION_MANY).when(qm > 1, qm * QUESTION_STEP).otherwise(0.0))
    s = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s)
    score = F.round(s / F.sqrt(s * s + NORMALIZER_ALPHA), 4)
    scored = feats.select("comment_id", "_ep", "_qm").join(sums, "comment_id", "left")
    return scored.select("comment_id", score.alias("sentiment_score"),
                         sentiment_label(score).alias("sentiment_label"))
