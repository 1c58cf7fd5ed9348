"""Sentiment labels learned from hand-labelled comments.

The model is naive Bayes over the distinct words and neighbouring word pairs of a comment, so that "not
good" counts apart from "good". It consists of whole-number counts, which has two uses. A labelled comment
can be taken out of them again, so each is judged by exactly the model that the others make. And sums
do not depend on the order of rows: equal texts always get equal labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from murmur.functions.text import WHITESPACE_CLASS
from murmur.operators.ingest import fits_broadcast
from murmur.session import checkpoint_root

SMOOTHING = 0.3
# Logarithms are summed as whole numbers of this unit.
UNIT = 1e-9
_TOKEN = r"[\p{L}\p{M}\p{N}']+|[^\s\p{L}\p{M}\p{N}]"


def features(text: Column) -> Column:
    """Distinct words, single symbols and pairs of neighbours of a text, lower-cased."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)
    later = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))
    pairs = F.filter(F.zip_with(tokens, later, lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit("")))), lambda p: ~p.endswith(" "))
    return F.array_distinct(F.concat(tokens, pairs))


def learned_sentiment(comments: DataFrame, gold: DataFrame) -> DataFrame:
    """(comment_id, predicted_label, confidence, hand_labelled) of every stored comment.

    `comments` has comment_id and cleaned_text, `gold` comment_id and gold_label. Comments with a gold label
    are judged without it. Fewer than two such comments give no rows. Of equally probable labels
    the first in order wins.
    """
    checkpoint_root(comments.sparkSession)
    texts = comments.select("comment_id", features(F.col("cleaned_text")).alias("features")).join(gold, "comment_id", "left")
    pairs = comments.join(gold, "comment_id").select("gold_label", features(F.col("cleaned_text")).alias("features")).checkpoint()
    # One row for each of a handful of labels.
    classes = sorted(pairs.groupBy("gold_label").agg(F.count("*").alias("n"), F.sum(F.size("features")).alias("size")).collect())
    everyone = sum(c.n for c in classes)
    if everyone < 2:
        return texts.where(F.lit(False)).select("comment_id", F.lit("").alias("predicted_label"), F.lit(0.0).alias("confidence"),
                                                F.lit(False).alias("hand_labelled"))
    counts = [F.count_if(F.col("gold_label") == c.gold_label).alias(f"n{k}") for k, c in enumerate(classes)]
    model = (pairs.select("gold_label", F.explode("features").alias("feature")).groupBy("feature")
             .agg(F.count("*").alias("total"), *counts).checkpoint())
    vocabulary = model.count()

    own = F.col("gold_label").isNotNull().cast("int")

    def of_class(k: int) -> Column:
        return F.coalesce((F.col("gold_label") == classes[k].gold_label).cast("int"), F.lit(0))

    # What remains of the counts of a feature without the comment itself; nothing: the feature is unknown.
    known = F.col("total") > own
    logs = [F.when(known, F.round(F.ln(F.col(f"n{k}") - of_class(k) + SMOOTHING) / UNIT).cast("long")) for k in range(len(classes))]
    rows = texts.select("comment_id", "gold_label", F.size("features").alias("size"), F.explode_outer("features").alias("feature"))
    found = (rows.join(F.broadcast(model) if fits_broadcast(model) else model, "feature", "left")
             .groupBy("comment_id", "gold_label", "size")
             .agg(F.count_if(known).alias("known"), F.count_if(F.col("total") == own).alias("only_here"),
                  *[F.coalesce(F.sum(log), F.lit(0)).alias(f"log{k}") for k, log in enumerate(logs)]))

    def score(k: int) -> Column:
        members = classes[k].n - of_class(k)
        mass = classes[k].size - F.when(of_class(k) == 1, F.col("size")).otherwise(0)
        room = SMOOTHING * (vocabulary - F.col("only_here"))
        # A class that the comment alone made up does not exist without it.
        return F.when(members > 0, F.ln(members / (everyone - own)) + F.col(f"log{k}") * UNIT
                      - F.when(F.col("known") > 0, F.col("known") * F.ln(mass + room)).otherwise(0.0))

    scored = found.select("comment_id", "gold_label", F.array(*[
        F.struct(score(k).alias("score"), F.lit(-k).alias("order"), F.lit(c.gold_label).alias("label"))
        for k, c in enumerate(classes)]).alias("all"))
    best = scored.withColumn("all", F.filter("all", lambda c: c["score"].isNotNull())).withColumn("best", F.array_max("all"))
    others = F.aggregate("all", F.lit(0.0), lambda total, c: total + F.exp(c["score"] - F.col("best.score")))
    return best.select("comment_id", F.col("best.label").alias("predicted_label"), (1 / others).alias("confidence"),
                       F.col("gold_label").isNotNull().alias("hand_labelled"))


def lexicon_review(comments: DataFrame, gold: DataFrame, lexicon: DataFrame, role_words: list[str]) -> DataFrame:
    """Words whose use in hand-labelled comments speaks for a place in the lexicon or against their valence.

    evidence is the log odds ratio of a word in positive and negative comments, with half a comment added to
    each count. advice needs evidence beyond 1.96 standard errors: `add` a word that the lexicon lacks,
    `correct` one whose valence has the other sign. `role_words` (negators, boosters) are left out.
    """
    known = lexicon.groupBy(F.lower("token").alias("word")).agg(F.min_by("valence", "token").alias("valence"))
    judged = comments.join(gold.where(F.col("gold_label").isin("positive", "negative")), "comment_id").select(
        "comment_id", (F.col("gold_label") == "positive").alias("good"), F.lower("cleaned_text").alias("text"))
    good, bad = judged.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    pieces = judged.select("comment_id", "good", F.explode(F.split("text", WHITESPACE_CLASS + "+")).alias("piece"))
    bare = F.regexp_replace("piece", r"^\p{Punct}+|\p{Punct}+$", "")
    words = (pieces.join(known.select(F.col("word").alias("piece"), F.lit(True).alias("listed")), "piece", "left")
             .select("comment_id", "good", F.when(F.col("listed"), F.col("piece")).otherwise(bare).alias("word")).distinct()
             .where((F.col("word") != "") & ~F.col("word").isin(role_words)))
    counts = words.groupBy("word").agg(F.count_if("good").alias("positive"), F.count_if(~F.col("good")).alias("negative"))
    a, c = F.col("positive") + 0.5, F.col("negative") + 0.5
    b, d = good - F.col("positive") + 0.5, bad - F.col("negative") + 0.5
    evidence = F.col("evidence")
    sure = F.abs(evidence) > 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return (counts.withColumn("evidence", F.round(F.ln(a / b) - F.ln(c / d), 9)).join(known, "word", "left")
            .withColumn("advice", F.when(sure & F.col("valence").isNull(), "add").when(sure & (F.col("valence") * evidence < 0), "correct")))
