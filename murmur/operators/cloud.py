"""Word-cloud terms per sentiment label (collocations after Dunning, 1993).

From the usable phrases of each label:

1. Tokens match a word character followed by word characters or
   apostrophes; a trailing "'s" is dropped, as are numbers and stop words.
2. A plural ending in 's' (not 'ss') folds into its singular when the
   singular also occurs under that label.
3. An adjacent token pair inside one phrase whose log-likelihood ratio
   exceeds 30 becomes a term of its own; its count is taken away from both
   words, and words left with no count are dropped.
4. The 50 most frequent terms are kept, weighted by count over the top count.

Counts are grouped by (label, word) and (label, pair): the vocabulary, not
the corpus, bounds every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

COLLOCATION_THRESHOLD = 30.0
MAX_TERMS = 50
_WORD = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def _xlogx(c: Column) -> Column:
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def log_likelihood(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's G^2 for a pair seen c12 times, its words c1 and c2 times, of n pairs."""
    k11, k12, k21 = c12, c1 - c12, c2 - c12
    k22 = n - c1 - c2 + c12
    cells = _xlogx(k11) + _xlogx(k12) + _xlogx(k21) + _xlogx(k22)
    rows = _xlogx(k11 + k12) + _xlogx(k21 + k22)
    cols = _xlogx(k11 + k21) + _xlogx(k12 + k22)
    return F.lit(2.0) * (cells - rows - cols + _xlogx(n))


def cloud_terms(phrase_rows: DataFrame, stop_words: list[str]) -> DataFrame:
    """(sentiment_label, rank, term, count, weight): the top terms of each label.

    One pass over the phrases emits every kept word and every adjacent pair
    of a phrase and counts them per label; everything after works on those
    vocabulary-sized counts, which are checkpointed so that each later join
    starts from a short plan.
    """
    from murmur.session import checkpoint_root

    checkpoint_root(phrase_rows.sparkSession)
    stops = sorted({w.lower() for w in stop_words})
    toks = F.filter(F.transform(F.regexp_extract_all(F.lower("phrase"), F.lit(_WORD), 0),
                                lambda t: F.regexp_replace(t, "'s$", "")),
                    lambda t: (t != "") & ~t.rlike(r"^\p{N}+$") & ~t.isin(stops))
    n = F.size("_t")
    singles = F.transform("_t", lambda t: F.struct(t.alias("w1"),
                                                    F.lit(None).cast("string").alias("w2")))
    pairs = F.arrays_zip(F.slice("_t", 1, F.greatest(n - 1, F.lit(0))).alias("w1"),
                         F.slice("_t", 2, F.greatest(n - 1, F.lit(0))).alias("w2"))
    counts = (phrase_rows.select("sentiment_label", toks.alias("_t"))
              .select("sentiment_label", F.explode(F.concat(singles, pairs)).alias("e"))
              .groupBy("sentiment_label", F.col("e.w1").alias("w1"), F.col("e.w2").alias("w2"))
              .agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True))

    words = counts.where(F.col("w2").isNull()).select("sentiment_label",
                                                       F.col("w1").alias("word"), "n")
    singular = words.select("sentiment_label", F.col("word").alias("_single"))
    folded_map = (words.where(F.col("word").endswith("s") & ~F.col("word").endswith("ss"))
                  .withColumn("_single", F.expr("substring(word, 1, length(word) - 1)"))
                  .join(singular, ["sentiment_label", "_single"])
                  .select("sentiment_label", "word", F.col("_single").alias("to"))
                  .checkpoint(eager=True))

    def fold(df: DataFrame, col: str) -> DataFrame:
        m = folded_map.withColumnRenamed("word", col).withColumnRenamed("to", f"_{col}")
        return (df.join(m, ["sentiment_label", col], "left")
                .withColumn(col, F.coalesce(f"_{col}", col)).drop(f"_{col}"))

    unigrams = (fold(words, "word").groupBy("sentiment_label", "word")
                .agg(F.sum("n").alias("n")).checkpoint(eager=True))
    pair_counts = (fold(fold(counts.where(F.col("w2").isNotNull()), "w1"), "w2")
                   .groupBy("sentiment_label", "w1", "w2").agg(F.sum("n").alias("n12")))
    totals = pair_counts.groupBy("sentiment_label").agg(F.sum("n12").alias("npairs"))
    u1 = unigrams.select("sentiment_label", F.col("word").alias("w1"), F.col("n").alias("n1"))
    u2 = unigrams.select("sentiment_label", F.col("word").alias("w2"), F.col("n").alias("n2"))
    scored = (pair_counts.join(totals, "sentiment_label").join(u1, ["sentiment_label", "w1"])
              .join(u2, ["sentiment_label", "w2"])
              .withColumn("llr", log_likelihood(F.col("n12").cast("double"),
                                                F.col("n1").cast("double"),
                                                F.col("n2").cast("double"),
                                                F.col("npairs").cast("double"))))
    colloc = (scored.where((F.col("llr") > COLLOCATION_THRESHOLD) & (F.col("w1") != F.col("w2")))
              .select("sentiment_label", "w1", "w2", "n12").checkpoint(eager=True))
    taken = (colloc.select("sentiment_label", F.col("w1").alias("word"), "n12")
             .unionByName(colloc.select("sentiment_label", F.col("w2").alias("word"), "n12"))
             .groupBy("sentiment_label", "word").agg(F.sum("n12").alias("taken")))
    single_terms = (unigrams.join(taken, ["sentiment_label", "word"], "left")
                    .select("sentiment_label", F.col("word").alias("term"),
                            (F.col("n") - F.coalesce("taken", F.lit(0))).alias("count"))
                    .where(F.col("count") > 0))
    pair_terms = colloc.select("sentiment_label",
                               F.concat_ws(" ", "w1", "w2").alias("term"),
                               F.col("n12").alias("count"))
    terms = single_terms.unionByName(pair_terms)
    w = Window.partitionBy("sentiment_label").orderBy(F.desc("count"), "term")
    top = (terms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= MAX_TERMS))
    return top.select(
        "sentiment_label", F.col("rank").cast("int").alias("rank"), "term",
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.max("count").over(Window.partitionBy("sentiment_label")))
        .alias("weight"))
