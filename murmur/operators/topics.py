"""Themes of comments: latent Dirichlet allocation over the words that they share."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

TOPICS, VOCABULARY, LEAST_COMMENTS, PASSES = 12, 10_000, 5, 20
_WORD = r"[\p{L}\p{M}][\p{L}\p{M}']+"


def with_words(comments: DataFrame, stop_words: list[str]) -> DataFrame:
    """`comments` with their lower-cased words of two letters or more, stop words left out."""
    words = F.regexp_extract_all(F.lower("cleaned_text"), F.lit(_WORD), 0)
    return comments.withColumn("words", F.filter(words, lambda w: ~w.isin(stop_words)))


def fit_topics(worded: DataFrame, topics: int = TOPICS, seed: int = 7) -> tuple[CountVectorizerModel, LDAModel]:
    """The vocabulary (the most frequent words, each in several comments) and a topic model over it.

    Spark trains on a share of the comments in every pass and keeps only topics times words in memory.
    """
    vocabulary = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY, minDF=LEAST_COMMENTS).fit(worded)
    counted = vocabulary.transform(worded.select("words")).select("counts")
    return vocabulary, LDA(featuresCol="counts", k=topics, maxIter=PASSES, seed=seed).fit(counted)


def assign_topics(worded: DataFrame, vocabulary: CountVectorizerModel, model: LDAModel) -> DataFrame:
    """`worded` with the `topic` that has the largest part in each comment, and that part.

    Comments without a word of the vocabulary have a null topic.
    """
    parts = vector_to_array("topicDistribution")
    largest = F.array_max(parts)
    some = F.array_max(vector_to_array("counts")) > 0
    shown = model.transform(vocabulary.transform(worded))
    return (shown.withColumn("part", F.when(some, largest))
            .withColumn("topic", F.when(some, (F.array_position(parts, largest) - 1).cast("int")))
            .drop("words", "counts", "topicDistribution"))


def topic_terms(vocabulary: CountVectorizerModel, model: LDAModel, terms: int = 10) -> DataFrame:
    """(topic, terms): the words with the largest weight in each topic."""
    names = F.lit(vocabulary.vocabulary)
    return model.describeTopics(terms).select("topic", F.transform("termIndices", lambda i: F.get(names, i)).alias("terms"))
