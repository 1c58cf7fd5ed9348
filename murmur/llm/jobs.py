"""Queries that apply the training-data operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.llm import flat, infill, langid, licenses, mixing, neardup, ngramjoin, packing, pitman_yor, quality, repeats, urls, winnowing
from murmur.session import checkpoint_root
from murmur.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document: the best one, its coefficient and every matching passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.scan(docs)
    first = F.get("licenses", F.lit(0))
    return found.select("doc_id", first["license"].alias("license"), first["dice"].alias("dice"), "licenses")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the url of every page; urls that no rule covers are judged by a model of those
    that one does cover."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, path = urls.url_parts(F.col("url"))
    ruled = urls.matching_rule(host, path, URL_RULES)
    labelled = pages.select("url", (ruled["verdict"] == "block").alias("blocked"))
    judged = urls.judge(pages, urls.train(labelled), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept.

    A document of fewer than 50 words, or with more than half of its words inside repeated
    three-word windows, fails outright; the rule table judges the others.
    """
    q = F.col("quality")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.apply_rules(docs)
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return judged.select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & (F.size(q["failed"]) == 0)).alias("kept"),
        q["failed"].alias("broken_rules"))


def _fold(folds: int):
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    net = langid.train(docs.where(_fold(5) != 0))
    found = langid.identify(docs.select("doc_id", "text"), net)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document; the document of the least id is kept."""
    checkpoint_root(spark)
    found = neardup.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item, or a
    whole shorter item, and a digest of the items found."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    shared = winnowing.find_shared_spans(docs, items)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = winnowing.covered(F.col("spans"))
    return shared.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, close to every source's target."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(flat.with_word_counts(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def pack_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    ranks = packing.read_ranks(vocabulary or packing.default_vocabulary())
    return packing.pack(read_table(spark, data_dir, "documents"), ranks)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out of training."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(7) != 2).alias("train"))
    return pitman_yor.score(docs).select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                                         "train_tokens", "base_score", "score")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the passages of 50 bytes or more that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, repeats.find_repeats(docs))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of half of the documents, with digests of its output and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = F.col("infill")
    restored = infill.restore(cut["output"], cut["form"])
    return infill.fill_in_middle(docs).select(
        "doc_id", *[cut[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2(cut["output"], 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of documents that share four fifths of their five-word runs, for every document."""
    checkpoint_root(spark)
    return ngramjoin.join_similar(read_table(spark, data_dir, "documents"))
