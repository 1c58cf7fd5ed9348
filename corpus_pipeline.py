"""From raw documents to packed training rows.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last one returns rows of token ids. Between stages the documents are written as
Parquet and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.llm import flat, langid, mixing, neardup, packing, winnowing
from murmur.session import checkpoint_root, shared_dir
from murmur.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` less the rows whose doc_id is in `rejected`; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones are written in."""
    found = langid.identify(docs, langid.train(docs), out=("_lang", "_score"))
    return found.where(F.col("_lang") != langid.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the least id, of each group of near-duplicates.

    Of rows that repeat an id and its text one is kept; rows without an id stay.
    """
    checkpoint_root(spark)
    kept = _without(docs, neardup.find_near_duplicates(docs).where("doc_id != component_id"))
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (kept.withColumn("_alone", alone).withColumn("_digest", F.sha2("text", 256))
            .dropDuplicates(["doc_id", "_digest", "_alone"]).select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    checkpoint_root(spark)
    items = read_table(spark, data_dir, "benchmark")
    return _without(docs, winnowing.find_shared_spans(docs, items).where(F.size("spans") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that every source comes near its target; some are taken twice."""
    # Ids may be null or repeated, so choices return to their rows by a number written with each.
    path = shared_dir(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    sized = flat.with_word_counts(rows.select("doc_id", "source", "text", "_row"))
    copies = mixing.mix(sized, keep=("_row",)).where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(copies, "_row").select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows of token ids with the bounds of their documents."""
    return packing.pack(docs, packing.read_ranks(packing.default_vocabulary()))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("source_mix", mix_sources),
    ("token_rows", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
