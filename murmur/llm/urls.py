"""URL filter: host and path rules, then logistic regression on hashed character n-grams.

The model is trained from a labelled URL table by gradient descent. Each step is one Spark
aggregate over a bounded sample: the driver holds only the weights, one for each hash bucket.
Scoring is a projection with the weights as a constant array.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm.expressions import bind, lower_ascii

BUCKETS = 4096
SIZES = (2, 3, 4)


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null; equal lengths: first by text."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def features(host: Column, path: Column, buckets: int = BUCKETS) -> Column:
    """Distinct hash buckets of the character n-grams of `host` and of `path`."""
    def grams(text: Column, kind: str) -> Column:
        def of_size(chars: Column, n: int) -> Column:
            return F.transform(chars, lambda c, i: F.pmod(F.xxhash64(
                F.lit(kind), c, *[F.coalesce(F.get(chars, i + k), F.lit("")) for k in range(1, n)]),
                F.lit(buckets)).cast("int"))
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        return bind(F.split(marked, ""), lambda chars: F.concat(*[of_size(chars, n) for n in SIZES]))
    return F.array_distinct(F.concat(grams(host, "h"), grams(path, "p")))


def _margin(found: Column, weights: list[float]) -> Column:
    """Sum of the weights of the buckets in `found`, scaled to unit length, and the bias."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(found, F.lit(0.0), lambda a, i: a + F.get(table, i))
    return total / F.sqrt(F.greatest(F.size(found), F.lit(1))) + F.lit(weights[-1])


def train(labelled: DataFrame, rows: int = 2000, steps: int = 40, rate: float = 4.0, l2: float = 1e-4,
          buckets: int = BUCKETS) -> list[float]:
    """Weights (one for each bucket, then the bias) of P(block), from `url` and `blocked`.

    At most `rows` labelled urls are used, chosen by the hash of the url; nulls are left out. With
    no labelled rows, every weight is zero and every url scores one half.
    """
    host, path = url_parts(F.col("url"))
    sample = (labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url")
              .agg(F.max(F.col("blocked").cast("double")).alias("y"))
              .orderBy(F.xxhash64("url"), "url").limit(rows)
              .select("y", features(host, path, buckets).alias("found")).persist())
    weights, speed = [0.0] * (buckets + 1), [0.0] * (buckets + 1)
    count = sample.count()
    for _ in range(steps if count else 0):
        miss = F.col("y") - 1 / (1 + F.exp(-_margin(F.col("found"), weights)))
        missed = sample.select(miss.alias("miss"), F.size("found").alias("n"), "found")
        parts = missed.select("miss", "n", F.explode(F.concat("found", F.array(F.lit(buckets)))).alias("bucket"))
        share = F.when(F.col("bucket") == buckets, F.col("miss")).otherwise(F.col("miss") / F.sqrt("n"))
        for bucket, total in parts.groupBy("bucket").agg(F.sum(share)).collect():
            speed[bucket] = 0.9 * speed[bucket] + rate * (total / count - l2 * weights[bucket])
            weights[bucket] += speed[bucket]
    sample.unpersist()
    return [round(w, 9) for w in weights]


def judge(pages: DataFrame, weights: list[float], rules: list[Rule], url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `verdict` and `block_score` (the model's P(block)).

    The longest fitting rule decides; without one, the model blocks from a score of one half. A
    null url has an empty host and path and is left to the model. Columns of `pages` with one of
    the new names are replaced.
    """
    host, path = url_parts(F.col(url))
    found = F.col("_parts")
    score = 1 / (1 + F.exp(-_margin(features(found["host"], found["path"], len(weights) - 1), weights)))
    ruled = matching_rule(found["host"], found["path"], rules)
    parts = F.struct(host.alias("host"), path.alias("path"))
    return (pages.withColumn("_parts", bind(parts, lambda p: p)).withColumn("_rule", ruled)
            .withColumn("block_score", score)
            .withColumn("host", found["host"]).withColumn("path", found["path"])
            .withColumn("rule", F.col("_rule")["rule"])
            .withColumn("verdict", F.coalesce(F.col("_rule")["verdict"], F.when(
                F.col("block_score") >= 0.5, "block").otherwise("allow")))
            .drop("_parts", "_rule"))
