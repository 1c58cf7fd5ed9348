"""Fill-in-the-middle form of documents: a model sees the ends of a text before its middle.

A text is a row of units, each a word with the white space before it. A counted pattern, made for
each row, then takes the prefix, the middle and the suffix in one match: so many units, so many
more, and the rest. Its groups are possessive, so the match neither backtracks nor recurses and a
text of any length passes. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm.expressions import bind

UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Where the three groups of a match go, by form.
LAYOUTS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def restore(output: Column, form: Column) -> Column:
    """The text that `output` was made from."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                   out: str = "infill") -> DataFrame:
    """`docs` (`doc_id`, `text`, ...) with a struct column `out`: n, form, output, prefix_chars, middle_chars.

    `n` is the number of units. Two cuts, drawn from the seed and doc_id, bound the middle; it may be
    empty, as may the other parts. `percent` of the documents change: `form` is spm (suffix first) for
    `spm_percent` of them, psm for the others and plain for the rest. Texts that are null (read as empty), empty or hold one
    of the markers, and rows without a doc_id, stay plain: `output` is the text and the lengths are null.
    Equal ids draw alike. Other columns stay as they are; one named `out` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = F.struct(text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
                     *[h.alias(f"h{k}") for k, h in enumerate(_draws(F.col("doc_id"), seed), 1)])

    def laid_out(row: Column) -> Column:
        text, n = row["text"], row["n"]
        marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
        plain = (text == "") | marked | F.coalesce(row["h3"] % 100 >= percent, F.lit(True))
        form = F.when(plain, "plain").when(row["h4"] % 100 < spm_percent, "spm").otherwise("psm")
        one, other = row["h1"] % (n + 1), row["h2"] % (n + 1)
        head, middle = F.least(one, other), F.abs(one - other)
        pattern = F.format_string(f"(?s)^((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)$", head, middle)
        output = (F.when(form == "psm", F.regexp_replace(text, pattern, F.lit(LAYOUTS["psm"])))
                  .when(form == "spm", F.regexp_replace(text, pattern, F.lit(LAYOUTS["spm"]))).otherwise(text))
        return F.struct(n.alias("n"), form.alias("form"), output.alias("output"))

    def measured(row: Column) -> Column:
        def at(marker: str) -> Column:
            return F.instr(row["output"], marker)

        # The prefix ends at the marker after it, the middle at the end of the output.
        ends = F.when(row["form"] == "psm", at(SUFFIX)).when(row["form"] == "spm", at(MIDDLE))
        middle = F.length(row["output"]) - at(MIDDLE) - len(MIDDLE) + 1
        return F.struct(row["n"].alias("n"), row["form"].alias("form"), row["output"].alias("output"),
                        (ends - at(PREFIX) - len(PREFIX)).cast("long").alias("prefix_chars"),
                        F.when(row["form"] != "plain", middle.cast("long")).alias("middle_chars"))

    return docs.withColumn(out, bind(bind(drawn, laid_out), measured))
