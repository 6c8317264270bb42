"""Spelling variants: words that are one edit apart, grouped under their most frequent form.

A word's letters, with repeats numbered, are the ones of a long binary vector.
One inserted or deleted letter changes one place of it, one replaced letter two.
The places are dealt into parts; whichever two of them an edit touches, the other
parts stay equal. Every word therefore gets one signature per choice of parts to
leave out (PartEnum), and near words share at least one signature exactly, so a
plain equality join finds them all. What else the two words must share goes into
the signatures as well: the shorter one's length, and the half without the edit.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def running_words(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, word) per run of Latin letters in the texts, A-Z in lower case; a null text has none."""
    words = F.regexp_extract_all(F.translate(text_col, CAPITALS, SMALL), F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(words).alias("word"))


def drop_letters(words: DataFrame, every: int) -> DataFrame:
    """Delete one letter from about one in ``every`` of the (id, word) combinations.

    Both the choice and the place follow from the CRC-32 of ``id:word``, so typing
    errors of a known rate can be repeated exactly. A null id counts as empty.
    """
    h = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
    at = (h % F.length("word")).cast("int")
    shorter = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return words.withColumn("word", F.when(h % every == 0, shorter).otherwise(F.col("word")))


def vocabulary(words: DataFrame, *, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """Each word of at least ``least_chars`` characters with its number of rows ``n``, if at least ``least_count``."""
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_count)


def signed_words(words: DataFrame, *, parts: int = 3) -> DataFrame:
    """(signature, word, n): the hashed signatures of every word; two words one edit apart share at least one."""
    spelt = words.withColumn("letters", F.array_sort(F.split("word", "")))
    spelt = spelt.select("word", "n", F.transform(
        "letters", lambda c, i: F.xxhash64(c, i - F.array_position("letters", c))).alias("places"))
    # The exclusive or of the places' hashes stands for the set of them.
    mixed = lambda part: F.aggregate(F.filter("places", lambda x: F.pmod(x, F.lit(parts)) == part),
                                     F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))
    spelt = spelt.select("word", "n", *[mixed(part).alias(f"part_{part}") for part in range(parts)])
    size, found = F.length("word"), []
    # A replaced letter keeps the length and changes two places. A missing one changes
    # one place, and the longer word signs with the shorter one's length as well.
    for kind, short, changed in (("replaced", size, 2), ("missing", size, 1), ("missing", size - 1, 1)):
        half = F.floor(short / 2).cast("int")
        ends = F.col("word").substr(F.lit(1), half), F.col("word").substr(size - short + half + 1, short - half)
        for kept in combinations([f"part_{part}" for part in range(parts)], parts - changed):
            found += [F.xxhash64(F.lit(f"{kind} {kept} {side}"), short, end, *kept) for side, end in enumerate(ends)]
    return spelt.select(F.explode(F.array(*found)).alias("signature"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every two different words one edit apart, in both directions."""
    signed = signed_words(words)
    # Spark takes the signatures for as small as the words they come from, and would broadcast them.
    other = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n")).hint("merge")
    pairs = signed.join(other, "signature").where(F.col("word") < F.col("other")) \
        .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    turned = F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(turned))


def follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) for a table of (word, form): the last word reached by going from form to form.

    Every turn doubles the way covered. Forms must not lead in a circle.
    """
    roots, turn = scratch.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        turn += 1
        step = scratch.store(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            f"roots-{turn}")
        scratch.drop(f"roots-{turn - 1}")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, scratch: Scratch, *, times: int = 5) -> DataFrame:
    """Group a vocabulary (word, n) into frequent forms and their variants.

    The form of a word is the most frequent word one inserted, deleted or replaced
    character away, the first in code-point order among equals, if it is at least
    ``times`` as frequent; otherwise null. Returns word, form, root (where the
    forms lead to in the end, the word itself without one), n, n_near (words one
    edit away) and form_n. An empty vocabulary gives an empty table; words must
    be distinct and not null.
    """
    words = scratch.store(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    near = scratch.store(near.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                                     F.when(frequent, -F.col("best.rank")).alias("form_n")), "near")
    roots = follow(near.where("form IS NOT NULL"), scratch)
    return words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
