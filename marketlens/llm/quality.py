"""Quality rules whose cutoffs limit, with a guarantee, how many good documents they reject.

Each rule rejects documents in which one measure exceeds a cutoff. Cutoffs are
proposed on one half of the documents labelled as good and tested on the other.
If the rules reject k of n good test documents, the exact binomial distribution
says how likely so few rejections would be if the true rate were above the limit.

The rules are tested together, from loose to strict in a fixed order: first one rule
with the highest value that any good document had, then more rules, then lower
cutoffs. Each step rejects all that the one before rejects, and the first step that
is not proven safe ends the test, so an early end wastes no part of the allowed
error, and only the number of strata divides it. A stratum with too few labels to
prove the first step gets no cutoff.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import table_partitions

BLANK = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEVELS = (1.0, 0.9995, 0.999, 0.998, 0.995, 0.99)


def rule_measures() -> dict[str, Column]:
    """Rule name to its measure; higher is worse."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1)).cast("double")
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": share("word_chars", "n_words"),
        "short_words": -share("word_chars", "n_words"),
    }


def measure(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules build on; a null text counts as an empty one.

    n_words: runs of characters other than ASCII white space; word_chars: their
    characters; n_symbols: characters of ``#*$%&|<>``; n_lines: lines with a word;
    n_dup_lines: those equal to an earlier one; n_repeat_words: words within
    three-word windows that occur more than once in the text.
    """
    kept = [c for c in docs.columns if c not in (*COUNTS, "n_lines")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(*kept, text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    out = out.select(
        *kept, "_lines",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        windows.alias("_windows"))
    sorted_windows = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    out = out.select(
        *kept, "n_words", "word_chars", "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        sorted_windows.alias("_sorted"))
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return out.select(*kept, "n_lines", *COUNTS[:4], F.coalesce(
        F.when(F.col("_sorted").isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """The logarithm of the chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    odds = F.lit(p / (1 - p))
    step = lambda acc, i: F.struct(
        (acc["term"] + F.log(odds * (n - i + 1) / i)).alias("term"),
        _log_sum(acc["total"], acc["term"] + F.log(odds * (n - i + 1) / i)).alias("total"))
    first = n * F.log(F.lit(1 - p))
    terms = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), step, lambda acc: acc["total"])


def _log_sum(a: Column, b: Column) -> Column:
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def base_failure(least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def steps_of(rules: list[str]) -> list[dict[str, int]]:
    """From loose to strict: for each step, the rules in use with the number of their level."""
    return [dict.fromkeys(rules[:used], 0) for used in range(1, len(rules) + 1)] + [
        dict.fromkeys(rules, level) for level in range(1, len(LEVELS))]


def choose_cutoffs(measured: DataFrame, *, good: str = "quality", stratum: str = "lang", id_col: str = "doc_id",
                   limit: float = 0.01, error: float = 0.05) -> DataFrame:
    """stratum, rule, cutoff, tested and rejected: one row per stratum and rule.

    With a probability of at least 1 - ``error``, all rules together falsely reject
    at most a share ``limit`` of the good documents of every stratum that pass the
    base check. ``measured`` holds labelled documents; those without the label 1 in
    ``good`` are not used. The cutoff is null where no safe one is proven. ``tested``
    is the number of good documents that the stratum was tested on, ``rejected`` how
    many of them the accepted rules reject together.
    """
    rules = rule_measures()
    steps = steps_of(list(rules))
    salts = table_partitions(measured.sparkSession)  # a stratum may hold most documents, so its rows meet in many tasks
    values = measured.where((F.col(good) == 1) & ~base_failure()).select(
        stratum_name(stratum).alias("stratum"), (F.pmod(F.xxhash64(id_col), F.lit(2)) == 0).alias("tuning"),
        F.pmod(F.xxhash64(F.lit("salt"), id_col), F.lit(salts)).alias("salt"),
        *[value.alias(name) for name, value in rules.items()])
    proposed = values.where("tuning").groupBy("stratum").agg(*[
        F.percentile_approx(name, list(LEVELS), 10_000).alias(f"{name}_cutoffs") for name in rules]) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    rejects = lambda step: F.greatest(F.lit(False), *[
        F.col(name) > F.col(f"{name}_cutoffs")[level] for name, level in step.items()])
    strata = values.where("NOT tuning").join(proposed, ["stratum", "salt"]).groupBy("stratum").agg(
        F.count("*").alias("tested"), F.array(*[F.count_if(rejects(step)) for step in steps]).alias("rejected"),
        *[F.any_value(f"{name}_cutoffs").alias(f"{name}_cutoffs") for name in rules])
    # One row per stratum from here on.
    strata = strata.withColumn("allowed", F.log(F.lit(error) / F.count("*").over(Window.partitionBy())))
    n = F.col("tested")
    safe = F.transform("rejected", lambda k: F.when(k <= limit * n, log_binomial_cdf(k, n, limit) <= F.col("allowed"))
                       .otherwise(F.lit(False)))
    first_unsafe = F.array_position(safe, False).cast("int")
    strata = strata.withColumn("steps", F.when(first_unsafe == 0, F.lit(len(steps))).otherwise(first_unsafe - 1))
    level = lambda name: F.get(F.array(F.lit(None).cast("int"), *[F.lit(step.get(name)).cast("int") for step in steps]),
                               F.col("steps"))
    return strata.select("stratum", "tested", F.get("rejected", F.col("steps") - 1).alias("rejected"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.get(f"{name}_cutoffs", level(name)).alias("cutoff")) for name in rules
    ])).alias("found")).select("stratum", "found.rule", "found.cutoff", "tested", "rejected")


def stratum_name(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judge(measured: DataFrame, cutoffs: DataFrame, *, stratum: str = "lang", least_words: int = 50,
          most_repeated: float = 0.5) -> DataFrame:
    """Add base_failed, failed_rules and kept to measured documents.

    A document fails the base check if it has fewer than ``least_words`` words or
    if more than ``most_repeated`` of them are repeated. It is kept if it passes
    that check and every rule with a cutoff in its stratum. Documents of a stratum
    without cutoffs face the base check alone; a null stratum is one of its own.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    base = base_failure(least_words, most_repeated)
    failed = F.array_compact(F.array(*[
        F.when(value > F.col("_cutoffs")[name], F.lit(name)) for name, value in rule_measures().items()]))
    out = measured.drop("base_failed", "failed_rules", "kept").withColumn("_stratum", stratum_name(stratum))
    out = out.join(by_stratum.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
    return out.withColumns({"base_failed": base, "failed_rules": F.coalesce(failed, F.array().cast("array<string>"))}) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_stratum", "_cutoffs")
