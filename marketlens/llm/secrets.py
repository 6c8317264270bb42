"""Secrets in texts, found through a trigram index.

From each rule's regular expression follows which trigrams a text must hold to
match it: all of a fixed string's, or those of one of several alternatives. An
inverted index lists the documents of each such trigram. Intersecting its
postings leaves few candidates, and only those are scanned with the expression.
Rules without a mandatory trigram, such as a run of hexadecimal digits, scan all
documents.

Everything that touches documents is expressed with DataFrame functions. The
index is limited to the trigrams that some rule asks for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` has fewer than ``least_chars`` characters are dropped."""

    kind: str
    pattern: str
    least_chars: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # the same matches as runs of any length of which those under 24 are dropped
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# A query is None (any text may match), a trigram, or ("and" | "or", queries).
Query = None | str | tuple


def trigram_query(pattern: str) -> Query:
    """Which trigrams, in lower case, every text that matches ``pattern`` must hold."""
    strings, query, _ = _required(re._parser.parse(pattern))
    return _both(query, _any_of(strings))


def _required(tree, most: int = 32) -> tuple[set[str], Query, bool]:
    """The known strings that end a part of the expression, a query for what lies before them, and whether
    the strings are all of it."""
    strings, query, whole = {""}, None, True
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            options: set[str] | None = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            options, inner = _alone(value[-1])
            query = _both(query, inner)
        elif name == "BRANCH":
            branches = [_alone(branch) for branch in value[1]]
            if all(known is not None for known, _ in branches):
                options = set().union(*(known for known, _ in branches))
            else:
                options = None
                query = _both(query, _either([_both(q, _any_of(known or {""})) for known, q in branches]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options, _ = _alone(value[2])
            options = options and options | {""}
        else:
            options = None
            if name == "MAX_REPEAT" and value[0] > 0:
                known, inner = _alone(value[2])
                query = _both(query, _both(inner, _any_of(known or {""})))
        if options is None or len(strings) * len(options) > most:
            query = _both(query, _any_of(strings))
            strings, whole = {""} if options is None else options, False
        else:
            strings = {a + b for a, b in product(strings, options)}
    return strings, query, whole


def _alone(tree) -> tuple[set[str] | None, Query]:
    """All strings of a part of the expression if they are few and fixed, else None and its query."""
    strings, query, whole = _required(tree)
    return (strings, None) if whole else (None, _both(query, _any_of(strings)))


def _any_of(strings: set[str]) -> Query:
    if any(len(s) < 3 for s in strings):
        return None
    return _either([reduce(_both, (s[i:i + 3] for i in range(len(s) - 2))) for s in sorted(strings)])


def _both(a: Query, b: Query) -> Query:
    return b if a is None else a if b is None or a == b else ("and", (a, b))


def _either(queries: list[Query]) -> Query:
    return None if None in queries else queries[0] if len(queries) == 1 else ("or", tuple(queries))


def query_trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(query_trigrams, query[1]))
    return set() if query is None else {query}


def holds(query: Query, trigrams: Column) -> Column:
    """Whether an array of trigrams satisfies ``query``."""
    if query is None:
        return F.lit(True)
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    join = (lambda a, b: a & b) if query[0] == "and" else (lambda a, b: a | b)
    return reduce(join, (holds(part, trigrams) for part in query[1]))


def trigram_index(docs: DataFrame, trigrams: set[str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The postings (trigram, doc_id) of the given trigrams; upper and lower case are the same."""
    wanted = F.array(*map(F.lit, sorted(trigrams))) if trigrams else F.array().cast("array<string>")
    return docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).alias("_text")) \
        .select("doc_id", F.explode(F.filter(wanted, lambda t: F.contains("_text", t))).alias("trigram")) \
        .sortWithinPartitions("trigram")


def rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """The rule's matches in order: start and end in characters, the rule's number and its kind."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = part["hit"].isNotNull() & (F.length(part["value"]) >= rule.least_chars)
        return F.struct(end.alias("at"), F.when(found, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, scratch: Scratch, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and secrets of every document: an array of (start, number, end, kind), sorted.

    Positions count characters, ``end`` is exclusive and ``number`` is the rule's
    place in ``rules``. Matches of one rule do not overlap, those of two may. Null
    and empty texts have none. Rows with equal ids are each scanned for whatever
    rule one of them may match; rows without an id are scanned for all rules.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = scratch.store(trigram_index(docs, set().union(*map(query_trigrams, queries)), id_col=id_col,
                                           text_col=text_col), "postings")
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    rule_numbers = F.array_compact(F.array(*[
        F.when(holds(query, F.col("trigrams")), F.lit(i)) for i, query in enumerate(queries) if query is not None]))
    candidates = scratch.store(held.select("doc_id", rule_numbers.alias("candidate_of")).where(F.size("candidate_of") > 0),
                               "candidates")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    spans = [rule_spans(F.col("_text"), rule, i) if queries[i] is None else
             F.when(F.col("doc_id").isNull() | F.array_contains("candidate_of", i), rule_spans(F.col("_text"), rule, i))
             for i, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    return texts.join(candidates, "doc_id", "left").select(
        "doc_id", F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans])).alias("secrets"))
