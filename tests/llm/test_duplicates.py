"""SimHash groups and line deduplication against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import line_runs, simhash
from marketlens.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """id -> smallest id reachable over links of at most 3 differing bits."""
    group = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if group[a] < group[b] and (values[a] ^ values[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    return group


def check_groups(docs, scratch):
    values = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    got = simhash.near_duplicates(docs, scratch, shard_rows=20).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == values
    assert {r.doc_id: r.component_id for r in got} == plain_groups(values)
    assert len(got) == docs.count()


def test_groups_of_odd_documents(odd_docs, scratch):
    check_groups(odd_docs, scratch)


def test_groups_of_documents(documents, scratch):
    check_groups(documents, scratch)


def test_nothing_to_group(odd_docs, scratch):
    assert simhash.near_duplicates(odd_docs.limit(0), scratch).count() == 0


def test_one_document_of_each_group_stays(documents, scratch):
    values = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    kept = [r.doc_id for r in simhash.one_per_group(documents, scratch).collect()]
    assert sorted(kept) == sorted(set(plain_groups(values).values()))


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    flip = lambda v: v ^ (np.uint64(1) << rng.integers(0, 64, len(v)).astype(np.uint64))
    values = np.unique(np.concatenate([values, flip(flip(values[:600])), flip(flip(flip(np.repeat(values[:1], 900))))]))
    every, none = np.arange(len(values)), np.arange(0)
    found, brute = simhash.Forest(len(values)), simhash.Forest(len(values))
    for shift in (0, 32):
        tree = simhash.Tree(((values[:500] >> np.uint64(shift)) & simhash.HALF).astype(np.uint32), 8, 1)
        for own, guests, _ in tree.shards(((values >> np.uint64(shift)) & simhash.HALF).astype(np.uint32)):
            simhash.link_within(values, own, guests, 3, found, shift=shift, leaf=50)
    brute.join(*np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 3))
    assert (found.low == brute.low).all() and (found.low != every).sum() > 1000 and not len(none)


def test_components_of_chains_and_stars(spark, scratch):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 20)}, 201: 200}


def plain_lines(docs):
    """(doc_id, text after dropping) with each long line kept in its smallest id only."""
    space = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(space))
    owner = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(doc, owner.get(key(line), doc))
    return sorted((doc, "\n".join(line for line in (text or "").split("\n") if len(key(line)) < 10 or owner[key(line)] == doc))
                  for doc, text in docs)


def test_lines_of_documents(odd_docs, documents, scratch, spark):
    for docs in (odd_docs, documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = line_runs.drop_repeated_lines(docs, line_runs.Scratch(spark, "lines")).collect()
        assert sorted((r.doc_id, r.text) for r in got) == plain_lines(rows)
        assert sum(r.n_lines for r in got) == sum((t or "").count("\n") + 1 for _, t in rows)


def test_runs_are_merged_by_level_and_replays_change_nothing(spark, scratch):
    index = line_runs.LineIndex(scratch, fanout=2)
    docs = [spark.createDataFrame([(i, f"a line that all have\na line of document {i}")], "doc_id long, text string") for i in range(4)]
    for batch in docs:
        index.add(batch)
    assert index.describe() == '[[], [], ["run-00006-level-2"]]'
    index.add(docs[2])
    assert [index.apply(d).first().n_dropped for d in docs] == [0, 1, 1, 1]


def test_stored_runs_are_neither_shuffled_nor_sorted_again(spark, scratch, monkeypatch):
    plans, store = [], scratch.store_sorted

    def watch(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, *rest)

    monkeypatch.setattr(scratch, "store_sorted", watch)
    index = line_runs.LineIndex(scratch, fanout=3)
    for i in range(3):
        index.add(spark.createDataFrame([(i, f"a line that all have\na line of document {i}")], "doc_id long, text string"))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1, 1, 0]
    assert [plan.count("Sort [") for plan in plans] == [0, 1, 1, 0]
    assert [plan.count("SortMergeJoin") for plan in plans] == [0, 1, 2, 0]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("sorted_")]


def test_batches_hold_each_row_once(odd_docs):
    docs = odd_docs.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    parts = line_runs.id_batches(docs, 4)
    assert sum(p.count() for p in parts) == docs.count()
