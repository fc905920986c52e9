"""Vector search and near-duplicates, URL rules and dialogues, over small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from currant.llm import chat, search, urlfilter, vectordup

SCHEMA = "vec_id long, embedding array<double>"
UNUSABLE = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [float("inf")] * 16)]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    centres = random.normal(size=(300, 16))
    made = [c + random.normal(size=16) * spread for c in centres for spread in (0, 0, 0.05, 0.3, 0.5)]
    return np.array(made)


def test_near_vectors_equal_a_comparison_of_all_pairs(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + UNUSABLE, SCHEMA)
    found = {r.vec_id: r for r in vectordup.near_vectors(rows).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    first = np.arange(len(units))
    while (lower := np.minimum(first, np.where(close, first, len(units)).min(1))).tolist() != first.tolist():
        first = lower
    same = [found[i].component_id == first[i] and found[i].n_links == close[i].sum() - 1 for i in range(len(units))]
    assert np.mean(same) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in UNUSABLE)
    assert vectordup.near_vectors(rows.limit(0)).count() == 0


def test_search_finds_nearly_all_nearest(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + UNUSABLE, SCHEMA).withColumn("score", F.lit("clash"))
    found = search.nearest(rows, rows.where("vec_id % 20 = 0"), count=10).toPandas()
    hits = []
    for query, some in found.groupby("query_id"):
        some = some.sort_values("rank")
        scores = vectors @ vectors[query]
        assert np.allclose(some.score, scores[some.vec_id]) and some["rank"].tolist() == list(range(1, 11))
        assert list(zip(-some.score, some.vec_id)) == sorted(zip(-some.score, some.vec_id))
        scores[query] = -np.inf
        hits.append(len(set(some.vec_id) & set(np.argsort(-scores, kind="stable")[:10])) / 10)
    assert len(hits) == 75 and np.mean(hits) >= 0.9
    few = spark.createDataFrame([(20, [1.0, 0.0]), (21, [2.0, 0.0]), (22, [2.0, 0.0])], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in search.nearest(few, few.where("vec_id = 20")).orderBy("rank").collect()] == [(20, 1, 21, 2.0), (20, 2, 22, 2.0)]
    assert search.nearest(few.limit(0), few.limit(0)).count() == 0


def test_search_finds_enough_beside_repeated_rows(spark):
    # Query 0 stands there twice and query 1 thirty times, each among its own best.
    ids = [0] * 2 + [1] * 30 + list(range(2, 25))
    rows = spark.createDataFrame([(i, [100.0, float(i)] if i < 2 else [1.0, i / 100]) for i in ids], SCHEMA)
    found = search.nearest(rows, rows.where("vec_id < 2"), count=20).groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
    assert {r.query_id: sorted(r.ids) for r in found} == {0: [1] * 20, 1: [0, 0, *range(7, 25)]}


def test_url_rules_equal_a_search_of_the_list(spark):
    allowed, blocked = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
    hosts = ["example.org", "M.EXAMPLE.org", "notexample.org", "a.b.com", "com", "x.net", ""]
    paths = ["", "/", "/es/1", "/en/12?x=/es/", "/en/2", "/fr/#top", "/de/", "/DE/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme.org/es/", "x\n://example.org/es/", "http://org?://com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    for row in urlfilter.judge(pages, allowed, blocked).collect():
        rest = (row.url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].partition("?")[0].partition("#")[0]
        fits = [r for r in allowed + blocked if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, "block" if rule in blocked else "allow")


def test_cascade_is_exact_for_its_universe(spark):
    keys = [f"k{i}" for i in range(5000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    listed = keys[::37]
    cascade = urlfilter.Cascade(universe, len(keys), listed)
    assert len(cascade.levels) > 1
    assert sorted(r.key for r in universe.where(cascade.holds(F.col("key"))).collect()) == sorted(listed)


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up dialogue of three, with a repeated row, a turn without speaker or text, and a marker inside a text.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hi <|assistant|>"), (1, 2, "bob", "Hi <|assistant|>"), (1, 3, None, None), (1, 300, "ann", "Bye"), (2, 0, "system", "Alone")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.assistant) for r in rows) == [(1, 0, "ann"), (1, 0, "bob"), (1, 1, "ann"), (1, 1, "bob")]
    bob = next(r for r in rows if (r.part, r.assistant) == (0, "bob"))
    assert bob.prompt == "<|system|>\nBe brief.<|end|>\n<|user|>ann\nHi<|end|>\n<|assistant|>\nHi < |assistant|><|end|>\n<|user|>\n<|end|>\n"
    assert [bob.prompt[s.start:s.stop] for s in bob.learned] == ["Hi < |assistant|><|end|>"]


def test_later_parts_keep_the_opening_and_unnumbered_turns_repeat(spark):
    # A made-up dialogue.
    turns = [(1, None, "ann", "Yes"), (1, None, "ann", "Yes"), (1, 0, "system", "Be brief."), (1, 1, "bob", "Hi"), (1, 2, "system", "Later."), (1, 300, "ann", "Bye")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ann = {r.part: r for r in rows if r.assistant == "ann"}
    assert ann[0].prompt.count("Yes") == 2
    assert ann[1].prompt == "<|system|>\nBe brief.<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [ann[1].prompt[s.start:s.stop] for s in ann[1].learned] == ["Bye<|end|>"]


@pytest.mark.parametrize("seed", range(3))
def test_every_query_finds_enough_rows_beside_outliers(spark, seed):
    # Most vectors point one way, and eight the other.
    random = np.random.default_rng(seed)
    middle = random.normal(size=16)
    vectors = middle + random.normal(size=(400, 16)) * 0.3
    vectors[:8] = -middle + random.normal(size=(8, 16)) * 0.3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search.nearest(table, table, 20).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 400
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(rows["vec_id"]) & set(best[q])) / 20 for q, rows in found.groupby("query_id")]) > 0.9
