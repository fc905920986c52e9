"""Hard negatives, lexical ranking and fingerprints against plain loops, over small tables made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from currant.llm import fingerprints, lexical, shingles
from currant.llm.negatives import Packed, hard_negatives

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_packed_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high, width in ((-300, 300, 64), (-3, 900, 7), (0, 1, 1), (-(1 << 20), 1 << 20, 5), (0, 1, 0)):
        rows, anchors = draw.integers(low, high, (41, width)), draw.integers(low, high, (6, width))
        packed = Packed(rows, int(np.abs(anchors).max(initial=0)))
        assert (packed.scores(anchors) == anchors @ rows.T).all()
    assert Packed(draw.integers(-300, 300, (9, 64)), 300).fields == 2
    with pytest.raises(ValueError):
        Packed(np.full((2, 4), 1 << 30), 1 << 30)


def loop_of_negatives(rows, anchors):
    """Expected (anchor, positive, rank, negative, scores) of complete rows, all pairs compared."""
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    found = []
    for anchor, vector, label in anchors:
        others = sorted((-score(vector, v), k, other) for k, v, other in rows if k != anchor)
        for s, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [o for o in others if o[2] != label and 50 * -s <= 100 * -o[0] <= 95 * -s][:3]
            found += [(anchor, positive, i + 1, k, -s, -n) for i, (n, k, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("labels", [[0], [0, 0, 0, 1], list(range(7))])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, labels):
    draw = random.Random(2)
    middle = [draw.uniform(-0.5, 0.5) for _ in range(8)]
    rows = [(i, [round(m + draw.uniform(-0.3, 0.3), 1) for m in middle], draw.choice(labels)) for i in range(300)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(12)] + [(2000, [0.0] * 8, 0)]  # ties, and a vector of zeros
    odd = [(None, middle, 0), (3000, None, 0), (3001, [None] + middle[1:], 1), (3002, [float("nan")] * 8, 0), (3003, middle, None), (3004, [float("inf")] * 8, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumns({c: F.lit("clash") for c in ("key", "cell", "place", "goals")})
    mined = hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id > 2500"))
    assert sorted(map(tuple, mined.collect())) == loop_of_negatives(rows, [r for r in rows if r[0] % 10 == 0])


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.75, 0.0], 1), (3, [0.75, 0.0], 1)]
    table = spark.createDataFrame(rows, schema)
    mined = hard_negatives(table, table.where("vec_id = 1")).collect()
    assert [r[:] for r in sorted(mined)] == [(1, 2, 1, 3, 65536, 49152)] * 2 + [(1, 2, 2, 3, 65536, 49152)] * 2
    assert hard_negatives(table, table.limit(0)).count() == hard_negatives(table.limit(0), table.limit(0)).count() == 0


def loop_of_matches(docs, items, count):
    """Expected (item, rank, document, score) by the ranking formula, term by term."""
    counts = [Counter(TERM.findall(lower(text))) for _, text in docs]
    total, length = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    found = []
    for item in {k for k, _ in items}:
        asked = {t for k, text in items if k == item for t in TERM.findall(lower(text))}
        ranked = []
        for (key, _), c in zip(docs, counts):
            score = 0
            for term in asked & set(c):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in d for d in counts) + 1)))
                damping = 10 + 90 * sum(c.values()) * total // length
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * damping))
            if score:
                ranked.append((-score, key is None, key or 0, key))
        found += [(item, i + 1, r[3], -r[0]) for i, r in enumerate(sorted(ranked)[:count])]
    return found


@pytest.mark.parametrize("postings", [lexical.POSTINGS, 40])
def test_best_documents_equal_a_plain_ranking(spark, postings):
    draw = random.Random(4)
    words = [*"abcdefg", "É", "é", "漢字", "x1", "STRASSE", "straße", "\u212a"]  # the last is the Kelvin sign, no K
    text = lambda most: "".join(draw.choice(words) + draw.choice([" ", "-", "\n", ", ", "_"]) for _ in range(draw.randint(0, most)))
    docs = [(i, text(30)) for i in range(200)] + [(None, "a é straße"), (500, None), (501, ""), (502, "x1 " * 3000), (7, "g g STRASSE"), (7, "g g STRASSE")]
    items = [(i, text(8)) for i in range(30)] + [(3, "x1"), (3, None), (None, "straße 漢字"), (40, None), (41, "nowhere")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("key", "item", "score", "rank")})
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical.best_documents(table.repartition(7), asked, 4, postings_at_once=postings).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=order) == sorted(loop_of_matches(docs, items, 4), key=order)


def test_best_documents_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical.best_documents(docs.limit(0), items).count() == lexical.best_documents(docs, items.limit(0)).count() == 0
    assert lexical.best_documents(docs, items).collect()[0][:3] == (1, 1, 1)


def test_terms_do_not_depend_on_the_window():
    import pyarrow as pa
    text = "One, two--THREE " + "long" * 50 + " ünï " * 20
    for size in (1, 3, 64, 10_000):
        assert [t.decode() for some in lexical.terms(pa.scalar(text), size) for t in some] == TERM.findall(lower(text))


def test_likeness_estimates_shared_shingles(spark):
    draw = random.Random(6)
    pairs = []
    for _ in range(150):
        words = [str(draw.randint(0, 99999)) for _ in range(draw.randint(5, 900))]
        cut = draw.randint(0, len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + [str(draw.randint(0, 99999)) for _ in words[cut:]])))
    table = spark.createDataFrame(pairs, "a string, b string")
    found = fingerprints.with_fingerprints(table, {"a": "x", "b": "y"}).withColumn("near", fingerprints.likeness("x", "y")).collect()
    sets = [[set(s.tolist()) for s in shingles.shingle_sets(list(p))] for p in pairs]
    errors = [r.near - len(a & b) / len(a | b) for r, (a, b) in zip(found, sets)]
    assert max(map(abs, errors)) < 0.2 and abs(np.mean(errors)) < 0.02


def test_fingerprints_of_odd_texts(spark):
    rows = [(1, None), (1, " \n"), (2, "One two"), (2, "one\ttwo"), (3, "other"), (4, "one two " * 3), (None, "one two " * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print0", F.lit("clash")).withColumn("others", F.lit(5))
    done = fingerprints.with_fingerprints(table, {"text": "fingerprint"})
    assert done.columns == ["doc_id", "print0", "others", "fingerprint"]
    none, blank, a, b, c, d, e = (r.fingerprint for r in done.collect())
    assert none == blank == "" and a == b and d == e and len({a, c, d}) == 3 and len(a) == fingerprints.BINS
    near = fingerprints.with_fingerprints(table.crossJoin(table.limit(3).select(F.col("text").alias("second"))), {"text": "x", "second": "y"})
    values = {(r.x, r.y): r.near for r in near.withColumn("near", fingerprints.likeness("x", "y")).collect()}
    assert values["", ""] == values[a, a] == 1 and values[a, ""] == 0 and values[c, a] < 0.2
    assert fingerprints.with_fingerprints(table.limit(0), {"text": "fingerprint"}).count() == 0


def test_long_texts_have_the_same_shingles_in_pieces():
    draw = random.Random(7)
    for _ in range(300):
        text = "".join(draw.choice(["a", "B", "é"]) * draw.randint(1, 6) + draw.choice([" ", "\n\n", "\t "]) for _ in range(draw.randint(0, 60)))
        text = text[draw.randint(0, 3):] + draw.choice(["", "  " * 20])
        whole = shingles.shingle_sets([text])[0].tolist()
        assert shingles.shingle_sets([text, "x"], 16)[0].tolist() == whole
    giant = "word " + "A" * 40 + " end"
    assert shingles.shingle_sets([giant], 16)[0].tolist() == shingles.shingle_sets([giant.lower()], 16)[0].tolist() != shingles.shingle_sets([giant + "s"], 16)[0].tolist()
