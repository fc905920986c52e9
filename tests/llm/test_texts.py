"""Tokenising, near-duplicates, mixing, quality and likelihood over small texts made up for the tests."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from currant.llm import encoding, likelihood, mixing, neardup, pretokens, quality, shingles, tokencounts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Clashing column names, equal rows, null and empty texts, and a special string inside a text.
ODD = [(1, None, "a"), (2, "", "a"), (3, "it's 'll  x\n\n y<|endoftext|> z", None), (3, "it's 'll  x\n\n y<|endoftext|> z", None), (None, "=" * 5000 + "é漢🙂 " * 50, "b")]
SCHEMA = "doc_id long, text string, source string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    from pyspark.sql import functions as F
    return spark.createDataFrame(ODD, SCHEMA).withColumns({c: F.lit("clash") for c in ("ids", "key", "size", "kept", "score", "node")})


def test_pretokens_equal_the_pattern():
    draw = random.Random(1)
    texts = ["".join(draw.choices("'''srevltmdx  \n\t é7٣!,#–漢\U0001F600", k=draw.randint(0, 12))) for _ in range(20_000)]
    cut = pretokens.split(texts, pretokens.class_table())
    for i, text in enumerate(texts):
        words = [cut.data[cut.starts[k]:cut.starts[k + 1]].decode() for k in range(cut.first[i], cut.first[i + 1])]
        assert words == regex.findall(PATTERN, text)


def test_letters_and_numbers_are_those_of_both_libraries(spark):
    from pyspark.sql import types as T
    from tokenizers import Tokenizer
    table = pretokens.class_table()
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (table[c] != pretokens.OTHER or c % 97 == 0)]
    texts = ["".join(f"{chr(c)}'s " for c in codes[i:i + 500]) for i in range(0, len(codes), 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]))
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoding.read_ranks(path), special_tokens={})
    assert {r.doc_id: r.ids for r in encoding.encode(docs, path).collect()} == dict(enumerate(library.encode_ordinary_batch(texts)))
    path = vocabulary("byte_bpe_50k.json")
    counts = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert {r.doc_id: r.n_tokens for r in tokencounts.count_tokens(docs, path).collect()} == dict(enumerate(counts))


def test_long_texts_split_alike_in_pieces():
    draw = random.Random(8)
    for _ in range(2000):
        text = "".join(draw.choices(["'s", "'re", "r", "e", "'", "  ", " ", "\n", "7", "é", "漢", ", ", ".", "_", "—"], k=draw.randint(0, 40)))
        assert [w for piece in pretokens.pieces(text, draw.randint(1, 9)) for w in regex.findall(PATTERN, piece)] == regex.findall(PATTERN, text)


def test_long_texts_have_the_ids_and_counts_of_short_ones(spark, monkeypatch):
    text = "It's one, two  three\n\n<|endoftext|> 'll 漢字。 " * 60
    path, counted = vocabulary("byte_bpe_multi_50k.tiktoken"), vocabulary("byte_bpe_50k.json")
    encoder = encoding.Encoder(encoding.read_ranks(path), pretokens.class_table())
    whole = encoder.encode([text, "", "x"])
    docs = spark.createDataFrame([(1, text), (2, "x"), (3, None)], "doc_id long, text string")
    tokens = sorted(map(tuple, tokencounts.count_tokens(docs, counted).collect()))
    monkeypatch.setattr(encoding, "CHARS_AT_ONCE", 50)
    monkeypatch.setattr(tokencounts, "CHARS_AT_ONCE", 50)
    encoder.forget()
    assert [a.tolist() for a in encoder.encode([text, "", "x"])] == [a.tolist() for a in whole]
    assert sorted(map(tuple, tokencounts.count_tokens(docs, counted).collect())) == tokens


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoding.read_ranks(path), special_tokens={})
    encoded = encoding.encode(odd_docs, path)
    expected = sorted(library.encode_ordinary(text or "") for _, text, _ in ODD)
    assert sorted(r.ids for r in encoded.collect()) == expected
    assert sorted(bytes(r.decoded) for r in encoding.decode(encoded, path).collect()) == sorted((text or "").encode() for _, text, _ in ODD)
    assert encoding.encode(odd_docs.limit(0), path).count() == 0


def test_token_counts_equal_the_library(odd_docs, monkeypatch):
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = tokencounts.count_tokens(odd_docs, path).collect()
    expected = [(len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)) for _, text, _ in ODD]
    assert sorted((r.n_bytes, r.n_tokens) for r in counted) == sorted(expected)
    assert tokencounts.count_tokens(odd_docs.limit(0), path).count() == 0
    monkeypatch.setattr(tokencounts, "TASKS", 2)
    assert sorted(map(str, tokencounts.count_tokens(odd_docs.repartition(5), path).collect())) == sorted(map(str, counted))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    originals = [[draw.choice("abcdefgh") + str(draw.randint(0, 999)) for _ in range(draw.randint(1, 200))] for _ in range(40)]
    texts = []
    for words in originals:
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randint(0, 99))
            texts.append(" ".join(copy).upper() if draw.random() < 0.3 else "\t".join(copy))
    texts += [None, "", " \n", "one two", "ONE two"]
    sets = [set() if not (w := (t or "").lower().split()) else {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
        if first == (again := [first[f] for f in first]):
            break
        first = again
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), first[i], first[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = neardup.near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (2, 2, True), (3, 3, False), (3, 3, True)]
    assert neardup.deduplicated(odd_docs).columns == odd_docs.columns
    assert neardup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a row landed three times, another text under its key, near copies without keys, and one under a key of its own.
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, text, "x")] * 3 + [(1, other, "x"), (None, other + " end", "x"), (None, text + " end", "x"), (0, other, "x"), (None, "alone", "x"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id is None, r.text) for r in neardup.deduplicated(docs).collect()) == [(False, text), (False, other), (True, "alone")]
    unnamed = spark.createDataFrame([(None, text, "x"), (None, text + " end", "x"), (None, other, "x")], SCHEMA)
    assert neardup.deduplicated(unnamed).count() == 2


def test_shingle_hashes_do_not_depend_on_the_batch():
    texts = ["a b c d e f", "A  b\nc d e", "x", ""]
    together = shingles.shingle_sets(texts)
    assert [s.tolist() for s in together] == [shingles.shingle_sets([t])[0].tolist() for t in texts]
    assert [len(s) for s in together] == [2, 1, 1, 0]


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(1, 9), draw.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs).toPandas()
    assert (mixed["size"] == [len((r[1] or "").split()) for r in sorted(rows, key=lambda r: mixed.doc_id.tolist().index(r[0]))]).all()
    by_source = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1
    assert (abs(by_source.taken - by_source.target) <= 9).all()
    # b, c and null reach their limit or their weight's share; the weights are 3, 1, 2 and 3 again.
    free = by_source[by_source.target < 2 * by_source["size"] - 1]
    weights = dict(zip(["a", "b", "c"], [3, 1, 2]))
    rates = [row.target / weights.get(source, 3) for source, row in free.iterrows()]
    assert np.allclose(rates, rates[0])
    assert mixing.mixed(docs).count() == mixing.mix(docs).agg({"copies": "sum"}).first()[0]


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mix(odd_docs).count() == len(ODD)
    assert mixing.mixed(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_quality_is_learned_from_single_passages(spark, odd_docs):
    draw = random.Random(7)

    def line(bad):  # made-up prose, or made-up shouting
        words = [draw.choice(["the", "river", "stone", "was", "green"]) for _ in range(12)]
        return " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."

    rows = [(i, "\n".join(line(i % 4 == 0 and j == 2) for j in range(5)), None) for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(800)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    held = quality.score(docs.where(quality.held_out(docs.doc_id)), model).collect()
    assert len(held) > 100 and all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held)
    assert all(0 <= r.score <= 1 for r in quality.score(odd_docs, model).collect())
    assert quality.good_documents(odd_docs, model).columns == odd_docs.columns
    assert quality.good_documents(odd_docs, quality.fit(odd_docs, labels.limit(0))).count() == len(ODD)


def test_likelihood_prefers_the_usual_order(spark, odd_docs):
    draw = random.Random(9)
    names = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(names[(start + k) % 60] for k in range(40)), None) for i in range(400) if (start := draw.randrange(60)) >= 0]
    model = likelihood.fit(spark.createDataFrame(rows, SCHEMA))
    shuffled = [(i + 1000, " ".join(draw.sample(t.split(), 40)), None) for i, t, _ in rows]
    scored = likelihood.score(spark.createDataFrame(rows + shuffled, SCHEMA), model).toPandas()
    usual = scored.doc_id < 1000
    assert scored[usual].per_word.mean() > scored[~usual].per_word.mean()
    assert np.allclose(scored.per_word * scored.n_words, scored.log_likelihood)
    assert {r.n_words for r in likelihood.score(odd_docs, likelihood.fit(odd_docs)).collect() if r.doc_id in (1, 2)} == {0}
    assert likelihood.score(odd_docs.limit(0), likelihood.fit(odd_docs.limit(0))).count() == 0


def test_likelihood_learns_from_all_documents(spark):
    # Made-up texts whose words always stand in one order, among many more that teach nothing about it.
    draw = random.Random(11)
    names = [f"w{i}" for i in range(60)]
    usual = [" ".join(names[(start + k) % 60] for k in range(40)) + f" u{i}" for i in range(1500) if (start := draw.randrange(60)) >= 0]
    noise = spark.range(300_000).selectExpr("id as doc_id", "concat('n', id) as text", "cast(null as string) as source")
    model = likelihood.fit(noise.union(spark.createDataFrame([(i, t, None) for i, t in enumerate(usual)], SCHEMA)))
    shuffled = [" ".join(draw.sample(t.split(), 41)) for t in usual[:200]]
    scored = likelihood.score(spark.createDataFrame([(i, t, None) for i, t in enumerate(usual[:200] + shuffled)], SCHEMA), model).toPandas()
    assert scored[scored.doc_id < 200].per_word.mean() > scored[scored.doc_id >= 200].per_word.mean() + 1


def test_vocabulary_grows_with_the_corpus(spark):
    counts = spark.range(60_000).selectExpr("id as word", "401L as times")
    vocabulary, total = likelihood._vocabulary(counts)
    assert total == 60_000 * 401 and len(vocabulary.words) == int(8 * total ** 0.5) > 1 << 15


def test_likelihood_tells_words_of_one_frequency_apart(spark):
    # Made-up texts on 40 topics with 100 words each, all about equally frequent.
    draw = random.Random(13)
    topics = [[f"t{t}w{i}" for i in range(100)] for t in range(40)]
    texts = [" ".join(draw.choices(topics[i % 40], k=100)) for i in range(6000)]
    mixed = [" ".join(draw.choice(draw.choice(topics)) for _ in range(100)) for _ in range(200)]
    model = likelihood.fit(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    scored = likelihood.score(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts[:200] + mixed)], SCHEMA), model).toPandas()
    assert scored[scored.doc_id < 200].per_word.mean() > scored[scored.doc_id >= 200].per_word.mean() + 1.5
