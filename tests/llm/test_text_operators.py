"""Text operators against brute force, on small made-up rows."""

import os
import pickle
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import disclosure, html_text, line_dedup, mixing, near_join, packing, quality, tokens
from clickflow.llm.top_k import top_k

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def sentence(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def shingles(text, n=5):
    words = text.split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new"
    return " ".join(words)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(300)]
    vectors[7] = vectors[8] = vectors[9]  # ties
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (950, [1.0, None] * 3, "x"), (1000, [float("nan")] * 6, "x"), (1050, [], "x"), (1100, [1.0], "x"), (0, vectors[0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = {tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == want
    assert top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [sentence(rng, rng.randrange(1, 25), 60) for _ in range(60)]
    lines += [edited(rng, line, 1) for line in lines] + lines[:20] + ["", " \t"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)] + [None, ""]
    want, seen = {}, []
    for doc, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            if words := set(line.split()):
                if matches := {at for at, other in seen if len(words & other) >= 0.8 * len(words | other)}:
                    want[doc, k] = matches
                seen.append(((doc, k), words))
    docs = documents(spark, texts)
    got = {(a, b): (c, d) for a, b, c, d in line_dedup.repeated_lines(docs).collect()}
    assert got.keys() == want.keys()
    assert all(first in want[at] for at, first in got.items())
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want) for i, t in enumerate(texts)}
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_near_documents_equal_brute_force(spark):
    rng = random.Random(3)
    base = [sentence(rng, rng.randrange(5, 300)) for _ in range(30)]
    texts = base + [edited(rng, t, rng.randrange(1, 6)) for t in base for _ in range(3)] + base[:5] + [None, "", " ", "one", "one"]
    sets = [shingles(t or "") for t in texts]
    links, group = defaultdict(set), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                if a != sets[j]:
                    links[i].add(frozenset(sets[j]))
                    links[j].add(frozenset(a))
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_join.near_documents(documents(spark, texts)).collect()}
    assert got == {i: (group[i], len(links[i])) for i in range(len(texts))}
    assert near_join.near_documents(documents(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_class_of_near_copies_stays(spark):
    rng = random.Random(10)
    a, b = sentence(rng, 100), sentence(rng, 100)
    rows = [(5, a), (1, a), (1, a), (2, edited(rng, a, 1)), (2, b)]
    docs = spark.createDataFrame([(i, t, "en", "src0", len(t)) for i, t in rows], DOCS)
    assert sorted((r["doc_id"], r["text"]) for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == [(1, a), (2, b)]


def test_bands_reach_the_recall():
    bands, rows = near_join.plan_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 96


def test_personal_data_and_the_words_that_reveal_it(spark):
    # Made-up addresses and numbers.
    texts = [f"{sentence(random.Random(i), 6)} abc{'xyz'[i % 3]} Zanzibar ann@mail.example.org today" for i in range(5)]
    texts += [f"today we met user{i}@mail.example.org about things" for i in range(20)]
    texts += ["at 10.0.0.1 or 300.1.1.1, 4111 1111 1111 1111, +1 (017) 555-7713.", None, "", "a" * 200_000]
    found = disclosure.find_disclosures(documents(spark, texts))
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["from"] : s["to"]]) for s in r["spans"]] for r in found.collect()}
    assert ("term", "Zanzibar") in spans[0] and ("email", "ann@mail.example.org") in spans[0]
    assert spans[7] == [("email", "user2@mail.example.org")]
    assert spans[25] == [("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert spans[26] == spans[27] == spans[28] == []
    clean = documents(spark, texts).join(found, "doc_id").where("doc_id = 7").select(disclosure.redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "today we met [email] about things"


def test_revealing_words_are_found_in_the_whole_text_and_weighed_over_the_corpus(spark):
    # Made-up addresses and names.
    far = "Zanzibar. " + sentence(random.Random(1), 60)
    texts = [f"{far} {i} Zanzibar keeper ann@mail.example.org {'pqr'[i % 3] * 4}" for i in range(4)]
    texts += [f"{sentence(random.Random(2), 60)} write to ann@mail.example.org. {sentence(random.Random(3), 60)} Zanzibar"]
    texts += [f"the keeper of house {i} sleeps" for i in range(60)]
    found = disclosure.find_disclosures(documents(spark, texts)).collect()
    terms = {r["doc_id"]: [texts[r["doc_id"]][s["from"] : s["to"]] for s in r["spans"] if s["kind"] == "term"] for r in found}
    assert terms == {i: ["Zanzibar"] * (2 if i < 4 else 1 if i == 4 else 0) for i in range(65)}


def test_quality_ledger_and_ablations(spark):
    rng = random.Random(6)
    repeat = "a b c d " * 30
    texts = [sentence(rng, 80), "too short", repeat, sentence(rng, 60).upper(), None, "\n".join(["x y z"] * 3)]
    rows = quality.ledger(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row["quality_measures"]["n_words"], row["quality_measures"]["n_repeat_words"]) == (len(words), len(covered))
    assert [r["doc_id"] for r in quality.keep_good(documents(spark, texts)).collect()] == [0]
    report = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablations(quality.ledger(documents(spark, texts)), quality.BASE).collect()}
    assert report == {"too_few_words": (3, 2), "repeated_passages": (2, 1)}


def test_packing_round_trip(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.choice([0, 1, 5, 40, 300])) for _ in range(80)] + [None, "x <|endoftext|> y"]
    encode = tokens.load_encoder(os.environ["TOKENIZER_DIR"])
    pieces = packing.pack_documents(documents(spark, texts), capacity=256).collect()
    filled, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
        parts[p["doc_id"]].append(p)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or ""), 0], "<u4")
        assert sum(p["length"] for p in parts[i]) == len(ids)
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in parts[i])
    assert len(filled) <= 1.02 * sum(p["length"] for p in pieces) / 256 + 1


def test_mix_meets_weights_and_passes_shortages_on(spark):
    texts = ["one two three four five"] * 600
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 400, "big").when(F.col("doc_id") < 420, "tiny").otherwise("mid"))
    mixed = mixing.mix_sources(docs, {"source": {"big": 1, "tiny": 1, "mid": 1}}, domain=F.lit("d"), keep=0.5, epochs=2)
    count = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert count["tiny"] == 40 and abs(count["big"] - 130) <= 1 and abs(count["mid"] - 130) <= 1
    assert mixing.mix_sources(docs.limit(0), {}, domain=F.lit("d")).count() == 0


def test_mix_keeps_names_without_a_weight_and_loses_no_budget(spark):
    docs = documents(spark, ["one two three four five"] * 400)
    lang = F.when(F.col("doc_id") < 10, None).when(F.col("doc_id") < 20, "xx").when(F.col("doc_id") < 200, "no").otherwise("en")
    docs = docs.withColumn("lang", lang).withColumn("source", F.when(F.col("doc_id") < 220, "a").otherwise("b"))
    for rest in ({}, {None: 1}):
        mixed = mixing.mix_sources(docs, {"language": {"en": 3, "no": 0} | rest}, domain=F.col("source"), keep=0.5, epochs=1)
        count = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.count("*").alias("n")).collect()}
        # Domain a has 40 usable documents for its share of 100; b takes over the other 60.
        assert count == {None: 10, "xx": 10, "en": 180}


def test_token_counts_follow_edits(spark):
    rng = random.Random(8)
    count = lambda t: len(tokens.load_encoder(os.environ["TOKENIZER_DIR"])(t))
    text = "The quick fox's tail 123 jumps,  over\nthe  lazy dog. élan I'll " * 40
    tree = tokens.TokenTree.of(text, count)
    for _ in range(300):
        start = rng.randrange(len(text) + 1)
        text, work = tree.edit(text, start, min(rng.choice([0, 1, 30]), len(text) - start), rng.choice(["", " ", "x", " word", "'s"]), count)
        assert tree.total == count(text) and work < 4000
    docs = documents(spark, [text, None, ""])
    edit = F.array(F.struct(F.lit(5).alias("start"), F.lit(2).alias("removed"), F.lit("abc").alias("added")))
    after = {r["doc_id"]: (r["text"], r["n_tokens"]) for r in tokens.apply_edits(tokens.count_tokens(docs).withColumn("edits", edit)).collect()}
    assert after == {i: (t, count(t)) for i, t in enumerate([text[:5] + "abc" + text[7:], "abc", "abc"])}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>Some <b>bo</b>ld words<br>here<div class='ad'>Buy now</div><p>End.</article><footer>Imprint of us</footer>", "A & B Some bold words here End."),
        ("<body><div class='menu'><a>x</a></div><div><p>Text without an article element stands here.</p></div><div id='comments'><p>First! Great post, thanks a lot.</p></div>", "Text without an article element stands here."),
        ("<article><p>Three words here<ul><li>One<li>Two<li>Three</ul><p><a>Linked end</a></article><div><a>Menu</a></div>", "Three words here One Two Three Linked end"),
        ("<article><p>Before it" + "<div><a>x</a></div>" * 50 + "<p>After it</article>", "Before it " + "x " * 50 + "After it"),
        (
            "<article><h2 id='related-work'>Related work</h2><section id='comments-on-the-law'>On the law</section><p class='share-price'>It rose</p>"
            "<div class='related-posts'>Read more</div><div class='share'>Send</div><h2 id='comments'>Comments</h2></article>",
            "Related work On the law It rose Comments",
        ),
        ("<div><h2 id='social-history'>Social history</h2><p>of the town</p></div>", "Social history of the town"),
        ("<script>var a='</p>'</script>", ""),
        ("", ""),
        ("a < b and plain words", "a < b and plain words"),
    ],
)
def test_main_text(page, text):
    # Made-up pages; the scores are those of a typical corpus.
    assert html_text.main_text(page, {"": 0.9, "p": -0.05, "br": -0.05, "b": -0.05, "h1": -0.05, "div": -1, "a": -1}) == text
