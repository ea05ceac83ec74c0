"""Made-up texts and tables that once stalled, crashed or lost rows."""

import time

import corpus_pipeline
import tokenizers
from pyspark.sql import functions as F

from clickflow.llm import disclosure, html_text, line_dedup, mixing, packing, tokens
from clickflow.llm.top_k import top_k


def test_long_numbers_are_no_addresses_unless_zero():
    assert [s[0] for s in disclosure.protected_spans("0" * 5000 + ".0.0.0 and " + "9" * 5000 + ".1.1.1")] == ["ip"]


def test_very_long_blanks_are_encoded(spark):
    import os

    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b <|endoftext|>"
    whole = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert tokens.load_encoder(folder)(text) == whole.encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert packing.pack_documents(df).agg(F.sum("length")).first()[0] == len(whole.encode(text, add_special_tokens=False).ids) + 1


def test_broken_markup_takes_linear_time():
    for page in ('<a b="' * 170_000, "<a " * 300_000, "<!" * 500_000, "</" * 500_000, "<p>kept</p>" + "<a b='" * 170_000):
        began = time.time()
        found = [value for kind, value, *_ in html_text.tokens(page) if kind == "text"]
        assert time.time() - began < 5
    assert found[0] == "kept"
    assert [v for k, v, *_ in html_text.tokens('<p title="a > b">one</p><p title="x>two</p>') if k == "text"] == ["one", "two"]


def test_large_components_are_scored(spark):
    df = spark.createDataFrame([(0, [3e5, 1.0]), (1, [1.0, 0.0]), (2, [-3e5, 0.0])], "vec_id long, embedding array<double>")
    found = [(r["vec_id"], r["score"]) for r in top_k(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(1, 256 * 76_800_000), (2, -(76_800_000**2))]


def test_columns_of_any_name_pass(spark):
    names = ["epoch", "end", "whole", "times", "gone", "row", "id", "tokens", "share", "_row", "_gone", "_times"]
    line = "some words that make up a line of text "
    df = spark.createDataFrame([(i, line + str(i % 3) * 9, "en", "src0", *range(len(names))) for i in range(9)], "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    mixed = mixing.mix_sources(df, {}, domain=F.lit("all"))
    assert sorted(mixed.columns) == sorted(df.columns) and mixed.agg(F.max("_times"), F.max("end")).first() == (11, 1)
    dropped = line_dedup.drop_repeated_lines(df)
    assert dropped.columns == df.columns and dropped.agg(F.max("_gone")).first()[0] == 10
    kept = corpus_pipeline.near_copies(spark, df, "")
    assert kept.columns == df.columns and kept.agg(F.max("_row")).first()[0] == 9
