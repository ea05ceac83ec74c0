"""Aligned tokens against encoding each text whole with both tokenizers."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from clickflow.llm.alignment import Aligner, align_tokens, score_links

TEXTS = [
    "The quick brown fox, aged 12, jumped over 3 lazy dogs' kennels. " * 12,
    "Größe und Maß: naïve façade — 数据 处理 很 有趣。\n\n\tdef f(x):\n    return x  # done ",
    "数据处理很有趣" * 60,
    " " * 700 + "x" + "\t" * 300,
    "a control token's name <|endoftext|> and <s> within the text",
    "a mark ▁ that the second tokenizer writes as a blank " * 9,
    "short", "", None, " ",
]


@pytest.fixture(scope="module")
def whole():
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second, spelled = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), Aligner(folder)

    def align(text):
        """(groups, links) of a text, found byte by byte."""
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        sides = [[spelled.bytes_a[i] for i in a], [spelled.bytes_b[i] for i in b]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            return "", []
        ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in sides]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i2, j2 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            links.append((a[i2 - 1], b[j2 - 1]))
            i, j = i2, j2
        return ";".join(groups), links

    return align


@pytest.mark.parametrize("size", [1 << 15, 90, 7])
def test_parts_combine_to_the_whole(spark, whole, size):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, pairs string")
    aligned = align_tokens(df, size=size)
    rows = aligned.collect()
    want = {i: whole(t) for i, t in enumerate([*TEXTS, TEXTS[0]])}
    assert {r.doc_id: r.groups for r in rows} == {i: groups for i, (groups, _) in want.items()}
    for r in rows:
        groups = [group.split("|") for group in r.groups.split(";") if group]
        assert (r.n_groups, r.n_a, r.n_b) == (len(groups), *(sum(len(g[side].split(",")) for g in groups) for side in (0, 1)))

    counts = Counter(link for _, links in want.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    keys = {r.row: r.doc_id for r in rows}
    got = {keys[r.row]: (r.n_links, r.n_best, r.count_sum) for r in score_links(aligned).collect()}
    assert got == {i: (len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links)) for i, (_, links) in want.items() if links}


def test_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"))
    assert aligned.count() == 0 and score_links(aligned).count() == 0
