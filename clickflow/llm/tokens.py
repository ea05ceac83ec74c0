"""Byte-level BPE encoding with a public vocabulary, and token counts that
follow edits.

The counter keeps a segment tree per document.  Its leaves are stretches of
text that begin where a new pre-token surely begins, so each leaf is encoded
on its own and the counts add up to that of the whole text.  Inner nodes hold
the characters and tokens below them.  An edit walks down to the leaves that it
touches, encodes these anew together with the text around them that could have
merged with the change, and adds the difference up to the root.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.workspace import ship_package

#: How this family of vocabularies splits text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the vocabulary's own tokenizer reads as one control token.
CONTROL = "<|endoftext|>"

#: The split pattern of the fast encoder gives up within very long white space.
LONG_BLANK = re.compile(r"\s{10000}")

_ENCODERS: dict[tuple[str, bool], Callable[[str], list[int]]] = {}


def load_encoder(folder: str, *, control: bool = True) -> Callable[[str], list[int]]:
    """The function text -> ids of ``byte_bpe_50k`` in ``folder``, kept for the
    life of the worker process.  Without ``control``, a control token's name
    within a text is ordinary text."""
    if (folder, control) not in _ENCODERS:
        import tiktoken
        import tokenizers

        ranks = token_ranks(folder)
        coder = tiktoken.Encoding("byte_bpe_50k", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={CONTROL: len(ranks)})
        patient = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        patient.encode_special_tokens = not control

        def encode(text: str) -> list[int]:
            if len(text) >= 10000 and LONG_BLANK.search(text):
                return patient.encode(text, add_special_tokens=False).ids
            return coder.encode(text, allowed_special="all") if control and CONTROL in text else coder.encode_ordinary(text)

        _ENCODERS[folder, control] = encode
    return _ENCODERS[folder, control]


def token_ranks(folder: str) -> dict[bytes, int]:
    """The bytes of each token of ``byte_bpe_50k`` and its id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: A letter, then one blank and a letter: the blank always starts a pre-token.
SAFE_CUT = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")
LEAF = 512


def split_safely(text: str, size: int = LEAF) -> Iterator[str]:
    """Cut a text into leaves of about ``size`` characters at safe places.  A
    text without such places stays whole."""
    start = 0
    while start < len(text):
        found = SAFE_CUT.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


class TokenTree:
    """Characters and tokens of a document's leaves, with sums above them.

    ``chars`` and ``tokens`` are binary trees stored level by level: node ``k``
    has the children ``2k`` and ``2k + 1``, and the leaves are the last half.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        half = 1 << max(0, (len(leaves) - 1).bit_length())
        trees = []
        for which in (0, 1):
            tree = [0] * half + [leaf[which] for leaf in leaves] + [0] * (half - len(leaves))
            for k in range(half - 1, 0, -1):
                tree[k] = tree[2 * k] + tree[2 * k + 1]
            trees.append(tree)
        return cls(*trees)

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        return cls.over([(len(leaf), count(leaf)) for leaf in split_safely(text)] or [(0, 0)])

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """(node, first character) of the leaf that holds a character."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if char >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, added: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start`` by ``added``; gives the
        new text and how many characters were encoded for it.

        The touched leaves and one neighbour on each side are encoded again as
        one stretch; if the stretch no longer ends at a safe place, it takes in
        further leaves until it does.
        """
        new = text[:start] + added + text[start + removed :]
        half = len(self.chars) // 2
        first, low = self.leaf_at(max(0, start - 1))
        last, high = self.leaf_at(start + removed)
        high += self.chars[last]
        shift = len(added) - removed
        while low and not SAFE_CUT.match(new, low):
            first -= 1
            low -= self.chars[first]
        while high < len(text) and not SAFE_CUT.match(new, high + shift):
            last += 1
            high += self.chars[last]
        stretch = new[low : high + shift]
        leaves = [(len(leaf), count(leaf)) for leaf in split_safely(stretch)]
        if len(leaves) > last - first + 1 or not leaves:
            kept = list(zip(self.chars[half:], self.tokens[half:], strict=True))
            kept[first - half : last - half + 1] = leaves
            grown = TokenTree.over([leaf for leaf in kept if leaf[0]] or [(0, 0)])
            self.chars, self.tokens = grown.chars, grown.tokens
            return new, len(stretch)
        leaves += [(0, 0)] * (last - first + 1 - len(leaves))
        for node, values in zip(range(first, last + 1), leaves, strict=True):
            for tree, value in zip((self.chars, self.tokens), values, strict=True):
                change, k = value - tree[node], node
                while k and change:
                    tree[k] += change
                    k //= 2
        return new, len(stretch)


STATE = "doc_id long, text string, chars array<int>, tokens array<int>, n_tokens long"


def _count_with(folder: str) -> Callable[[str], int]:
    encode = load_encoder(folder)
    return lambda text: len(encode(text))


def count_tokens(docs: DataFrame, *, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The counting state of every document: its text, its tree and its number
    of tokens.  A null text counts as empty and has none."""
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches):
        count = _count_with(folder)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            trees = [TokenTree.of(t, count) for t in texts]
            yield _state(batch["doc_id"], texts, trees)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, STATE)


def _state(ids: pa.Array, texts: list[str], trees: list[TokenTree], **more: list[int]) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    columns = {"doc_id": ids, "text": pa.array(texts, pa.string()), "chars": pa.array([t.chars for t in trees], ints), "tokens": pa.array([t.tokens for t in trees], ints), "n_tokens": pa.array([t.total for t in trees], pa.int64())}
    return pa.RecordBatch.from_pydict(columns | {k: pa.array(v, pa.int64()) for k, v in more.items()})


def apply_edits(state: DataFrame, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Bring the counts up to date after edits.

    ``state`` has the columns of ``count_tokens`` and ``edits``, an array of
    structs (start, removed, added) in the order they were made, each in
    characters of the text as the earlier ones left it.  Null or empty: no
    change.  An edit beyond the end of the text appends.  Gives the new state
    with ``n_before`` and ``n_encoded``, the characters that were encoded.
    """
    ship_package(state.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches):
        count = _count_with(folder)
        for batch in batches:
            texts, trees, before, encoded = [], [], [], []
            for row in batch.to_pylist():
                text, tree, work = row["text"], TokenTree(row["chars"], row["tokens"]), 0
                before.append(tree.total)
                for edit in row["edits"] or []:
                    start = min(edit["start"], len(text))
                    text, n = tree.edit(text, start, min(edit["removed"], len(text) - start), edit["added"] or "", count)
                    work += n
                texts.append(text)
                trees.append(tree)
                encoded.append(work)
            yield _state(batch["doc_id"], texts, trees, n_before=before, n_encoded=encoded)

    return state.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(run, STATE + ", n_before long, n_encoded long")
