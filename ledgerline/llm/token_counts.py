"""Token counts under a published byte-pair vocabulary, without making token ids.

Each distinct word is merged once per task. A heap gives its lowest-rank
adjacent pair, a linked list closes the gap that each merge leaves, and the
word has as many tokens as it had symbols, less one for each merge.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import NOT_LATIN, NOT_SPACES, SPACES, byte_letters
from ledgerline.session import ship_by_value
from ledgerline.sources.tables import table_path

# Longer texts are worked off in blocks of about this many characters, cut at white space.
BLOCK_CHARS = 1 << 20
# Characters of the pieces whose counts a task keeps; a full store starts anew.
KEPT_CHARS = 1 << 24
NO_PAIR = (-1, -1)


def count_merges(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Merges until no pair is left, always of the lowest rank and of equal ones the first.

    ``pairs`` gives rank and merged symbol of each pair. A pair that has changed
    since it came on the heap is passed over. ``symbols`` is used up.
    """
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(*pairs[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in pairs]
    heapify(heap)
    merges = 0
    while heap:
        rank, merged, at = heappop(heap)
        gone = after[at]
        if gone == size or pairs.get((symbols[at], symbols[gone]), NO_PAIR)[0] != rank:
            continue
        symbols[at], symbols[gone] = merged, -1
        after[at] = after[gone]
        if after[at] < size:
            before[after[at]] = at
        merges += 1
        for left in (before[at], at):
            if left >= 0 and after[left] < size:
                pair = pairs.get((symbols[left], symbols[after[left]]))
                if pair:
                    heappush(heap, (*pair, left))
    return merges


class PieceTokens(dict):
    """Tokens of each piece of normalized text between white space, counted when first asked for."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner = [vocab[c] for c in byte_letters()]
        self.last = [vocab[c + end] for c in byte_letters()]
        self.pairs = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.chars = 0

    def __missing__(self, piece: str) -> int:
        if self.chars > KEPT_CHARS:
            self.clear()
            self.chars = 0
        tokens = 0
        for word in self.words.findall(piece):
            raw = word.encode()
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            tokens += len(raw) - count_merges(symbols, self.pairs)
        self[piece] = tokens
        self.chars += len(piece)
        return tokens

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; the strings of special tokens count as one each."""
        tokens = 0
        for block in blocks(text):
            parts = [block]
            if "<|" in block:
                parts = self.special.split(block)
                tokens += len(parts) - 1
            for part in parts:
                part = self.normalizer.normalize_str(part) if NOT_LATIN.search(part) else part.lower()
                pieces = filter(None, SPACES.split(part)) if NOT_SPACES.search(part) else part.split()
                tokens += sum(map(self.__getitem__, pieces))
        return tokens


def blocks(text: str) -> Iterator[str]:
    """A text cut before white space into blocks of ``BLOCK_CHARS`` or a little more."""
    at = 0
    while len(text) - at > BLOCK_CHARS and (space := SPACES.search(text, at + BLOCK_CHARS)):
        yield text[at : space.start()]
        at = space.start()
    yield text[at:]


# One store of counts for all batches of a Python worker.
_LOADED: dict[str, PieceTokens] = {}


def loaded(path: str) -> PieceTokens:
    if path not in _LOADED:
        _LOADED[path] = PieceTokens(path)
    return _LOADED[path]


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of a text under the word-end BPE file at ``path``; NULL and empty texts have none.

    Every worker must be able to read ``path``. Texts of any length are
    counted whole, a block at a time.
    """
    ship_by_value(sys.modules[__name__], sys.modules["ledgerline.llm.bpe"])

    @F.arrow_udf("bigint")
    def tokens_of(texts: pa.Array) -> pa.Array:
        tokens = loaded(path)
        return pa.array([tokens.of_text(text.as_py() or "") for text in texts], pa.int64())

    return tokens_of(text)


def count_document_tokens(spark: SparkSession, data_dir: str, most_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``most_tokens``.

    One row per document row, repeated ids too: ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
