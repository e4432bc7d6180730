"""BPE encoding and decoding with a published vocabulary, many words at a time.

Texts are cut at white space. Every distinct piece is encoded once per task:
the symbols of all new pieces lie in one flat array, and each round merges the
lowest-rank pair of every piece, found by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_by_value
from ledgerline.sources.tables import table_path

# Unicode's White_Space characters; ``str.split`` also cuts at U+001C to U+001F.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Outside these characters, lower-casing and composition need the file's own normalizer.
NOT_LATIN = re.compile(r"[^\x00-\u024f]")
NOT_SPACES = re.compile(r"[\x1c-\x1f]")
# Distinct pieces kept by a task; a full store starts anew.
KEPT_PIECES = 1_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A tokenizer file's word-end BPE: NFC, lower case, white space dropped."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.normalizer = Tokenizer.from_file(path).normalizer
        vocab = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + self.end] for c in letters], dtype=np.int64)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        left, right, made = np.array(pairs, dtype=np.int64).T
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made
        self.tokens = [""] * self.size
        for token, k in [*vocab.items(), *self.special.items()]:
            self.tokens[k] = token
        self.forget()

    def forget(self) -> None:
        """Empty the store of encoded pieces: their numbers, and the ids of all of them in one array."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.store(list(self.special), np.array(list(self.special.values())), np.ones(len(self.special), np.int64))

    def store(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and how many each word has (no word is empty)."""
        sizes = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        done_words, done_symbols = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(np.append(starts, len(word))))
            finished = best == NO_RANK
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            merged = (rank == best) & ~finished
            # Of overlapping pairs, as in "aaa", the first counts, then every other one.
            places = np.flatnonzero(merged)
            runs = np.concatenate(([True], np.diff(places) != 1)) if len(places) else np.empty(0, bool)
            since = np.arange(len(places)) - np.maximum.accumulate(np.where(runs, np.arange(len(places)), 0))
            places = places[since % 2 == 0]
            symbols[places] = self.made[rank[places]]
            keep = ~finished
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and store their ids."""
        words, counts = [], []
        for piece in pieces:
            if piece.isalpha():
                found = [piece]
            elif piece[-1] in ".,;:!?" and piece[:-1].isalpha():
                found = [piece[:-1], piece[-1]]
            else:
                found = self.words.findall(piece)
            words += found
            counts.append(len(found))
        ids, sizes = self.merge([w.encode() for w in words]) if words else (np.empty(0), np.empty(0, np.int64))
        owner = np.repeat(np.arange(len(pieces)), counts)
        self.store(pieces, ids, np.bincount(owner, weights=sizes, minlength=len(pieces)).astype(np.int64))

    def pieces(self, text: str) -> list[str]:
        """A text's normalized pieces between white space."""
        text = self.normalizer.normalize_str(text) if NOT_LATIN.search(text) else text.lower()
        return [p for p in SPACES.split(text) if p] if NOT_SPACES.search(text) else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and how many each has; special tokens' strings stand for themselves."""
        pieces, counts = [], []
        for text in texts:
            before = len(pieces)
            if "<|" in text:
                for k, part in enumerate(self.split_special.split(text)):
                    pieces += [part] if k % 2 else self.pieces(part)
            else:
                pieces += self.pieces(text)
            counts.append(len(pieces) - before)
        wanted = set(pieces)
        new = wanted - self.known.keys()
        if len(self.known) + len(new) > KEPT_PIECES:
            self.forget()
            new = wanted - self.known.keys()
        if new:
            self.learn(list(new))
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.sizes[number]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[number] - (ends - sizes), sizes)
        per_text = np.concatenate(([0], ends))[np.cumsum([0, *counts])]
        return self.ids[shift + np.arange(len(shift))], np.diff(per_text)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces, as a tokenizer file without a decoder gives them."""
        return " ".join([self.tokens[k] for k in ids.tolist()])


# One tokenizer for all batches of a Python worker.
_LOADED: dict[str, WordBpe] = {}


def loaded(path: str) -> WordBpe:
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def slices(sizes: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes, one row at least."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most)))
        yield at, stop
        at = stop


def encode(text: Column, path: str) -> Column:
    """Token ids of a text as an array; NULL counts as empty and has none.

    ``path`` names the tokenizer file, which every worker must be able to read.
    """
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        bpe, parts = loaded(path), []
        for a, b in slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)):
            ids, sizes = bpe.encode(texts[a:b].to_pylist())
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The text of an array of token ids; NULL gives NULL."""
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        bpe = loaded(path)
        return pa.array([None if x is None else bpe.decode(x) for x in arrays.to_numpy(zero_copy_only=False)], pa.string())

    return text_of(ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: its number of tokens, and digests of the ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = documents.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
