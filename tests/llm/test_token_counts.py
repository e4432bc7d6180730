"""Token counts against the tokenizer library, on made-up texts."""

from __future__ import annotations

import os
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import token_counts

TRICKY = [
    "It's THE end<|endoftext|>of <|startoftext|><|endoftext|> it",
    "été 가 İstanbul ΣΑΣ",
    "a\x1cb\x1fc \x85 d e f",
    "aaaaaaaaaaaaaaaaaaaaaaaa !!!???... 12345 #$%",
    "<|endoftext <||> |endoftext|>",
]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path())


def library_counts(texts: list[str]) -> list[int]:
    return [len(e.ids) for e in library().encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(spark, odd_docs, make_docs, no_docs):
    for docs in (odd_docs, make_docs(TRICKY)):
        counted = docs.select("text", token_counts.count_tokens(F.col("text"), path()).alias("n")).collect()
        assert [r.n for r in counted] == library_counts([r.text or "" for r in counted])
    assert no_docs.select(token_counts.count_tokens(F.col("text"), path())).count() == 0


def test_long_texts_are_counted_in_blocks(monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 7)
    monkeypatch.setattr(token_counts, "KEPT_CHARS", 20)
    texts = [*TRICKY, " ".join(TRICKY), "x" * 50, "one  two\n\nthree four"]
    assert all("".join(token_counts.blocks(t)) == t for t in texts)
    assert [token_counts.PieceTokens(path()).of_text(t) for t in texts] == library_counts(texts)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_counts_as_in_the_library(text):
    assert token_counts.loaded(path()).of_text(text) == library_counts([text])[0]


def test_documents_over_the_limit(spark, sf001):
    counted = token_counts.count_document_tokens(spark, sf001)
    rows = {r.doc_id: r for r in counted.collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    for (k, text), n in zip(texts.items(), library_counts(list(texts.values()))):
        assert tuple(rows[k]) == (k, len(text.encode()), n, n > 2048)
