"""Rows for the corpus operators: odd ones that every operator must take, all made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{k % 997}" for k in range(60_000))
ODD_TEXTS = [None, "", " \n\t ", "One", "one", "One two", "İß ﬁ Σας 漢字", "a\nb\n\na", LONG, LONG + " end", "x" * 5000]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names the operators use themselves."""

    def make(texts, langs=("en", None), sources=("s1", None, "s0")):
        rows = [
            (k, t, langs[k % len(langs)], sources[k % len(sources)], None if t is None else len(t))
            for k, t in enumerate(texts)
        ]
        docs = spark.createDataFrame(rows, SCHEMA)
        clash = ["digest", "node", "line", "at", "size", "taken", "loss", "kept", "component", "matches", "ids"]
        return docs.withColumns({c: F.lit(c) for c in clash})

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_TEXTS)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
