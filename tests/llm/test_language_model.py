"""The word-pair model's perplexities against the same formulas in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_model
from ledgerline.sources import sinks


def plain_losses(trained, texts):
    """Mean loss per word under interpolated modified Kneser-Ney counts of word pairs."""
    edge = None
    pairs_of = lambda text: list(zip([edge, *text.split()], [*text.split(), edge]))
    pairs = Counter(p for t in trained if t.split() for p in pairs_of(t))

    def discount(counts):
        ones, twos, threes, fours = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
        if not all((ones, twos, threes)):
            return lambda n: min(n, 0.75)
        y = ones / (ones + 2 * twos)
        d = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
        d = [min(max(x, 0.1), k - 0.1) for k, x in enumerate(d, 1)]
        return lambda n: d[min(n, 3) - 1]

    after = Counter(word for _, word in pairs)
    cut, cut_pair = discount(after), discount(pairs)
    total = sum(after.values())
    unknown = sum(map(cut, after.values())) / total / (2 * len(after))
    own = {w: (n - cut(n)) / total + unknown for w, n in after.items()}
    seen, freed = Counter(), Counter()
    for (first, _), n in pairs.items():
        seen[first] += n
        freed[first] += cut_pair(n)

    def probability(first, word):
        p = own.get(word, unknown)
        if first not in seen:
            return p
        n = pairs[first, word]
        return (n - cut_pair(n) if n else 0) / seen[first] + freed[first] / seen[first] * p

    return [-sum(math.log(probability(*p)) for p in pairs_of(t)) / (len(t.split()) + 1) if t.split() else None for t in texts]


@pytest.mark.parametrize("common", [1e-5, 0.01, 1.0])
def test_losses_equal_the_plain_model(make_docs, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(4)
    words = [f"w{k}" for k in range(40)]
    text = lambda: " ".join(rng.choices(words, weights=range(1, 41), k=rng.randint(1, 60)))
    trained, others = [text() for _ in range(60)], [text() + " new words w1 new" for _ in range(20)] + ["", None, "w1"]
    docs = make_docs([*trained, *others]).withColumn("text", F.coalesce("text", F.lit("")))
    model, unknown = language_model.train(docs.where(f"doc_id < {len(trained)}"))
    got = {r.doc_id: r.loss for r in language_model.score(docs, model, unknown).collect()}
    for k, want in enumerate(plain_losses(trained, [t or "" for t in trained + others])):
        assert got[k] == (None if want is None else pytest.approx(want, abs=1e-4))


def test_no_documents(no_docs, spark):
    assert language_model.judge(no_docs, spark.range(3).toDF("doc_id")).count() == 0


def test_all_trusted_text_trains_and_sets_thresholds(spark, make_docs, monkeypatch):
    trained, limited = [], []
    train, thresholds = language_model.train, language_model.thresholds
    monkeypatch.setattr(language_model, "train", lambda docs: trained.append({r.doc_id for r in docs.collect()}) or train(docs))
    monkeypatch.setattr(
        language_model, "thresholds", lambda scored, *a: limited.extend(r.doc_id for r in scored.collect()) or thresholds(scored, *a)
    )
    docs = make_docs([f"made up text number {k}" for k in range(6000)], langs=("en",)).repartition(2)
    language_model.judge(docs, spark.range(5990).toDF("doc_id"))
    assert len(trained) == 2 and not trained[0] & trained[1]
    assert trained[0] | trained[1] == set(limited) == set(range(5990)) and len(limited) == 5990


def test_discards_only_the_given_table(spark):
    one, other = (sinks.cut_lineage(spark.range(k), "numbers") for k in (3, 4))
    folders = sinks._INTERMEDIATE[-2:]
    sinks.discard(one)
    sinks.discard(spark.range(3))
    assert folders[0] not in sinks._INTERMEDIATE and folders[1] in sinks._INTERMEDIATE and other.count() == 4


def test_shuffled_files_go_once_a_table_is_written(spark):
    def shuffled():
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))

    before, setting = shuffled(), spark.conf.get(sinks.SHUFFLE_CLEANUP, None)
    assert sinks.cut_lineage(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts").count() == 7
    until = time.time() + 20
    written = lambda: [f for f in shuffled() - before if f.stat().st_size > 100]
    while written() and time.time() < until:
        time.sleep(0.2)
    assert not written() and spark.conf.get(sinks.SHUFFLE_CLEANUP, None) == setting


def test_judging_leaves_only_small_tables(spark, make_docs):
    start = len(sinks._INTERMEDIATE)
    language_model.judge(make_docs([f"made up text number {k}" for k in range(50)]), spark.range(40).toDF("doc_id"))
    left = {path.rsplit("/", 1)[-1].rsplit("-", 1)[0] for path in sinks._INTERMEDIATE[start:]}
    assert left == {"trusted", "losses", "limits"}


def test_texts_and_pairs_are_shuffled_in_parts(spark, make_docs, monkeypatch):
    sizes, one = {}, language_model.cut_lineage

    def cut(df, name):
        table = one(df, name)
        sizes.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(language_model, "cut_lineage", cut)
    language_model.judge(make_docs([f"made up text number {k}" for k in range(200)]), spark.range(200).toDF("doc_id"))
    for name in ("part-pairs", "word-pairs", "language-model"):
        assert max(sizes[name]) < 0.4 * sum(sizes[name]), name
