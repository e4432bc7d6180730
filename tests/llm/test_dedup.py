"""Exact, near and line deduplication against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import tempfile

from pyspark.sql import functions as F

from ledgerline.llm import jaccard_join, line_dedup
from ledgerline.llm.components import components
from ledgerline.llm.exact_dedup import DigestIndex
from ledgerline.llm.jaccard_join import link_similar
from ledgerline.llm.line_dedup import LEAST_CHARS, repeated_lines, without_lines

LOWER = {k: k + 32 for k in range(65, 91)}


def groups_of(items, alike):
    """The first item that each item is linked to, through any number of links."""
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(items):
        for b in items[:k]:
            if find(a) != find(b) and alike(a, b):
                one, two = sorted((find(a), find(b)), key=items.index)
                root[two] = one
    return {x: find(x) for x in items}


def test_exact_dedup_of_odd_rows(spark, odd_docs, no_docs):
    index = DigestIndex(spark, tempfile.mkdtemp(prefix="index-") + "/digests", 4)
    assert index.admit(no_docs).count() == 0
    texts = {r.doc_id: (r.text or "").translate(LOWER) for r in odd_docs.collect()}
    for _ in range(2):  # admitting a batch again changes nothing
        got = {r.doc_id: r for r in index.admit(odd_docs).collect()}
        assert len(got) == len(texts)
        for k, text in texts.items():
            same = [i for i, t in texts.items() if t == text]
            want = (max(same), len(same), k == max(same), hashlib.sha256(text.encode()).hexdigest())
            assert (got[k].keep_id, got[k].group_size, got[k].kept, got[k].text_sha256) == want


def test_later_batches_meet_the_index(spark, make_docs):
    path = tempfile.mkdtemp(prefix="index-") + "/digests"
    DigestIndex(spark, path, 4).admit(make_docs(["A b", "c"]))
    later = make_docs(["x", "y", "a B", "d"])
    got = {r.doc_id: (r.keep_id, r.kept) for r in DigestIndex(spark, path, 4).admit(later).collect()}
    assert got == {0: (0, True), 1: (1, True), 2: (0, False), 3: (3, True)}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def check_links(docs, size, percent):
    sets = {r.doc_id: shingles(r.text, size) for r in docs.collect()}

    def alike(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both)

    want = {k: (len(sets[k]), first) for k, first in groups_of(sorted(sets), alike).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs, size, percent).collect()} == want


def test_similar_documents_are_linked_as_by_brute_force(make_docs):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = []
    for size in (4, 9, 15, 30, 60, 61, 62, 120):
        base = rng.choices(vocabulary, k=size)
        texts.append(" ".join(base))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                base = copy  # chains: the next copies start from this one
            texts.append(" ".join(copy))
    check_links(make_docs(texts), 3, 90)
    check_links(make_docs(texts), 5, 80)


def test_odd_documents_are_linked_as_by_brute_force(odd_docs, no_docs):
    check_links(odd_docs, 3, 90)
    assert link_similar(no_docs, 3, 90).count() == 0


def test_similar_sets_share_a_signature():
    rng = random.Random(9)
    for size in (3, 12, 40, 200):
        for _ in range(50):
            values = [rng.getrandbits(64) for _ in range(size + size // 9)]
            one = jaccard_join.np.array(sorted(values[:size]), dtype="uint64")
            shared = -(-2 * size * 90 // 190)
            other = jaccard_join.np.array(sorted(values[size - shared : 2 * size - shared]), dtype="uint64")
            if 100 * shared >= 90 * (len(one) + len(other) - shared):
                assert set(jaccard_join.signatures(one, 90)) & set(jaccard_join.signatures(other, 90))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(100, 200), (200, 100), (300, 300)], "a long, b long")
    got = {r.node: r.component for r in components(links.union(more)).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 200: 100}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_equal_lines_are_found_as_by_brute_force(make_docs, odd_docs, no_docs):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abcdé", k=rng.randint(24, 34))) for _ in range(10)]

    def damaged(line):
        line = list(line)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        return "".join(line)

    texts = ["\n".join(damaged(rng.choice(bases)) for _ in range(3)) for _ in range(100)]
    every = list(dict.fromkeys(x for t in texts for x in t.split("\n")))
    group = groups_of(
        every, lambda a, b: min(len(a), len(b)) >= LEAST_CHARS and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2
    )
    seen, want = set(), {}
    for k, text in enumerate(texts):
        want[k] = []
        for at, line in enumerate(text.split("\n")):
            if line in group:
                want[k] += [at] if group[line] in seen else []
                seen.add(group[line])
    assert {r.doc_id: r.dropped for r in repeated_lines(make_docs(texts)).collect()} == want
    assert repeated_lines(odd_docs).count() == odd_docs.count()
    assert repeated_lines(no_docs).count() == 0


def test_long_lines_with_changed_words_are_found_as_by_brute_force(make_docs):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(300)]
    lines = []
    for size in (20, 22, 39, 41, 60, 85, 120):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for _ in range(12):
                line = list(base)
                for _ in range(rng.randint(0, 6)):
                    at = rng.randrange(len(line))
                    line[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
                if len(line) >= 20:
                    lines.append(" ".join(line))
    rng.shuffle(lines)

    def alike(a, b):
        a, b = a.split(" "), b.split(" ")
        allowed = sum(min(len(a), len(b)) >= step for step in (10, 20, 40, 80))
        return abs(len(a) - len(b)) <= allowed and edits(a, b) <= allowed

    group = groups_of(list(dict.fromkeys(lines)), alike)
    want = {k: [0] if line != group[line] or line in lines[:k] else [] for k, line in enumerate(lines)}
    assert 50 < sum(map(len, want.values())) < len(lines) - 21
    assert {r.doc_id: r.dropped for r in repeated_lines(make_docs(lines)).collect()} == want


def test_short_lines_repeat_equal_ones_only(make_docs):
    docs = make_docs(["Share\n\nAll rights reserved.\r\n\r", "\n All rights reserved.\n\r\nShare\nshare\nShar", "Share"])
    assert {r.doc_id: r.dropped for r in repeated_lines(docs).collect()} == {0: [], 1: [1, 3], 2: [0]}


def test_few_bits_pass_through_the_driver(make_docs, monkeypatch):
    tables, one = [], line_dedup.bit_table
    monkeypatch.setattr(line_dedup, "bit_table", lambda keys: tables.append(keys) or one(keys))
    repeated_lines(make_docs(["A made up line that is long enough", "A made up line that is long enougj"]))
    assert 0 < len(tables) * line_dedup.BITS // 8 <= 12 << 20


def test_one_bit_table_at_most_passes_through_the_driver(make_docs, monkeypatch):
    tables, one = [], line_dedup.bit_table
    monkeypatch.setattr(line_dedup, "bit_table", lambda keys: tables.append(keys) or one(keys))
    repeated_lines(make_docs(["A made up line that is long enough", "A made up line that is long enougj"]))
    assert len(tables) <= 1


def test_a_large_group_of_similar_lines_is_not_compared_pair_by_pair(make_docs, monkeypatch):
    rng = random.Random(8)
    # Made-up copies of one line, most of them too far from each other to be near-equal.
    base, lines = [f"w{k}" for k in range(60)], []
    for k in range(500):
        line = list(base)
        for at in rng.sample(range(60), rng.randint(1, 6)):
            line[at] = f"x{rng.randrange(5000)}"
        lines.append(" ".join(line))
    compared, one = [], line_dedup.near
    monkeypatch.setattr(line_dedup, "near", lambda pairs, rows: compared.append(pairs.count()) or one(pairs, rows))
    repeated_lines(make_docs(lines)).count()
    assert sum(compared) < 500 * 499 / 2 / 5, compared


def test_links_of_a_large_group_grow_with_its_lines(spark):
    rng = random.Random(2)
    # Made-up copies of one line of 90 words, most within reach of it and of many others.
    words, lines = [chr(0x4000 + k) for k in range(90)], set()
    while len(lines) < 600:
        line = list(words)
        for at in rng.sample(range(90), rng.choice([1, 1, 2, 3, 4, 5])):
            line[at] = chr(0x5000 + rng.randrange(5000))
        lines.add("".join(line))
    lines = ["".join(words), *sorted(lines)]
    rows = spark.createDataFrame([(2 * k, True, x, 90) for k, x in enumerate(lines)], "id long, by_word boolean, symbols string, length int")
    links = line_dedup.near_lines(rows)
    assert links.count() < 4 * len(lines)
    near = [k for k, x in enumerate(lines) if sum(a != b for a, b in zip(x, lines[0])) <= 4]
    got = {r.node: r.component for r in components(links).collect()}
    assert len(near) > 400 and all(got[2 * k] == 0 for k in near)


def test_lines_are_compared_without_python_workers(make_docs, monkeypatch):
    plans, one = [], line_dedup.cut_lineage
    monkeypatch.setattr(line_dedup, "cut_lineage", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or one(df, name))
    repeated_lines(make_docs(["A made up line that is long enough", "A made up line that is long enougj"]))
    assert len(plans) > 3 and not any("InArrow" in plan or "Python" in plan for plan in plans)


def test_lines_are_removed_in_place(spark):
    row = spark.createDataFrame([("a\n\nb\nc", [1, 2])], "text string, dropped array<int>")
    assert row.select(without_lines(F.col("text"), F.col("dropped"))).first()[0] == "a\nc"


def test_sketches_never_overstate_a_difference():
    rng = random.Random(5)
    for _ in range(300):
        size = rng.randint(1, 400)
        values = [rng.getrandbits(64) for _ in range(2 * size)]
        start, end = rng.randint(0, size), rng.randint(size + 1, 2 * size)
        one, other = (jaccard_join.np.array(sorted(v), dtype="uint64") for v in (values[:size], values[start:end]))
        if len(other):
            bits = [jaccard_join.np.frombuffer(jaccard_join.sketch(v), "uint8") for v in (one, other)]
            assert jaccard_join.sketch_distance(*bits) <= len(set(one.tolist()) ^ set(other.tolist()))
