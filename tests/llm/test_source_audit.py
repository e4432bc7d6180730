"""The divergence audit against a plain recount, and the term transducer against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import source_audit, term_transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs):
    """The same audit with Python's exact integers, for tables that fit in memory."""
    docs, counts, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    for lang, sources in counts.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pair = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            term = [(t, f(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pair, None), ("term", term, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, k) for k, (item, v) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_a_plain_recount(spark, make_docs, odd_docs, no_docs, monkeypatch, small):
    if small:  # many ranges, passes, blocks and hand-overs
        sizes = {"SHARD_TERMS": 7, "PASS_BYTES": 2000, "BLOCK_BITS": 3, "KEPT_TERMS": 40, "BLOCK_BYTES": 16}
        for name, value in sizes.items():
            monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(5)
    words = ["The", "the", "été", "Été", "漢字", "x1y", "a_b", "İß", *(f"w{chr(97 + k)}" for k in range(26))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(60)]
    docs = make_docs([*texts, None, ""], langs=("en", None, "fr", "en", "\0x"), sources=("s1", None, "é", "s1", "S2", "s0"))
    for table, least in ((docs, 3), (docs, 1000), (odd_docs, 1)):
        got = [tuple(r) for r in source_audit.audit_sources(table, min_docs=least).collect()]
        want = plain_audit([(r.lang, r.source, r.text) for r in table.collect()], least)
        assert len(got) == len(set(got)) and set(got) == want
    assert source_audit.audit_sources(no_docs, min_docs=1).count() == 0


def test_transducer_gives_ordinals():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choices(b"ab\xff", k=rng.randint(0, 7))) for _ in range(300)})
    built = term_transducer.Transducer.unpack(term_transducer.build(terms).pack())
    assert built.ordinals(terms).tolist() == list(range(len(terms)))
    others = [t + b"z" for t in terms]
    assert set(built.ordinals(others).tolist()) == {-1}
    assert len(built.final) < len({t[:k] for t in terms for k in range(len(t) + 1)})
    assert term_transducer.build([]).ordinals([b"", b"a"]).tolist() == [-1, -1]


def test_shares_are_exact_beyond_64_bits():
    import numpy as np

    total = 9 * 10**15 + 7
    counts = [2, 10**10 + 1, 5 * 10**15 + 3, total]
    assert source_audit.share(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]
