"""Periodic runs against a scan of every period."""

import random

import numpy as np

from hirewright.llm.common_prefixes import SPAN, STEPS, CommonPrefixes
from hirewright.llm.periodic_runs import find_runs, run_digests, runs_of


def plain_runs(words):
    found, known = [], set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period) and (start, length) not in known:
                known.add((start, length))
                found.append((start, length, period))
            at = max(at, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    n, kinds = draw.randrange(140), draw.choice([1, 2, 3, 50])
    words = [draw.randrange(kinds) for _ in range(n)]
    start = draw.randrange(n + 1)
    period = draw.randrange(1, max(2, (n - start) // 3 + 1))
    return [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]


def test_cover_reaches_every_pair():
    assert (STEPS < SPAN).all()


def test_common_prefixes(spark):
    draw = random.Random(2)
    codes = np.array([draw.randrange(2) for _ in range(300)] * 2 + [2])
    index = CommonPrefixes(codes)
    left, right = np.array([(draw.randrange(300), draw.randrange(300, 600)) for _ in range(500)]).T
    agreed = [next(k for k in range(700) if codes[a + k] != codes[b + k]) for a, b in zip(left, right)]
    assert index.common(left, right).tolist() == agreed


def test_runs_match_a_scan_of_every_period():
    draw = random.Random(1)
    for _ in range(100):
        texts = [made_up(draw) for _ in range(draw.randrange(1, 6))]
        first = np.cumsum([0] + [len(t) for t in texts])
        got = runs_of(np.array([w * 7919 + 13 for t in texts for w in t], dtype=np.uint64), first)
        assert [tuple(r) for r in got.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]
