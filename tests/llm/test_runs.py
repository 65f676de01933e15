"""Periodic runs against a search that compares word by word. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from regimekit.llm.runs import GROUP_BYTES, periodic_runs, run_summaries, runs


def _plain_runs(words):
    """Start, length and period of every run, by trying each period everywhere."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_many_sequences():
    rng = np.random.default_rng(5)
    for _ in range(60):
        sequences = []
        for _ in range(rng.integers(1, 9)):
            words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
            start, period = rng.integers(0, 50), rng.integers(1, 9)
            words[start + period :] = np.resize(words[start : start + period], max(0, len(words) - start - period))
            sequences.append(words)
        assert [list(map(tuple, found)) for found in runs(sequences)] == [_plain_runs(w.tolist()) for w in sequences]


def test_runs_of_odd_texts(spark):
    line = "for the record "
    texts = [
        None, "", " \t\n", "one", "no no no no no", "no no no no no no", "a b a b a b a b c", line * 9 + "end",
        "é é é é\té é é é\x0bé é é é", "x " * (GROUP_BYTES // 2 + 10), "a\x1cb " * 6, "q" * 100_000,
        " ".join("ab" if i % 7 else "cd" for i in range(300)),
    ]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "z " * 6, "")], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(rows.union(rows.limit(4))).collect()}
    assert len(got) == len(texts) + 1 and got[None].collapsed == "z"
    report = {r.doc_id: r for r in run_summaries(periodic_runs(rows)).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _plain_runs(words) if len(words) < 9999 else [(0, len(words), 1)]
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(run) for run in got[doc_id].runs] == want and got[doc_id].collapsed == kept
        best = min(((-length, start, period) for start, length, period in want), default=None)
        one = report[doc_id]
        assert one.n_runs == len(want) and one.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert (one.start, one.length, one.period, one.exponent_milli) == (
            (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        )
        assert one.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in want).encode()).hexdigest()
    assert periodic_runs(rows.limit(0)).count() == 0
