"""Phrase mining against plain counting, over small made-up texts."""

import re
from collections import Counter

import numpy as np

from eventide.llm.phrases import mine_phrases


def plain(rows, top, min_count, cover):
    out = []
    langs = {}
    for lang, text in rows:
        langs.setdefault(lang or "und", []).append(text or "")
    for lang, texts in langs.items():
        f = Counter()
        for text in texts:
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text)
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                w = re.findall(r"[^ \t]+", piece)
                f.update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if any(len(q) > len(p) and c >= min_count and 100 * c >= cover * a and p in (q[:2], q[1:]) for q, c in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -s))
    return sorted(out)


def texts(seed, n):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(25)] + ["É", "Ab", "aB", "x:y", "the", "the"]
    fixed = ["new york city", "à la carte", "a a a a", "Ad Hoc."]
    say = lambda: " ".join(rng.choice(fixed) if rng.random() < 0.1 else rng.choice(vocabulary) for _ in range(rng.integers(0, 40)))
    return [(["en", "fr", None][i % 3], say().replace("w3 ", "w3\n")) for i in range(n)]


def test_phrases_match_plain_counts(spark):
    rows = texts(1, 240) + [("en", None), ("en", ""), (None, " \t\n.,"), ("one", "word"), ("de", "x " * 30), texts(1, 2)[1]]
    df = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'clash' AS phrase", "1 AS a", "2 AS key")
    for top, min_count, cover in [(2000, 10, 50), (5, 3, 50), (1, 2, 101)]:
        got = sorted(tuple(r) for r in mine_phrases(df, top, min_count, cover).collect())
        assert got == plain(rows, top, min_count, cover)


def test_no_rows_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
