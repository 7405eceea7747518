"""Collocations against plain counting of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tallyspark.llm.collocations import BETWEEN, BREAKS, collocations
from tallyspark.llm.word_arrays import cut_words, slices
from tests.llm.corpora import documents


def phrases_by_hand(texts, langs, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs, strict=True):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(
                " ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p.split(" ") for p, a in f.items() if a >= least and " " in p]
        held = {" ".join(q[i:i + k]) for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1)
                if f[" ".join(q[i:i + k])] <= f[" ".join(q)]}
        rows = []
        for words in frequent:
            phrase = " ".join(words)
            if phrase not in held:
                cuts = [(1000 * f[phrase] * totals[lang] // (l * r), k, l, r) for k in range(1, len(words))
                        for l, r in [(f[" ".join(words[:k])], f[" ".join(words[k:])])]]
                score, _, l, r = min(cuts)
                rows.append((-score, -f[phrase], phrase.encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_against_plain_counting(spark):
    draw = random.Random(3)
    vocabulary = ["New", "york", "ÉTÉ", "été", "a", "b", "c'est", "日本", "x|y", "the", "of", "end"]
    texts, langs = [], []
    for i in range(260):
        words = draw.choices(vocabulary, k=draw.randint(0, 60))
        if i % 3 == 0:
            words[4:4] = ["once", "upon", "A", "time", "there"] * draw.randint(1, 2)
        texts.append("".join(w + draw.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ! "]) for w in words))
        langs.append(draw.choice(["en", "en", "fr", None]))
    texts += [None, "", " . ", "stuck " * 3000, texts[0]]
    langs += ["en", "fr", None, "en", langs[0]]
    docs = documents(spark, texts, langs)
    for least, most in ((8, 2000), (3, 25)):
        found = sorted(map(tuple, collocations(docs, least, most).collect()))
        assert found == phrases_by_hand(texts, langs, least, most)


def test_empty_table(spark):
    assert collocations(documents(spark, ["a"]).limit(0)).count() == 0


def test_words_and_stretches_of_slices():
    texts = pa.array(["skip", "One two,THREE", "", None, "four", "é ñ\n", "x" * 50]).slice(1)
    found = cut_words(texts, BETWEEN, BREAKS)
    assert found.words.to_pylist() == ["one", "two", "three", "four", "é", "ñ", "x" * 50]
    assert found.text.tolist() == [0, 0, 0, 3, 4, 4, 5]
    assert np.diff(found.stretch).astype(bool).tolist() == [False, True, True, True, False, True]
    assert list(slices(texts, 20)) == [(0, 4), (4, 5), (5, 6)]
