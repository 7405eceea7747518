"""Language identification on two made-up languages with unlike letters."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

from tallyspark.llm.columns import held_out
from tallyspark.llm.language_id import language_of, learn
from tests.llm.corpora import documents, prose


def test_held_out_texts_unseen_words_and_odd_rows(spark):
    texts, langs = [], []
    for i in range(120):
        langs.append("aa" if i % 2 else "bb")
        texts.append(" ".join(prose(i % 40, 30, "aeiklmn" if i % 2 else "oprstuv")))
    model = learn(documents(spark, texts, langs))
    odd = ["klemina!! KENAL", "stupor, ruptov", "12 .. 34", "", None, "мир"] + [" ".join(texts[1:40:2])]
    found = [r.f for r in documents(spark, odd).orderBy("doc_id").select(language_of(model, F.col("text")).alias("f")).collect()]
    assert [f.lang for f in found] == ["aa", "bb", "und", "und", "und", found[5].lang, "aa"]
    assert found[0].score > 0.9 and found[2].score == 0 and abs(found[5].score - 0.5) < 0.05  # no letter of it is known


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None], [None, None])
    assert [tuple(r.f) for r in docs.select(language_of(learn(docs), F.col("text")).alias("f")).collect()] == [("und", 0.0)] * 2
    assert docs.limit(0).select(language_of(learn(docs.limit(0)), F.col("text"))).count() == 0


def by_hand(docs, text):
    """The score of a text from counts of words and n-grams, language by language; docs are (lang, text)."""
    def split(t):
        return regex.findall(r"[\p{L}\p{M}]+", t.lower())

    def grams(w, n):
        return [f"^{w}$"[i:i + n] for i in range(len(w) + 3 - n)]

    langs = sorted({lang for lang, _ in docs})
    counts = {lang: [Counter(w for g, t in docs if g == lang for w in split(t))] for lang in langs}
    for lang in langs:
        counts[lang] += [Counter(g for w, k in counts[lang][0].items() for g in grams(w, n) * k) for n in range(1, 6)]
        counts[lang] = [Counter({w: k for w, k in c.items() if k >= 3}) for c in counts[lang]]
    known = [set().union(*(counts[lang][kind] for lang in langs)) for kind in range(6)]

    def log_share(lang, kind, w):
        return math.log((counts[lang][kind][w] + 0.5) / (sum(counts[lang][kind].values()) + 0.5 * len(known[kind])))

    sums, n = dict.fromkeys(langs, 0.0), 0
    for w in split(text):
        found = [(0, [w])] if w in known[0] else [(k, [g for g in grams(w, k) if g in known[k]]) for k in range(5, 0, -1)]
        for kind, rows in [f for f in found if f[1]][:1]:
            n += 1
            for lang in langs:
                sums[lang] += sum(log_share(lang, kind, r) for r in rows) / len(rows)
    scaled = {lang: s * min(n, 12) / max(n, 1) for lang, s in sums.items()}
    best = min(langs, key=lambda lang: (-scaled[lang], lang))
    return best, 1 / sum(math.exp(s - scaled[best]) for s in scaled.values())


def test_against_scoring_by_hand_with_marks_and_number_signs(spark):
    words = {"hi": "हिन्दी में यह एक वाक्य है".split(), "th": "ภาษา ที่ นี่ เป็น คำ".split(), "fr": ["e\u0301te\u0301", "noël", "le", "la"], "xx": prose(1, 9)}
    draw = random.Random(2)
    docs = [(lang, " ".join(draw.choices(w, k=12))) for lang, w in words.items() for _ in range(6)]
    model = learn(documents(spark, [t for _, t in docs] * 5, [g for g, _ in docs] * 5), per_language=10**6)
    assert "हिन्दी" in model.word_rows
    learned = [(g, t) for i, (g, t) in enumerate(docs * 5) if zlib.crc32(str(i).encode()) % 5]
    odd = ["हिन्दी!", "½ ②", "यह 12 ภาษาที่", "E\u0301TE\u0301 la-le", "хорошо", " ".join(t for _, t in docs), words["xx"][0][:3] + "zz"]
    found = [r.f for r in documents(spark, odd).orderBy("doc_id").select(language_of(model, F.col("text")).alias("f")).collect()]
    assert found[0].lang == "hi" and tuple(found[1]) == ("und", 0.0)
    for text, f in zip(odd, found, strict=True):
        if f.lang != "und":
            lang, score = by_hand(learned, text)
            assert f.lang == lang and math.isclose(f.score, score, rel_tol=1e-9)


def test_every_language_is_learned(spark):
    langs = [f"l{i:04}" for i in range(1010)]
    docs = documents(spark, [" ".join([f"{prose(i, 1)[0]}{'abcdefghij'[i % 10]}{prose(i + 5000, 1)[0]}"] * 9) for i in range(1010)], langs)
    found = docs.select("doc_id", "lang", language_of(learn(docs), F.col("text")).alias("f")).where(~held_out(F.col("doc_id")))
    assert found.where("lang = f.lang").count() == found.count()


def test_held_out_languages_are_never_read(spark):
    texts = [" ".join(prose(i % 40, 30, "aeiklmn" if i % 2 else "oprstuv")) for i in range(120)]
    docs = documents(spark, texts, ["aa" if i % 2 else "bb" for i in range(120)])
    turned = docs.withColumn("lang", F.when(held_out(F.col("doc_id")), "zz").otherwise(F.col("lang")))
    one, other = learn(docs), learn(turned)
    assert one.languages == other.languages == ["aa", "bb"] and one.word_rows == other.word_rows
    assert np.array_equal(one.gains, other.gains) and np.array_equal(one.unseen, other.unseen)
