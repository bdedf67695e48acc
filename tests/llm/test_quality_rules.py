"""Quality rules: counts against plain Python, probabilities against their definition, verdicts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import perplexity, scan
from dugout.llm.perplexity import quality_rules
from tests.llm.corpora import corpus, frame, words


def counts(text):
    own = words(text)
    windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (
        len(own),
        sum(map(len, own)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(own) < 20 or 100 * len(repeated) > 30 * len(own),
    )


def test_counts_match_plain_python(spark):
    rows = [*corpus(8), (None, "a line # * |\na line # * |\n" * 3), (2000, "x y\n\n \nx y\r\nx y"), (2001, "<&>" * 30)]
    rows = [r for r in rows if len(r[1] or "") < 5000]
    found = quality_rules(frame(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[x] for x in names) for r in found} == {doc: counts(text) for doc, text in rows}
    assert not any(r.base_failed and r.kept for r in found)


def smoothed(texts):
    """The probability of a word after another by the definition of modified Kneser-Ney smoothing."""
    own = [["", *words(x.lower()), ""] for x in texts if words(x)]
    held = Counter(pair for x in own for pair in set(zip(x, x[1:])))
    pairs = {pair: n - 1 for pair, n in held.items() if n > 1}

    def discounts(counts):
        n = [max(sum(c == k for c in counts), 1) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cut = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return lambda c: min(max(cut[min(c, 3) - 1], 0.1), min(c, 3))

    before = Counter(w for _, w in pairs)
    low, high, total = discounts(before.values()), discounts(pairs.values()), len(pairs)
    unknown = sum(map(low, before.values())) / total / (len(before) + 1)
    alone = lambda w: unknown + ((before[w] - low(before[w])) / total if w in before else 0)
    after = {v: {w: n for (u, w), n in pairs.items() if u == v} for v in {v for v, _ in pairs}}

    def probability(v, w):
        if v not in after:
            return alone(w)
        n, all_n = after[v].get(w, 0), sum(after[v].values())
        return (n - high(n) if n else 0) / all_n + sum(map(high, after[v].values())) / all_n * alone(w)

    return probability, [*before, "no such word"]


@pytest.mark.parametrize("common", [1, 100, 1 << 19])
def test_perplexity_follows_its_definition(spark, monkeypatch, common):
    monkeypatch.setattr(perplexity, "COMMON", common)
    rng = random.Random(5)
    known = ["".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(known, range(60), k=rng.randint(1, 60)))) for i in range(50)]
    rows += [(None, rows[0][1]), (None, rows[0][1]), (60, "Never seen"), (61, None), (62, " ")]
    probability, every = smoothed([x or "" for _, x in rows])
    assert all(abs(sum(probability(v, w) for w in every) - 1) < 1e-9 for v in ("", *known[-5:], "no such word"))
    found = Counter((r.doc_id, round(r.log_perplexity, 6)) for r in quality_rules(frame(spark, rows)).collect())

    def expected(text):
        own = ["", *words((text or "").lower()), ""]
        return -np.mean([np.log(probability(*x)) for x in zip(own, own[1:])]) if len(own) > 2 else 0.0

    assert found == Counter((i, round(float(expected(x)), 6)) for i, x in rows)


def test_chinese_characters_are_words(spark):
    (part,) = scan.texts(frame(spark, [(1, "ab漢字c 漢"), (2, "字")], 1).select("text").toArrow().to_batches())
    doc, word = perplexity.tokens(part)
    assert doc.tolist() == [0] * 5 + [1]
    assert word[1] == word[4] and word[2] == word[5] and len(set(word.tolist())) == 4


def test_perplexity_rejects_unknown_words_of_ordinary_letters(spark):
    rng = random.Random(3)
    new_word = lambda: "".join(rng.choices("etaoinshr", k=7))
    known = [new_word() for _ in range(200)]
    prose = [(i, " ".join(rng.choices(known, k=rng.randint(200, 400)))) for i in range(300)]
    junk = [(1000 + i, " ".join(new_word() for _ in range(300))) for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality_rules(frame(spark, prose + junk).withColumn("lang", F.lit("en"))).collect()}
    assert not any(kept[i] for i, _ in junk)
    assert sum(kept[i] for i, _ in prose) >= 295


def test_perplexity_rejects_texts_unlike_their_language(spark):
    rng = random.Random(3)
    known = ["".join(rng.choices("etaoinshr", k=5)) for _ in range(200)]
    prose = [(i, " ".join(rng.choices(known, k=rng.randint(60, 400)))) for i in range(300)]
    noise = [(1000 + i, " ".join("".join(rng.choices("zqxjkvbw0789", k=6)) for _ in range(200))) for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality_rules(frame(spark, prose + noise).withColumn("lang", F.lit("en"))).collect()}
    assert not any(kept[i] for i, _ in noise)
    assert sum(kept[i] for i, _ in prose) >= 295
    assert quality_rules(frame(spark, prose).filter(F.lit(False))).count() == 0
