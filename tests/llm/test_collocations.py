"""Phrases against a count over all texts in plain Python."""

import random
import re
from collections import Counter, defaultdict

from tessera.llm import collocations as phrases

WORD = re.compile(r"[^\x20\x09]+")


def _plain(rows, least, top, covered):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = WORD.findall(piece)
            total[lang] += len(words)
            counts.update((lang, *words[k:k + m]) for m in range(1, 6) for k in range(len(words) - m + 1))
    found = {x: a for x, a in counts.items() if len(x) > 2 and a >= least}
    inside = {(x[0], *x[i:j]): 0 for x in found for i in range(1, len(x)) for j in range(i + 2, len(x) + 1) if j - i < len(x) - 1}
    for x, a in found.items():
        for i in range(1, len(x)):
            for j in range(i + 2, len(x) + 1):
                if j - i < len(x) - 1:
                    inside[(x[0], *x[i:j])] = max(inside[(x[0], *x[i:j])], a)
    by_lang = defaultdict(list)
    for x, a in found.items():
        if 100 * inside.get(x, 0) >= covered * a:
            continue
        lang, n = x[0], total[x[0]]
        score, k = min((1000 * a * n // (counts[x[:k]] * counts[(lang, *x[k:])]), k) for k in range(2, len(x)))
        by_lang[lang].append((-score, -a, " ".join(x[1:]).encode(), counts[x[:k]], counts[(lang, *x[k:])], n))
    return {(lang, rank + 1, x[2].decode(), -x[1], x[3], x[4], x[5], -x[0])
            for lang, found in by_lang.items() for rank, x in enumerate(sorted(found)[:top])}


def test_against_a_plain_count(spark, odd_docs, no_docs):
    rng = random.Random(13)
    names = ["the", "of", "The", "straße", "漢字", "x" * 40, "a-b", "it's", *(f"w{k}" for k in range(60))]
    weights = [1 / (k + 1) for k in range(len(names))]
    signs = [" ", " ", " ", " ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    fixed = "in the middle of nowhere at all times"
    text = lambda n: "".join(w + rng.choice(signs) for w in rng.choices(names, weights, k=n)) + (fixed if rng.random() < 0.5 else "")
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), text(rng.randint(0, 150))) for _ in range(400)]
    rows += [rows[5]] * 60 + [("en", "go " * 9000)]
    df = odd_docs.select("lang", "text", "score").unionByName(spark.createDataFrame(rows, "lang string, text string"), allowMissingColumns=True)
    rows += [(r.lang, r.text) for r in odd_docs.select("lang", "text").collect()]
    for least, top, covered in ((20, 2000, 100), (35, 15, 60)):
        got = {tuple(r) for r in phrases.collocations(spark, df, least, top, covered).collect()}
        assert got == _plain(rows, least, top, covered) and len(got) > 30
    assert phrases.collocations(spark, no_docs).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    n, a, left, right = 10 ** 14, 3 * 10 ** 13 + 1, 4 * 10 ** 13 + 7, 5 * 10 ** 13 + 9
    table = spark.createDataFrame([("x", "p q", 2, a), ("x", "p", 1, left), ("x", "q", 1, right)], "lang string, phrase string, words int, f bigint")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (table, spark.createDataFrame([("x", n)], "lang string, n bigint")))
    assert [tuple(r) for r in phrases.collocations(spark, None).collect()] == [
        ("x", 1, "p q", a, left, right, n, 1000 * a * n // (left * right))]


def test_each_phrase_is_written_out_by_one_part(spark, tmp_path):
    # Made-up chunks: eight parts of the dictionary hold the same words.
    text = " ".join(f"w{k}" for k in range(40))
    rows = [("en", text, 40, 2, part) for part in range(8)]
    chunks = spark.createDataFrame(rows, "lang string, chunk string, starts bigint, n bigint, part bigint").repartition(8, "part")
    found, bits = phrases.frequent_keys(chunks, 16, str(tmp_path / "found"))
    assert {r.f for r in found.collect()} == {16}
    written = phrases.written_out(chunks, found, bits).collect()
    assert len(written) == found.count() == 40 + 39 + 38 + 37 + 36
    assert {r.phrase for r in written} == {" ".join(text.split()[k:k + m]) for m in range(1, 6) for k in range(41 - m)}
