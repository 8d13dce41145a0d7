"""Collocations, embedding whitening and page texts, against plain Python on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandlake.llm import collocations, page_text, whitening


def plain_collocations(rows, min_count, top, max_words=3):
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 50 * found[p[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


def test_collocations_match_plain_counts(spark):
    rng = random.Random(4)
    words = ["the", "The", "old", "tower", "of", "é", "x.", "a,b", "!", "new\n", "york"]
    rows = [(rng.choice(["en", "de", None, ""]), " ".join(rng.choices(words, k=rng.randrange(40))), i) for i in range(300)]
    rows += [("en", None, 1), (None, None, 2), ("fr", "", 3), ("en", "same same " * 500, 4)]
    docs = spark.createDataFrame(rows, "lang string, text string, count int").repartition(3)
    got = {tuple(r) for r in collocations.collocations(docs, min_count=5, top=20).collect()}
    assert got == plain_collocations([r[:2] for r in rows], 5, 20)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", "a", big, 1), ("en", "b", big + 1, 1), ("en", "a b", big - 7, 2)],
                                    "lang string, phrase string, count bigint, words int")
    assert collocations.score_phrases(phrases).first()["score"] == 1000000 * (big - 7) ** 2 // (big * (big + 1))


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenpairs_match_numpy(size):
    rng = np.random.default_rng(size)
    root = rng.normal(size=(size, size))
    for matrix in (root @ root.T, np.eye(size), np.diag(np.arange(size) // 2 + 1.0), np.outer(root[0], root[0]), 0 * root):
        values, vectors = whitening.leading_eigenpairs(matrix, 6)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:len(values)], rtol=1e-10)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * np.abs(matrix).max())
        assert len(values) == min(6, np.linalg.matrix_rank(matrix))


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 1000)]
    odd = [None, [], [1.0] * 4 + [None], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([*rows, *[(-i, v, 0.5) for i, v in enumerate(odd, 1)]], "id int, vector array<double>, whitened double")
    clean = whitening.finite_vectors(table.repartition(3), "vector")
    fit = whitening.fit_whitening(clean, components=3)
    out = whitening.whiten(clean, fit).collect()
    assert fit.count == len(out) == 400
    assert np.allclose(np.cov(np.array([r.whitened for r in out]).T, bias=True), np.eye(3), atol=1e-9)
    assert whitening.identity_error(clean, fit) < 1e-9
    same = clean.filter("id = 3").unionAll(clean.filter("id = 3"))
    assert whitening.whiten(same, whitening.fit_whitening(same)).first().whitened == []
    assert whitening.whiten(same.limit(0), whitening.fit_whitening(same.limit(0))).count() == 0


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("max_bits", [1 << 29, 4])
def test_common_lines_are_a_longest_common_subsequence(max_bits):
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(14))] for _ in range(2))
        shared = page_text.common_lines(a, b, max_bits)
        rest = iter(b)
        assert shared == sorted(set(shared)) and all(a[i] in rest for i in shared)
        assert len(shared) == longest_common(a, b)


# Pages made up for the test: a shared frame without telling markup, and an article element that quotes another page.
FRAME = "<body><div>Home</div><div>About us</div>{}<div>All rights <b>reserved</b></div></body>"
MARKED = ("<script>var t='</p><p>no';</script><nav><ul><li>Menu {0}</li></ul></nav><div class='cookie-notice'><div>Accept {0}</div></div>"
          "<article class='post category-notice'><header><h1>Title&nbsp;{0}</h1></header><p>Shared &amp; quoted.<p>Own\n  text {0}"
          "<aside>See also {0}</aside><form>Mail <input name=m></form></article><div id=comments><article>First! {0}</article></div>"
          "<footer>Ad {0}")


def test_page_texts(spark):
    own = [f"<p>Story {i} begins.</p><p>It ends with {i * 7} birds over the wide grey sea.</p>" for i in range(30)]
    rows = [(i, f"https://a.example/en/{i}?x=1", FRAME.format(own[i]), "clash") for i in range(30)]
    rows += [(100 + i, f"http://B.example/{i}#top", MARKED.format(i), "clash") for i in range(20)]
    rows += [(200, None, None, ""), (201, "", "", ""), (202, "https://c.example", "plain <", ""), (203, None, "<p>a<br>b", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    want = {i: " ".join(re.sub("<[^>]+>", " ", own[i]).split()) for i in range(30)}
    want |= {100 + i: f"Title {i} Shared & quoted. Own text {i}" for i in range(20)}
    want |= {200: "", 201: "", 202: "plain <", 203: "a b"}
    for parts in (1, 7):
        out = page_text.extract_text(pages.repartition(parts))
        assert out.columns == ["page_id", "url", "text"]
        assert {r.page_id: r.text for r in out.collect()} == want
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    rows = [(i, f"https://a.example/{i}", "<div>Same long story, told again.</div>") for i in range(5)]
    texts = page_text.extract_text(spark.createDataFrame(rows * 2, "page_id int, url string, html string")).collect()
    assert [r.text for r in texts] == ["Same long story, told again."] * 10
