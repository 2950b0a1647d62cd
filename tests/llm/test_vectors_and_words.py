"""Whitening, language identification and spelling variants against plain Python.

All texts and vectors here are made up for the test.
"""

import math
import re
from collections import Counter

import numpy as np
import pytest

from covermart.llm import eigen, language, spelling, whitening

NAMES = ["score", "n", "form", "lang_pred", "component"]  # clash with result columns


def with_clashes(df):
    for name in NAMES:
        df = df.selectExpr("*", f"'s' AS {name}")
    return df


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
@pytest.mark.parametrize("kind", ["any", "equal values", "clusters", "zero", "diagonal"])
def test_leading_eigenvectors(size, kind):
    random = np.random.default_rng(size)
    a = random.normal(size=(size, size))
    turn = np.linalg.qr(a)[0]
    close = np.r_[5, 5, 5 - 1e-9, 5 - 1e-5, np.linspace(1, 2, size)][:size]
    matrix = {"any": a @ a.T * 1e6, "equal values": np.eye(size) * 3, "clusters": (turn * close) @ turn.T,
              "zero": np.zeros((size, size)), "diagonal": np.diag(np.arange(size) % 5.0)}[kind]
    values, vectors = eigen.leading_eigenvectors(matrix, 4)
    norm = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * norm)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-11 * norm
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-13


def test_whitening_matches_numpy(spark):
    random = np.random.default_rng(4)
    vectors = [(i, random.normal(size=6).round(2).tolist()) for i in range(80)]
    vectors += [(200 + i, vectors[3][1]) for i in range(60)]  # copies count once
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [math.nan] * 6), (303, [-math.inf] + [0.0] * 5), (304, [1.0]), (305, []), (306, [1e30] * 6)]
    df = with_clashes(spark.createDataFrame(vectors + vectors[:2] + odd, "vec_id long, embedding array<double>"))
    model = whitening.fit_whitening(df)
    rows = whitening.whiten(df, model).collect()
    assert len(rows) == 4 * (len(vectors) + 2)
    units = {i: np.floor(256 * np.array(v)) for i, v in vectors}
    fit = np.array(sorted({tuple(x) for x in units.values()}))
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums, signs = len(fit), fit.sum(axis=0), {}
    for r in rows:
        k = -r.component
        wanted = (units[r.vec_id] - sums / n) @ axes[:, k] / math.sqrt(values[k])
        assert math.isclose(abs(r.whitened), abs(wanted), abs_tol=1e-10)
        if abs(wanted) > 1e-6:
            assert signs.setdefault(k, wanted * r.whitened > 0) == (wanted * r.whitened > 0)
        assert r.n == n and r.deviation == int(((n * units[r.vec_id] - sums) ** 2).sum())
        assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.whiten(same, whitening.fit_whitening(same)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows) == [
        (i, k, 1, 0, None, None, None) for i in (1, 2) for k in (1, 2)]
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(3)], "vec_id long, embedding array<float>")
    rows = whitening.whiten(line, whitening.fit_whitening(line)).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in rows) and {r.explained for r in rows} == {1.0, 0.0}
    none = same.limit(0)
    assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).collect() == []


def test_deviation_beyond_a_long():
    model = whitening.Whitening(1, 10**9, np.array([0, 5]), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[2, 0], [2**35, 1]])) == [(2 * 10**9) ** 2 + 25, None]


def test_language_profiles(spark):
    said = {"en": "the quick dog and the other dog went with them to that house", "de": "der schnelle Hund und die andere Katze gingen mit ihnen nach Hause",
            "fi": "nopea koira ja toinen kissa menivät heidän kanssaan siihen taloon", "zh": "那只狗和另一只猫和他们一起去了那所房子"}
    words = {lang: (list(text) if lang == "zh" else text.split()) for lang, text in said.items()}
    random = np.random.default_rng(5)
    def text(lang):
        return ("" if lang == "zh" else " ").join(random.choice(words[lang], 12))
    learnt = [(i, text(lang), lang) for i, lang in enumerate([*words] * 40)] + [(None, None, "en"), (900, "", "de"), (901, "the dog", None)]
    schema = "doc_id long, text string, lang string"
    profiles = language.fit_profiles(with_clashes(spark.createDataFrame(learnt, schema)))
    asked = [(i, text(lang), lang) for i, lang in enumerate([*words] * 25)]
    odd = [(500, None, "en"), (501, "", "en"), (502, "12 ½ ²³ -- !", "en"), (None, said["fi"] * 3000, "en"), (500, None, "en")]
    rows = language.identify(with_clashes(spark.createDataFrame(asked + odd, schema)), profiles).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(asked + odd) and all(found[i].lang_pred == lang for i, _, lang in asked)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (500, 501, 502)) and found[None].lang_pred == "fi"
    assert all(0 <= r.score <= 1 for r in rows)
    empty = spark.createDataFrame([], schema)
    assert language.identify(empty, profiles).collect() == []
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(asked, schema), language.fit_profiles(empty)).collect()} == {"und"}


def test_ngrams_of_long_texts(monkeypatch):
    text = "Ab é1 ab\tab " * 3
    wanted = Counter()
    for word in ("ab", "é", "ab", "ab") * 3:
        padded = f" {word} "
        wanted.update([*word, *(padded[i:i + 2] for i in range(len(word) + 1)), *(padded[i:i + 3] for i in range(len(word)))])
    def code(gram):
        return sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    wanted = {code(gram): n for gram, n in wanted.items()}
    assert dict(zip(*(x.tolist() for x in language.ngram_counts(text)))) == wanted
    monkeypatch.setattr(language, "stretches", lambda t: [t[:12], t[12:]])
    assert dict(zip(*(x.tolist() for x in language.ngram_counts(text)))) == wanted


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def vocabulary(random, letters, sizes, count):
    return {"".join(random.choice(letters, random.integers(*sizes))) for _ in range(count)}


@pytest.mark.parametrize("tile", [spelling.TILE, 9])  # 9: nearly every block is split
def test_near_words_match_brute_force(spark, tile):
    random = np.random.default_rng(6)
    words = {w: int(random.integers(2, 60)) for w in vocabulary(random, list("abé"), (5, 9), 900)}
    found = {r.word: (r.n_near, r.best_n, r.best) for r in
             spelling.near_words(spark.createDataFrame([*words.items()], "word string, n long"), 5, tile).collect()}
    for word in words:
        near = sorted((-words[w], w) for w in words if one_edit(word, w))
        assert found.get(word) == ((len(near), -near[0][0], near[0][1]) if near else None)


def test_variants_and_their_roots(spark):
    counts = {"separate": 1000, "seperate": 90, "seperatt": 7, "sepratt": 2, "colours": 30, "colour": 500, "élèvesé": 2, "Élèvesé": 2, "alone-standing": 3}
    texts = [(i, f"{word} 1{word.upper() if word.isascii() else word}, ") for word, n in counts.items() for i in range(n // 2)]
    rows = with_clashes(spark.createDataFrame(texts + [(1, None), (2, ""), (3, "x" * 3000 + " once")], "doc_id long, text string"))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(rows).collect()}
    assert found == {
        "separate": (1000, 1, None, None, "separate"), "seperate": (90, 2, "separate", 1000, "separate"), "seperatt": (6, 2, "seperate", 90, "separate"),
        "sepratt": (2, 1, None, None, "sepratt"), "colours": (30, 0, None, None, "colours"), "élèvesé": (2, 1, None, None, "élèvesé"),
        "Élèvesé": (2, 1, None, None, "Élèvesé"), "standing": (2, 0, None, None, "standing")}
    assert spelling.group_variants(rows.limit(0)).collect() == []


def test_words_of_long_texts_stay_whole():
    from covermart.llm.words import stretches

    text = "word, another\n" * 500
    for size in (1, 7, 4096, 10**6):
        parts = list(stretches(text, size))
        assert "".join(parts) == text and [w for p in parts for w in re.findall(r"\w+", p)] == re.findall(r"\w+", text)
    assert list(stretches("x" * 50, 8)) == ["x" * 50] and list(stretches("")) == [""]
