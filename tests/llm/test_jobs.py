"""The corpus jobs and the pipeline over a small folder of tables.

All texts, addresses and numbers here are made up for the test.
"""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from covermart.llm import queries

LINE = "This long line of forty characters or more is shared"
KINDS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")]


def words(i, n):
    return " ".join(f"{w}{(i * 7 + k * k) % 89}" for k, w in zip(range(n), ["plain", "words", "about", "daily", "life"] * n))


TEXTS = {i: f"{words(i, 30)}. {words(i + 1, 20)}.\n{words(i + 3, 15)}." for i in range(40)}
TEXTS |= {40 + i: f"{LINE}\nown {i} {words(i * 5, 12)}" for i in range(6)}
TEXTS |= {50: "write to a.b@c-d.org or x@y.z, call +49 (30) 123-4567 from 10.0.0.1 or 10.0.0.999", 51: "pay with 4111 1111 1111 1111 or 4111 1111 1111 1112",
          60: None, 61: "", 62: TEXTS[3], 63: TEXTS[3].replace(" ", "  "), 64: "!!! $$$ " * 40, 65: "### | " * 60}


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def spans(text):
    for kind, pattern in KINDS:
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m.group())
            if {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), int(i == 64)) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert found.keys() == TEXTS.keys()
    return found


def test_personal_data_job(spark, root):
    for i, r in rows(queries.personal_data(spark, root)).items():
        wanted = list(spans(TEXTS[i] or ""))
        assert [r[f"n_{kind}"] for kind, _ in KINDS] == [sum(s[0] == kind for s in wanted) for kind, _ in KINDS]
        order = [kind for kind, _ in KINDS]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(wanted, key=lambda s: (s[1], order.index(s[0]))))
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()


def test_duplicate_jobs(spark, root):
    groups = defaultdict(list)
    for i, t in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for i, r in rows(queries.exact_duplicates(spark, root)).items():
        same = groups[re.sub(r"[\x20\x09-\x0D]", "", TEXTS[i] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (min(same)[1], len(same), min(same)[1] == i)
    near = rows(queries.near_duplicates(spark, root))
    assert near[62].component_id == near[63].component_id == 3 and near[61].component_id == 60


def test_shared_line_job(spark, root):
    for i, r in rows(queries.shared_lines_removed(spark, root)).items():
        lines = (TEXTS[i] or "").split("\n")
        kept = [line for line in lines if line != LINE or i == 45]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())


def test_scoring_jobs(spark, root, empty):
    for job, folds, fold in ((queries.quality_scores, 4, 2), (queries.toxicity_scores, 5, 0), (queries.document_languages, 5, 0)):
        found = rows(job(spark, root))
        assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == fold) and 0 <= r.score <= 1 for i, r in found.items())
        assert job(spark, empty).collect() == []


def test_pipeline(spark, root, empty):
    pieces = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in pieces}
    assert kept >= set(range(4, 40)) and len(kept & {3, 62, 63}) == 1
    assert all(sum(r.length for r in pieces if r.doc_id == i) == next(r.doc_tokens for r in pieces if r.doc_id == i) for i in kept)
    assert corpus_pipeline.run(spark, empty).collect() == []
