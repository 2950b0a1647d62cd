"""Corpus operators against plain Python on small tables.

All texts, addresses and numbers here are made up for the test.
"""

import os
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from covermart.llm import bpe, exact, fingerprint, html, lines, packing, personal, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, score string, bits int, kept string"  # the last three clash with result columns
LONG = "one two three four five six seven eight nine ten " * 400
ODD = [(1, None), (2, ""), (3, " "), (4, "a"), (5, "a"), (5, "a"), (6, "a b\tc\n"), (7, "abc"), (8, LONG), (9, LONG + "end"),
       (10, "\n\n"), (11, "é " * 50), (12, "x" * 5000), (None, "abc"), (13, "word " * 3000), (14, " a \x1c b")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "s", 1, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, ODD).limit(0)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_empty_tables(empty):
    for result in (exact.mark_exact_duplicates(empty), exact.drop_exact_duplicates(empty), fingerprint.fingerprint_documents(empty),
                   lines.dedup_lines(empty), personal.find_personal_data(empty), personal.redact_documents(empty), simhash.near_duplicates(empty),
                   simhash.drop_near_duplicates(empty), packing.pack_documents(empty, vocabulary("word_bpe_49k.json")),
                   bpe.encode_documents(empty, vocabulary("byte_bpe_50k.json")), html.extract_text(empty, "doc_id", "score", "text")):
        assert result.collect() == []


def test_packing_places_every_id_once(odd):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(odd, vocabulary("word_bpe_49k.json"), capacity=512).collect()
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    wanted = sorted((i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in ODD if i != 5)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 5:
            assert r.start == len(found[r.doc_id or 0])
            found[r.doc_id or 0] += r.ids
    assert sorted(found.items()) == wanted
    sequences = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in sequences.values())  # full, or a power of two


def test_closest_fill_matches_all_subsets():
    random = np.random.default_rng(0)
    for _ in range(200):
        items = random.integers(1, 40, random.integers(1, 9)).tolist()
        taken = packing.closest_fill({x: items.count(x) for x in items}, 60)
        assert all(n <= items.count(x) for x, n in taken.items()) and taken.get(max(items), 0) >= 1
        rest = sorted(items)[:-1]
        sums = [max(items) + sum(x for i, x in enumerate(rest) if mask >> i & 1) for mask in range(1 << len(rest))]
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= 60)


def test_bpe_matches_the_library(odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [t or "" for _, t in ODD] + ["I'll  go <|endoftext|> now", " x", "12½ 　y", "日本 テスト"]
    codec = bpe.load(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids and codec.decode(codec.encode(text)) == text
    assert sorted(r.decoded for r in bpe.encode_documents(odd, vocabulary("byte_bpe_50k.json")).collect()) == sorted(t or "" for _, t in ODD)


def test_exact_duplicates(odd):
    groups = defaultdict(list)
    for i, t in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    for r in exact.mark_exact_duplicates(odd).collect():
        text = next(t for i, t in ODD if i == r.doc_id)
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        assert (r.group_size, r.keep_id) == (len(groups[key]), min(groups[key])[2])
        assert r.text_sha256 == sha256(key.encode()).hexdigest() and r.kept == (r.doc_id == r.keep_id)
    kept = exact.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)


def test_fingerprints_follow_edits(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:390] + ["new"] * 10), " ".join(words[200:] + words[:200]), " ".join(f"v{i}" for i in range(400)), None, ""]
    rows = fingerprint.fingerprint_documents(frame(spark, enumerate(texts)))
    marks = {r.doc_id: set(r.marks) for r in rows.collect()}
    alike = {i: len(marks[0] & marks[i]) / 64 for i in range(4)}
    assert alike[0] == 1 and alike[1] > 0.85 and alike[3] == 0
    assert alike[2] < alike[1]  # a moved half changes pairs, though hardly a k-mer
    assert marks[4] == marks[5]


@pytest.mark.parametrize("space", ["", "\t", "\n", "\u3000"])
def test_fingerprints_of_texts_without_the_space_character(spark, space):
    random = np.random.default_rng(7)
    def text(n):  # stands for Chinese
        return space.join(chr(0x4e00 + x) for x in random.integers(0, 3000, n))
    first, second = text(300), text(300)
    edited = first + text(100)
    marks = {r.doc_id: set(r.marks) for r in fingerprint.fingerprint_documents(frame(spark, enumerate([first, edited, second]))).collect()}
    assert len(marks[0] & marks[1]) > 20 and len(marks[0] & marks[2]) < 3


def test_next_row_by_descending_id(spark):
    ids = [3, 9, 4, 100, 7, 8, 50]
    rows = fingerprint.with_next(fingerprint.fingerprint_documents(frame(spark, [(i, str(i)) for i in ids])), ["text"], 4)
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in rows.collect()} == dict(zip(order, order[1:] + order[:1]))


def test_shared_lines(spark):
    line = "this line is long enough to be compared with others"
    docs = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\nend") for i in range(12)] + [(20, None), (21, "short\n" * 9), (None, line)]
    for r in lines.dedup_lines(frame(spark, docs)).collect():
        text = next(t for i, t in docs if i == r.doc_id) or ""
        gone = r.doc_id is not None and r.doc_id < 11
        assert r.n_lines == len(text.split("\n")) and r.n_dropped == gone
        assert r.text == (f"own {r.doc_id}\nend" if gone else text)


def test_personal_data(spark):
    text = "mail jo.do@ex-am.ple.org, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, +1 (743) 555-3824."
    docs = frame(spark, [(1, text), (2, None), (3, "no data"), (4, "é " * 9 + "a@b.c"), (5, "1 " * 20000), (6, "@" * 500)])
    found = {r.doc_id: r for r in personal.find_personal_data(docs, {}).collect()}
    assert [text[s.start:s.end] for s in found[1].rules] == ["jo.do@ex-am.ple.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (743) 555-3824"]
    assert [(s.start, s.end) for s in found[4].rules] == [(18, 23)] and not any(found[i].spans for i in (2, 3, 5, 6))
    clean = {r.doc_id: r.text for r in personal.redact_documents(docs).collect()}
    assert clean[1] == "mail [EMAIL], [IP] or 10.0.0.256; card [CARD], [PHONE]." and clean[2] is None and clean[3] == "no data"


def test_phone_numbers_without_plus(spark):
    def text(i):
        number = [f"+1 (743) 555-{i + 1000}", f"+49 30 {1234567 + i}", f"030 {1234567 + i}", f"(555) 123-{i + 1000}"][i % 4]
        return f"Write to {i} or Tel. {number} today."
    other = ["on 2024-01-01 12:30 we met", "ratio 0.123456789 of all", "id 1700000000 and 12 345 678 901", "host 192.168.100.256 is (192.168.100.256)", "ISBN 0-306-40615-2"]
    docs = [(i, text(i)) for i in range(200)] + [(1000 + i, t) for i, t in enumerate(other)]
    clean = {r.doc_id: r.text for r in personal.redact_documents(frame(spark, docs)).collect()}
    assert all(clean[i] == f"Write to {i} or Tel. [PHONE] today." for i in range(200))
    assert [clean[1000 + i] for i in range(len(other))] == other


def test_near_duplicates_match_brute_force(odd, spark):
    random = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in random.integers(0, 500, 300)) for _ in range(4)]
    docs = [(100 + i, re.sub(r"w(\d+)$", f"q{i}", base[i % 4])) for i in range(60)]
    rows = simhash.near_duplicates(odd.union(frame(spark, docs))).collect()
    for r in rows:
        text = next(t for i, t in ODD + docs if i == r.doc_id) or ""
        assert int(r.fingerprint, 16) == simhash.simhash(text)
    group = {int(r.fingerprint, 16): {int(r.fingerprint, 16)} for r in rows}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b] | group[a]:
                    group[x] = group[a]
    for r in rows:
        assert r.component_id == min(s.doc_id for s in rows if s.doc_id is not None and int(s.fingerprint, 16) in group[int(r.fingerprint, 16)])


def test_large_anchor_groups_stay_connected():
    bits = np.array(sorted({(1 << i) ^ (1 << j) for i in range(12) for j in range(12)}), np.uint64)
    links = list(simhash._close_pairs(np.zeros(len(bits), np.int64), bits, np.ones(len(bits), bool), 2))
    assert sum(len(a) for a, _ in links) == len(bits) - 1


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><p>menu</p></nav><div class='cookie notice'>accept</div>"
            "<article><h1>Head&amp;line</h1><p>One  <b>two</b><br>three<p>Four</article><p class=same>Every page</p><footer>end</footer>")
    pages = frame(spark, [(i, page.replace("Four", f"Four {i}").replace("One", f"One {i}").replace("Head", f"H{i}")) for i in range(12)] + [(50, None), (51, ""), (52, "<p>cut &am")])
    texts = {r.page_id: r.text for r in html.extract_text(pages, "doc_id", "score", "text").collect()}
    assert texts[3] == "H3&line\nOne 3 two three\nFour 3" and texts[50] == texts[51] == "" and texts[52].startswith("cut")


def test_copies_of_a_page_are_no_part_of_its_site(spark):
    page = "<body><nav>menu</nav><article><h1>Title</h1><p>Text</p></article>"
    rows = html.extract_text(frame(spark, [(i, page) for i in range(30)]), "doc_id", "score", "text").collect()
    assert len(rows) == 30 and {r.text for r in rows} == {"Title\nText"}


def test_copies_with_other_menus_and_adverts(spark):
    def page(i, title, text):
        return (f"<body><div class=top>Section {i}</div><article><h1>{title}</h1><p>{text}</p><p>Page {i}</p></article><div class=offer>Buy {i} now</div>"
                "<div class=legal>All rights reserved by the owner of this site</div>")
    copies = [(i, page(i, "Title", "This article has many copies on its host")) for i in range(60)]
    others = [(i, page(i, f"Title {i}", f"Article {i} is the only one of its kind")) for i in range(60, 80)]
    texts = {r.page_id: r.text for r in html.extract_text(frame(spark, copies + others), "doc_id", "score", "text").collect()}
    assert all("Title\nThis article has many copies on its host" in texts[i] for i in range(60))
    assert all(f"Title {i}\nArticle {i} is the only one of its kind" in texts[i] for i in range(60, 80))
    assert not any("rights" in text for text in texts.values())


@pytest.mark.parametrize("before", [
    "<aside><dl>" + "<dt>Word<dd>Meaning" * 500 + "</dl></aside>",
    "<nav><table>" + "<tr><td>One<td>Two" * 500 + "</table></nav>",
    "<aside>" + "<div>" * 500 + "</aside>",
    "<dl><dt>Word<dd class=advert>Buy</dl>",
    "<p class=notice>Notice",
])
def test_cut_elements_end_where_html_says(before):
    assert [text for _, text in html.page_blocks(f"<body>{before}<article><p>Text</article>")[0] if text == "Text"] == ["Text"]


def test_end_tags_left_out():
    def said(page):
        return [text for _, text in html.page_blocks(page)[0]]
    assert said("<html><head><title>T</title><body><p>Text") == said("<head><title>T</title><p>Text") == said("<head><title>T</title>Text") == ["Text"]
    assert said("<dl><dt class=advert>Buy<dd>Text<dt>More</dl>") == ["Text", "More"]
    assert said("<table><tr class=advert><td>Buy<tr><td class=menu>Home<td>Text<table><tr><td>In</table>On</table>") == ["Text", "In", "On"]
    assert said("<ul><li class=share>Share<ul><li>it</ul>now<li>Text</ul>") == ["Text"]
    assert said("<p>One<noscript><div>Two</div>Three</noscript>Four") == ["One", "Four"]
    page = "<dl><dt>" + "<div>" * 50_000 + "<dl>" + "<dt>a</dt></b></aside>" * 50_000  # takes minutes if each tag is looked for
    assert len(said(page)) == 50_000


def test_articles_within_other_elements():
    article = "<article class='post share'><header><h1>Head</h1></header><p>Text</p><aside><header>More</header></aside></article>"
    comments = "<section id=comments><article class=comment><p>First!</p></article></section>"
    page = f"<body class=has-sidebar><form id=all><div class='with-sidebar'>{article}</div>{comments}<p>Search</p></form>"
    assert [text for _, text in html.page_blocks(page)[0]] == ["Head", "Text"]


def test_articles_keep_their_text_whatever_the_page_holds():
    def said(page):
        return [text for _, text in html.page_blocks(page)[0]]
    assert said("<article>" + "<div class='wrapper content column'>" * 40 + "<header><h1>Head</h1></header><p>Text") == ["Head", "Text"]
    assert said("<p>One<![if x]>two<![CDATA[no]]>three<![endif]></p>") == ["Onetwothree"]
    assert said("<p>One</p>two &amp; <b") == ["One", "two & <b"]
    # A name that marks other things is no reason to drop the only text of a page.
    page = "<div class=search-results><nav>Menu</nav><p>Text</p><div class=cookies>Accept</div></div><div class=advert>Buy</div>"
    assert said(page) == ["Text"] and said(page + "<article>Article</article>") == ["Article"]
    for odd in ("<a ", '<a x="', "<!--", "</", "<![", "&#", "<a b='>", "</a "):  # takes minutes if each is looked at to the end
        said(odd * 100_000)


def test_sites_of_few_pages(spark):
    def page(i):
        return f"<body><div class=top>Our site</div><article><h1>News</h1><p>By Ann</p><p>Article {i} is longer than the rest of the page</p></article><div class=legal>All rights reserved</div>"
    texts = {r.page_id: r.text for r in html.extract_text(frame(spark, [(i, page(i)) for i in range(3)]), "doc_id", "score", "text").collect()}
    assert texts == {i: f"News\nBy Ann\nArticle {i} is longer than the rest of the page" for i in range(3)}
    one = html.extract_text(frame(spark, [(1, page(1))]), "doc_id", "score", "text").first()
    assert one.text == "Our site\nNews\nBy Ann\nArticle 1 is longer than the rest of the page\nAll rights reserved"


def test_classifiers_on_held_out_texts():
    random = np.random.default_rng(2)
    def prose():
        return " ".join(f"w{x}" for x in random.integers(0, 900, 60)) + "."
    good, bad = [prose() for _ in range(300)], [f"w{x} " * 60 for x in range(300)]
    x = np.array([quality.features(t) for t in good + bad])
    model = quality.fit_positive_unlabelled(x[:150], np.concatenate([x[150:250], x[300:400]]), 0.5, steps=400)
    assert model.margin(x[250:300]).min() > model.margin(x[500:]).max() and 0 <= model.score("") <= 1
    toxic = [prose().replace(" ", " grumblefoo ", 1 + i % 3) for i in range(150)]
    model = toxicity.fit_texts(good[:250] + toxic, np.r_[np.zeros(250), np.ones(150)])
    score = model.scorer()
    assert min(score(prose() + " grumblefooo here") for _ in range(20)) > 0.5 > np.median([score(t) for t in good[250:]]) and 0 <= score("") <= 1


def test_toxic_words_far_into_a_text_without_spaces():
    random = np.random.default_rng(3)
    def prose(n):
        return "".join(chr(0x4e00 + x) for x in random.integers(0, 600, n))
    bad = "\u9f8d\u9f9c\u9f98\u9f96"  # stands for an insult
    model = toxicity.fit_texts([prose(300) for _ in range(250)] + [prose(150) + bad + prose(150) for _ in range(150)], np.r_[np.zeros(250), np.ones(150)])
    score = model.scorer()
    assert max(score(prose(800)) for _ in range(20)) < 0.5 < min(score(prose(400 + i) + bad + prose(400)) for i in range(20))
    word = "a\u00e9\u4e00\U0001f600b-" * 40
    grams = {n for part in toxicity.words_of(word) for n in toxicity.ngrams(part)}
    assert set(toxicity.ngrams(word)[1:]) <= grams  # the first stands for the whole word
    assert toxicity.words_of("two " + "x" * 200) == ["two", "x" * 200]
