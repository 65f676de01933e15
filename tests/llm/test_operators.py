"""The training-data operators against brute force, round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regimekit.llm import bpe, exact, language, mixing, near, neighbours, pages, quality, urls, warc
from regimekit.llm.graph import components
from regimekit.llm.words import WINDOW, hashed_words

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [None, "", " \n", "One", "one", "ONE two", "É", "é", "x " * 9000, "X " * 9000, "x " * 9000 + "y", "q" * 20000]


def _documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(texts)], DOCUMENT)


def test_words_hash_alike_wherever_they_stand():
    long = "w" * (WINDOW + 5)
    found = list(hashed_words(["The cat", "the\tCAT  x", None, "y " * WINDOW + "cat", f"{long} cat", f"a {long}"]))
    assert [len(x) for x in found] == [2, 3, 0, WINDOW + 1, 2, 2]
    assert found[0][1] == found[1][1] == found[3][-1] == found[4][1] and found[4][0] == found[5][1]


@pytest.mark.parametrize("block_bytes", [3, 8192])
def test_exact_duplicates(spark, block_bytes):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    plain = [(t or "").translate(lower) for t in TEXTS]
    rows = _documents(spark, TEXTS)
    got = exact.exact_duplicates(rows.union(rows.limit(3)), block_bytes).collect() if block_bytes > 3 else (
        exact.exact_duplicates(_documents(spark, [t and t[:40] for t in TEXTS]), 3).collect()
    )
    if block_bytes == 3:
        plain = [t[:40] for t in plain]
    want = {
        (i, max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain) for same in [[j for j, u in enumerate(plain) if u == t]]
    }
    assert len(got) == len(TEXTS) and {tuple(r) for r in got} == want
    assert exact.exact_duplicates(rows.limit(0)).count() == 0


def test_deduplication_keeps_texts_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(20 + n)) for n, name in enumerate("abcd"))
    rows = [(0, a), (1, a), (1, b), (None, c), (None, c), (None, d), (7, d), (None, b + " more")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], DOCUMENT)
    exact_ones = corpus_pipeline.exact_dedup(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in exact_ones.collect()) == [(a, 1), (b, 1), (b + " more", None), (c, None), (d, 7)]
    near_ones = corpus_pipeline.near_dedup(spark, exact_ones, "")
    assert sorted((r.text, r.doc_id) for r in near_ones.collect()) == [(a, 1), (b, 1), (c, None), (d, 7)]


def _brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_lose_no_link(spark, width, percent):
    rng = np.random.default_rng(width)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(TEXTS[:8])
    for _ in range(12):
        base = rng.choice(vocabulary, int(rng.integers(20, 200))).tolist()
        for _ in range(int(rng.integers(1, 14))):  # copies with a few words changed or added
            copy = list(base)
            for _ in range(int(rng.integers(0, 5))):
                copy[int(rng.integers(len(copy)))] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy + ["end"] * int(rng.integers(0, 2))))
    got = near.near_duplicates(_documents(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_components(texts, width, percent)


def test_a_family_far_from_its_first_leader_needs_few_links(spark, monkeypatch):
    core = [f"c{i}" for i in range(95)]
    far = core + [f"f{i}" for i in range(40)]  # has no word of its own, so it leads every core word first
    copies = [core + [f"own{n}x{i}" for i in range(5)] for n in range(200)]
    links, stored = [], near.stored

    def counted(df, purpose):
        kept = stored(df, purpose)
        links.append(kept.count() if purpose == "links" else 0)
        return kept

    monkeypatch.setattr(near, "stored", counted)
    texts = [" ".join(words) for words in [far, far + ["more"], *copies]]
    got = near.near_duplicates(_documents(spark, texts), 1, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0} | {i: 2 for i in range(2, 202)}
    assert sum(links) < 25 * len(copies)


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(3, 3), (5, 4)], "a long, b long")
    assert dict(components(edges).collect()) == {**{i: 10 for i in range(10, 41)}, 3: 3, 4: 4, 5: 4}


def test_mixing_reaches_the_weights_and_repeats(spark):
    rows = _documents(spark, ["abcd"] * 3000, "big").union(_documents(spark, ["abcd"] * 1000, None))
    rows = rows.withColumn("doc_id", F.xxhash64("doc_id", F.coalesce("source", F.lit(""))))
    mixed = mixing.mix_sources(rows, {"big": 1, "": 1})
    counts = dict(mixed.groupBy(F.coalesce("source", F.lit(""))).count().collect())
    assert counts["big"] == pytest.approx(2000, abs=180) and counts[""] == pytest.approx(2000, abs=180)
    again = mixing.mix_sources(rows.repartition(5), {"big": 1, "": 1})
    assert sorted(mixed.select("mix_key").collect()) == sorted(again.select("mix_key").collect())
    assert mixing.mix_sources(rows.limit(0)).count() == 0
    assert mixing.mix_sources(rows, {"other": 1}).count() == 0


@pytest.mark.parametrize("rate", [0.3, 4.0, 900.0])
def test_poisson_steps(rate):
    import pandas as pd

    steps = mixing.poisson_steps.func(pd.Series([rate]))[0]
    draws = np.searchsorted(steps, (np.arange(100_000) + 0.5) / 100_000, side="right")
    assert draws.mean() == pytest.approx(rate, rel=0.01) and draws.var() == pytest.approx(rate, rel=0.02)


def test_bpe_equals_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*TEXTS, "İstanbul ΣΑΣ's DON'T\x1c \u2003x\u0301 y 12,3.\r\n<|endoftext|> a<|startoftext|>b", "Hello, World. " * 500]
    for row in bpe.encode_documents(_documents(spark, texts), path).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_network_gradients_match_differences():
    tagger = language.ByteTagger(3, hidden=4)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    units, lengths, labels = np.array([[1, 2, 3], [4, 5, 0]]), np.array([3, 2]), np.array([0, 2])

    def loss():
        p = tagger.tag(units, lengths)
        return -sum(np.log(p[t, i, labels[i]]) for i in range(2) for t in range(lengths[i])) / lengths.sum()

    for name, gradient in tagger.gradients(units, lengths, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        tagger.weights[name][at] += 1e-3
        above = loss()
        tagger.weights[name][at] -= 2e-3
        slope = (above - loss()) / 2e-3
        tagger.weights[name][at] += 1e-3
        assert gradient[at] == pytest.approx(slope, rel=0.02, abs=1e-5), name


def test_languages_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "pf"], "cc": ["ção", "lh", "ei"]}
    rows = [
        (i, " ".join("".join(rng.choice(parts[k], 3)) for _ in range(30)), k, None, None)
        for i, k in enumerate(list(parts) * 60)
    ]
    rows += [(900, None, "aa", None, None), (901, "12 ... 3", "aa", None, None), (902, "", None, None, None)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    got = {r.doc_id: r for r in language.identify_languages(frame, F.col("doc_id") >= 60).collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k, _, _ in rows[:180]]) > 0.95
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    nothing = language.identify_languages(frame, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_pipeline_fills_unknown_languages(spark):
    rows = [(i, "the water and the house" if i % 2 else "das Wasser und ein Haus", "en" if i % 2 else "de", "s", None) for i in range(40)]
    rows += [(40, "the house and the water", None, "s", None), (41, "ein Haus und das Wasser", None, "s", None), (42, "12 34", None, "s", None)]
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()}
    assert got == {**{i: "en" if i % 2 else "de" for i in range(40)}, 40: "en", 41: "de"}


def test_a_filter_on_languages_reads_no_text_twice(spark, capsys):
    docs = _documents(spark, ["one text", "1 2 3", "another text"]).withColumn("lang", F.lit("en"))
    found = corpus_pipeline.known_language(spark, docs, "")
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.text for r in found.collect()) == ["another text", "one text"]


def test_quality_of_unseen_texts(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 60)) if i % 4 else " | ".join(rng.choice(words, 30)) for i in range(400)]
    frame = _documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_scores(frame, labels, F.col("doc_id") < 200).collect()}
    assert np.mean([got[i].predicted == (i % 4 > 0) for i in range(200, 400)]) > 0.97
    assert 0 <= got[400].score <= 1
    blank = quality.quality_scores(frame, labels, F.lit(False)).first()
    assert (blank.score, blank.predicted) == (0.5, 1)
    assert quality.quality_scores(frame.limit(0), labels, F.lit(True)).count() == 0


def test_quality_is_learned_from_whole_long_texts(spark):
    # One sign near the end of 4,001 words tells good texts from others.
    texts = [f"{'w ' * (3990 + i % 7)}{'good' if i % 2 else 'bad'} {'w ' * 10}" for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] * 2, "doc_id long, quality int")
    got = quality.quality_scores(_documents(spark, texts), labels, F.col("doc_id") < 40).collect()
    assert len(got) == 60 and np.mean([r.score for r in got if r.doc_id % 2]) > np.mean([r.score for r in got if not r.doc_id % 2])


def test_archive_round_trip(spark, tmp_path):
    page = "<p>é" + "x" * 1500
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archive(frame, f"file://{tmp_path}/w")
    got = {r.page_id: r for r in warc.read_archive(index).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))
    assert warc.read_archive(warc.write_archive(frame.limit(0), f"file://{tmp_path}/e")).count() == 0


def test_archive_of_pages_without_or_with_repeated_ids(spark, tmp_path):
    a, b, big = "a" * 1000, "b" * 1000, 2**60 + 1
    rows = [(None, None, a), (big, "u", a), (big, "u", a), (None, "u", b), (None, "u", b), (None, "u", "short")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = warc.read_archive(warc.write_archive(frame, f"file:{tmp_path}/w")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == [
        (0, "response", 0, 5), (0, "response", 0, 1000), (0, "response", 0, 1000), (0, "revisit", big, 1000),
        (big, "response", 0, 1000), (big, "response", 0, 1000),
    ]


PAGE = (
    '<html><body><header><a href="/">Home</a></header><div id="sidebar">{0} aside</div><div class="post-{0} text">'
    '<h1>Title {0}</h1><p>One <i>two</i>\n &amp; three<br>four<p>Five<div class="comments"><p>A reader writes</p></div></div>'
    "<form>Sign up</form><script>var a = '<p>';</script><footer>Imprint</footer>"
)


def test_page_text(spark):
    odd = '<body><div class="post-9 text">Hi</div><div class="links">' + "longer text elsewhere " * 5
    rows = [(i, "http://h/x", PAGE.format(i)) for i in range(3)] + [(3, "http://h/y", odd), (4, None, None), (5, "http://h/z", "<p>a <b")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title {i}\nOne two & three four\nFive" for i in range(3)}, 3: "Hi", 4: "", 5: "a"}


LONG = "Words of the body go on and on. " * 9


@pytest.mark.parametrize("wrapper", ["article", "main", 'div class="wrap"'])
@pytest.mark.parametrize("inner, want", [
    ('<h1>Title</h1><p>Lead</p><div class="body"><p>{0}</p></div>', ["Title", "Lead", LONG.strip()]),
    ('<section class="a"><p>First</p></section><section class="b"><p>{0}</p></section>', ["First", LONG.strip()]),
])
def test_page_text_beside_the_best_container(wrapper, inner, want):
    html = f"<body><nav>Menu</nav><{wrapper}>{inner.format(LONG)}</{wrapper.split()[0]}><div>Elsewhere</div>"
    assert pages.extract_text(html, pages.parse_page(html).best()).split("\n") == want


LINKS = "<ul>" + '<li><a href="/">Elsewhere</a></li>' * 9 + "</ul>"


@pytest.mark.parametrize("inner, want", [
    ('<h2 id="related-work">Related work</h2><p>A</p><h2 id="social-impact">Social impact</h2>', ["Related work", "A", "Social impact"]),
    ('<section id="related-work"><h2>Related work</h2><p>A</p></section>', ["Related work", "A"]),
    ('<div id="comment-on-method"><h2>Comment on method</h2><p>A</p></div>', ["Comment on method", "A"]),
    ('<section id="related-posts"><h2>Related posts</h2>' + LINKS + "</section>", []),
    ('<section id="comment-area"><h2>Comments</h2><p>A</p></section>', []),
    ('<div id="ad-slot"><p>Buy</p></div><div data-id="ad"><p>A</p></div>', ["A"]),
    ('<p class="a"">A</p><p title="x > y">B</p><p class=\'c\'\'>C</p>', ["A", "B", "C"]),
    ('<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> be</p>', ["Let x=1 be"]),
])
def test_page_text_keeps_parts_of_the_article(inner, want):
    html = f"<body><nav>Menu</nav><article><h1>Title</h1><p>{LONG}</p>{inner}</article><footer>Imprint</footer>"
    assert pages.extract_text(html, pages.parse_page(html).best()).split("\n") == ["Title", LONG.strip(), *want]


def test_page_text_of_links_and_of_a_very_long_page(spark):
    links = f"<nav>{LINKS}</nav><article>{LINKS}</article><footer>Imprint</footer>"
    long = "<article>" + "<p>" + LONG * 20_000 + "<p>End</article>"
    frame = spark.createDataFrame([(1, None, links), (2, "u", long), (2, "u", long)], "page_id long, url string, html string")
    got = pages.main_text(frame).collect()
    assert sorted((r.page_id, len(r.text)) for r in got) == [(1, 9 * 10 - 1), *[(2, len(LONG) * 20_000 + 3)] * 2]
    assert pages.main_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    'div class="layout no-sidebar"', 'div class="has-banner"', 'div class="page-widget-container"', 'div id="widget"', "form",
])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_page_text_in_a_wrapper_named_like_an_aside(wrapper, element):
    html = (
        f'<body><{wrapper}><div class="site-nav">Menu</div><{element}><h1>Title</h1><p>{LONG}</p></{element}>'
        f'<div class="sidebar-left"><p>Aside</p></div><div id="comments"><article class="comment-body"><p>{LONG * 3}</p></article>'
        f"</div></{wrapper.split()[0]}><footer>Imprint</footer>"
    )
    assert pages.extract_text(html, pages.parse_page(html).best()).split("\n") == ["Title", LONG.strip()]


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/x/", "block")]
    rows = ["https://B.a.ORG/x/1?q", "http://za.org/x/1", "x://a.org", "a.org/x/", None, "http://c.net/p#f"]
    frame = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(frame, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("b.a.org", "/x/1", "a.org/x/"), ("za.org", "/x/1", "org/"), ("a.org", "", None), ("", "", None), ("", "", None),
        ("c.net", "/p", None),
    ]
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and got[0].verdict == "block"
    alone = urls.judge_urls(frame.filter("page_id = 5"), rules).first()
    assert alone.verdict == "allow"


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 12)).astype(np.float32)
    x[100:140] = x[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [None] * 12), (704, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, near=5).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        products = x.astype(float) @ x[i].astype(float)
        want = [j for j in np.lexsort((np.arange(600), -products.round(9))) if j != i][:5]
        mine = got[got["query_id"] == i].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and i not in set(mine["vec_id"])
        assert np.allclose(mine["score"], products[mine["vec_id"]])
        hits += len(set(mine["vec_id"]) & set(want))
    assert hits >= 0.9 * 150 and set(got["query_id"]) == set(range(0, 600, 20))
    assert neighbours.nearest_neighbours(frame.filter("vec_id >= 700 and vec_id < 704"), F.lit(True)).count() == 0


@pytest.mark.parametrize("total", [3_000_000, 30_000_000])
def test_neighbours_stay_in_reach_among_many_vectors(total):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    fitted = neighbours.CellTables(x, total, 20)
    asked, aside = x[:300], rng.normal(size=(300, 64))
    aside -= (aside * asked).sum(1, keepdims=True) * asked
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = 1 - fitted.radius**2 / 2
    cells = fitted.cells(cosine * asked + np.sqrt(1 - cosine**2) * aside)  # each at the fitted radius
    found = [cells[q, t] in keys for q, t, keys in fitted.probes(asked)]
    assert len(found) == 600 and np.mean(found) >= neighbours.SUCCESS - 0.05


def test_memory_of_encoded_chunks_is_limited_in_bytes():
    """Long texts without white space are one run each; few of them may stay."""
    kept = bpe._Kept(lambda run: run * 4, most=1 << 20)
    for n in range(400):
        assert kept[b"%06d" % n * 2000] == b"%06d" % n * 8000
        assert sum(len(k) + len(v) for d in (kept, kept.before) for k, v in d.items()) < 2.2 * (1 << 20)
    assert kept.before and len(kept) < 40


def test_languages_without_spaces_that_begin_alike(spark):
    """Two invented languages of one long word each, told apart by what follows a common start."""
    rng = np.random.default_rng(6)
    signs = {"xa": "一二三四五六七八", "xb": "七八九十百千万億"}
    rows = [
        (i, "天地玄黄宇宙洪荒" + "".join(rng.choice(list(signs[lang]), 60)), lang, None, None)
        for i, lang in enumerate(["xa", "xb"] * 60)
    ]
    found = language.identify_languages(spark.createDataFrame(rows, DOCUMENT), learn=F.col("doc_id") < 80)
    assert [r.lang for r in found.collect()] == [r.lang_pred for r in found.collect()]


def test_documents_without_an_id_are_mixed_and_kept_one_by_one(spark):
    rows = [(None, f"text {i}", None, "s", None) for i in range(400)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    mixed = mixing.mix_sources(documents)
    assert 300 < mixed.count() < 500 and mixed.select("text").distinct().count() > 200
    some = spark.createDataFrame([(None, "a"), (4, "A"), (None, "b"), (None, "B"), (5, "c")], "doc_id long, text string")
    got = exact.exact_duplicates(some).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 4, False), (4, 4, True), (5, 5, True)  # "b" and "B" without ids are one document
    ]
