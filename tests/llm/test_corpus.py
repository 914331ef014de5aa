"""Corpus operations on small made-up tables, compared with plain Python versions."""

import itertools
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (components, decontaminate, html_text, language_model, licences, mixing, passages,
                          quality, simhash, topk)

DOC = "doc_id long, text string, lang string, source string, n_chars long, copies int"


def documents(spark, texts, sources=None):
    """Documents with a column, ``copies``, that the operations also use as a name inside."""
    rows = [(i, t, None, (sources or {}).get(i), len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


ODD = [None, "", "  \n\t ", "É", "x" * 50_000]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(got) == {*range(41), 100, 101}
    assert len({got[i] for i in range(41)}) == 1 and got[100] == got[101] != got[0]


def test_simhash_groups(spark):
    near = prose(1, 400)
    texts = [near, near, near + " end", prose(2, 300), *ODD, near.upper()]
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    fps = {r.doc_id: simhash.fingerprint(t.encode() if t else None) for r in got for t in [texts[r.doc_id]]}
    assert fps == {r.doc_id: r.fp for r in got}
    group = {i: i for i in fps}
    for _ in fps:
        for a, b in itertools.combinations(fps, 2):
            if bin((fps[a] ^ fps[b]) & (1 << 64) - 1).count("1") <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert group == {r.doc_id: r.component_id for r in got}


def test_near_fingerprints(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(64) - (1 << 63) for _ in range(30)]
    fps = sorted({b ^ m for b in base for m in [0, *(sum({1 << draw.randrange(63) for _ in range(n)}) for n in range(1, 5))]})
    got = {tuple(sorted(r)) for r in simhash.near_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(fps, 2) if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}


def test_cells_and_links_are_not_gathered(spark):
    """Both can be far larger than Spark expects, so none of them may be broadcast."""
    fps = spark.createDataFrame([(i,) for i in range(20)], "fp long")
    links = simhash.near_fingerprints(fps)
    for table in links, components.connected_components(links):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_contamination(spark):
    item, short = prose(8, 30), "alpha beta"
    texts = [f"before {item.upper()}, after", " ".join(item.split()[:12]), "x alpha-beta y alpha", prose(9, 5), *ODD]
    items = spark.createDataFrame([(2, item), (10, item), (3, short), (4, None), (None, short)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontaminate.contamination(
        documents(spark, texts), items).collect()}
    assert got[0] == (32, 30, ["10", "2"], True) and got[1] == (12, 0, [], False)
    assert got[2] == (5, 2, ["3"], True) and got[3][1:] == (0, [], False)
    assert [got[i + 4][:2] for i in range(5)] == [(0, 0), (0, 0), (0, 0), (1, 0), (1, 0)]


def test_quality_on_held_out_texts(spark):
    good = [prose(i, 60) + "." for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(60)]
    train = spark.createDataFrame([*((t, 1) for t in good[:40]), *((t, 0) for t in bad[:40]), ("x", None)],
                                  "text string, quality int")
    model = quality.fit(train)
    got = {r.doc_id: r.score for r in quality.score(documents(spark, good[40:] + bad[40:] + ODD), model).collect()}
    assert min(got[i] for i in range(20)) > 0.5 > max(got[i] for i in range(20, 40))
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 45
    assert set(quality.fit(train.limit(0)).steps) == {0.5}


def test_mix_reaches_targets(spark):
    texts = [prose(i, 20) for i in range(400)] + ODD
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in range(400)})
    plan = mixing.plan_mix(docs).collect()
    for source in "ab":
        rows = [r for r in plan if r.source == source]
        assert sum(r.mix_size * r.mix_copies for r in rows) == pytest.approx(rows[0].mix_target, rel=0.2)
        assert max(r.mix_copies for r in rows) <= 3
    assert len(plan) == 405 and sum({r.source: r.mix_target for r in plan}.values()) == pytest.approx(8002)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_top_k_with_ties(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) if i % 3 else 0.5 for _ in range(4)]) for i in range(90)]
    rows += [(90, None), (91, [None, 1.0, 1.0, 1.0]), (92, [float("nan")] * 4), (93, [])]
    vectors = topk.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256)
    whole = {r.vec_id: r.v for r in vectors.collect()}
    assert set(whole) == set(range(90))
    want = set()
    for q in range(0, 90, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        want |= {(q, n, i, int(-s)) for n, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in topk.top_k(vectors.where("vec_id % 10 = 0"), vectors).collect()} == want


def test_forward_recursion_is_exact():
    import numpy as np
    rng = np.random.default_rng(1)
    parts = [rng.random(s) for s in ((2,), (2, 2), (3, 2))]
    model = language_model.HiddenMarkov(parts[0] / parts[0].sum(), parts[1] / parts[1].sum(1, keepdims=True),
                                        parts[2] / parts[2].sum(0))
    texts = [np.array(t, np.uint16) for t in ([0, 2, 1, 1], [2], [1, 0])]
    for text, got in zip(texts, model.log10(texts)):
        total = sum(model.start[p[0]] * math.prod(model.emit[c, s] for c, s in zip(text, p))
                    * math.prod(model.move[a, b] for a, b in zip(p, p[1:]))
                    for p in itertools.product(range(2), repeat=len(text)))
        assert got == pytest.approx(math.log10(total))


def test_text_scores(spark):
    texts = [prose(i % 3, 40) for i in range(20)] + ODD
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    said = {i: language_model.tokens(t.encode() if t else None) for i, t in enumerate(texts)}
    seen = [w for i in said if i % 5 for w in said[i]]
    for i, row in got.items():
        base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in said[i])
        assert row.base_score == pytest.approx(base) and row.train_tokens == len(seen)
        assert row.n_known == sum(w in seen for w in said[i]) and row.score < 0


def test_passages(spark):
    shared = prose(11, 80)
    changed = " ".join("new" if i == 40 else w for i, w in enumerate(shared.split()))
    texts = [f"{prose(12, 30)} {shared} {prose(13, 30)}", prose(14, 90), f"{prose(15, 9)} {changed} {prose(16, 40)}", *ODD]
    row, = passages.repeated_passages(documents(spark, texts)).collect()
    assert (row.doc_id, row.source_doc_id, row.n_words, row.n_equal) == (2, 0, 80, 79)
    assert texts[2][row.start:row.end] == changed and texts[0][row.source_start:row.source_end] == shared


def test_seeds_come_in_parts(spark):
    """Seeds take several times the space of the texts, so no more than about half of them are shuffled at once."""
    texts = [prose(41, 3000), "One, two - three\nfour five", "x one two THREE four", *ODD]
    docs = documents(spark, texts).selectExpr("doc_id", "cast(text as binary) as text").where("text is not null")
    parts = [passages.seed_table(docs, part).collect() for part in range(passages.PARTS)]
    assert max(map(len, parts)) < 0.6 * sum(map(len, parts))
    seeds = {(r.doc_id, r["at"]): r.seed for part in parts for r in part}
    assert len(seeds) == sum(map(len, parts)) == 2997 + 2 + 2
    assert seeds[1, 0] == seeds[2, 2] and len(set(seeds.values())) == len(seeds) - 1


@pytest.mark.parametrize("apart", [40, 200, 1500])
def test_two_passages_in_a_pair_of_documents(spark, apart):
    first, second = prose(21, 300), prose(22, 60)
    texts = [f"{first} {prose(23, apart)} {second}", f"{first} {prose(24, apart)} {second}"]
    got = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted(texts[1][r.start:r.end] for r in got) == sorted([first, second])
    assert all(texts[0][r.source_start:r.source_end] == texts[1][r.start:r.end] for r in got)


def test_passages_with_changed_words(spark):
    draw = random.Random(8)
    texts = [prose(100 + i, 200) for i in range(120)]
    for i in range(60):
        words = texts[i].split()[40:140]
        for at in draw.sample(range(100), 5 + i % 4 * 4):
            words[at] = "changed"
        texts[60 + i] = f"{prose(300 + i, 40)} {' '.join(words)} {prose(400 + i, 40)}"
    got = {(r.doc_id, r.source_doc_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert got == {(60 + i, i) for i in range(60)}


def test_passage_of_phrases_that_other_documents_have(spark):
    phrases = [prose(500 + i, 10) for i in range(6)]
    whole = " ".join(phrases)
    texts = [f"{prose(510 + i, 30)} {p} {prose(520 + i, 30)}" for i, p in enumerate(phrases)]
    texts += [f"{prose(530, 30)} {whole} {prose(531, 30)}", f"{prose(532, 30)} {whole} {prose(533, 300)} {whole}"]
    got = passages.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.source_doc_id, texts[7][r.start:r.end]) for r in got] == [(7, 6, whole)] * 2


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class=ad>Buy now</div><article>"
            "<h1>A &amp; B</h1><p>First  <b>bold</b> line.<p>Second one.</article><footer>&copy; me</footer></body></html>")
    icon = page.replace("<article>", "<svg class='icon' viewBox='0 0 9 9'/><article>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", icon)],
                                  "page_id long, url string, html string")
    model = html_text.train(html_text.sample_pages())
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(pages, model).collect()}
    assert got == {1: ("A & B\nFirst bold line.\nSecond one.", 34), 2: ("", 0), 3: ("", 0), 4: got[1]}


def test_main_text_in_common_layouts():
    model = html_text.train(html_text.sample_pages())

    def text(page):
        found = html_text.blocks(page)
        return "\n".join(block.text for block, main in zip(found, model.labels(found)) if main)

    story = "<article><h1>Head</h1><p>The first sentence stands here, and it is long enough.</p><p>So is the second one, here.</p></article>"
    want = "Head\nThe first sentence stands here, and it is long enough.\nSo is the second one, here."
    nav = "<nav><a href='/'>Home</a></nav>"
    for start in ("<body class='single has-sidebar comments-open'>", "<body><div class='page-with-menu'>", "<body>"):
        assert text(start + nav + story + "<footer>© me</footer>") == want
    assert text("<body>" + story + "<section class='responses'><p>Nice post!</p><p>I agree.</p></section>") == want
    ruby = story.replace("stands", "<ruby>s<rp>(</rp><rt>t</rt><rp>)</rp></ruby>ands")
    assert text("<body>" + ruby) == want.replace("stands", "s(t)ands")


def test_unclosed_tags_take_linear_time():
    found, = html_text.blocks("<p>" + "<a " * 300_000)
    assert len(found.text) == 3 * 300_000 - 1


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert len(html_text.blocks("<div class=part>word " * 100_000)) == 100_000
    assert len(html_text.blocks("<div>" * 30_000 + "</p>word " * 30_000)) == 30_000
    assert time.process_time() - start < 15


def test_pages_of_one_partition_go_to_many_tasks(spark):
    words = prose(12, 20_000)
    pages = spark.createDataFrame([(i, "u", f"<article><p>{i} {words}</p></article>") for i in range(200)],
                                  "page_id long, url string, html string").coalesce(1)
    model = html_text.train(html_text.sample_pages(50), 50)
    got = html_text.extract_main_text(pages, model).withColumn("task", F.spark_partition_id()).select("page_id", "task").collect()
    assert sorted(r.page_id for r in got) == list(range(200)) and len({r.task for r in got}) > 1


def test_licences_are_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "print()"), (3, "a/b/LICENSE",
             "Licensed under the Apache License, Version 2.0."), (4, "a/b/d/e.py", None), (5, "x.py", "print()"),
             (6, "a/f.py", "# Licensed under CC BY-NC 4.0."), (7, None, "text")]
    got = {r.doc_id: (r.licence, r.basis) for r in licences.scan_licences(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("Apache-2.0", "inherited"), 3: ("Apache-2.0", "own"),
                   4: ("Apache-2.0", "inherited"), 5: (None, None), 6: ("CC-BY-NC-4.0", "own"), 7: (None, None)}
