"""Corpus operations against brute force on small rows. All texts are made up for these tests, odd ones on purpose."""

import hashlib
import os
import random
import re
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import (exact_dedup, language_id, license_scan, near_dedup, page_text, piece_tokens, quality_rules, repeated_passages,
                           sharding, source_mixing)

WORDS = ["alpha", "beta", "gamma", "delta", "stone", "river", "cloud", "field", "ébène", "中文", "#tag", "a|b"]
SHAPE = "doc_id long, text string, source string, lang string, n_words string, hash int"


def made_texts():
    rng = random.Random(4)
    line = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared = [line(12) for _ in range(3)]
    texts = [None, "", " \t\n", "one", "\n\n", "x" * 5000, "a b " * 400]
    for _ in range(60):
        texts.append("\n".join(rng.choice([line(rng.randint(1, 40)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    texts += [texts[10], texts[10] + "\n", texts[11].replace(" ", "\t"), texts[12], texts[12]]
    long = line(150).split(" ")
    for i in range(4):
        texts.append(" ".join(long[:20 * i] + ["changed"] + long[20 * i + 1:]))
    return texts


@pytest.fixture(scope="module")
def rows():
    """Repeated rows, a null id, a null source, and further columns whose names the operations use themselves."""
    texts = made_texts()
    out = [(i, t, [None, "s1", "s2", "s2"][i % 4], "en", "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[20], (None, "text of a row without an id", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SHAPE).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_quality_statistics(docs, rows, empty):
    got = defaultdict(list)
    for r in quality_rules.quality_verdicts(docs).collect():
        got[r.doc_id].append(r)
    word = re.compile("[^\x20\x09-\x0D]+")
    for i, text, *_ in rows:
        words = word.findall(text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if word.search(x)]
        r = got[i][0]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    own = [(i, " ".join(f"w{i}x{k}" for k in range(30)) + "\nsubscribe to our letter today", "h") for i in range(30)]
    plate = "\n".join(f"line {k} of the same long legal notice on all pages" for k in range(5))
    rows = [*own, *((100 + i, f"{plate}\nnumber {i}", "h") for i in range(25)), *((200 + i, own[3][1] + "\nmore", "h") for i in range(40))]
    got = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i] for i in range(30)) and not any(got[100 + i] for i in range(25))
    assert all(got[200 + i] for i in range(40))  # copies are no boilerplate


def test_exact_duplicates(docs, rows, empty):
    bare = lambda t: re.sub("[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), i is None, i))
    by_id = {i: bare(t) for i, t, *_ in rows}
    got = exact_dedup.duplicate_groups(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        text = by_id[r.doc_id]
        assert (r.keep_id, r.group_size) == (min(groups[text])[2], len(groups[text])) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.keep_first(docs).count() == len(groups) and exact_dedup.keep_first(docs).columns == docs.columns
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    elements = {i: near_dedup.weighted_elements(t or "") for i, t, *_ in rows}
    label = {i: i for i in elements}
    for a in elements:
        for b in elements:
            if a is not None and b is not None and len(elements[a]) and near_dedup.similarities(elements[a], [elements[b]])[0] >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: r.class_id for r in got} == label
    assert near_dedup.near_duplicates(empty).count() == 0


def test_written_shards_hold_every_row_once(spark, docs, rows, scratch):
    path = os.path.join(scratch, "shards")
    sharding.write_shards(docs, path, shard_bytes=2000)
    back = spark.read.parquet(path)
    assert Counter(map(tuple, back.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert back.select("shard").distinct().count() > 3


def test_numbers_and_signs_are_no_letters():
    assert not any(map(language_id.has_letter, ["", "½", "²", "①", "Ⅷ", "12 _!"]))
    assert all(map(language_id.has_letter, ["é", "1 a", "中", "ß"]))


def test_variants_of_one_text_are_not_all_paired(spark, monkeypatch):
    """Variants that differ too much from each other share many buckets, but their texts aren't compared pair by pair."""
    draw, variants = random.Random(5), []
    for i in range(60):
        words = [f"word{j}" for j in range(200)]
        for place in draw.sample(range(0, 200, 5), 3):
            words[place] = f"changed{i}"
        variants.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(variants)]
    rows.append((60, " ".join([*variants[7][:-1], "end"])))  # near one of them
    compared, linked = [], near_dedup._linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_linked", counted)
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    elements = [near_dedup.weighted_elements(text) for _, text in rows]
    links = [(a, b) for b in range(61) for a in range(b) if near_dedup.similarities(elements[a], [elements[b]])[0] >= 0.8]
    assert (7, 60) in links and all(got[a] == got[b] for a, b in links)
    assert compared[1] <= len(links) + 60


def test_near_copies_go_row_by_row(spark):
    """A near copy without an id goes; another text that shares its id with a near copy stays."""
    rng = random.Random(3)
    line = lambda: [f"{rng.choice(WORDS)}{rng.randrange(900)}" for _ in range(120)]
    one, other = line(), line()
    near = " ".join(["changed", *one[1:]])
    rows = [(1, " ".join(one), "x"), (None, near, "x"), (7, near + " too", "x"), (7, " ".join(other), "x"), (8, None, "x"), (None, None, "x")]
    kept = near_dedup.keep_one(spark.createDataFrame(rows, "doc_id int, text string, text_hash string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], rows[3], rows[4], rows[5]]))


def test_mix_reaches_its_targets(spark, empty):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)] + [(-1, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_sources(df).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 3 * size[s] for s in size)
    free = [target[s] / w for s, w in zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]) if target[s] < 3 * size[s] - 1e-6]
    assert max(free) - min(free) < 1e-6
    assert sorted(map(repr, got)) == sorted(map(repr, source_mixing.mix_sources(df.repartition(3)).collect()))
    assert source_mixing.mix_sources(empty).count() == 0


def test_shards_fit(docs, rows, empty):
    got, held = sharding.assign_shards(docs, 2000).collect(), defaultdict(list)
    for r in got:
        held[r.shard].append(r)
    assert len(got) == len(rows)
    for shard, inside in held.items():
        total = sum(r.n_bytes for r in inside)
        assert total == inside[0].shard_bytes and (total <= 2000 or len({r.doc_id for r in inside}) == 1)
        assert not any(other != shard and other.startswith(shard) for other in held)
    assert sharding.assign_shards(empty).count() == 0


def test_tokens_equal_the_librarys(docs, rows, empty):
    model = piece_tokens.read_model()
    library = piece_tokens.codec(model).library
    texts = {i: t or "" for i, t, *_ in rows}
    for r in piece_tokens.encode_documents(docs, model, with_ids=True).collect():
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids) and r.agrees
        assert r.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_tokens.encode_documents(empty, model).count() == 0
    rng, parts = random.Random(2), [" ", "  ", "\n", "th", "ing", "▁", "é", "中", "\U0001F9FF", "\x00", "<s>", "12", "\xa0", "x" * 40]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert array("I", piece_tokens.codec(model).encode_all([text])[0]).tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_names_of_passages_are_short():
    data = np.random.default_rng(6).integers(32, 127, 5000).astype("u1")
    names, first, n = repeated_passages.cover(data)
    assert 0 <= names.min() and names.max() < 1 << 40 and len(np.unique(names)) == len(names)
    assert n.sum() == len(data) - repeated_passages.LENGTH + 1 and first[0] == 0


def test_repeated_passages(docs, rows, empty):
    texts, seen, expected = {i: (t or "").encode() for i, t, *_ in rows if i is not None}, set(), {}
    texts[None] = next(t for i, t, *_ in rows if i is None).encode()
    for i in sorted(texts, key=lambda i: (i is None, i or 0)):
        data = texts[i]
        own, gone = [data[k:k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, passage in enumerate(own):
            if passage in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id] for r in got)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_languages_of_held_out_texts(spark, data_root, empty):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    network = language_id.learn_languages(docs.where("doc_id % 4 != 2"))
    held_out = docs.where("doc_id % 4 = 2 and text is not null and lang is not null")
    pairs = language_id.identify_languages(held_out, network).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in pairs) >= 0.97 * len(pairs) and all(0 <= r.score <= 1 for r in pairs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 7")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify_languages(odd, network).collect()} == {"und"}
    assert language_id.learn_languages(empty).languages == []


def test_license_notices(spark, empty):
    texts = ["no terms here", None, "Intro.\nLicensed under the Apache License, Version 2.0.\nMore", "licensed under CC BY-NC 4.0",
             "This work is licensed under the GNU General Public License, version 2.", "a license to drive, version 3", "All rights reserved. Released under the MIT License."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_scan.scan_licenses(df).collect()}
    assert got == {0: [], 1: [], 2: ["Apache-2.0"], 3: ["CC-BY-NC-4.0"], 4: ["GPL-2.0"], 5: [], 6: ["LicenseRef-all-rights-reserved", "MIT"]}
    assert license_scan.scan_licenses(empty).count() == 0


def test_page_text(spark):
    frame = "<div>Site of the town</div>{}<div>Call us at any time</div>"
    marked = ("<head><title>T</title></head><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<b>three</b><p>Four<br>five"
              "<div class='comments'>Nice!</div></article><footer>(c)</footer>")
    pages = [(1, "http://h/a/1", frame.format("<p>First text</p>")), (2, "http://h/a/2", frame.format("<p>Second text</p>")),
             (3, "http://other/x", marked), (4, None, None), (5, "http://other/y", "<script>var a='<p>'</script>plain")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in page_text.extract_pages(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {1: "First text", 2: "Second text", 3: "A & B One twothree Four five", 4: "", 5: "plain"}
    assert page_text.extract_pages(df.limit(0)).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    ('<div class="layout with-sidebar"><h1>Lead</h1><article>Body</article></div>', "Lead Body"),
    ('<form id="search"><main>Body</main></form><div class="related"><article>Card</article></div>', "Body"),
    ('<div id="page" class="no-sidebar"><p>Body</p></div>', "Body"),
    ('<article>Body<section id="related-work">More</section><div class="social-share">Like</div></article>', "Body More"),
    ('<p>One<span class="ad">Buy<div>Now</div></span> two</p>', "One two"),
])
def test_names_of_wrappers_dont_drop_the_article(page, text):
    assert " ".join(x for x, _ in page_text.text_lines(page)) == text


def test_shared_lines_go_from_articles_too(spark):
    promo, quote = "<p>Read more in our letter</p>", "<p>A line that one neighbour quotes</p>"
    page = "<h1>Lead {0}</h1><main><p>Own text of page {0}, long enough to be most of it</p>{1}" + promo + "</main>"
    rows = [(i, f"http://h/{i}", page.format(i, quote if i in (3, 4) else "")) for i in range(8)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = "Lead {0} Own text of page {0}, long enough to be most of it"
    assert got == {i: own.format(i) + (" A line that one neighbour quotes" if i in (3, 4) else "") for i in range(8)}


def test_page_text_with_copies_on_any_number_of_partitions(spark):
    page = "<div>Site of the town</div><p>Text {}</p><div>Call us at any time</div>"
    rows = [(i, f"http://h/a/{i:03}", page.format(i // 7)) for i in range(60)] + [(99, "http://h/a/030", page.format(4))] * 9
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    try:
        for n in (1, 5, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            got = sorted((r.page_id, r.text) for r in page_text.extract_pages(df).collect())
            assert got == sorted((i, "Text " + str(4 if i == 99 else i // 7)) for i, *_ in rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_near_copies_are_no_boilerplate(spark):
    lines = [" ".join(f"w{k}x{n}" for n in range(12)) for k in range(6)]
    rows = [(i, "\n".join(f"changed to {i}" if k == i % 6 else x for k, x in enumerate(lines)), "h") for i in range(90)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(tuple(r) for r in quality_rules.keep_good(df).collect()) == rows


def test_boilerplate_lines_are_taken_out(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(30)]
    notice = "Subscribe to our letter\n\nand read more\nevery week"
    rows = [(i if i else None, f"{x}\n{notice}\nend {i}", "h", "clash") for i, x in enumerate(own)] + [(None, "too short", "h", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    got = quality_rules.keep_good(df)
    assert got.columns == df.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {(i if i else None, f"{x}\n\nend {i}") for i, x in enumerate(own)}


@pytest.mark.parametrize(("text", "name"), [
    ("Copyright 2024 Example Media Group International Ltd, all rights reserved.", "LicenseRef-all-rights-reserved"),
    ("The tools that come with this long and very detailed handbook for beginners are released under the MIT License.", "MIT"),
    ("All of the people who came to the meeting of the town asked whether their rights reserved a seat", None),
])
def test_license_notices_late_in_a_sentence(text, name):
    assert [x["license"] for x in license_scan.NoticeFinder().scan(text)] == ([name] if name else [])
