"""Personal data in texts. All addresses and numbers are made up for these tests."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from fleetlens.llm import jobs
from fleetlens.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if fits(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_on_random_texts():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@x.de", ".", "-", " ", "1", "25", "255", "256", "007", "1.2.3.4", "+", "+1", "(", ")", "4111 1111 1111 1111", "%", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        assert pii.pattern_spans(text) == by_hand(text), text


def test_long_odd_texts_take_little_time():
    start = time.monotonic()
    for piece in ("x", "1", "1.", "@", "@b.c ", "a@", "+1 ", "1 ", "a1", "x."):
        text = piece * (400_000 // len(piece))
        pii.pattern_spans(text)
        pii.Words().add(text)
    assert time.monotonic() - start < 30


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(6)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = []
    for _ in range(400):
        made = [f"+1 ({number(3)}) 555-{number(4)}", f"{rng.randrange(256)}.{rng.randrange(256)}.3.4", f"ann.{number(2)}@mail.example.com", number(16),
                "version 2.0", f"key {rng.getrandbits(128):x}", "in 2024"]
        texts.append(" and ".join(rng.choices(made, k=6)))
    return pii.learn_tagger(texts)


def spans(tagger, text):
    words = pii.Words()
    places, known = words.add(text), pii.pattern_spans(text)
    return {text[a:b] for a, b, _ in pii._added(words, places, tagger.labels(words), known, text)}


def test_field_adds_what_patterns_miss(tagger):
    assert spans(tagger, "ring +1 (826) 555-4081 190.137.223.204 today") == {"+1 (826) 555-4081"}
    assert spans(tagger, "ring +1 (826) 555-4081 or, nearby, just (826) 555-4081") == {"(826) 555-4081"}
    assert spans(tagger, "version 2.0 of 2024, page 12, 1000 pieces") == set()


def test_words_alike_share_a_label():
    weights, pairs = np.zeros((3, 5)), np.zeros((2, 5, 5))
    weights[1, 4], weights[2, 0] = 5.0, 1.0  # "+0" is a phone number's, "000-0000" rather none
    pairs[:] = np.eye(5) * 3.0
    tagger = pii.Tagger({pii.RARE: 0, "+0": 1, "000-0000": 2}, weights, pairs)
    assert spans(tagger, "dial +1 555-4081 or else 555-4081, not 555-9999") == {"+1 555-4081", "555-4081"}
    assert spans(tagger, "dial 555-4081 or else 555-4081") == set()


def test_messages_find_the_exact_marginals_of_a_chain():
    rng = np.random.default_rng(1)
    words = pii.Words(spans=[(0, 1)] * 4, features=[[str(i)] for i in range(4)], neighbours=[(0, 1), (1, 2)], alike=[(2, 3)])
    for _ in range(20):
        weights, pairs = rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3))
        tagger = pii.Tagger({"0": 0, "1": 1, "2": 2, "3": 3, pii.RARE: 4}, weights, pairs)
        share = np.zeros((4, 3))
        for labels in itertools.product(range(3), repeat=4):
            a, b, c, d = labels
            score = weights[range(4), labels].sum() + pairs[0][a, b] + pairs[0][b, c] + pairs[1][c, d]
            share[range(4), labels] += np.exp(score)
        ordered = np.sort(share / share.sum(axis=1, keepdims=True), axis=1)
        clear = ordered[:, -1] - ordered[:, -2] > 0.01
        assert (tagger.labels(words) == share.argmax(axis=1))[clear].all()


def test_table(spark, tagger):
    texts = [None, "", "plain words", "mail a@b.example now", "é 中 a@b.example, 10.0.0.1", "long text " * 50_000 + "10.0.0.1"]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[3])]
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], "doc_id long, text string, spans string, found int, kind int").repartition(3)
    for field in (tagger, None):
        got = sorted(pii.find_personal_data(docs, field).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
        assert [(r.doc_id, [tuple(s) for s in r.found]) for r in got] == [
            (i, by_hand(t or "")) for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0]))]
        assert all(set(r.found) <= set(r.spans) for r in got)
    assert pii.find_personal_data(docs.limit(0), tagger).count() == 0
    assert pii.sample_texts(docs.limit(0)) == [] and pii.learn_tagger([]) is None
    assert len(pii.sample_texts(docs)) == 4


def test_documents(spark, sf_small):
    texts = {r.doc_id: r.text for r in jobs.read_table(spark, sf_small, "documents").collect()}
    got = jobs.document_personal_data(spark, sf_small).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        known = by_hand(texts[r.doc_id] or "")
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for *_, k in known) for kind in PATTERNS]
        listed = [f"{kind}:{start}:{end}" for start, end, kind in known]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
