"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in a usual form. A skip-chain conditional random field then labels all words that hold a
digit or an @, and adds the spans that patterns miss, such as a phone number with an IP address right behind it,
or the second half of a number named before. Its factors are a word's shape, words side by side, and
words elsewhere in the text that are alike (same address, or same last digits); messages passed along these links
bring the labels of a document into line. Only each mention and the next one like it are linked, so a
word that stands a thousand times has as many links, not their square.

The field learns from the patterns' own finds in about ``SAMPLE`` documents of up to ``SAMPLE_CHARS`` characters, chosen by
a hash of their ids; without any finds, nothing is added. Spans count code points, and their end is exclusive.
A null or empty text has none. Texts of any length are searched whole, in time that grows with the length.
Repeated rows each get their result, equal scores go to the first label, and an empty table gives none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import whole_text
from fleetlens.plans.session import ship_package

KINDS = ("email", "ip", "card", "phone")

#: Documents that the field learns from, about, and the length of the longest.
SAMPLE, SAMPLE_CHARS = 8_000, 20_000

#: Stands for all features that at most two of the words learned from have.
RARE = "rare"

#: Stands for the features of some words while learning, so that links learn to tell a label by themselves.
HIDDEN = "hidden"

#: Words alike count so many times what was learned: among the patterns' finds, the mentions that patterns miss have no label.
ALIKE_WEIGHT = 2.0

#: Rounds of message passing, and steps of learning.
ROUNDS, STEPS = 12, 300

# The possessive parts and the look-behind keep the time linear on long runs; they don't change what matches.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_OPENING, _CLOSING = re.compile(r"[^0-9A-Za-z+(@]*+"), re.compile(r"[^0-9A-Za-z)]++$")

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_card_number(digits: str) -> bool:
    """Whether 14 to 19 digits end in the right check digit (Luhn's)."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of everything that a pattern finds, in order."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[max(last, text.rfind("@", last, match.start()) + 1) : match.start()]
        size = len(before) - len(before.rstrip(_MAILBOX))
        if size:
            last = match.end()
            found.append((match.start() - size, last, 0))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    found += [(*m.span(), 2) for m in _CARD.finditer(text) if is_card_number(_digits(m[0]))]
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


@dataclass
class Words:
    """Words with a digit or an @, of one or more texts, and the links between them."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    neighbours: list[tuple[int, int]] = field(default_factory=list)
    alike: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> range:
        """Adds the words of a text; returns their places."""
        first, last, latest = len(self.spans), None, {}
        for match in _WORD.finditer(text):
            word = match[0]
            opening = _OPENING.match(word).end()
            closing = _CLOSING.search(word, opening)
            core = word[opening : closing.start() if closing else None]
            if not core:
                continue
            place, start = len(self.spans), match.start() + opening
            self.spans.append((start, start + len(core)))
            self.features.append(_features(core))
            if last is not None and match.start() - last <= 1:
                self.neighbours.append((place - 1, place))
            last = match.end()
            key = core.lower() if re.search("[A-Za-z@]", core) else _digits(core)[-7:]
            if len(key) >= 5:
                if key in latest:
                    self.alike.append((latest[key], place))
                latest[key] = place
        return range(first, len(self.spans))


def _features(word: str) -> list[str]:
    """What the field sees of a word: its shape, how many digits it has (from 7 to 20), and checks of whole numbers."""
    digits, letters = _digits(word), re.sub("[A-Za-z]+", "a", word)
    runs = "a" in letters or word.count(".") > 1  # here the lengths of numbers say little
    shape = re.sub("[0-9]+" if runs else "[0-9]", "0", letters)
    check = "card" if is_card_number(digits) else "long" if len(digits) > 13 else "short"
    return [shape, f"{min(max(len(digits), 7), 20)} {runs}", f"{word[0] in '+('} {'@' in word} {check}"]


@dataclass
class Tagger:
    """Weights of the field: by feature and label, and by the labels of neighbours and of words alike. Label 0 means none.

    All features that were rare among the words learned from share one place, ``RARE``.
    """

    places: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def labels(self, words: Words) -> np.ndarray:
        """The likeliest label of every word after passing messages along all links."""
        score = np.stack([self.weights[[self.places.get(f, self.places[RARE]) for f in has]].sum(axis=0) for has in words.features])
        links = np.array(words.neighbours + words.alike, int).reshape(-1, 2)
        pair = self.pairs[np.repeat([0, 1], [len(words.neighbours), len(words.alike)])]
        ahead, back = np.zeros((2, len(links), score.shape[1]))
        for _ in range(ROUNDS):
            total = self._received(score, links, ahead, back)
            sent = [_log_sum((total[links[:, 0]] - back)[:, :, None] + pair, 1), _log_sum((total[links[:, 1]] - ahead)[:, None, :] + pair, 2)]
            ahead, back = ((old + new - new.max(axis=1, keepdims=True)) / 2 for old, new in zip((ahead, back), sent))
        return self._received(score, links, ahead, back).argmax(axis=1)

    @staticmethod
    def _received(score: np.ndarray, links: np.ndarray, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        total = score.copy()
        np.add.at(total, links[:, 1], ahead)
        np.add.at(total, links[:, 0], back)
        return total


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def learn_tagger(texts: list[str]) -> Tagger | None:
    """Fits the field to the patterns' finds: every word's label given its features and the labels of linked words."""
    words, labels = Words(), []
    for text in texts:
        found = pattern_spans(text)
        for place in words.add(text):
            start, end = words.spans[place]
            labels.append(next((1 + KINDS.index(kind) for a, b, kind in found if a < end and start < b), 0))
    if not any(labels):
        return None
    counts = Counter(f for has in words.features for f in has)
    places = {f: i for i, f in enumerate([RARE, HIDDEN, *sorted(f for f, n in counts.items() if n > 2)])}
    hidden = np.random.default_rng(7).random(len(labels)) < 0.3
    seen = [[HIDDEN] if hide else has for has, hide in zip(words.features, hidden)]
    owner, used = np.array([(i, places.get(f, places[RARE])) for i, has in enumerate(seen) for f in has]).T
    truth = np.eye(1 + len(KINDS))[labels]
    links = [np.array(x, int).reshape(-1, 2) for x in (words.neighbours, words.alike)]
    weights = [np.zeros((len(places), truth.shape[1])), np.zeros((2, truth.shape[1], truth.shape[1]))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        score = np.zeros_like(truth)
        np.add.at(score, owner, weights[0][used])
        for pair, link in zip(weights[1], links):
            np.add.at(score, link[:, 1], truth[link[:, 0]] @ pair)
            np.add.at(score, link[:, 0], truth[link[:, 1]] @ pair.T)
        error = np.exp(score - _log_sum(score, 1)[:, None]) - truth
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], used, error[owner])
        for slope, link in zip(slopes[1], links):
            slope += truth[link[:, 0]].T @ error[link[:, 1]] + error[link[:, 0]].T @ truth[link[:, 1]]
        for w, slope, m, v in zip(weights, slopes, first, second):
            slope += 0.01 * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    weights[1][1] *= ALIKE_WEIGHT
    return Tagger(places, *weights)


def _added(words: Words, places: range, labels: np.ndarray, known: list[Span], text: str) -> list[Span]:
    """Labelled words that no pattern covers; neighbours with one label are one span until a number is complete."""
    added: list[Span] = []
    linked = {b for _, b in words.neighbours}
    for place in places:
        start, end = words.spans[place]
        if not labels[place] or any(a < end and start < b for a, b, _ in known):
            continue
        kind = KINDS[labels[place] - 1]
        longer = place in linked and added and added[-1][2] == kind and added[-1][1] >= words.spans[place - 1][1]
        complete = longer and (kind in ("email", "ip") or text[start] == "+" or len(_digits(text[added[-1][0] : end])) > (19 if kind == "card" else 15))
        if longer and not complete:
            added[-1] = (added[-1][0], end, kind)
        else:
            added.append((start, end, kind))
    return added


def sample_texts(docs: DataFrame) -> list[str]:
    """Texts to learn from; only those with a digit or an @."""
    share = min(1.0, SAMPLE / max(1, docs.count()))
    rows = docs.where(F.xxhash64("doc_id") <= F.lit(int((share - 0.5) * (2**64 - 2**11)))).where(F.length("text") <= SAMPLE_CHARS)
    return sorted(row["text"] for row in rows.where(F.col("text").rlike("[0-9@]")).select("text").collect())


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``found`` (what patterns find) and ``spans`` (that and what the field adds), as (start, end, kind) in order."""
    ship_package(docs.sparkSession)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words = batch.column("text").to_pylist(), Words()
            found = [pattern_spans(text) if text else [] for text in texts]
            everything = found
            if tagger:
                places = [words.add(text) if text else range(0) for text in texts]
                labels = tagger.labels(words) if words.spans else np.zeros(0, int)
                everything = [sorted(known + _added(words, at, labels, known, text), key=lambda s: (s[0], KINDS.index(s[2])))
                              for known, at, text in zip(found, places, texts)]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in rows], spans) for rows in (found, everything)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "found", "spans"])

    # Most texts hold neither a digit nor an @ and needn't be sent to Python.
    text = F.when(whole_text().rlike("[0-9@]"), whole_text()).otherwise("")
    kind, span = docs.schema["doc_id"].dataType.simpleString(), "array<struct<start: long, end: long, kind: string>>"
    return docs.select("doc_id", text.alias("text")).mapInArrow(search, f"doc_id {kind}, found {span}, spans {span}")
