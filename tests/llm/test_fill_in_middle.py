"""Rearranged texts against a plain version with regular expressions. All texts are made up for these tests, odd ones on purpose."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import fill_in_middle

SHAPE = "doc_id long, text string, n string, form int, output string, h1 string"
UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "a <P> b", "<S>", "<M", "a\x00b c", "   x", "x" * 100_000, "long text " * 50_000]
    texts += ["".join(rng.choice(["wörd", "中文", "a", "<", "P>", " ", "  ", "\n", "\x0b", "\r\n", "\u0085"]) for _ in range(rng.randrange(30))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[20]), (None, "row without an id")]
    docs = spark.createDataFrame([(*r, "clash", 1, "clash", "clash") for r in rows], SHAPE).repartition(3)
    made = fill_in_middle.rearranged_texts(docs)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form")).alias("restored")
    got = Counter(tuple(r) for r in made.select("*", restored).collect())
    assert got == Counter((i, *by_hand(i, t), t or "") for i, t in rows)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearranged_texts(docs.limit(0)).count() == 0


def test_small_portions_change_nothing(monkeypatch):
    texts = ["a b c", "", "d " * 40, "e", "f g"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(5), "text": texts, "form": ["spm"] * 5, "h1": range(5), "h2": [7] * 5})
    whole = pa.Table.from_batches(fill_in_middle._rearranged([batch]))
    monkeypatch.setattr(fill_in_middle, "PORTION", 3)
    assert pa.Table.from_batches(fill_in_middle._rearranged([batch])).to_pydict() == whole.to_pydict()
