"""Language identification with a small convolutional network over bytes, in numpy.

Filters of two, three and four bytes slide over a window; each filter's largest response
in the window goes to a softmax over the languages. The input is one byte value at each
position, so a filter is a table of weights by place and byte, and applying it is a sum
of table rows. For prediction, the tables of neighbouring places are joined into tables by
pairs of bytes, which halves the look-ups.

The network learns on the driver from a bounded sample: PER_LANGUAGE documents of each
language, SAMPLE_CHARS characters from a place in each that its hash decides. Prediction
covers whole texts, cut into windows of WINDOW bytes, whose probabilities are averaged.

Defined results: null texts and texts without a letter are "und" with score 0; rows with a
null language are not learned from; without any labelled text everything is "und"; further
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import join_small, saved
from fleetlens.plans.session import ship_package

WIDTHS = (2, 3, 4)
FILTERS = 10
WINDOW = 256
PER_LANGUAGE = 1000
SAMPLE_CHARS = 600
STEPS, BATCH, RATE = 700, 96, 0.02
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


#: For each place and filter whether the filter reaches that far.
_REACH = np.array([[w > place for w in WIDTHS for _ in range(FILTERS)] for place in range(max(WIDTHS))])


@dataclass
class ByteNetwork:
    """Filters (place, byte, filter) and the softmax layer; ``languages`` names its outputs."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """All filters' sums at every position of every window."""
        n = windows.shape[1] - len(self.filters) + 1
        return sum(table[windows[:, place : place + n]] for place, table in enumerate(self.filters))

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.weights + self.offsets
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predictor(self):
        """A function from windows to probabilities that uses the tables by pairs."""
        near, far = ((self.filters[i][:, None] + self.filters[i + 1][None]).reshape(1 << 16, -1) for i in (0, 2))
        far = np.ascontiguousarray(far[:, _REACH[2]])
        first = int(np.argmax(_REACH[2]))

        def predict(windows: np.ndarray) -> np.ndarray:
            pooled = []
            for row in range(0, len(windows), 16):
                part = windows[row : row + 16].astype(np.intp)
                pairs = (part[:, :-1] << 8) | part[:, 1:]
                total = near.take(pairs[:, :-2], 0)
                total[:, :, first:] += far.take(pairs[:, 2:], 0)
                pooled.append(total.max(1))
            return self.probabilities(np.concatenate(pooled))

        return predict


def cut_windows(data: bytes, width: int = WINDOW) -> np.ndarray:
    """All bytes in rows of equal length; rows overlap by what a filter needs, the last is filled up with spaces."""
    step = width - max(WIDTHS) + 1
    rows = max(1, -(-(len(data) - width + step) // step))
    filled = np.frombuffer(data.ljust((rows - 1) * step + width, b" "), "u1")
    return np.lib.stride_tricks.sliding_window_view(filled, width)[::step]


def train_network(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fits the network by Adam on windows drawn evenly over the languages."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, (rng.normal(0, 0.1, (len(_REACH), 256, size)) * _REACH[:, None]).astype("f4"), np.zeros(size, "f4"),
                      rng.normal(0, 0.3, (size, len(names))).astype("f4"), np.zeros(len(names), "f4"))
    if len(names) < 2:
        return net
    cut = [cut_windows(t.encode("utf-8", "replace")) for t in texts]
    windows, owner = np.concatenate(cut), np.repeat([names.index(x) for x in labels], [len(c) for c in cut])
    by_name = [np.flatnonzero(owner == i) for i in range(len(names))]
    weights = [net.filters, net.bias, net.weights, net.offsets]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        wanted = rng.integers(0, len(names), BATCH)
        batch = windows[[rng.choice(by_name[i]) for i in wanted]]
        responses = net.responses(batch)
        best = responses.argmax(1)
        pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0]
        active = np.maximum(pooled + net.bias, 0)
        error = net.probabilities(pooled)
        error[np.arange(BATCH), wanted] -= 1
        error /= BATCH
        back = (error @ net.weights.T) * (active > 0)
        slope = np.zeros_like(net.filters)
        for place, reach in enumerate(_REACH):  # only the position of the largest response counts
            np.add.at(slope[place], (np.take_along_axis(batch, best + place, 1), np.arange(size)), back * reach)
        slopes = [slope, back.sum(0), active.T @ error, error.sum(0)]
        rate = RATE * (1 - (step - 1) / STEPS)
        for w, s, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """Fits a network to a bounded sample of the rows (doc_id, text, lang)."""
    place = F.xxhash64("doc_id")
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang", place.alias("place"))
    # Twice as many as wanted have a hash below this bound, so few rows of even the commonest language are sorted.
    bounds = saved(ids.groupBy("lang").agg((2.0**64 * (2 * per_language + 100) / F.count("*") - 2.0**63).alias("bound")).withColumnRenamed("lang", "of"))
    ids = join_small(ids, bounds, F.col("lang") == F.col("of")).where("place <= bound").select("doc_id", "lang", "place")
    chosen = ids.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))).where(F.col("n") <= per_language)
    start = 1 + F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    part = labelled.select(F.col("doc_id").alias("id"), F.col("lang").alias("of"), F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
    chosen = saved(chosen.select("doc_id", "lang").distinct())
    rows = join_small(part, chosen, (F.col("id").eqNullSafe(F.col("doc_id"))) & (F.col("of") == F.col("lang"))).select("part", "lang", "doc_id")
    rows = sorted((r.doc_id is None, r.doc_id, r.lang, r.part) for r in rows.collect() if has_letter(r.part))
    return train_network([r[3] for r in rows], [r[2] for r in rows])


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Per row: doc_id, lang_pred and score, the mean probability of that language over the text's windows."""
    ship_package(docs.sparkSession)

    def predicted(batches):
        predict = network.predictor()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                if not text or not network.languages or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                windows = cut_windows(text.encode("utf-8", "replace"))
                total = predict(windows).sum(0)
                names.append(network.languages[int(total.argmax())])
                scores.append(min(1.0, float(total.max() / len(windows))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
