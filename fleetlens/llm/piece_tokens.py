"""Encodes and decodes text with a merge-type SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs that form a piece, ordered by score and
then by position, and merges from the top until no pair is left. Symbols without a piece
become byte pieces. No piece of these vocabularies has a space after another character,
so a text can be cut before each run of spaces and every distinct chunk is merged once;
a vocabulary that breaks this rule, or one that rewrites text before merging, is refused.

The library's own encoder checks every new chunk of an Arrow batch. It never supplies the
result: ``agrees`` says whether it gave the same ids for all of a document's chunks.

Defined results: null is an empty text, which has the begin and end ids only; further
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.plans.session import ship_package

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Chunks whose ids a worker remembers; then it starts afresh.
REMEMBERED = 300_000
#: Chunks up to this length are merged side by side, with one agenda per row of a matrix.
SHORT = 32
#: Characters that a worker encodes at a time.
PORTION = 500_000
#: Rank of a pair that is no piece.
NEVER = np.float32(np.inf)


class PieceCodec:
    """Encoder and decoder for the model file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.priority = {pieces[i]: -lib.get_score(i) for i in plain}
        self.bytes = {int(pieces[i][1:-1], 16): i for i in range(size) if lib.is_byte(i)}
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.shown = [b""] * size
        for i in plain:
            self.shown[i] = pieces[i].replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.shown[i] = bytes([value])
        rewrites = lib.decode(lib.encode(" ﬁ  x ")) != " ﬁ  x "
        if rewrites or len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("not a merge vocabulary with byte pieces, unchanged text and spaces at the start of pieces")
        self._pairs()
        self.known: dict[str, bytes] = {}
        self.disputed: set[str] = set()

    def _symbol(self, text: str) -> int | None:
        """A piece's id; a character without a piece counts from the end of the vocabulary."""
        return self.ids.get(text, len(self.shown) + ord(text) if len(text) == 1 else None)

    def _pairs(self) -> None:
        """Lookup arrays: every pair of symbols that form a piece, in order of key, with its piece and rank."""
        found = []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                a, b = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if a is not None and b is not None:
                    found.append((a << 21 | b, i, self.priority[piece]))
        found.sort()
        keys, pieces, ranks = zip(*found, strict=True)
        self.keys, self.pieces, self.ranks = np.array(keys), np.array(pieces), np.array(ranks, "f4")
        self.characters = np.arange(0x110000) + len(self.shown)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 21 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.pieces[at], np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge_short(self, chunks: list[str]) -> list[bytes]:
        """Ids of many chunks of similar length: in each round every row merges the pair at the top of its agenda."""
        n = np.array([len(c) for c in chunks])
        width = int(n.max()) + 1
        symbols = np.zeros((len(chunks), width), np.int64)
        symbols[np.arange(width) < n[:, None]] = self.characters[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4")]
        pieces, agenda = np.zeros_like(symbols), np.full(symbols.shape, NEVER)
        inner = np.arange(width) < n[:, None] - 1
        pieces[inner], agenda[inner] = self._look_up(symbols[inner], np.roll(symbols, -1, 1)[inner])
        rows, columns = np.arange(len(chunks)), np.arange(width)
        while True:
            top = agenda[rows].argmin(1)
            more = agenda[rows, top] < NEVER
            rows, top = rows[more], top[more]
            if not len(rows):
                break
            symbols[rows, top] = pieces[rows, top]
            moved = np.minimum(columns + (columns > top[:, None]), width - 1)
            for x in (symbols, pieces, agenda):
                x[rows] = np.take_along_axis(x[rows], moved, 1)
            agenda[rows, -1] = NEVER
            n[rows] -= 1
            for at in (top - 1, top):
                use = (at >= 0) & (at < n[rows] - 1)
                r, c = rows[use], at[use]
                pieces[r, c], agenda[r, c] = self._look_up(symbols[r, c], symbols[r, c + 1])
            agenda[rows, np.maximum(n[rows] - 1, 0)] = NEVER
        flat, ends = symbols[columns < n[:, None]], np.cumsum(n)
        ids = flat.astype("<u4").tobytes()
        out = [ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
        for row in np.unique(np.searchsorted(ends, np.flatnonzero(flat >= len(self.shown)), "right")):
            out[row] = self._spelled(flat[ends[row] - n[row] : ends[row]].tolist())
        return out

    def _spelled(self, symbols: list[int]) -> bytes:
        """Ids of symbols, with characters that have no piece as bytes."""
        size, out = len(self.shown), array("I")
        for s in symbols:
            out.extend([s] if s < size else [self.bytes[b] for b in chr(s - size).encode()])
        return out.tobytes()

    def merge_long(self, chunk: str) -> bytes:
        """Ids of one chunk of any length, with the agenda as a heap."""
        symbols, n, rank = list(chunk), len(chunk), self.priority.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            both = symbols[i] + symbols[i + 1]
            if (r := rank(both)) is not None:
                agenda.append((r, i, both))
        heapq.heapify(agenda)
        while agenda:
            _, i, both = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != both:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = both, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                longer = both + symbols[k]
                if (r := rank(longer)) is not None:
                    heapq.heappush(agenda, (r, i, longer))
            if (h := before[i]) >= 0:
                longer = symbols[h] + both
                if (r := rank(longer)) is not None:
                    heapq.heappush(agenda, (r, h, longer))
        return self._spelled([self._symbol(x) for x in symbols if x])

    def chunks(self, text: str) -> list[str]:
        """The text cut before each run of spaces; the first space of a chunk is left out."""
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [x[1:] for x in re.findall(" +[^ ]+| +$", " " + text)]
        return text.split(" ")

    def learn(self, chunks: set[str]) -> None:
        """Merges chunks that are new, and compares their ids with the library's."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted((c for c in chunks if c not in self.known), key=len)
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            spaced = [(" " + c).replace(" ", SPACE) for c in part]
            short = sum(len(c) <= SHORT for c in spaced)
            merged = (self.merge_short(spaced[:short]) if short else []) + [self.merge_long(c) for c in spaced[short:]]
            self.known.update(zip(part, merged, strict=True))
            for c, ids, theirs in zip(part, merged, self.library.encode(part, num_threads=1), strict=True):
                if c and ids != array("I", theirs).tobytes():  # for the library, an empty chunk has no space
                    self.disputed.add(c)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """All ids of each text with begin and end, each id as a little-endian unsigned 32-bit integer."""
        out, first, last = [], array("I", [self.begin]).tobytes(), array("I", [self.end]).tobytes()
        cut = [self.chunks(t) for t in texts]
        self.learn(set().union(*cut))
        for chunks in cut:
            out.append(b"".join([first, *map(self.known.__getitem__, chunks), last]))
        return out

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.shown.__getitem__, array("I", ids))).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_CODECS: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, made once in a worker."""
    key = hashlib.sha256(model).digest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default MODEL in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _portions(batch: pa.RecordBatch):
    """The batch in slices of about PORTION characters, each of one text at least."""
    start = size = 0
    for row, text in enumerate(batch.column(1)):
        size += len(text.as_py() or "")
        if size >= PORTION:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < len(batch):
        yield batch.slice(start)


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = False) -> DataFrame:
    """Per row: doc_id, n_tokens, ids_sha256, decoded_sha256 and agrees; with_ids adds the ids themselves."""
    ship_package(docs.sparkSession)
    shape = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"

    def encoded(batches):
        c = codec(model)
        for batch in (part for whole in batches for part in _portions(whole)):
            rows, tokens = [], []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for text, ids in zip(texts, c.encode_all(texts), strict=True):
                agrees = not c.disputed or c.disputed.isdisjoint(c.chunks(text))
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(c.decode(ids).encode()).hexdigest(), agrees))
                tokens.append(ids)
            columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), [pa.int64(), pa.string(), pa.string(), pa.bool_()], strict=True)]
            if with_ids:
                ends = np.cumsum([0, *(r[0] for r in rows)]).astype("i4")
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(tokens), "<i4"))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees", "ids"][: 5 + with_ids])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, shape + ", ids array<int>" * with_ids)
