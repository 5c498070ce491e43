"""Rule-based quality filter: word statistics of each document, and lines that many documents share.

Base rules look at one document: too few words, or too many words inside repeated
eight-word windows, fail it. The cross-document rule finds boilerplate. Lines are
normalised and hashed, the distinct documents that hold a line are counted for each
host, and lines above the limit are taken out of the text. A document of which little is
left (it was mostly boilerplate) is rejected.

A text that is merely copied often doesn't become boilerplate: copies count as one
document, and near copies are told by the lines around a common one. Removing copies is
another operation's task.

Everything is built from DataFrame functions. A text only crosses the network as hashes
of its lines.

Defined results: a null or empty text has no words and fails; a null host is a host of
its own; rows that share a doc_id are judged each by its own
text; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACES, join_small, saved, whole_text, without, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A line is boilerplate from this many distinct documents of a host on ...
MIN_LINE_DOCS = 20
#: ... if they are at least this share of the host's documents.
MIN_LINE_SHARE = 0.01
#: A document is depleted when boilerplate lines hold more than this share of its characters.
MAX_REMOVED_SHARE = 0.7
#: Different lines next to a boilerplate line, as a share of the texts that have it. Near copies of three lines reach a half.
MIN_VARIED = 2 / 3


def base_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row: row (its key), doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    n_repeat_words counts the words inside eight-word windows that occur twice or more in
    the text. A window's hash combines those of its halves, so all windows take three passes;
    only texts with two equal windows sort them to find the covered words.
    """
    text = whole_text()
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""), lambda x: F.xxhash64(x))
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))).otherwise(0)
    df = docs.select(_row(F.col("doc_id"), F.col(host), text).alias("row"), "doc_id", symbols.cast("long").alias("n_symbols"), lines.alias("lines"), words(text).alias("words"))
    df = df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "h1": F.transform("words", lambda w: F.xxhash64(w)),
    }).drop("words", "lines")
    for step in (1, 2, 4):
        later = F.slice(f"h{step}", F.lit(step + 1), F.greatest(F.size(f"h{step}"), F.lit(1)))
        df = df.withColumn(f"h{2 * step}", F.zip_with(f"h{step}", later, lambda a, b: F.xxhash64(a, b))).drop(f"h{step}")
    whole = F.greatest(F.size("h8") - (WINDOW_WORDS - 1), F.lit(0))
    df = df.withColumn("windows", F.slice("h8", F.lit(1), whole)).drop("h8")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("ordered", F.when(repeats, _by_hash(F.col("windows")))).drop("windows")
    after = F.slice("ordered", F.lit(2), F.size("ordered"))
    df = df.withColumn("ordered", F.zip_with("ordered", after, lambda a, b: F.struct(
        a["at"].alias("at"), F.coalesce(a["hash"] == b["hash"], F.lit(False)).alias("as_next"))))
    before = F.concat(F.array(F.struct(F.lit(-1).alias("at"), F.lit(False).alias("as_next"))), F.col("ordered"))
    found = F.zip_with("ordered", before, lambda a, b: F.when(a["as_next"] | b["as_next"], a["at"]))
    df = df.withColumn("starts", F.sort_array(F.filter(found, lambda p: p.isNotNull()))).drop("ordered")
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(1))),
                         lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    df = df.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda x, y: x + y), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return df.select("row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"))


def _by_hash(windows: Column) -> Column:
    """Window hashes with their positions, in order of hash."""
    places = F.sequence(F.lit(0), F.size(windows) - 1)
    return F.sort_array(F.zip_with(windows, places, lambda h, p: F.struct(h.alias("hash"), p.alias("at"))))


def _row(doc_id: Column, host: Column, text: Column) -> Column:
    """A key that only equal rows share."""
    return F.xxhash64(doc_id.isNull(), doc_id, host.isNull(), host, text)


def _line(line: Column) -> Column:
    """A hash of the line in lower case, without outer white space."""
    return F.xxhash64(F.btrim(F.lower(line), F.lit(SPACES)))


def host_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per non-empty line: row (the document's key), host, copy (a hash of its text), the line's hash and place, and the lines next to it.

    chars counts the line's characters other than white space, as word_chars does.
    """
    text = whole_text()
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
                        lambda x: F.struct(_line(x).alias("line"), F.length(without(x, SPACES)).alias("chars")))
    df = docs.select(_row(F.col("doc_id"), F.col(host), text).alias("row"), F.col(host).alias("host"), F.xxhash64(text).alias("copy"), lines.alias("lines"))
    placed = F.transform("lines", lambda x, i: F.struct(
        x["line"].alias("line"), x["chars"].alias("chars"), i.alias("at"),
        F.get("lines", i - 1)["line"].alias("before"), F.get("lines", i + 1)["line"].alias("after")))
    return df.select("row", "host", "copy", F.explode(placed).alias("x")).select("row", "host", "copy", "x.*")


def common_lines(lines: DataFrame, docs: DataFrame, host: str = "source", min_docs: int = MIN_LINE_DOCS,
                 min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """Lines (host, line, n_docs, least) that stand in at least as many distinct texts of their host as the limits say."""
    sizes = docs.groupBy(F.col(host).alias("of")).agg(F.count("*").alias("host_docs"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    least = F.greatest(F.lit(float(min_docs)), min_share * F.col("host_docs")).alias("least")
    return counts.join(sizes, F.col("host").eqNullSafe(F.col("of"))).select("host", "line", "n_docs", least).where("n_docs >= least")


def boilerplate(docs: DataFrame, host: str = "source", min_docs: int = MIN_LINE_DOCS, min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """For each document with boilerplate: row, plate (the hashes of those lines) and removed_chars.

    A common line is boilerplate when the lines on one side of it differ from text to text.
    Near copies of a text have the same lines next to it, but for the few that were changed
    there. The inner lines of a longer notice go with its outer ones, if about as many texts have them.
    """
    lines, key = host_lines(docs, host), F.xxhash64(F.col("host").isNull(), "host", "line").alias("key")
    common = saved(common_lines(lines, docs, host, min_docs, min_share).select(key, "n_docs", "least"))
    hits = saved(join_small(lines.select("row", "line", "chars", "at", "before", "after", key), common, "key"))
    sides = hits.groupBy("key").agg(F.count_distinct("before").alias("b"), F.count_distinct("after").alias("a"),
                                    F.first("n_docs").alias("n"), F.first("least").alias("least"))
    varied = F.greatest("a", "b")
    outer = saved(sides.select("key", ((varied >= F.col("least")) & (varied >= MIN_VARIED * F.col("n"))).alias("outer")))
    hit = F.struct("at", "line", "chars", "n_docs", "outer")
    rows = join_small(hits, outer, "key").groupBy("row").agg(F.sort_array(F.collect_set(hit)).alias("hits"))
    # Common lines that follow each other have the same difference of place and rank.
    rows = rows.where(F.exists("hits", lambda x: x["outer"])).withColumn("hits", F.transform("hits", lambda x, i: x.withField("run", x["at"] - i)))
    ends = F.array_distinct(F.transform(F.filter("hits", lambda x: x["outer"]), lambda x: F.struct(x["run"].alias("run"), x["n_docs"].alias("n"))))
    rows = rows.withColumn("ends", ends)
    belongs = lambda x: F.exists("ends", lambda e: (e["run"] == x["run"]) & (2 * x["n_docs"] > e["n"]) & (x["n_docs"] < 2 * e["n"]))
    plate = F.array_distinct(F.transform(F.filter("hits", lambda x: x["outer"] | belongs(x)), lambda x: x["line"]))
    rows = rows.withColumn("plate", plate)
    removed = F.aggregate(F.filter("hits", lambda x: F.array_contains("plate", x["line"])), F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    return saved(rows.select("row", "plate", removed.alias("removed_chars")))


def _judged(docs: DataFrame, plates: DataFrame, host: str, max_removed: float) -> DataFrame:
    df = base_statistics(docs, host).join(plates.select("row", "removed_chars"), "row", "left")
    df = df.withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0).cast("long")))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= max_removed * F.col("word_chars")))


def quality_verdicts(docs: DataFrame, host: str = "source", min_docs: int = MIN_LINE_DOCS,
                     min_share: float = MIN_LINE_SHARE, max_removed: float = MAX_REMOVED_SHARE) -> DataFrame:
    """The base statistics of every row, removed_chars (in boilerplate lines) and kept."""
    return _judged(docs, boilerplate(docs, host, min_docs, min_share), host, max_removed).drop("row")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns; their texts are without boilerplate lines."""
    plates = boilerplate(docs, host)
    rejected = _judged(docs, plates, host, MAX_REMOVED_SHARE).where(~F.col("kept")).select("row").distinct()
    rows = docs.select(F.struct("*").alias("doc"), _row(F.col("doc_id"), F.col(host), whole_text()).alias("row"))
    rows = join_small(rows.join(rejected, "row", "left_anti"), plates.select("row", "plate"), "row", "left")
    own = F.array_join(F.filter(F.split(F.col("doc.text"), "\n"), lambda x: ~F.array_contains("plate", _line(x))), "\n")
    text = F.when(F.col("plate").isNull(), F.col("doc.text")).otherwise(own)
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
