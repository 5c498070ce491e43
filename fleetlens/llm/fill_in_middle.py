"""Fill-in-the-middle training texts: a document's pieces are put in another order, with marks between them.

A text is cut into units, each a word with the white space before it, and white space at the very end.
Two cut points part the units into prefix, middle and suffix. Some documents stay plain; the others
become ``<P>prefix<S>suffix<M>middle`` (form psm) or ``<S>suffix<P>prefix<M>middle`` (form spm). All
choices follow from a hash of seed and doc_id, so reruns and repeated rows agree.

A null text counts as empty. Empty texts and those that hold a mark stay plain. Rows without a
doc_id share the choices of an empty id. Texts of any length are handled whole, in
portions of about ``PORTION`` characters or one text. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import whole_text
from fleetlens.plans.session import ship_package

MARKS = ("<P>", "<S>", "<M>")

#: Characters, about, that are cut into units at a time.
PORTION = 4_000_000

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]+"


def rearranged_texts(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the training text.

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent of these in the form spm.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    text = whole_text()
    marked = text.contains(MARKS[0]) | text.contains(MARKS[1]) | text.contains(MARKS[2])
    form = F.when((text == "") | marked | (h3 % 100 >= share), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the training text and its form."""
    piece = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(piece[1], piece[3], piece[2]))
            .when(form == "spm", F.concat(piece[2], piece[3], piece[1])).otherwise(output))


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        ends = np.searchsorted(sizes, np.arange(PORTION, sizes[-1] if len(sizes) else 0, PORTION), "right")
        bounds = np.unique([0, *ends, batch.num_rows])
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield _portion(batch.slice(start, end - start))


def _units(text: pa.Array) -> tuple[pa.Array, pa.Array]:
    """All units, and the row of each one."""
    words, spaces = pc.split_pattern_regex(text, SPACE), pc.split_pattern_regex(text, WORD)
    # Before, between and after n words there are n + 1 stretches of white space, which may be empty.
    word, word_row = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.not_equal(word, "")
    word, word_row = word.filter(real), word_row.filter(real)
    space, space_row = pc.list_flatten(spaces), pc.list_parent_indices(spaces)
    last = pc.not_equal(space_row, pa.concat_arrays([space_row[1:], pa.array([-1], space_row.type)])) if len(space) else pa.array([], pa.bool_())
    begun = pc.binary_join_element_wise(space.filter(pc.invert(last)), word, "")
    ending, ending_row = space.filter(last), space_row.filter(last)
    real = pc.not_equal(ending, "")
    units = pa.concat_arrays([begun, ending.filter(real)])
    rows = pa.concat_arrays([word_row, ending_row.filter(real)])
    order = pa.array(np.argsort(rows.to_numpy(), kind="stable"))
    return units.take(order), rows.take(order)


def _portion(batch: pa.RecordBatch) -> pa.RecordBatch:
    text, form = batch.column("text"), batch.column("form")
    unit, row = _units(text)
    count = np.bincount(row.to_numpy(), minlength=len(text))
    cuts = np.stack([batch.column(h).to_numpy() % (count + 1) for h in ("h1", "h2")])
    low, high = cuts.min(axis=0), cuts.max(axis=0)
    begins = np.concatenate([[0], np.cumsum(count)])
    ordinal = pa.array(np.arange(len(unit)) - begins[row.to_numpy()])
    first, second = pa.array(low).take(row), pa.array(high).take(row)
    in_prefix, in_suffix = pc.less(ordinal, first), pc.greater_equal(ordinal, second)

    def joined(role: pa.Array, sizes: np.ndarray) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, unit.filter(role)), "")

    prefix, suffix = joined(in_prefix, low), joined(in_suffix, count - high)
    middle = joined(pc.invert(pc.or_(in_prefix, in_suffix)), high - low)
    psm = pc.binary_join_element_wise(MARKS[0], prefix, MARKS[1], suffix, MARKS[2], middle, "")
    spm = pc.binary_join_element_wise(MARKS[1], suffix, MARKS[0], prefix, MARKS[2], middle, "")
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "spm"), spm, psm))
    chars = [pc.if_else(plain, None, pc.utf8_length(piece)).cast(pa.int64()) for piece in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(count), form, *chars, output],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
