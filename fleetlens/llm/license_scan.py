"""Finds license notices by conditional compression.

A passage that repeats a license's wording compresses much better when the compressor has
that wording as a dictionary. Each candidate block is compressed plainly and with every
template as a raw zstandard dictionary, templates are ranked by the bytes they save, and
the leading ones are confirmed word by word: a notice must have the template's words in
order, but for a few, and every word that tells the template from its relatives (such as
the version). So "version 2" is never taken for "version 3", however alike the texts are.

Only sentences with a marker word are candidates, found by a pattern inside the scan;
documents without one never leave the JVM.

Defined results: a null or empty text has no notices; repeated rows are handled alike;
further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import whole_text
from fleetlens.plans.session import ship_package

#: Usual notices by SPDX identifier (LicenseRef for what has none): wording, then the words that it can't lack.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2.0"),
    ("MIT", "Released under the MIT License", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction", "free charge person software deal"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3", "gnu general 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2", "gnu general 2"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License", "gnu general 3"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License", "gnu general 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3", "gnu affero 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met", "redistribution source binary permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "by 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "by-sa 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "by-nc 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0", "by-nd 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License", "commons attribution 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     "commons attribution-noncommercial 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work", "waived all copyright"),
    ("LicenseRef-all-rights-reserved", "All rights reserved", "all rights reserved"),
]
MARKERS = r"licen[sc]|rights? reserved|hereby granted|redistribut|waived all copyright"
#: Templates that are compared word by word, in order of the bytes they save for their length.
LEADING = 4
#: Share of a notice's words that a block must have in order.
MIN_WORDING = 0.8

_MARKER = re.compile(MARKERS, re.I)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


class NoticeFinder:
    """Compressors for all notices."""

    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.notices = []
        for name, wording, telling in NOTICES:
            dictionary = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            self.notices.append((name, packer, _WORD.findall(wording.lower()), set(telling.split()), len(wording)))

    def match(self, text: str, start: int, marker: int | None = None) -> tuple[str, int, int] | None:
        """License, saved bytes and end of the notice that begins at ``start``, or anywhere from there on around a marker."""
        ranked, sizes = [], {}
        for k, (_, packer, _, _, length) in enumerate(self.notices):
            reach = length + length // 4 + 20
            block = text[start : start + reach] if marker is None else text[max(start, marker - reach) : marker + reach]
            data = block.encode("utf-8", "replace")
            if block not in sizes:
                sizes[block] = len(self.plain.compress(data))
            ranked.append((sizes[block] - len(packer.compress(data)), length, k, block))
        ranked.sort(key=lambda x: (-x[0] / x[1], x[2]))
        best = None
        for saved, _, k, block in ranked[:LEADING]:
            name, _, words, telling, length = self.notices[k]
            found = list(_WORD.finditer(block))
            lower = [m[0].lower() for m in found]
            runs = [r for r in SequenceMatcher(None, words, lower, autojunk=False).get_matching_blocks() if r.size]
            same = {w for r in runs for w in words[r.a : r.a + r.size]}
            share = sum(r.size for r in runs) / len(words)
            if saved <= 0 or share < MIN_WORDING or not telling <= same:
                continue
            reach, last = length + length // 4 + 20, found[runs[-1].b + runs[-1].size - 1].end()
            if last - found[runs[0].b].start() > reach:
                continue
            begin = start if marker is None else max(start, marker - reach)
            order = -found[runs[0].b].start(), share, len(words)  # the first notice of the block, then the closest wording
            if best is None or order > best[0]:
                best = order, (name, saved, begin + last)
        return best and best[1]

    def scan(self, text: str) -> list[dict]:
        """All notices of a text in order."""
        found, at = [], 0
        while m := _MARKER.search(text, at):
            at = m.end()
            sentence = text.rfind(". ", 0, m.start())
            begin = max(text.rfind("\n", 0, m.start()) + 1, sentence + 2 if sentence >= 0 else 0, found[-1]["end"] if found else 0)
            hit = self.match(text, begin) or self.match(text, m.start()) or self.match(text, begin, m.start())
            if hit:
                name, saved, end = hit
                found.append({"license": name, "start": begin, "end": end, "saved_bytes": saved})
                at = max(at, end)
        return found


def _scan(batches):
    finder = NoticeFinder()
    notice = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32())])
    for batch in batches:
        notices = [finder.scan(t) if t else [] for t in batch.column(1).to_pylist()]
        names = [sorted({n["license"] for n in x}) for x in notices]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string())), pa.array(notices, pa.list_(notice))],
                                         ["doc_id", "licenses", "notices"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, licenses (distinct, in order of name) and notices (license, start and end in characters, saved_bytes)."""
    ship_package(docs.sparkSession)
    candidate = F.when(whole_text().rlike(f"(?i){MARKERS}"), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), candidate).mapInArrow(
        _scan, "doc_id long, licenses array<string>, notices array<struct<license string, start int, end int, saved_bytes int>>")
