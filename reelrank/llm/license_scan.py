"""Finds license notices in texts: where they are and how much of them is there.

Templates are fingerprinted by winnowing: of every ``WINDOW`` consecutive
8-grams the one with the smallest hash is indexed.  Texts are winnowed in
the same way, so any stretch of ``WINDOW + 7`` equal bytes shares a
fingerprint.  Fingerprints on nearby diagonals name the candidates; a
banded alignment then gives the matched span and its coverage, the share of
the template that needs no edit.  The words that tell licenses apart, such as
name and version, allow no edits.

Short statements ("licensed under" and a name, or an SPDX identifier) leave no
room for edits, so a pattern reads them, in all usual forms of the names.

Defined results: null and empty texts have no notices; of overlapping
matches the longest counts, less two bytes for each edit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.alignment import GramIndex, align, characters, grams, plain
from reelrank.llm.words import utf8

WINDOW = 8
LEAST_COVERAGE = 0.85
NOTICES = "doc_id long, license string, coverage double, start long, end long"

# Notices by SPDX name, as they stand in files and pages.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED"),
]
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
TEMPLATES += [
    ("BSD-2-Clause", BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior written "
                     "permission"),
]
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation, ")
for _name, _title, _version in [
        ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
        ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
        ("LGPL-2.0", "Lesser General Public License", "2"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")]:
    TEMPLATES.append((_name, f"{GNU_NOTICE.format(_title)}version {_version} of the License"))
    if _name != "GPL-3.0":
        TEMPLATES.append((f"{_name}-or-later", f"{GNU_NOTICE.format(_title)}either version {_version} of the License, or "
                                               "(at your option) any later version"))

# Words of templates that tell licenses apart.
EXACT = re.compile(
    r"GNU (?:\w+ )?General Public License|(?:Apache|MIT|Mozilla Public|Boost Software) License|Mozilla Public License"
    r"|[Vv]ersion [\d.]+ of the License|(?:[Vv]ersion|v\.) [\d.]+|any later version|CC BY.*|Neither the name of"
    r"|THE SOFTWARE IS PROVIDED|THIS SOFTWARE IS PROVIDED BY")

# Names of licenses in short statements; a space stands for any blanks and punctuation, or none.
VERSION = r"(?: license)?(?: (?:version|ver|v))? (?P<version>\d(?:\.\d)?)(?!\.?\d)"
LATER = r"(?P<later>\+| (?:of the license )?or (?:at your option )?(?:any )?(?:later|newer)\b(?: version)?)?(?: only\b)?"
CREATIVE_COMMONS = (r"(?:cc|creative commons) (?:by|attribution)\b(?P<nc> (?:nc|non commercial)\b)?"
                    r"(?:(?P<sa> (?:sa|share alike)\b)|(?P<nd> (?:nd|no deriv(?:ative)?s?)\b))?")
GNU_NAMES = {"AGPL": r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)",
             "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
             "GPL": r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"}
NAMES = [
    *((name, words + VERSION + LATER) for name, words in GNU_NAMES.items()),
    *((name, VERSION + " of the " + words + LATER) for name, words in GNU_NAMES.items()),
    ("CC-BY", CREATIVE_COMMONS + VERSION + r"(?: (?:international|unported|generic)\b)?(?: public)?(?: license\b)?"),
    ("CC0-1.0", r"(?:cc0|creative commons zero)(?: v? 1\.0)?(?: universal)?"),
    ("Apache", r"apache(?: software)?" + VERSION),
    ("MPL", r"(?:mozilla public license(?: mpl)?|mpl)" + VERSION),
    ("EPL", r"(?:eclipse public license(?: epl)?|epl)" + VERSION),
    ("BSL-1.0", r"(?:boost software license(?: (?:version|v)? 1\.0)?|bsl 1\.0)(?!\.?\d)"),
    ("0BSD", r"(?:0bsd|(?:bsd )?(?:0|zero) clause(?: bsd)?)\b(?: license\b)?"),
    ("BSD-2-Clause", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)\b(?: license\b)?"),
    ("BSD-3-Clause", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b(?: license\b)?"),
    ("BSD-4-Clause", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)\b(?: license\b)?"),
    ("BSD", r"bsd license\b"),
    ("MIT-0", r"mit (?:0|no attribution)\b(?: license\b)?"),
    ("MIT", r"(?:mit|expat)\b(?: (?:expat|x11)\b)?(?: license\b)?"),
    ("ISC", r"isc\b(?: license\b)?"),
    ("Zlib", r"zlib\b(?: license\b)?"),
    ("Unlicense", r"unlicense\b"),
]


def _spaced(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace(" ", r"[\W_]{0,12}").replace("license", "licen[cs]e"), re.I)


NAMES = [(name, _spaced(pattern)) for name, pattern in NAMES]
LEADS = _spaced(r"\bunder\b(?: the terms(?: and conditions)? of\b)?(?: (?:either|the|an?)\b)? |\bspdx license identifier ")
BEFORE = _spaced(r"(?:\bthis \w{1,20} is )?\b(?:licensed|released|distributed|published|provided|available) \Z")
NEXT = re.compile(r"(?:\s*/\s*|,?\s+(?:or|and)\s+)(?:(?:under\s+)?(?:the|an?)\s+)?", re.I)


def _named(text: str, at: int) -> tuple[str, int, bool] | None:
    """The license named at a place, where its name ends, and whether the name alone says that it is one."""
    for name, pattern in NAMES:
        if match := pattern.match(text, at):
            groups = match.groupdict()
            name += "".join(f"-{kind.upper()}" for kind in ("nc", "sa", "nd") if groups.get(kind))
            if version := groups.get("version"):
                name += f"-{version}" if "." in version else f"-{version}.0"
            if groups.get("later"):
                name += "-or-later"
            return name, match.end(), bool(version) or "licen" in match[0].lower()
    return None


def statements(text: str) -> list[tuple[str, int, int]]:
    """(license, start, end) of short statements, in characters; one may name several licenses."""
    found = []
    for lead in LEADS.finditer(text):
        near = max(0, lead.start() - 80)
        start, at, sure = lead.start(), lead.end(), lead[0][0] in "sS"
        named = _named(text, at)
        if named and (before := BEFORE.search(text[near:start])):
            # Books are published under an imprint too: only "licensed" tells by itself.
            start, sure = near + before.start(), sure or "licen" in before[0].lower()
        while named and (sure or named[2]):
            name, end, _ = named
            found.append((name, start, end))
            following = NEXT.match(text, end)
            start = following.end() if following else end
            named = _named(text, start) if following else None
    return found


def winnow(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The selected grams and their places."""
    found = grams(data)
    if not len(found):
        return found, np.empty(0, np.int64)
    mixed = found * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    lowest = np.pad(mixed, (0, WINDOW), constant_values=np.iinfo(np.uint64).max)
    for step in (1, 2, 4):  # the least of eight in three steps
        lowest = np.minimum(lowest[:-step], lowest[step:])
    lowest = lowest[:max(1, len(found) - WINDOW + 1)]
    chosen = np.zeros(len(found), bool)
    for shift in range(min(WINDOW, len(found))):
        part = mixed[shift:shift + len(lowest)]
        chosen[shift:shift + len(lowest)] |= part == lowest[:len(part)]
    places = np.flatnonzero(chosen)
    return found[places], places


def notices(text: bytes, templates: list[tuple[str, bytes, list[bytes]]], index: GramIndex,
            stated: list[tuple[str, int, int]] = ()) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) in the plain text; templates come with their exact words."""
    text = text.replace(b"licence", b"license")
    found, places = winnow(text)
    at, owners, inner = index.hits(found)
    matches = [(start - end, 0, name, 1.0, start, end) for name, start, end in stated]
    starts = places[at] - inner
    for owner in np.unique(owners):
        name, template, exact = templates[owner]
        if not all(words in text for words in exact):
            continue
        budget = int((1 - LEAST_COVERAGE) * len(template))
        tried = -np.inf
        for first in np.unique(starts[owners == owner]).tolist():
            if first - tried > budget:  # diagonals closer than that lie in the band just aligned
                tried = first
                edits, start, end = align(template, text, first - budget, 3 * budget + 1)
                if edits <= budget and all(text.find(words, start, end) >= 0 for words in exact):
                    matches.append((2 * edits - len(template), edits, name, 1 - edits / len(template), start, end))
    kept: list[tuple] = []
    for match in sorted(matches):
        if all(match[5] <= other[4] or match[4] >= other[5] for other in kept):
            kept.append(match)
    return [match[2:] for match in kept]


def find_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Takes doc_id and text; returns doc_id, license, coverage, start and end (characters) of each notice."""
    known = [(name, plain(text.encode()), [plain(words.encode()) for words in EXACT.findall(text)])
             for name, text in templates]
    shared = docs.sparkSession.sparkContext.broadcast((known, GramIndex([winnow(text) for _, text, _ in known])))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = shared.value
        for batch in batches:
            rows = []
            for row, text in enumerate(utf8(batch.column("text"))):
                letters = text.decode("utf-8", "replace")
                stated, places = statements(letters), None
                if stated:
                    places = characters(letters)
                    stated = [(name, *np.searchsorted(places, (start, end)).tolist()) for name, start, end in stated]
                if found := notices(plain(text), known, index, stated):
                    places = characters(letters) if places is None else places
                    doc_id = batch.column("doc_id")[row].as_py()
                    rows += [(doc_id, name, coverage, int(places[start]), int(places[end - 1]) + 1)
                             for name, coverage, start, end in found]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, NOTICES)
