"""Finds license statements by conditional compression against known names.

A sentence that speaks of rights is a candidate.  It is compressed alone and
with a statement of each known license name as a raw dictionary, and names are
tried in the order of the bytes they save.  A name is confirmed word by word: it
must stand in the sentence as a whole, as that of a license, and no other word
of the sentence may name another license.  What else the sentence says doesn't
matter.  A sentence can go on over any number of line breaks.

License texts and notices are blocks of neighbouring lines.  A block starts
where one of them opens; it is compressed with each that opens so, and compared
word by word with those that explain most of it.  Names of holders may differ,
versions may not.  SPDX tags name their license themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.license_texts import TEXTS
from railpulse.llm.tables import documents

# Names of public licenses by SPDX identifier where there is one, as statements write them.
NAMES = (
    ("MIT", "MIT"),
    ("ISC", "ISC"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", "2-Clause BSD"),
    ("BSD-2-Clause", "Simplified BSD"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSD-3-Clause", "3-Clause BSD"),
    ("BSD-3-Clause", "New BSD"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    ("proprietary", "All rights reserved"),
    *(
        (f"{short}-{version}{ending}", f"{name} {version}{later}")
        for short, full, versions in (
            ("GPL", "GNU General Public License", ("2.0", "3.0")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "GNU Affero General Public License", ("3.0",)),
        )
        for version in versions
        for name in (short, f"GNU {short}", full)
        for ending, later in (("", ""), ("-or-later", " or later"))
    ),
)
# What every candidate sentence contains, and what every text with a candidate does.
CUE = r"(?i)licen[sc]e|rights\s+reserved|public\s+domain|creative\s+commons|\bCC[ -]?(BY|0)|\b[AL]?GPL"
TEXT_CUE = CUE + r"|permission\W+(is|to)\W|redistribution\W+and\W+use|free\W+(software|and\W+unencumbered)"
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)")
SENTENCE = re.compile(r"[^\s](?:[^\n.!?]|[.!?](?!\s)|(?<=\b[vV])\.)*[.!?]?")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Parts of words that are compared: letters, or a number without its last zeros.
PART = re.compile(r"cc0|(?:(?!v\d)[^\W\d_])+|\d+(?:\.\d+)*")
# Words that can stand inside a license's name without changing it.
FILLER = frozenset("a an any at option or public software terms the v version your".split())
LICENSE = frozenset("license licensed licenses licence licenced licences".split())
# Words before a name that make it the name of a license, besides those above, and names that need none.
LINKS, OWN_LINK = frozenset(["under"]), frozenset("all cc cc0 creative".split())
# Words that name a license or change which one is meant.
NAMING = frozenset(
    "affero agpl apache artistic boost bsd cc cc0 creative eclipse epl gnu gpl isc later lesser lgpl mit mozilla mpl nc nd "
    "noderivatives noncommercial reserved sa sharealike unlicense wtfpl zlib".split()
)
# Words that open a license text, the largest share of it that may differ, and words that may not.
OPENING_WORDS, MOST_CHANGED_TEXT = 4, 0.2
TEXT_TELLING = frozenset("affero lesser library commercial noncommercial non-commercial evil".split())
VERSION = re.compile(r"\b(?:version|v\.?)\W+(\d+(?:\.\d+)*)", re.IGNORECASE)
# Lines that belong to the license text below them.
HOLDER_LINE = re.compile(r"(?i)copyright|\(c\)|©|rights\s+reserved")

FOUND = "doc_id long, start long, stop long, license string, saved_bytes long, changed_words string"


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _parts(text: str) -> list[str]:
    """The parts of words of ``text`` that can tell licenses apart, and those that speak of a license."""
    parts = (re.sub(r"(\.0)+$", "", p) for p in PART.findall(text.lower()))
    return ["license" if p in LICENSE else p for p in parts if p not in FILLER]


@lru_cache(maxsize=1)
def _known_names() -> list[tuple]:
    """License, statement, parts of the name and compressor for each known name."""
    known = []
    for license_id, name in NAMES:
        wording = name if name.endswith("reserved") else f"Licensed under the {name} license"
        content = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        parts = [p for p in _parts(name) if p != "license"]
        known.append((license_id, wording, parts, zstandard.ZstdCompressor(level=3, dict_data=content)))
    return known


@lru_cache(maxsize=1)
def _plain_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def changed_words(statement: str, wording: str) -> list[str]:
    """Words to take out of (-) and put into (+) ``wording`` to get ``statement``."""
    old, new = _words(wording), _words(statement)
    changes = []
    for kind, i, j, k, m in SequenceMatcher(None, old, new, autojunk=False).get_opcodes():
        if kind != "equal":
            changes += [f"-{w}" for w in old[i:j]] + [f"+{w}" for w in new[k:m]]
    return changes


def names_license(parts: list[str], name: list[str]) -> bool:
    """Whether a sentence of these ``parts`` says that the license with this ``name`` holds."""
    if any(p in NAMING and p not in name for p in parts):
        return False
    places = [i for i, p in enumerate(parts) if p != "license"]
    words = [parts[i] for i in places]
    for i in range(len(words) - len(name) + 1):
        if words[i : i + len(name)] == name:
            first, last = places[i], places[i + len(name) - 1]
            before = parts[first - 1] if first else ""
            if name[0] in OWN_LINK or before in LINKS or "license" in parts[max(first - 1, 0) : last + 2]:
                return "not" not in parts[max(first - 3, 0) : first]
    return False


def identify(statement: str) -> tuple[str, int, list[str]] | None:
    """License of a statement, the bytes its name saves and the words that differ; None if no name fits."""
    parts = _parts(statement)
    if NAMING.isdisjoint(parts):
        return None
    data = statement.lower().encode()
    alone = len(_plain_compressor().compress(data))
    known = _known_names()
    savings = sorted(((alone - len(compressor.compress(data)), -i) for i, (*_, compressor) in enumerate(known)), reverse=True)
    for saved, i in savings:
        license_id, wording, name, _ = known[-i]
        if names_license(parts, name):
            return license_id, saved, changed_words(statement, wording)
    return None


@lru_cache(maxsize=1)
def _texts_by_opening() -> list[tuple[re.Pattern, list[tuple]]]:
    """For each opening its pattern, and the license, words, versions and compressor of the texts that open so."""
    groups: dict[tuple, list[tuple]] = {}
    for license_id, text in TEXTS:
        words = _words(text)
        content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        entry = (license_id, words, VERSION.findall(text), zstandard.ZstdCompressor(level=3, dict_data=content))
        groups.setdefault(tuple(words[:OPENING_WORDS]), []).append(entry)
    return [(re.compile(r"(?i)\b" + r"\W+".join(map(re.escape, opening)) + r"\b"), entries) for opening, entries in groups.items()]


def _block(text: str, start: int, entries: list[tuple]) -> tuple[int, str, int, list[str]] | None:
    """The license text that opens at ``start``: its end, license, saved bytes and changed words."""
    most = max(len(words) for _, words, _, _ in entries)
    places = list(islice(WORD.finditer(text, start), most + most // 5))
    found = [m[0].lower() for m in places]
    plain = _plain_compressor()
    fits = []
    for license_id, words, versions, compressor in entries:
        near = found[: len(words) + len(words) // 5]
        steps = SequenceMatcher(None, words, near, autojunk=False).get_opcodes()
        if steps[-1][0] == "insert":  # what follows the license text
            steps.pop()
        stop = steps[-1][4]
        data = " ".join(near[:stop]).encode()
        alone = len(plain.compress(data))
        saved = alone - len(compressor.compress(data))
        changes = []
        for kind, i, j, k, m in steps:
            if kind != "equal":
                changes += [f"-{w}" for w in words[i:j]] + [f"+{w}" for w in near[k:m]]
        end = places[stop - 1].end()
        telling = any(c[1:] in TEXT_TELLING for c in changes) or VERSION.findall(text[start:end]) != versions
        if 2 * saved >= alone and not telling and len(changes) <= MOST_CHANGED_TEXT * len(words):
            fits.append((stop - 3 * len(changes), saved, license_id, end, changes))
    if not fits:
        return None
    _, saved, license_id, end, changes = max(fits)
    return end, license_id, saved, changes


def _with_holders(text: str, start: int) -> int:
    """Where the copyright lines right above a license text begin, or ``start`` if there are none."""
    first = at = text.rfind("\n", 0, start) + 1
    while at > 0:
        above = text.rfind("\n", 0, at - 1) + 1
        line = text[above : at - 1]
        if HOLDER_LINE.search(line):
            first = above
        elif WORD.search(line):
            break
        at = above
    same_line = HOLDER_LINE.search(text, text.rfind("\n", 0, start) + 1, start)
    return first if first < text.rfind("\n", 0, start) + 1 else same_line.start() if same_line else start


@lru_cache(maxsize=1)
def _tag_compressor() -> zstandard.ZstdCompressor:
    """A compressor that knows how an SPDX tag begins."""
    begin = zstandard.ZstdCompressionDict(b"spdx-license-identifier: ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=begin)


def statements(text: str) -> list[tuple[int, int, str, int, list[str]]]:
    """License statements of a text in order: start, stop, license, saved bytes and changed words."""
    found = []
    for tag in SPDX_TAG.finditer(text):
        data = tag[0].lower().encode()
        saved = len(_plain_compressor().compress(data)) - len(_tag_compressor().compress(data))
        found.append((tag.start(), tag.end(), tag[1], saved, []))
    for opening, entries in _texts_by_opening():
        for match in opening.finditer(text):
            if block := _block(text, match.start(), entries):
                found.append((_with_holders(text, match.start()), *block))
    return sorted(found + _named_sentences(text, [f[:2] for f in found]))


def _named_sentences(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, str, int, list[str]]]:
    """Sentences outside the places ``taken`` that name a license.

    Each line of a sentence is tried alone; lines that name none are then tried together.
    """
    cue = re.compile(CUE)
    if not cue.search(text):
        return []
    found, lines = [], []
    taken = sorted(taken)
    at = 0

    def try_together() -> None:
        if len(lines) > 1:
            whole = text[lines[0][0] : lines[-1][1]]
            if cue.search(whole) and (named := identify(whole)):
                found.append((lines[0][0], lines[-1][1], *named))
        lines.clear()

    for sentence in SENTENCE.finditer(text):
        start, stop = sentence.span()
        if lines and (text[lines[-1][1] - 1] in ".!?" or text.count("\n", lines[-1][1], start) != 1):
            try_together()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < stop:
            try_together()
        elif cue.search(sentence[0]) and (named := identify(sentence[0])):
            try_together()
            found.append((start, stop, *named))
        else:
            lines.append((start, stop))
    try_together()
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("license", pa.string()),
         ("saved_bytes", pa.int64()), ("changed_words", pa.string())]
    )
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            for start, stop, license_id, saved, changes in statements(text.as_py()):
                rows.append(
                    {"doc_id": doc_id, "start": start, "stop": stop, "license": license_id,
                     "saved_bytes": saved, "changed_words": " ".join(changes)}
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def license_statements(docs: DataFrame) -> DataFrame:
    """License statements in the texts of ``docs`` (doc_id, text), one row each.

    Returns doc_id, start and stop (characters, stop exclusive), license (for
    an SPDX tag its whole expression), saved_bytes and changed_words.  Texts without a statement, null ones among
    them, give no row; a repeated statement gives a row each time.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike(TEXT_CUE))
    return rows.mapInArrow(_scan, FOUND)


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in the whole documents table."""
    return license_statements(documents(spark, data_dir))
