"""Licence texts in a corpus, found by the digest of their canonical form.

Case, punctuation, copyright notices, white space, equivalent spellings, titles and the holder's name do not
count. The full texts are in the folder ``licence_texts``, named by SPDX identifier; where "only" and "or later"
share a text, it counts as "only". The digest of a whole text is joined to the digests of known licences, and the digests of its lines to those of known
notices. Everything is made of Spark's own expressions and needs no shuffle.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that count as equal, as pattern and replacement.
SPELLINGS = [
    (r"\blicence", "license"), (r"\bsub license", "sublicense"), (r"\bnon ?commercial", "noncommercial"),
    (r"\bcopyright owner", "copyright holder"), (r"\bwilful", "willful"),
    (r"\bversion (?=\d)", "v"), (r"\bv (?=\d)", "v"),
]

# Copyright notices. Running text may also have a line that starts with "copyright holders", so a notice has a
# sign or year, or is a paragraph whose lines all start with "copyright". It ends where the licence's text begins.
_START = r"(?m)^[^\p{L}\p{N}\n(©]*"
SIGNED_NOTICE = _START + (
    r"(?:copyright[ \t:,]*(?:by[ \t]+)?(?:\(c\)|©|[\[{<(]?(?:\d{4}|yyyy|year)\b)|\(c\)[ \t]*(?:copyright\b|[\[{<]?(?:\d{4}|yyyy|year)\b)"
    r"|©|all rights reserved)[^\n]*?(?=$|\b(?:permission|redistribution|everyone|free software|free$)\b|(?<=name of author))")
PLAIN_NOTICE = (
    r"(?m)^(?<![^\r\n]\r?\n)[^\p{L}\p{N}\n]*copyright\b(?! (?:holder|owner|notice|law))(?![^\n]{120})[^\n]*(?:\n[^\p{L}\p{N}\n]*copyright\b[^\n]*)*"
    r"(?=\s*\z|\n[^\p{L}\p{N}\n]*(?:\n|\z))")

# Parts of whole texts that differ between copies of one licence: a word that such texts hold, then patterns and
# replacements. They apply after white space and punctuation became single spaces.
TEMPLATES = {
    "redistributions": [
        (r"\b[1-4a-d] (?=redistributions (?:of|in) |neither the name)", ""),
        (r"neither the names? of .{1,200}? nor the names? of (?:its|any|their|other) contributors",
         "neither the name of the copyright holder nor the names of its contributors"),
        (r"provided by .{1,200}? as is and any express", "provided by the copyright holder and contributors as is and any express"),
        (r"in no event shall .{1,200}? be liable for any direct", "in no event shall the copyright holder be liable for any direct"),
    ],
    "license": [
        *SPELLINGS,  # again, for words that a line break parted
        (r"\bhttps\b", "http"),
        (r"(?:51 franklin|59 temple|675 mass) .{1,60}? usa\b", " "),
        (r"\bcopyright (?:c )?\w{2,4} name of author\b", " "),
        (r"\bif not (?:see http www gnu org licenses|write to the free software foundation inc)\b", " "),
        (r"\bfree software foundation(?: inc)?\b|\bhttp (?:www )?fsf org\b|\ball rights reserved\b", " "),
        (r"\blibrary general public\b", "lesser general public"),
        (r" for more information please refer to http unlicense org$", ""),
    ],
}

# Titles that may stand above a text, or be missing.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Creative Commons Legal Code"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "Zlib": ["zlib License", "The zlib License"],
}
TERMS_END = "END OF TERMS AND CONDITIONS"

# Short licences in full and usual one-line notices, by SPDX identifier.
KNOWN = {
    "MIT": ["""MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
            "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": ["""ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}


def canonical_lines(text: Column) -> Column:
    """``text`` in lower case with usual spellings, without punctuation and copyright lines; null counts as empty."""
    found = F.lower(F.coalesce(text, F.lit("")))
    found = F.regexp_replace(F.regexp_replace(found, SIGNED_NOTICE, ""), PLAIN_NOTICE, "")
    found = F.regexp_replace(found, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, replacement in SPELLINGS:
        found = F.regexp_replace(found, pattern, replacement)
    return found


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _digest(text: Column) -> Column:
    return F.sha2(_one_line(text), 256)


def _whole_digest(line: Column) -> Column:
    """Digest of a whole text, given as one line, without the parts that differ between copies of a licence."""
    for word, changes in TEMPLATES.items():
        changed = line
        for pattern, replacement in changes:
            changed = F.regexp_replace(changed, pattern, replacement)
        line = F.when(line.contains(word), changed).otherwise(line)
    return _digest(line)


def known_licences() -> dict[str, list[str]]:
    """Every known licence with its notices and the forms in which its full text is usually found."""
    found = {name: list(texts) for name, texts in KNOWN.items()}
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    for name, texts in found.items():
        for text in list(texts):
            first, _, body = text.partition("\n")
            if body and name in TITLES:
                body = body if first in TITLES[name] else text
                texts += [body, *(f"{title}\n\n{body}" for title in TITLES[name])]
            # Instructions for using a licence follow its terms and are often left out.
            terms, end, _ = text.partition(TERMS_END)
            if end:
                texts += [terms, terms + end]
    return found


def find_licences(docs: DataFrame, known: dict[str, list[str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, canonical_sha256, licence, notices)`` for every row of ``docs``.

    ``licence`` is the licence that the whole text is, or null; ``notices`` lists the licences named by lines
    that are a known notice. A text without words has no licence. Repeated rows and rows without an id are
    answered like others; extra columns of ``docs`` are ignored.
    """
    pairs = [(name, text) for name, texts in (known_licences() if known is None else known).items() for text in texts]
    table = docs.sparkSession.createDataFrame(pairs, "licence string, known string")
    table = table.select("licence", canonical_lines(F.col("known")).alias("_lines")).select(
        "licence", _digest(F.col("_lines")).alias("line_sha256"), _one_line(F.col("_lines")).alias("_line"))
    names = {r.line_sha256: r.licence for r in table.select("line_sha256", "licence").collect()}
    table = table.select("licence", _whole_digest(F.col("_line")).alias("canonical_sha256")).dropDuplicates(["canonical_sha256"])
    lookup = F.create_map(*[F.lit(x) for pair in names.items() for x in pair]) if names else F.create_map().cast("map<string,string>")
    rows = docs.select(F.col(id_col), canonical_lines(F.col(text_col)).alias("_lines"))
    lines = F.transform(F.split("_lines", "\n"), _digest)
    rows = rows.withColumn("_line", _one_line(F.col("_lines"))).select(
        id_col, _whole_digest(F.col("_line")).alias("canonical_sha256"),
        F.array_sort(F.array_distinct(F.filter(F.transform(lines, lambda d: F.try_element_at(lookup, d)),
                                               lambda name: name.isNotNull()))).alias("notices"))
    # The known licences are a short list.
    return rows.join(F.broadcast(table), "canonical_sha256", "left").select(id_col, "canonical_sha256", "licence", "notices")
