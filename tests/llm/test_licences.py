"""Licence lookup on texts made for the tests."""

import re
import textwrap

from tessera.llm.licences import KNOWN, find_licences, known_licences

SCHEMA = "doc_id bigint, text string, licence string, known string"


def test_whole_texts_and_notices(spark):
    mit = KNOWN["MIT"][0]
    texts = [
        None, "", " ...\n", mit, "Copyright (c) 1999 Some One\nAll rights reserved.\n\n" + mit.upper().replace(",", ";"),
        mit.replace("sublicense", "sub-licence").replace("\n", "\r\n  "), mit + " more", mit[:-40],
        "Some text.\nlicensed under the APACHE Licence -- version 2.0\nReleased under the MIT License.\nReleased under the MIT License.",
        "It is licensed under the Apache License, Version 2.0.", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)] + [(3, mit, None, None)], SCHEMA)
    rows = find_licences(docs).collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: (r.licence, r.notices) for r in rows}
    assert [i for i, (licence, _) in got.items() if licence == "MIT"] and {i for i, x in got.items() if x[0]} == {3, 4, 5}
    assert {i: x[1] for i, x in got.items() if x[1]} == {8: ["Apache-2.0", "MIT"]}
    assert find_licences(docs.where("false")).count() == 0
    assert {r.licence for r in find_licences(docs, known={}).collect()} == {None}


def test_any_wrapping_and_notice(spark):
    title, *body = KNOWN["MIT"][0].split("\n")
    paragraphs = " ".join(body).replace(" The above", "\nThe above").replace(" THE SOFTWARE IS", "\nTHE SOFTWARE IS").split("\n")
    assert len(paragraphs) == 3
    notices = ["Copyright (c) 2020 Some One", "Copyright 2020 Some One\nAll rights reserved.", "Copyright Some One\nCopyright Any One", "© Some One"]
    texts = ["\n\n".join([title, notice, *(textwrap.fill(p, width) for p in paragraphs)])
             for notice in notices for width in [*range(30, 121), 10_000]]
    # Words of the licence count, wherever the line breaks are.
    texts += [t.replace("COPYRIGHT HOLDERS BE", "COPYRIGHT HOLDERS NOT BE") for t in texts if "COPYRIGHT HOLDERS BE" in t]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.licence for r in find_licences(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [None if "NOT BE" in t else "MIT" for t in texts]


def test_full_texts_of_common_licences(spark):
    known = {name: texts for name, texts in known_licences().items() if max(map(len, texts)) > 500}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MIT", "MPL-2.0"} <= set(known)
    want, texts = [], []
    for name, forms in known.items():
        full = max(forms, key=len)
        paragraphs = re.split(r"\n\s*\n", full)
        wrapped = ["\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs) for width in (60, 79, 100)]
        texts += [full, *wrapped, full + " more", full[:len(full) // 2]]
        want += [name] * 4 + [None] * 2
    bsd = max(known["BSD-3-Clause"], key=len)
    # The organisation and its notice are made up for the test.
    texts.append("Copyright (c) 2001, Example Works\nAll rights reserved.\n\n" + bsd.partition("\n\n")[2].replace(
        "the copyright holder nor", "Example Works nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))
    gpl = max(known["GPL-2.0-only"], key=len)
    texts += [gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"),
              gpl.partition("END OF TERMS")[0]]
    want += ["BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-only"]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.licence for r in find_licences(docs).collect()}
    assert [(i, w, got[i]) for i, w in enumerate(want) if got[i] != w] == []
