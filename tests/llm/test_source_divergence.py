"""Differences between sources against a plain computation over all terms."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tessera.llm import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, value string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows, least, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    groups = {(r[2] or "", r[3] or "") for r in rows}
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for l, s in groups if l == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pair = [(o, sum(gap(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            term = [(t, gap(own[s][t], q[t])) for t in kept if counts[lang, s][t] and own[s][t] > q[t]]
            for part, found in (("pair", pair), ("term", term)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found) if part == "pair" or i < top}
    return out


def _rows():
    rng = random.Random(3)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60)] + ["É", "straße", "日本", "Don"]
    rows = [(None, None, None, None), (None, "", "en", None), (None, "1 2 3", "xx", "a"), (None, "one", "xx", "b"),
            (None, "Don't stop\x85 [x]", "en", "s1"), (None, "big " * 300_000, "en", "s1")]
    for i in range(160):
        source = "s0" if i % 3 == 0 else f"s{rng.randint(0, 6)}"
        picked = rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 60))
        rows.append((i, rng.choice([" ", "-", "\n"]).join(picked).upper() if i % 9 == 0 else " ".join(picked), rng.choice(["en", "de"]), source))
    rows += rows[-5:]
    return [(*r, "clash", None) for r in rows]


@pytest.mark.parametrize("least", [1, 3, 10])
def test_matches_plain_computation(spark, least):
    rows = _rows()
    got = [tuple(r) for r in source_divergence.divergence(spark.createDataFrame(rows, SCHEMA), least_documents=least).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, least)


def _sums(batches, keys):
    found = Counter()
    for batch in batches:
        for r in batch.to_pylist():
            found[tuple(r[k] for k in keys)] += sum(v for k, v in r.items() if k not in keys)
    return found


def test_passing_on_early_changes_no_sum(monkeypatch):
    texts = [pa.RecordBatch.from_pydict({"lang": ["en"] * 9, "source": ["a", "b", "c"] * 3, "text": [b"x y z %d a" % i] * 9})
             for i in range(6)]
    item = pa.struct([("place", pa.int64()), ("p", pa.int64()), ("p0", pa.int64())])
    paths = [pa.RecordBatch.from_arrays([
        pa.array(["en", "de"]), pa.array([[{"place": k, "p": 10**6 * (i % 3 + k), "p0": 7} for k in range(1, 5)]] * 2, pa.list_(item)),
        pa.array([i + 1, 1])], ["lang", "path", "terms"]) for i in range(6)]
    run = lambda: (_sums(source_divergence._count_terms(texts), ["lang", "source", "term"]),
                   _sums(source_divergence._shared_terms(paths), ["lang", "a", "b"]))
    whole = run()
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 2)
    monkeypatch.setattr(source_divergence, "HELD_NODES", 2)
    assert run() == whole


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
