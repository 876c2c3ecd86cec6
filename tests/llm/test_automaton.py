"""The automaton gives the ids and texts of the tokenizers library."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.automaton import automaton, encode_documents
from tessera.llm.tokens import read_tokenizer

SCHEMA = "doc_id bigint, text string, ids string"
TEXTS = ["", " ", "a", "aaaaaaa aaaa aaa", "Hello wörld's 12½ **foo<|endoftext|> we'll", "<|ENDOFTEXT|>", "ΟΔΟΣ ΣΑΣ", "İstanbul é ̈",
         "a\x1cb \x85 c᠎d e\x1f", "x" * 30_000, "!?" * 5000, "\n" * 100_000, "中文 テスト 😀👍🏽 हिन्दी", "don't DON'T 'S 're"]


@pytest.fixture(scope="module")
def exact():
    return Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))


def test_every_character_and_random_words(exact):
    machine = automaton(read_tokenizer("word_bpe_49k.json"))
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0)]
    rng = random.Random(4)
    texts = [f"a{c}1 {c} {c}b" for c in points]
    texts += ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, 14))) for _ in range(30_000)]
    texts += ["".join(rng.choices("the ingaionrsed", k=60)) for _ in range(5000)]
    wrong = [t for t, e in zip(texts, exact.encode_batch(texts, add_special_tokens=False)) if machine.encode(t).tolist() != e.ids]
    assert wrong == []


def test_documents_match_the_library(spark, exact):
    texts = [*TEXTS, None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = encode_documents(docs, read_tokenizer("word_bpe_49k.json"), with_ids=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = exact.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(exact.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert encode_documents(docs.where("false"), read_tokenizer("word_bpe_49k.json")).count() == 0
