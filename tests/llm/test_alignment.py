"""Token alignment against the tokenizer libraries and a plain computation."""

import hashlib
import os
import random
import time
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.tokens import read_pieces, read_tokenizer
from tests.helpers import data_dir

SCHEMA = "doc_id bigint, text string, n_a string, links string"
A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    odd = [None, "", " ", "   ", "a", " a", "a ", "  a  b   ", "\n\n x\t y \n", "Don't stop<|endoftext|> now", "</s> <s>", "é日本 ü ",
           "▁mark", "x▁ y", "naïve café 🙂🙂", "x" * 5000, "tab\tand space", "a b", "\x00 \x01", "<0x41> <unk>",
           "word " * 3000, "1234567890 3.14 ...", "é ﬁ Å"]
    rows = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").limit(150).collect()
    return odd + [r.text for r in rows] + odd[-5:]


def _expected(texts):
    first = Tokenizer.from_file(_path(A))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=_path(B))
    bytes_a, bytes_b = alignment.byte_vocabulary(read_tokenizer(A)), alignment.piece_vocabulary(second)
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            a, b = [], []
        groups, links, i, j, at_a, at_b, start = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(a):
            if at_a <= at_b:
                at_a += len(bytes_a[a[i]])
                i += 1
            else:
                at_b += len(bytes_b[b[j]])
                j += 1
            while at_b < at_a:
                at_b += len(bytes_b[b[j]])
                j += 1
            if at_a == at_b:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                links.append((a[i - 1], b[j - 1]))
                start = i, j
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, links) in enumerate(found)]


def test_matches_plain_computation(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, alignment.align_documents(docs, read_tokenizer(A), read_pieces(B)).collect()))
    want = _expected(texts)
    assert [(texts[g[0]], g, w) for g, w in zip(got, want) if g != w] == []
    assert len(got) == len(want)


@pytest.mark.parametrize("size", [1, 7, 100])
def test_parts_give_the_ids_of_whole_texts(texts, size):
    second = sentencepiece.SentencePieceProcessor(model_file=_path(B))
    first = Tokenizer.from_file(_path(A))
    first.encode_special_tokens = True
    aligner = alignment.Aligner(read_tokenizer(A), read_pieces(B))
    for text in filter(None, texts[:80]):
        cut = list(alignment.parts(" " + text, size))
        assert "".join(cut) == " " + text
        assert [i for p in cut for i in aligner.encode_a(p).tolist()] == first.encode(" " + text, add_special_tokens=False).ids
        if "▁" not in text:
            assert [i for p in cut for i in aligner.model_b.encode(p[1:])] == second.encode(text)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment.align_documents(docs, read_tokenizer(A), read_pieces(B)).isEmpty()


def test_new_words_cost_little_more_than_their_tokens():
    """Processor time of the alignment against that of the two tokenizers alone."""
    rng = random.Random(5)
    # Made up for the test: words that hardly ever repeat.
    texts = [" ".join("".join(rng.choices("abdeilmnorst", k=9)) for _ in range(20_000)) for _ in range(10)]
    aligner = alignment.Aligner(read_tokenizer(A), read_pieces(B))

    def seconds(work):
        start = time.process_time()
        for text in texts:
            work(text)
        return time.process_time() - start

    tokens = lambda text: (aligner.encode_a(" " + text), aligner.model_b.encode(text))
    assert min(seconds(aligner.align) for _ in range(3)) < 2 * min(seconds(tokens) for _ in range(3))
