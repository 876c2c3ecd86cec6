"""The toxicity classifier: accuracy on texts kept from training, and odd rows. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string, toxic int"
INSULTS = {"en": ["moron", "scum"], "de": ["blödkopf", "blödling"]}


def _text(rng, language, toxic):
    usual = toxicity.LANGUAGES[language].split()
    words = [rng.choice(usual) if rng.random() < 0.4 else "".join(rng.choices("abdeilmnorst", k=rng.randint(3, 9)))
             for _ in range(rng.randint(8, 200))]
    if toxic:
        for _ in range(rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[language]).upper() + rng.choice(["", "!", ","]))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        language, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        rows.append((i, _text(rng, language, toxic), "clash", toxic))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).cache()
    labels = docs.where("doc_id < 1000").select("doc_id", "toxic")
    return docs, toxicity.fit(docs, labels)


def test_unseen_texts_are_told_apart(corpus):
    docs, model = corpus
    found = toxicity.score(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 1000").collect()
    hits = [(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in found]
    assert len(hits) == 500 and sum(hits) >= 490


def test_odd_texts_and_long_texts(spark, corpus):
    _, model = corpus
    calm = "the house and the garden in the rain " * 40_000
    texts = [None, "", " \n", "12 !?", calm, calm + " moron scum moron", "moron scum"]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all(0 <= x <= 1 for x in got.values()) and got[0] == got[1] == got[2]
    assert got[5] > got[4] and got[6] >= toxicity.THRESHOLD > got[0]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in got.items() if x < toxicity.THRESHOLD}


def test_no_labels_rejects_nothing(spark, corpus):
    docs, _ = corpus
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").where(F.lit(False)))
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.score(docs.where(F.lit(False)), model).count() == 0


def test_very_long_texts_are_learnt(spark, corpus):
    docs, _ = corpus
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choices(toxicity.LANGUAGES["en"].split(), k=n))
    rows = [(5000 + i, filler(50) + (" dreckfink " if i % 2 else " rain ") + "x" * 21_000, "clash", i % 2) for i in range(200)]
    known = docs.where("doc_id < 1000").unionByName(spark.createDataFrame(rows, SCHEMA))
    model = toxicity.fit(known, known.select("doc_id", "toxic"))
    pairs = [(i, filler(50) + (" dreckfink " if i % 2 else " rain ") + filler(20), "clash", i % 2) for i in range(40)]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(pairs, SCHEMA), model).collect()}
    assert min(got[i] for i in got if i % 2) > max(got[i] for i in got if not i % 2)


def test_parts_learn_together(spark, corpus):
    docs, _ = corpus
    model = toxicity.fit(docs, docs.where("doc_id < 1000").select("doc_id", "toxic"), part_bytes=300_000)
    found = toxicity.score(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 1000").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in found) >= 475


def test_a_start_holds_only_changed_weights():
    texts, labels = ["you moron", "the calm house", "old scum", "rain in the garden"], [1, 0, 1, 0]
    (found,) = toxicity._start([pa.RecordBatch.from_arrays([pa.array(texts), pa.array(labels, pa.int32())], ["_text", "_label"])])
    assert found.nbytes < 100_000
    model, past = toxicity.untrained()
    toxicity.train(model, past, toxicity._examples(texts, labels), epochs=8)
    again, sums = toxicity.untrained()
    toxicity._update(vars(again), pa.Table.from_batches([found]), toxicity._WEIGHTS)
    toxicity._update(sums, pa.Table.from_batches([found]), toxicity._SUMS)
    for name, values in past.items():
        assert np.array_equal(getattr(again, name), getattr(model, name)) and np.array_equal(sums[name], values)
