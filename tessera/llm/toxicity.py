"""Toxicity of whole texts: a small convolutional classifier over hashed word embeddings.

Each word, a run without ASCII punctuation, is the sum of several rows of one embedding table: two by
independent hashes of the word, the others by its first bytes, so unseen forms of a known stem still count. Filters over one, two and three words are
reduced to their maximum over the text; a logistic layer turns the maxima into a score.

Every labelled text counts. They are dealt into parts that fit into one task. The first part gives a start; from
there each part trains its own copy of the weights, and the copies are averaged. A fifth of the texts is set aside
to find one threshold per language, and scores are shifted so that ``THRESHOLD`` is the cut in every language.
The language is guessed from the text's own function words.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.words import hash_words, text_groups

THRESHOLD = 0.7
SLOTS, DIM, FILTERS, WIDTHS, STEMS = 1 << 18, 8, 8, (1, 2, 3), (4, 5, 7)
_PADS = max(WIDTHS) - 1
_STEP = 1 << 14
_ALARM = 4
ROUNDS = 3  # how often the parts start anew from their mean weights
_GRAIN = 1000  # scores are counted in steps of 1 / _GRAIN to find the cuts
_HASHES = 2 + len(STEMS)
_WEIGHTS, _SUMS = ([f"{kind}{k}" for k in range(DIM)] for kind in "ws")
_NO_MARKS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))
# Frequent function words by which a text's language is guessed.
LANGUAGES = {
    "en": "the of and to in is that it was for on are with as be at this have from or had by not but",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden",
    "fr": "le les des et une du dans qui que pour pas sur au il par plus avec ce ne sont est aux",
    "es": "el los las y del se por con una su para al lo como más pero sus ha este sí porque esta",
}


@dataclass
class Model:
    """``words`` is the embedding table (its last row, for padding, is zero); ``shifts`` has one cut per language."""

    words: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shifts: np.ndarray


def _language_tags() -> np.ndarray:
    tags = np.zeros(SLOTS, np.uint8)
    for number, words in enumerate(LANGUAGES.values(), 1):
        tags[hash_words(words.encode())[0] & np.uint64(SLOTS - 1)] = number
    return tags


def featurize(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of every word, words per text, and the language of each text (0: unknown)."""
    words, stems, offsets = hash_words(data.translate(_NO_MARKS), STEMS)
    counts = np.diff(np.searchsorted(offsets, ends), prepend=0)
    mask = np.uint64(SLOTS - 1)
    hashes = [words, words >> np.uint64(32), *(stem >> np.uint64(20 + k) for k, stem in enumerate(stems))]
    rows = np.stack([h & mask for h in hashes], axis=1).astype(np.int32)
    tags = _TAGS[rows[:, 0]]
    text = np.repeat(np.arange(len(counts)), counts)
    kinds = len(LANGUAGES) + 1
    hits = np.bincount(text * kinds + tags, minlength=len(counts) * kinds).reshape(-1, kinds)[:, 1:]
    return rows, counts, np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, 0)


def _padded(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with padding words after every text, and where each text starts."""
    full = np.full((len(rows) + _PADS * (len(counts) + 1), _HASHES), SLOTS, np.int32)
    full[np.arange(len(rows)) + _PADS * np.repeat(np.arange(len(counts)), counts)] = rows
    return full, np.cumsum(counts + _PADS) - (counts + _PADS)


def _convolve(vectors: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Filter values at every position that has ``_PADS`` words after it."""
    products, n = vectors @ kernel, len(vectors) - _PADS
    values = products[:n, :FILTERS * len(WIDTHS)]
    at = FILTERS * len(WIDTHS)
    for k in range(1, max(WIDTHS)):
        size = FILTERS * sum(w > k for w in WIDTHS)
        values[:, -size:] += products[k:n + k, at:at + size]
        at += size
    return values


def _embed(model: Model, rows: np.ndarray) -> np.ndarray:
    return sum(model.words[rows[:, k]] for k in range(_HASHES))


def _steps(model: Model, rows: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice, np.ndarray]]:
    """Filter values of padded rows in steps, so that memory stays bounded for long texts.

    Yields where the step begins, its values, the texts it touches and where each of them starts in it.
    """
    total = len(rows) - _PADS
    for begin in range(0, total, _STEP):
        end = min(begin + _STEP, total)
        first, last = np.searchsorted(starts, [begin, end - 1], "right") - 1
        yield (begin, _convolve(_embed(model, rows[begin:end + _PADS]), model.kernel), slice(first, last + 1),
               np.maximum(starts[first:last + 1] - begin, 0))


def logits(model: Model, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Uncalibrated scores."""
    rows, starts = _padded(rows, counts)
    top = np.full((len(counts), FILTERS * len(WIDTHS)), -np.inf, np.float32)
    for _, values, texts, inner in _steps(model, rows, starts):
        np.maximum(top[texts], np.maximum.reduceat(values, inner), out=top[texts])
    return np.maximum(top + model.bias, 0) @ model.out[:-1] + model.out[-1]


def _peaks(model: Model, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximum of every filter over each text, and the first place that has it."""
    top = np.full((len(starts), FILTERS * len(WIDTHS)), -np.inf, np.float32)
    places = np.zeros(top.shape, np.int64)
    for begin, values, texts, inner in _steps(model, rows, starts):
        best = np.maximum.reduceat(values, inner)
        same = values == np.repeat(best, np.diff(inner, append=len(values)), axis=0)
        first = np.minimum.reduceat(np.where(same, np.arange(len(values))[:, None], len(values)), inner)
        higher = best > top[texts]
        top[texts] = np.where(higher, best, top[texts])
        places[texts] = np.where(higher, first + begin, places[texts])
    return top, places


def calibrated(model: Model, raw: np.ndarray, language: np.ndarray) -> np.ndarray:
    shifted = raw.astype(np.float64) - model.shifts[language] + np.log(THRESHOLD / (1 - THRESHOLD))
    return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def untrained() -> tuple[Model, dict[str, np.ndarray]]:
    """Random weights, and the sums of squared gradients that scale the steps of each weight."""
    rng = np.random.default_rng(7)
    filters = FILTERS * len(WIDTHS)
    words = rng.normal(0, 0.05, (SLOTS + 1, DIM)).astype(np.float32)
    words[SLOTS] = 0
    model = Model(words, rng.normal(0, 0.5, (DIM, FILTERS * sum(WIDTHS))).astype(np.float32), np.zeros(filters, np.float32),
                  np.append(rng.normal(0, 0.5, filters), 0).astype(np.float32), np.zeros(len(LANGUAGES) + 1))
    return model, {name: np.full_like(getattr(model, name), 1e-4) for name in ("words", "kernel", "bias", "out")}


def train(model: Model, past: dict[str, np.ndarray], texts: list[tuple[np.ndarray, int]], epochs: int, batch: int = 32,
          rate: float = 0.05) -> None:
    """Fit all weights of ``model`` further on ``(embedding rows, label)`` pairs by gradient steps scaled per weight."""
    rng = np.random.default_rng(8)
    filters = FILTERS * len(WIDTHS)
    labels = np.array([label for _, label in texts], np.float32)
    share = min(max(float(labels.mean()), 0.01), 0.99) if len(texts) else 0.5
    # Which kernel columns belong to each filter, by position in its window.
    blocks, at = [], 0
    for k in range(max(WIDTHS)):
        active = [i for i, w in enumerate(WIDTHS) if w > k]
        blocks.append((np.arange(active[0] * FILTERS, filters), at))
        at += FILTERS * len(active)

    def step(name: str, gradient: np.ndarray, where=slice(None)) -> None:
        past[name][where] += gradient * gradient
        getattr(model, name)[where] -= rate * gradient / np.sqrt(past[name][where])

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            counts = np.array([len(texts[i][0]) for i in chosen])
            rows, starts = _padded(np.concatenate([texts[i][0] for i in chosen]), counts)
            top, places = _peaks(model, rows, starts)
            hidden = np.maximum(top + model.bias, 0)
            raw = hidden @ model.out[:-1] + model.out[-1]
            error = 1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels[chosen]
            error *= np.where(labels[chosen] > 0, 0.5 / share, 0.5 / (1 - share)) / len(chosen)
            back = error[:, None] * model.out[:-1] * (hidden > 0)
            to_kernel, touched, pulls = np.zeros_like(model.kernel), [], []
            for k, (active, at) in enumerate(blocks):
                seen = places[:, active] + k
                pull = back[:, active]
                span = slice(at, at + len(active))
                to_kernel[:, span] = np.einsum("df,dfe->ef", pull, model.words[rows[seen]].sum(axis=2))
                touched.append(rows[seen.ravel()])
                pulls.append((pull[:, :, None] * model.kernel[:, span].T).reshape(-1, DIM))
            slots, group = np.unique(np.concatenate(touched), return_inverse=True)
            to_words = np.zeros((len(slots), DIM), np.float32)
            np.add.at(to_words, group.reshape(-1, _HASHES), np.concatenate(pulls)[:, None, :])
            to_words[slots == SLOTS] = 0
            step("words", to_words, slots)
            step("kernel", to_kernel)
            step("bias", back.sum(axis=0))
            step("out", np.append(error @ hidden, error.sum()).astype(np.float32))


def _best_cut(raw: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap with the fewest errors; a share of clean texts rejected weighs ``_ALARM`` times one missed.

    ``clean`` and ``toxic`` count the texts of each score in ``raw``.
    """
    raw, group = np.unique(raw, return_inverse=True)
    clean, toxic = (np.bincount(group, n) for n in (clean, toxic))
    missed = np.append(0, np.cumsum(toxic)) / max(toxic.sum(), 1)
    alarms = 1 - np.append(0, np.cumsum(clean)) / max(clean.sum(), 1)
    edges = np.concatenate(([raw[0] - 1], (raw[1:] + raw[:-1]) / 2, [raw[-1] + 1]))
    cost = missed + _ALARM * alarms
    return float(np.median(edges[cost <= cost.min() + 1e-12]))


def calibrate(model: Model, language: np.ndarray, raw: np.ndarray, clean: np.ndarray, toxic: np.ndarray, least: int = 20) -> None:
    """Set one cut per language from the numbers of texts per language and score; languages with few texts share one."""
    if not len(raw):
        return
    model.shifts[:] = _best_cut(raw, clean, toxic)
    for number in range(len(LANGUAGES) + 1):
        own = language == number
        if min(clean[own].sum(), toxic[own].sum()) >= least:
            model.shifts[number] = _best_cut(raw[own], clean[own], toxic[own])


def _examples(texts: Iterable[str], labels: Iterable[int]) -> list[tuple[np.ndarray, int]]:
    found, labels = [], iter(labels)
    for _, data, ends in text_groups(texts):
        rows, counts, _ = featurize(data, ends)
        # zip must end with the texts of this group, or it would take one label too many.
        found += zip(np.split(rows, np.cumsum(counts)[:-1]), labels)
    return found


def _rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights in rows of ``DIM``: the embedding table, then the others one after another."""
    others = np.concatenate([weights[name].ravel() for name in ("kernel", "bias", "out")])
    return np.concatenate([weights["words"], np.pad(others, (0, -len(others) % DIM)).reshape(-1, DIM)])


def _update(weights: dict[str, np.ndarray], changes: pa.Table, columns: list[str]) -> None:
    """Replace the rows of ``weights`` that ``changes`` names by the values in ``columns``."""
    rows, at = _rows(weights), changes["at"].to_numpy()
    for k, column in enumerate(columns):
        rows[at, k] = changes[column].to_numpy()
    weights["words"], others = rows[:SLOTS + 1], rows[SLOTS + 1:].ravel()
    for name in ("kernel", "bias", "out"):
        old = weights[name]
        weights[name], others = others[:old.size].reshape(old.shape), others[old.size:]


def _start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What training on one part alone changes in the untrained weights and in the sums that scale their steps."""
    model, past = untrained()
    before = np.hstack([_rows(vars(model)), _rows(past)])
    train(model, past, [x for b in batches for x in _examples(b.column("_text").to_pylist(), b.column("_label").to_pylist())], epochs=8)
    after = np.hstack([_rows(vars(model)), _rows(past)])
    changed = np.flatnonzero((after != before).any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(changed, pa.int64()), *[pa.array(x, pa.float32()) for x in after[changed].T]],
                                     ["at", *_WEIGHTS, *_SUMS])


def fit(docs: DataFrame, labels: DataFrame, part_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Train on every text of ``docs`` with a label (0 or 1), whatever its length.

    A task trains on about ``part_bytes`` of text, and only weights and counts reach the program that starts the
    job. Rows with a null id or label are not used. Without toxic texts every text scores alike, as clean.
    """
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1)")
    order = F.xxhash64(id_col)
    rows = stored(docs.join(known.hint("merge"), id_col).select(
        F.coalesce(text_col, F.lit("")).alias("_text"), "_label", order.alias("_order"), (F.pmod(order, F.lit(5)) == 0).alias("_aside")),
        "labelled-texts")
    size, toxic = rows.agg(F.sum(F.octet_length("_text").cast("long")), F.sum("_label")).first()
    model, past = untrained()
    if not toxic:
        model.out[:] = 0
        model.shifts[:] = 10
        return model
    parts = size // part_bytes + 1
    learnt = rows.where("not _aside")
    first = learnt.where(F.pmod(F.xxhash64("_order"), F.lit(parts)) == 0).repartition(1).sortWithinPartitions("_order", "_text", "_label")
    started = first.mapInArrow(_start, "at bigint, " + ", ".join(f"{c} float" for c in _WEIGHTS + _SUMS))
    # The sums only matter to further training.
    started = started.select("at", *_WEIGHTS, *(_SUMS if parts > 1 else [])).toArrow()
    _update(vars(model), started, _WEIGHTS)
    if parts > 1:
        _update(past, started, _SUMS)
        sums = rows.sparkSession.sparkContext.broadcast(past)
        del started, past
        for _ in range(ROUNDS):
            _update(vars(model), _refined(learnt.coalesce(parts), model, sums, part_bytes), _WEIGHTS)
        sums.destroy()
    calibrate(model, *_score_counts(rows.where("_aside"), model))
    return model


def _refined(rows: DataFrame, model: Model, past: Broadcast, part_bytes: int) -> pa.Table:
    """Changed weights after each part has trained its own copy: the mean over the texts of the parts that changed them."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def trained(part: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        own = copy.deepcopy(shared.value)
        train(own, copy.deepcopy(past.value), part, epochs=2)
        weights = _rows(vars(own))
        changed = np.flatnonzero((weights != _rows(vars(shared.value))).any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(changed, pa.int64()), pa.array(np.full(len(changed), len(part)), pa.int64()),
             *[pa.array(w, pa.float32()) for w in weights[changed].T]], ["at", "texts", *_WEIGHTS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for batch in batches:
            part += _examples((x.as_py() for x in batch.column(0)), batch.column(1).to_pylist())
            size += batch.column(0).nbytes
            if size >= 2 * part_bytes:
                yield trained(part)
                part, size = [], 0
        if part:
            yield trained(part)

    found = rows.select("_text", "_label").mapInArrow(run, "at bigint, texts bigint, " + ", ".join(f"{c} float" for c in _WEIGHTS))
    means = found.groupBy("at").agg(*[(F.sum(F.col(c) * F.col("texts")) / F.sum("texts")).cast("float").alias(c) for c in _WEIGHTS]).toArrow()
    shared.destroy()
    return means


def _score_counts(rows: DataFrame, model: Model) -> list[np.ndarray]:
    """Languages and rounded uncalibrated scores of ``rows``, with their numbers of clean and of toxic texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, start = batch.column(1), 0
            for n, data, ends in text_groups((x.as_py() for x in batch.column(0)), 1 << 18):
                found, counts, language = featurize(data, ends)
                raw = np.rint(np.clip(logits(shared.value, found, counts), -100, 100) * _GRAIN)
                yield pa.RecordBatch.from_arrays([pa.array(language, pa.int64()), pa.array(raw, pa.float64()), labels.slice(start, n)],
                                                 ["language", "raw", "label"])
                start += n

    counts = rows.select("_text", "_label").mapInArrow(run, "language bigint, raw double, label int").groupBy("language", "raw").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toArrow()
    shared.destroy()
    language, raw, clean, toxic = (c.to_numpy() for c in counts.columns)
    return [language, raw / _GRAIN, clean, toxic]


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    found = [np.zeros(0)]
    for _, data, ends in text_groups((x.as_py() for x in texts), 1 << 18):
        rows, counts, language = featurize(data, ends)
        found.append(calibrated(model, logits(model, rows, counts), language))
    return np.concatenate(found)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row; the score is between 0 and 1. Null and empty texts score like a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], [id_col, "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at)) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


_TAGS = _language_tags()
