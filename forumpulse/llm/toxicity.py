"""Scores texts for toxicity with a small recurrent network over characters and words.

Each word is described by numbers learned from its spelling: weights of the word
itself and of its character trigrams. A gated recurrent network reads windows
of words in both directions, attention pools its states, and a text's score is
that of its worst window. Windows overlap by half and cover the whole text.

The network is trained with numpy on a bounded sample of labelled texts. Only
texts are labelled, so in each pass a toxic text teaches by its worst window
and a clean text by its worst and by one other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.memory import releasing
from forumpulse.llm.word_hashes import U64, Words, _byte_values, mix, words
from forumpulse.sources.tables import read_table

SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 8_000_000
PASSAGE_CHARS = 1000
WINDOW = 32
_WORD_BITS, _GRAM_BITS = 20, 18


def _slots(run: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of each word, and of the character trigram at each byte."""
    word = (run.hashes() >> U64(64 - _WORD_BITS)).astype(np.int32)
    codes = _byte_values()[run.data]
    gram = codes.copy()
    gram[1:] += codes[:-1] * U64(0x9E3779B97F4A7C15)
    gram[2:] += codes[:-2] * U64(0xD6E8FEB86659FD93)
    return word, ((gram * U64(0xBF58476D1CE4E5B9)) >> U64(64 - _GRAM_BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ToxicityModel:
    """``words`` and ``grams`` hold one weight a slot; ``net`` the network's arrays."""

    words: np.ndarray
    grams: np.ndarray
    net: dict[str, np.ndarray] = field(default_factory=dict)
    window: int = WINDOW

    def inputs(self, run: Words) -> np.ndarray:
        """Four numbers for each word: its weight, the extremes and the mean of its trigrams' weights."""
        if not len(run.starts):
            return np.zeros((0, 4), np.float32)
        word, gram = _slots(run)
        weights = self.grams[gram]
        # A trigram is named by its last byte; those that begin before the word are left out.
        skip = np.minimum(run.starts[:, None] + np.arange(2), run.ends[:, None] - 1)
        weights[skip.ravel()] = 0
        spans = np.stack([run.starts, run.ends], 1).ravel()
        weights = np.append(weights, np.float32(0))
        high, low, total = (f.reduceat(weights, spans)[::2] for f in (np.maximum, np.minimum, np.add))
        return np.stack([self.words[word], high, low, total / np.maximum(run.ends - run.starts - 2, 1)], 1)

    def windows(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(inputs by step and window, the text of each window); short texts are padded with zeros."""
        half = self.window // 2
        sizes = np.diff(bounds)
        n = np.maximum(-(-sizes // half) - 1, 1)
        text = np.repeat(np.arange(len(sizes)), n)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * half + bounds[text]
        at = start + np.arange(self.window)[:, None]
        padded = np.concatenate([x, np.zeros((1, x.shape[1]), np.float32)])
        return padded[np.where(at < bounds[text + 1], at, len(x))], text

    def score_windows(self, x: np.ndarray, keep: bool = False):
        """Log-odds of each window; with ``keep`` also what training needs."""
        p, steps, past = self.net, len(x), []
        states = np.empty((steps, x.shape[1], 2 * p["u0"].shape[0]), np.float32)
        for d, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            size = p[f"u{d}"].shape[0]
            h = np.zeros((x.shape[1], size), np.float32)
            given = x @ p[f"w{d}"] + p[f"b{d}"]
            for t in order:
                gates = _sigmoid(given[t, :, : 2 * size] + h @ p[f"u{d}"][:, : 2 * size])
                z, r = gates[:, :size], gates[:, size:]
                c = np.tanh(given[t, :, 2 * size :] + (r * h) @ p[f"u{d}"][:, 2 * size :])
                if keep:
                    past.append((d, t, h, z, r, c))
                h = h + z * (c - h)
                states[t, :, d * size : (d + 1) * size] = h
        weight = states @ p["a"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        odds = pooled @ p["v"] + p["c"][0]
        return (odds, states, weight, pooled, past) if keep else odds

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        out = []
        for run in words(column, 1 << 18):
            x, text = self.windows(self.inputs(run), run.bounds)
            odds = np.concatenate([self.score_windows(x[:, i : i + 4096]) for i in range(0, len(text), 4096)])
            out.append(np.maximum.reduceat(odds, np.searchsorted(text, np.arange(len(run.bounds) - 1))))
        return _sigmoid(np.concatenate(out).astype(np.float64)) if out else np.zeros(0)


def _gradient(model: ToxicityModel, x: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss of windows ``x``, by backpropagation through time."""
    p = model.net
    odds, states, weight, pooled, past = model.score_windows(x, keep=True)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    d_odds = ((_sigmoid(odds) - wanted) / len(wanted)).astype(np.float32)
    g["v"], g["c"][0] = pooled.T @ d_odds, d_odds.sum()
    d_pooled = d_odds[:, None] * p["v"]
    gain = np.einsum("nh,tnh->tn", d_pooled, states)
    d_weight = weight * (gain - (weight * gain).sum(0))
    g["a"] = np.einsum("tn,tnh->h", d_weight, states)
    d_states = weight[..., None] * d_pooled + d_weight[..., None] * p["a"]
    size = p["u0"].shape[0]
    back = None
    for k, (d, t, h, z, r, c) in enumerate(reversed(past)):
        if k % len(x) == 0:
            back = np.zeros_like(h)
        u = p[f"u{d}"]
        dh = back + d_states[t, :, d * size : (d + 1) * size]
        dc = dh * z * (1 - c * c)
        drh = dc @ u[:, 2 * size :].T
        dz, dr = dh * (c - h) * z * (1 - z), drh * h * r * (1 - r)
        gates = np.concatenate([dz, dr], 1)
        back = dh * (1 - z) + drh * r + gates @ u[:, : 2 * size].T
        g[f"u{d}"][:, : 2 * size] += h.T @ gates
        g[f"u{d}"][:, 2 * size :] += (r * h).T @ dc
        every = np.concatenate([gates, dc], 1)
        g[f"w{d}"] += x[t].T @ every
        g[f"b{d}"] += every.sum(0)
    return g


def _weights(runs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, bits: int) -> np.ndarray:
    """Smoothed log-odds that a text with a slot's word or trigram is toxic, less those of any text."""
    counts = np.ones((2, 1 << bits), np.float32) * [[0.5], [0.5]]
    for slots, label in zip(runs, toxic):
        counts[int(label), slots] += 1
    n = np.bincount(toxic, minlength=2) + 1
    odds = np.log(counts[1] / n[1]) - np.log(counts[0] / n[0])
    odds[counts.sum(0) <= 2] = 0  # seen once: says nothing
    return np.clip(odds - (np.log(0.5 / n[1]) - np.log(0.5 / n[0])) * (counts.sum(0) <= 1), -4, 4).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, hidden: int = 6, steps: int = 200, seed: int = 7) -> ToxicityModel:
    """Fit a model to ``texts`` labelled 0 or 1 in ``toxic``.

    Training ends with the pass that completes ``steps`` steps.

    While the network learns from one half of the texts, the input weights come
    from the other, so that it learns how far they can be trusted on new texts.
    In the end they come from all.
    Without both labels, every text scores 0.
    """
    toxic = np.asarray(toxic, np.int64)
    model = ToxicityModel(np.zeros(1 << _WORD_BITS, np.float32), np.zeros(1 << _GRAM_BITS, np.float32))
    rng = np.random.default_rng(seed)
    for d in (0, 1):
        model.net |= {f"w{d}": rng.normal(0, 0.3, (4, 3 * hidden)), f"u{d}": rng.normal(0, 0.3, (hidden, 3 * hidden)), f"b{d}": np.zeros(3 * hidden)}
    model.net |= {"a": np.zeros(2 * hidden), "v": rng.normal(0, 0.3, 2 * hidden), "c": np.array([0.0])}
    model.net = {k: v.astype(np.float32) for k, v in model.net.items()}
    if len(set(toxic.tolist())) < 2:
        model.net["v"][:] = 0
        model.net["c"][0] = -20
        return model

    runs = list(words(pa.array(texts, pa.string()), 1))  # one text each
    slots = [tuple(map(np.unique, _slots(run))) for run in runs]
    half = np.empty(len(texts), int)
    for label in (0, 1):  # both halves get as many toxic texts
        half[toxic == label] = np.arange((toxic == label).sum()) % 2
    every: list = [None] * len(texts)
    for fold in (half == 0, half == 1, half >= 0):
        model.words, model.grams = (_weights([s[k] for s, f in zip(slots, fold) if f], toxic[fold], bits) for k, bits in ((0, _WORD_BITS), (1, _GRAM_BITS)))
        for i in np.flatnonzero(~fold):
            every[i] = model.windows(model.inputs(runs[i]), runs[i].bounds)[0]
    count = np.array([e.shape[1] for e in every])
    x = np.concatenate(every, 1)
    del every, runs, slots
    text = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    wanted = toxic.astype(np.float32)
    odds = np.maximum(x[:, :, 0], x[:, :, 1]).max(0)  # at first, the worst window is that with the worst word
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.net.items()}
    step = 0
    while step < steps:
        if step:
            odds = np.concatenate([model.score_windows(x[:, i : i + 4096]) for i in range(0, x.shape[1], 4096)])
        worst = np.lexsort((-odds, text))[first]
        other = first + rng.integers(0, count)
        clean = wanted == 0
        chosen, label = np.append(worst, other[clean]), np.append(wanted, np.zeros(clean.sum(), np.float32))
        for some in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // 128)):
            step += 1
            for k, g in _gradient(model, x[:, chosen[some]], label[some]).items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.net[k] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def _passages(text: str, chars: int) -> str:
    """At most ``chars`` characters of ``text``: passages spread evenly over the whole of it."""
    n = max(1, chars // PASSAGE_CHARS)
    each = max(0, chars // n - 1)
    return "\n".join(text[a : a + each] for a in np.linspace(0, len(text) - each, n).astype(int))


def _fit_in(texts: list[str], chars: int) -> list[str]:
    """``texts`` with at most ``chars`` characters together; only the longest are cut, all to one length."""
    lengths = np.sort(list(map(len, texts)))
    share = (chars - np.cumsum(lengths) + lengths) // np.arange(len(lengths), 0, -1)  # if all from here on are cut
    cut = np.flatnonzero(lengths > share)
    return [_passages(t, int(share[cut[0]])) if len(t) > share[cut[0]] else t for t in texts] if len(cut) else texts


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit a model on about ``sample`` labelled texts of ``docs``, half of them toxic if there are as many.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null, which is left out).
    Texts are learned from as a whole while they have at most ``chars``
    characters together, which bounds the memory of the one task that trains.
    Beyond that, the longest are learned from in passages spread over the whole
    text, and no text is left out. Repeated rows count once, and of different texts
    that share a ``doc_id`` the first in order is learned from. The sample is the
    same in every run.
    """
    rows = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [rows.where(f"toxic = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for k in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = rows.select("text", "toxic", "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, held = [], [], 0
        for batch in batches:
            toxic += batch.column(1).to_pylist()
            for text in batch.column(0):
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > 2 * chars:
                    texts = _fit_in(texts, chars)
                    held = sum(map(len, texts))
        model = train(_fit_in(texts, chars), np.array(toxic, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    found = rows.coalesce(1).mapInArrow(releasing(fit), "model binary").first()
    return pickle.loads(found["model"]) if found else train([], np.zeros(0, np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(releasing(score), "doc_id long, score double")


def held_out() -> "F.Column":
    """True for about a fifth of all ``doc_id``, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all of ``documents`` with a model fitted to ``labels`` outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more, all columns kept."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column(place)) < limit))

    return docs.mapInArrow(releasing(clean), docs.schema)
