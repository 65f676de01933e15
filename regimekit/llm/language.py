"""Language identification with a small bidirectional recurrent network over bytes.

Two gated recurrent networks read each word's bytes, one from either end, and
every byte is labelled with a distribution over the languages; a document's
prediction pools the distributions of all of its bytes. The state starts anew
at each word, so a word that occurs often is read once. The network is trained
here, by backpropagation through time in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.storage import give_back_memory
from regimekit.llm.words import WINDOW, hash_window, windows

UNDETERMINED = "und"
UNIT = 24  # bytes read in one go; a longer word is read in parts
HIDDEN = 16
KNOWN_WORDS = 400_000  # words whose reading a worker keeps (24 bytes each)
_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteTagger:
    """The network: weights of both directions and of the output layer."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        self.weights = {
            "in0": draw(256, 3 * hidden), "in1": draw(256, 3 * hidden),
            "own0": draw(hidden, 3 * hidden), "own1": draw(hidden, 3 * hidden),
            "out0": draw(hidden, classes), "out1": draw(hidden, classes), "bias": np.zeros(classes, np.float32),
        }
        self.hidden = hidden
        self.forget()

    def forget(self) -> None:
        """Drop the readings kept for words seen before."""
        self.known = np.zeros(0, np.uint64), np.zeros((0, len(self.weights["bias"])), np.float32)

    def _read(self, units: np.ndarray, mask: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States after each byte, reading forwards (way 0) or backwards (way 1)."""
        w_in, own, k = self.weights[f"in{way}"], self.weights[f"own{way}"], self.hidden
        h = np.zeros((len(units), k), np.float32)
        states = np.empty((units.shape[1], len(units), k), np.float32)
        for t in range(units.shape[1])[:: -1 if way else 1]:
            x, a = w_in[units[:, t]], h @ own
            gates = _sigmoid(x[:, : 2 * k] + a[:, : 2 * k])
            z, r = gates[:, :k] * mask[:, t, None], gates[:, k:]
            c = np.tanh(x[:, 2 * k :] + r * a[:, 2 * k :])
            if trace is not None:
                trace.append((t, h, z, r, c, a[:, 2 * k :]))
            h = h + z * (c - h)
            states[t] = h
        return states

    def tag(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities by position and unit: (positions, units, classes)."""
        mask = (np.arange(units.shape[1]) < lengths[:, None]).astype(np.float32)
        w = self.weights
        logits = self._read(units, mask, 0) @ w["out0"] + self._read(units, mask, 1) @ w["out1"] + w["bias"]
        p = np.exp(logits - logits.max(-1, keepdims=True))
        return p / p.sum(-1, keepdims=True) * mask.T[:, :, None]

    def gradients(self, units: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        mask = (np.arange(units.shape[1]) < lengths[:, None]).astype(np.float32)
        w, k, found = self.weights, self.hidden, {}
        traces: list[list] = [[], []]
        states = [self._read(units, mask, way, traces[way]) for way in (0, 1)]
        logits = states[0] @ w["out0"] + states[1] @ w["out1"] + w["bias"]
        p = np.exp(logits - logits.max(-1, keepdims=True))
        p /= p.sum(-1, keepdims=True)
        p[:, np.arange(len(labels)), labels] -= 1
        d_out = p * mask.T[:, :, None] / mask.sum()
        found["bias"] = d_out.sum((0, 1))
        for way in (0, 1):
            own = w[f"own{way}"]
            found[f"out{way}"] = np.einsum("tbh,tbc->hc", states[way], d_out, optimize=True)
            d_own, d_in, d_h = np.zeros_like(own), np.zeros_like(w[f"in{way}"]), np.zeros_like(states[way][0])
            for t, h, z, r, c, a in reversed(traces[way]):
                d_h = d_h + d_out[t] @ w[f"out{way}"].T
                d_c = d_h * z * (1 - c * c)
                # z is 0 beyond a word's end, which stops its gradient there.
                d_z, d_r = d_h * (c - h) * z * (1 - z), d_c * a * r * (1 - r)
                d_a = np.hstack([d_z, d_r, d_c * r])
                np.add.at(d_in, units[:, t], np.hstack([d_z, d_r, d_c]))
                d_own += h.T @ d_a
                d_h = d_h * (1 - z) + d_a @ own.T
            found[f"own{way}"], found[f"in{way}"] = d_own, d_in
        return found

    def train(
        self, units: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 240, batch: int = 384,
        rate: float = 0.02, seed: int = 4,
    ) -> None:
        """Adam steps on random batches of labelled units."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(units), batch)
            width = int(lengths[pick].max())
            slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(units[pick, :width], lengths[pick], labels[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= slow * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def _units(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of each unit, one row each, padded with 0."""
    at = starts[:, None] + np.arange(int(lengths.max(initial=1)))
    return np.where(at < (starts + lengths)[:, None], data[np.minimum(at, len(data) - 1)], 0)


def _parts(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into units: the word's index, start and length of each."""
    count = (ends - starts + UNIT - 1) // UNIT
    word = np.repeat(np.arange(len(starts)), count)
    at = starts[word] + UNIT * (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count))
    return word, at, np.minimum(ends[word] - at, UNIT)


def _word_sums(tagger: ByteTagger, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the sum of the distributions of its bytes."""
    word, at, lengths = _parts(starts, ends)
    total = np.zeros((len(starts), len(tagger.weights["bias"])), np.float32)
    order = np.argsort(lengths, kind="stable")
    for some in np.array_split(order, len(order) // 8192 + 1):
        if len(some):
            np.add.at(total, word[some], tagger.tag(_units(data, at[some], lengths[some]), lengths[some]).sum(0))
    return total


def _distinct_sums(
    tagger: ByteTagger, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """``_word_sums`` of distinct words in the order of their hashes, reading only new ones."""
    keys, sums = tagger.known
    at = np.searchsorted(keys, words)
    beyond = at == len(keys)
    new = np.flatnonzero(beyond | (keys[np.where(beyond, 0, at)] != words)) if len(keys) else np.arange(len(words))
    found = np.empty((len(words), sums.shape[1]), np.float32)
    old = np.ones(len(words), bool)
    old[new] = False
    found[old] = sums[at[old]]
    found[new] = _word_sums(tagger, data, starts[new], ends[new])
    if len(keys) + len(new) > KNOWN_WORDS:
        tagger.forget()
    else:
        tagger.known = np.insert(keys, at[new], words[new]), np.insert(sums, at[new], found[new], axis=0)
    return found


def _pooled(tagger: ByteTagger, texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sum of the distributions of all of its bytes."""

    def flush(group: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"\n".join(group), np.uint8)
        h, starts, ends = hash_window(data)
        distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
        sums = _distinct_sums(tagger, data, distinct, starts[first], ends[first])
        text = np.searchsorted(np.cumsum([len(g) + 1 for g in group]), starts, side="right")
        return np.stack([np.bincount(text, s[which], len(group)) for s in sums.T], axis=1)

    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) + 1 > WINDOW:
            yield from flush(group)
            group, size = [], 0
        if len(data) >= WINDOW:
            yield sum(flush([piece])[0] for piece in windows(data))
        else:
            group.append(data)
            size += len(data) + 1
    if group:
        yield from flush(group)


def fit_languages(
    documents: DataFrame, learn: Column, per_language: int = 400, pieces_each: int = 40
) -> tuple[list[str], ByteTagger | None]:
    """The languages and the network learned from labelled rows for which ``learn`` is true.

    At most about ``per_language`` documents of each language are read, and of
    each at most ``pieces_each`` pieces, spread evenly over the whole text. A piece is
    a word or, as in prediction, a stretch of a longer one.
    """
    labelled = documents.filter(learn).filter("lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").count().orderBy("lang").collect())
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(9), "doc_id"), 11) / F.lit(float(2**53))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for text in batch.column("text").to_pylist():
                words = [w.encode("utf-8", "surrogatepass") for w in text.split() if _LETTER.search(w)]
                pieces = [w[i : i + UNIT] for w in words for i in range(0, len(w), UNIT)]
                spread = np.unique(np.linspace(0, len(pieces) - 1, min(pieces_each, len(pieces))).astype(int))
                picked.append([pieces[i] for i in spread])
            yield pa.RecordBatch.from_arrays(
                [batch.column("at"), batch.column("lang"), pa.array(picked, pa.list_(pa.binary()))],
                names=["at", "lang", "words"],
            )

    rows = (
        labelled.withColumn("at", order).filter(F.col("at") < share).select("at", "lang", "text")
        .mapInArrow(run, "at double, lang string, words array<binary>").toArrow().sort_by("at")
    )
    languages = list(counts)
    pairs = [(w, languages.index(r["lang"])) for r in rows.select(["lang", "words"]).to_pylist() for w in r["words"]]
    if not pairs:
        return languages, None
    lengths = np.array([len(w) for w, _ in pairs])
    data = np.frombuffer(b"".join(w for w, _ in pairs), np.uint8)
    tagger = ByteTagger(len(languages))
    tagger.train(_units(data, np.cumsum(lengths) - lengths, lengths), lengths, np.array([y for _, y in pairs]))
    return languages, tagger


def identify_languages(documents: DataFrame, learn: Column) -> DataFrame:
    """Every row of ``documents`` with ``lang_pred`` and ``score`` (0 to 1), from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is nothing to learn from. Input columns with these
    two names are replaced.
    """
    languages, tagger = fit_languages(documents, learn)
    model = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        found = []
        for text, total in zip(texts, _pooled(model.value, texts) if model.value else texts):
            if model.value is None or not text or not _LETTER.search(text):
                found.append((UNDETERMINED, 0.0))
            else:
                best = int(total.argmax())
                found.append((languages[best], float(min(1.0, total[best] / total.sum()))))
        give_back_memory()
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    # Else a filter on the prediction would have every text read twice, by twice as many workers.
    once = predict.asNondeterministic()
    return (
        documents.drop("lang_pred", "score").withColumn("_found", once("text"))
        .select("*", "_found.lang_pred", "_found.score").drop("_found")
    )
