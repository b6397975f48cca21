"""Language of documents, by a recurrent network over bytes.

Two gated recurrent layers read each word's bytes, one forwards and one
backwards. At every byte their states give a probability for each language; a
document's probabilities are the mean over all its bytes. The network is trained
here by backpropagation through time. Since a word is always read from the same
state, workers remember its result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.samples import held_out, labelled_sample
from casewise.sources.tables import read_table

UNDETERMINED = "und"
# Documents of each language that the network may learn from.
SAMPLE_DOCUMENTS = 400
HIDDEN = 16
STEPS = 300
BATCH = 256
# Longer words are read in pieces of this many bytes.
PIECE = 24
REMEMBERED_WORDS = 400_000

LETTER = regex.compile(r"\p{L}")
# Everything in ASCII but letters separates words; capitals become small.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def byte_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by (position, word), one space on either side, and which positions hold a byte of the word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max()) + 2
    table = np.frombuffer(b"".join(b" " + w.ljust(width - 1) for w in words), np.uint8).reshape(len(words), width)
    places = np.arange(width)[:, None]
    return table.T, (places > 0) & (places <= lengths)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Bidirectional gated recurrent network that labels every byte with a language."""

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 0):
        self.labels, self.hidden = labels, hidden
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.weights = {"out": normal(2 * hidden, len(labels), scale=0.2), "out_bias": np.zeros(len(labels), np.float32)}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = normal(256, 3 * hidden, scale=0.3)
            self.weights[f"{way}_gates"] = normal(hidden, 2 * hidden, scale=0.25)
            self.weights[f"{way}_new"] = normal(hidden, hidden, scale=0.25)

    def _read(self, way: str, table: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States after each position, and what the gradient needs of each step."""
        n, entry = self.hidden, self.weights[f"{way}_in"]
        gates, new = self.weights[f"{way}_gates"], self.weights[f"{way}_new"]
        state = np.zeros((table.shape[1], n), np.float32)
        states, steps = np.empty((*table.shape, n), np.float32), []
        for t in range(len(table)) if way == "forth" else range(len(table) - 1, -1, -1):
            given = entry[table[t]]
            both = _sigmoid(given[:, :2 * n] + state @ gates)
            keep, reset = both[:, :n], both[:, n:]
            candidate = np.tanh(given[:, 2 * n:] + (reset * state) @ new)
            steps.append((t, state, keep, reset, candidate))
            state = keep * state + (1 - keep) * candidate
            states[t] = state
        return states, steps

    def probabilities(self, table: np.ndarray) -> np.ndarray:
        """Language probabilities by (position, word, language)."""
        states = np.concatenate([self._read("forth", table)[0], self._read("back", table)[0]], axis=2)
        scores = states @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, table: np.ndarray, used: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the used positions."""
        n, grads = self.hidden, {k: np.zeros_like(v) for k, v in self.weights.items()}
        runs = {way: self._read(way, table) for way in ("forth", "back")}
        states = np.concatenate([runs["forth"][0], runs["back"][0]], axis=2)
        scores = states @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(len(target)), target] -= 1
        error *= (used / used.sum())[:, :, None].astype(np.float32)
        grads["out"] = np.einsum("twh,twl->hl", states, error, optimize=True)
        grads["out_bias"] = error.sum(axis=(0, 1))
        back = error @ self.weights["out"].T
        one_hot = (table[:, :, None] == np.arange(256)).astype(np.float32)
        for i, way in enumerate(("forth", "back")):
            gates, new = self.weights[f"{way}_gates"], self.weights[f"{way}_new"]
            carried = np.zeros((table.shape[1], n), np.float32)
            for t, state, keep, reset, candidate in reversed(runs[way][1]):
                total = carried + back[t, :, i * n:(i + 1) * n]
                d_candidate = total * (1 - keep) * (1 - candidate ** 2)
                d_reset_state = d_candidate @ new.T
                d_gates = np.concatenate([total * (state - candidate) * keep * (1 - keep),
                                          d_reset_state * state * reset * (1 - reset)], axis=1)
                carried = total * keep + d_reset_state * reset + d_gates @ gates.T
                grads[f"{way}_gates"] += state.T @ d_gates
                grads[f"{way}_new"] += (reset * state).T @ d_candidate
                grads[f"{way}_in"] += one_hot[t].T @ np.concatenate([d_gates, d_candidate], axis=1)
        return grads

    def train(self, words: list[list[bytes]], steps: int = STEPS, batch: int = BATCH, seed: int = 1,
              rate: float = 0.01) -> None:
        """Fit to the words of each language, drawn as often as they occur (Adam)."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            target = draw.integers(0, len(words), batch)
            chosen = [words[i][draw.integers(0, len(words[i]))][:PIECE] for i in target]
            grads = self.gradients(*_padded(chosen), target)
            now = rate * (1 - step / (steps + 1))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= now * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the language probabilities summed over its bytes."""
        pieces = [(i, w[at:at + PIECE]) for i, w in enumerate(words) for at in range(0, len(w), PIECE)]
        pieces.sort(key=lambda p: len(p[1]))
        sums = np.zeros((len(words), len(self.labels)))
        for at in range(0, len(pieces), 2048):
            some = pieces[at:at + 2048]
            table, used = _padded([p for _, p in some])
            np.add.at(sums, [i for i, _ in some], (self.probabilities(table) * used[:, :, None]).sum(axis=0))
        return sums


def train_network(docs: DataFrame, text: str = "text", lang: str = "lang",
                  sample: int = SAMPLE_DOCUMENTS, key: str = "doc_id") -> ByteNetwork | None:
    """Train on a bounded sample of the labelled documents; None if there are none."""
    words: dict[str, list[bytes]] = {}
    for label, value in labelled_sample(docs, lang, text, sample, key):
        words.setdefault(label, []).extend(byte_words(value))
    words = {k: v for k, v in sorted(words.items()) if v}
    if not words:
        return None
    network = ByteNetwork(list(words))
    network.train(list(words.values()))
    return network


class _Reader:
    """A worker's network with the words it has read: the row of each in ``sums``."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.sums = np.empty((REMEMBERED_WORDS, len(self.network.labels)))

    def _read(self, words: list[bytes]) -> np.ndarray:
        """Sums of probabilities over all bytes of the words."""
        new = list({w for w in words if w not in self.rows})
        if len(self.rows) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(set(words))
        if len(new) > REMEMBERED_WORDS:
            half = len(words) // 2
            return self._read(words[:half]) + self._read(words[half:])
        if new:
            at = len(self.rows)
            self.sums[at:at + len(new)] = self.network.word_sums(new)
            self.rows.update(zip(new, range(at, at + len(new))))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return self.sums[rows].sum(axis=0)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split = [byte_words(t) if t and LETTER.search(t) else [] for t in texts]
        self._read([w for words in split for w in words])  # new words of many texts are read together
        results = []
        for words in split:
            pooled = self._read(words)
            total = pooled.sum()
            best = int(pooled.argmax())
            results.append((self.network.labels[best], float(min(1.0, pooled[best] / total))) if words
                           else (UNDETERMINED, 0.0))
        return results


def identify_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add the predicted language of each whole text.

    Returns ``doc`` (all input columns, as a struct), ``lang_pred`` and
    ``score``, the language's mean probability over the text's bytes. A null
    text, one without letters, and any text without a trained network are
    undetermined, with score 0. Only the text is read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)
    readers: list[_Reader] = []  # one for each worker process

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if sent.value is None:
            rows = [(UNDETERMINED, 0.0)] * len(texts)
        else:
            if not readers:
                readers.append(_Reader(sent.value))
            rows = [r for at in range(0, len(texts), 256) for r in readers[0].predict(texts[at:at + 256].tolist())]
        return pd.DataFrame(rows, columns=["lang", "score"])

    return (docs.select(F.struct("*").alias("doc"), predicted(F.col(text)).alias("p"))
            .select("doc", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the network learns from documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = train_network(docs.where(~held_out("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), network)
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
