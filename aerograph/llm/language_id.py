"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads words as lower-cased UTF-8 bytes in both directions and gives
every position a probability per language.  A word pools its positions, a text
its words.  Since a word's probabilities don't depend on its neighbours, each
distinct word of a task is evaluated once, which covers every position of every
text at a fraction of the cost.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Texts the model learns from, over all languages in equal parts; a bound, not a minimum.
TRAINING_TEXTS = 1200
# Distinct words drawn from them per language.
TRAINING_WORDS = 6000
HIDDEN = 16
STEPS, BATCH, RATE = 400, 512, 0.01

# Longer runs of letters are read in parts of this many bytes.
MAX_WORD_BYTES = 48
MAX_KNOWN_WORDS = 500_000
BATCH_TEXTS = 1000

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[bytes]:
    """The text's runs of letters, lower-cased, as UTF-8 bytes."""
    found = [w.encode() for w in _LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]
    if any(len(w) > MAX_WORD_BYTES for w in found):
        found = [w[at : at + MAX_WORD_BYTES] for w in found for at in range(0, len(w), MAX_WORD_BYTES)]
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class _Direction:
    """One gated recurrent layer: update gate, reset gate, candidate state."""

    def __init__(self, random: np.random.Generator, hidden: int):
        scale = 1 / np.sqrt(hidden)
        self.weights = {
            "input": random.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
            "gates": random.normal(0, scale, (hidden, 2 * hidden)).astype(np.float32),
            "state": random.normal(0, scale, (hidden, hidden)).astype(np.float32),
        }
        self.hidden = hidden

    def forward(self, letters: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each position, (positions, words, hidden), and what ``backward`` needs."""
        n, w = self.hidden, self.weights
        state, states, tape = np.zeros((letters.shape[1], n), np.float32), [], []
        for row in letters:
            x = w["input"][row]
            gates = _sigmoid(x[:, : 2 * n] + state @ w["gates"])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + (reset * state) @ w["state"])
            tape.append((row, state, update, reset, new))
            state = state + update * (new - state)
            states.append(state)
        return np.stack(states), tape

    def backward(self, tape: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, by backpropagation through time."""
        n, w = self.hidden, self.weights
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        carried = np.zeros_like(errors[0])
        for (row, state, update, reset, new), error in zip(reversed(tape), errors[::-1]):
            error = error + carried
            d_new = error * update * (1 - new * new)
            d_past = d_new @ w["state"].T
            d_gates = np.concatenate(
                [error * (new - state) * update * (1 - update), d_past * state * reset * (1 - reset)], axis=1
            )
            grads["state"] += (reset * state).T @ d_new
            grads["gates"] += state.T @ d_gates
            np.add.at(grads["input"], row, np.concatenate([d_gates, d_new], axis=1))
            carried = error * (1 - update) + d_past * reset + d_gates @ w["gates"].T
        return grads


class ByteTagger:
    """Bidirectional network that gives each byte of a word a probability per language."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = _Direction(random, hidden), _Direction(random, hidden)
        self.top = {"output": random.normal(0, 0.3, (2 * hidden, len(languages))).astype(np.float32)}

    def _run(self, letters: np.ndarray) -> tuple:
        ahead, tape_a = self.ahead.forward(letters)
        back, tape_b = self.back.forward(letters[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        scores = both @ self.top["output"]
        chances = np.exp(scores - scores.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), both, tape_a, tape_b

    def positions(self, words: list[bytes]) -> np.ndarray:
        """(positions, words, languages) probabilities for words of one length."""
        return self._run(np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).T)[0]

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Per word, the log of its positions' mean probability for each language."""
        result = np.empty((len(words), len(self.languages)), np.float32)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for members in by_length.values():
            for at in range(0, len(members), 4096):
                part = members[at : at + 4096]
                result[part] = np.log(self.positions([words[i] for i in part]).mean(axis=0) + 1e-4)
        return result

    def train(self, examples: list[list[bytes]], steps: int = STEPS, batch: int = BATCH, seed: int = 0) -> None:
        """Fits the weights to ``examples``, the words of each language, every language weighing the same."""
        random = np.random.default_rng(seed)
        by_length = defaultdict(lambda: ([], []))
        for label, words in enumerate(examples):
            for word in words:
                by_length[len(word)][0].append(word)
                by_length[len(word)][1].append(label)
        lengths = sorted(by_length)
        share = np.array([len(by_length[n][0]) for n in lengths], float)
        balance = np.array([sum(map(len, examples)) / (len(examples) * len(words)) for words in examples])
        layers = [self.ahead.weights, self.back.weights, self.top]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in layer.items()} for layer in layers]
        for step in range(1, steps + 1):
            words, labels = by_length[random.choice(lengths, p=share / share.sum())]
            chosen = random.integers(0, len(words), batch)
            letters = np.frombuffer(b"".join(words[i] for i in chosen), np.uint8).reshape(batch, -1).T
            target = np.array(labels)[chosen]
            chances, both, tape_a, tape_b = self._run(letters)
            error = chances.copy()
            error[:, np.arange(batch), target] -= 1
            error *= (balance[target] / (batch * len(letters)))[None, :, None].astype(np.float32)
            down = error @ self.top["output"].T
            n = self.ahead.hidden
            grads = [
                self.ahead.backward(tape_a, down[:, :, :n]),
                self.back.backward(tape_b, down[::-1, :, n:]),
                {"output": np.tensordot(both, error, axes=([0, 1], [0, 1]))},
            ]
            rate = RATE * (1 - step / (steps + 1))
            for layer, moment, grad in zip(layers, moments, grads):
                for name, g in grad.items():
                    m, v = moment[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    layer[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> ByteTagger | None:
    """A model of the languages in ``docs``.

    At most about ``TRAINING_TEXTS`` texts, picked by a hash of the text, reach the
    driver as word counts.  None if no row has both a letter and a language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = TRAINING_TEXTS / len(sizes)
    picked = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, share / n)])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < picked[F.col("lang")] * (1 << 20))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    words = drawn.select("lang", F.explode(letters).alias("word")).where(F.octet_length("word") <= MAX_WORD_BYTES)
    counted = words.groupBy("lang", "word").count()
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = counted.withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= TRAINING_WORDS)
    first = ranked.orderBy(F.desc("count"), "word", "lang").collect()
    languages = sorted({row["lang"] for row in first})
    if not languages:
        return None
    # Frequent words recur, up to a point: they decide short texts.
    examples = [[r["word"].encode() for r in first if r["lang"] == name for _ in range(min(r["count"], 50))] for name in languages]
    model = ByteTagger(languages)
    model.train(examples)
    return model


def predict(docs: DataFrame, model: ByteTagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) per row; null texts and texts without a letter are ``und`` with score 0."""
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        evidence = np.empty((0, len(model.languages) if model else 0), np.float32)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(at, BATCH_TEXTS)
                texts = [Counter(words_of(t)) for t in batch.column(1).to_pylist()]
                if len(known) > MAX_KNOWN_WORDS:
                    known, evidence = {}, evidence[:0]
                new = list({w for words in texts for w in words if w not in known}) if model else []
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    evidence = np.concatenate([evidence, model.evidence(new)])
                names, scores = [], []
                for words in texts:
                    if not words or not model:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    total = np.array(list(words.values())) @ evidence[[known[w] for w in words]]
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["key", "lang_pred", "score"],
                )

    return chosen.mapInArrow(judge, f"key {chosen.schema['key'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter by id is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = lambda key: F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
    learnt = docs.select("text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = learn(learnt.where(~F.col("held_out")))
    found = predict(docs, model)
    return found.select(F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), "lang_pred", "score")
