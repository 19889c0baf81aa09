"""Toxicity scores from subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams and of the
word itself, a text is the average of its words, and a linear softmax turns
that into the probability of the toxic class.  Embeddings and softmax are
trained together.  A misspelt or inflected word that training never saw
shares n-grams with words it saw, and so gets a similar vector.

The model is linear in its words, so a text is scored as the average of one
number per word, and every distinct word is scored once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import keeps_columns, releases_memory, text_chunks
from tripflow.llm.words import Words, words_of

BUCKETS = 2**18
DIMENSIONS = 8
NGRAMS = (3, 4, 5)
#: Labelled texts that a model is fitted on at most, half of each class where there are enough.
TRAINING_TEXTS = 6000
STEPS = 60
DECAY = 1e-5
#: Words of fewer training texts don't shape the embeddings; they would only be learnt by heart.
LEAST_TEXTS = 5
#: Neutral words that join every average, so that one odd word doesn't decide about a short text.
NEUTRAL_WORDS = 20
#: A worker forgets its scored words when it holds this many.
MEMO_WORDS = 400_000


class Vocabulary(NamedTuple):
    """The distinct words of some texts, and each text with each word that it holds, once."""

    keys: np.ndarray
    first: np.ndarray
    words: Words
    text: np.ndarray
    word: np.ndarray

    def spelled(self, which) -> list[str]:
        raw, at = self.words.raw, self.first[which]
        return [raw[a:b].decode() for a, b in zip(self.words.start[at].tolist(), self.words.end[at].tolist())]


def vocabulary_of(texts: list[str]) -> Vocabulary:
    words = words_of(texts)
    keys, first, inverse = np.unique(words.key, return_index=True, return_inverse=True)
    text, word = np.divmod(np.unique(words.text * len(keys) + inverse), max(len(keys), 1))
    return Vocabulary(keys, first, words, text, word)


def subwords(words: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of ``<word>`` and of the word itself, and the word it belongs to."""
    joined = "".join([f"<{w}>" for w in words])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    mix = np.uint64(0x9E3779B97F4A7C15)
    found, owners = [], []
    key = points * mix
    for n in range(2, max(NGRAMS) + 1):
        if len(points) < n:
            break
        key = (key[:len(points) - n + 1] ^ (key[:len(points) - n + 1] >> np.uint64(29))) * mix + points[n - 1:]
        if n in NGRAMS:
            whole = np.arange(len(key)) + n <= ends[owner[:len(key)]]
            found.append(key[whole])
            owners.append(owner[:len(key)][whole])
    marks = (points + np.uint64(7)) * mix
    marks ^= marks >> np.uint64(31)
    place = (np.arange(len(points)) - np.repeat(ends - lengths, lengths)).astype(np.uint64)
    found.append(np.add.reduceat(marks * (2 * place + np.uint64(1)), ends - lengths) if len(words) else np.zeros(0, np.uint64))
    owners.append(np.arange(len(words)))
    keys = np.concatenate(found)
    keys = (keys ^ (keys >> np.uint64(32))) * mix
    return (keys >> np.uint64(40)).astype(np.int64) % buckets, np.concatenate(owners)


def fit(texts: list[str], toxic: list[int], toxic_share: float = 0.3, steps: int = STEPS, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; returns a number per subword bucket and a bias.

    The number is the embedding times the difference of the two softmax
    weights, which is all that a score needs.  Without both classes every
    text gets the share of the class that is there.
    """
    labels = np.array(toxic, float)
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(BUCKETS, np.float32), float(np.where(labels.sum() > 0, 5.0, -5.0))
    spelling: dict[int, str] = {}
    pairs = []
    for start, end in text_chunks(texts):
        held = vocabulary_of(texts[start:end])
        spelling.update(zip(held.keys.tolist(), held.spelled(slice(None))))
        pairs.append((held.text + start, held.keys[held.word]))
    text = np.concatenate([p[0] for p in pairs])
    keys, word = np.unique(np.concatenate([p[1] for p in pairs]), return_inverse=True)
    total = np.bincount(text, minlength=len(texts)) + NEUTRAL_WORDS
    common = np.bincount(word, minlength=len(keys)) >= LEAST_TEXTS
    if not common.any():
        common[:] = True
    shared = common[word]
    text, word = text[shared], (np.cumsum(common) - 1)[word[shared]]
    share = 1 / total[text]
    buckets, owner = subwords([spelling[k] for k in keys[common].tolist()])
    used, buckets = np.unique(buckets, return_inverse=True)
    order = np.argsort(owner, kind="stable")
    buckets, owner = buckets[order], owner[order]
    per_word = np.bincount(owner, minlength=int(common.sum()))
    weight = np.where(labels > 0, toxic_share / labels.sum(), (1 - toxic_share) / (1 - labels).sum())

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, len(used)))
    weights, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    parameters = [vectors, weights, bias]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    sharpness = 30.0  # a few toxic words in a hundred have to turn the average
    for step in range(1, steps + 1):
        word_vectors = np.stack([np.bincount(owner, v[buckets], len(per_word)) for v in vectors]) / per_word
        averages = np.stack([np.bincount(text, v[word] * share, len(texts)) for v in word_vectors]) * sharpness
        scores = averages.T @ weights + bias
        scores -= scores.max(axis=1, keepdims=True)
        odds = np.exp(scores)
        odds /= odds.sum(axis=1, keepdims=True)
        error = (odds - np.stack([1 - labels, labels], axis=1)) * weight[:, None]
        to_texts = (weights @ error.T) * sharpness
        to_words = np.stack([np.bincount(word, g[text] * share, len(per_word)) for g in to_texts]) / per_word
        gradients = [np.stack([np.bincount(buckets, g[owner], len(used)) for g in to_words]) + DECAY * vectors,
                     averages @ error + 1e-4 * weights, error.sum(axis=0)]
        for p, g, (m, v) in zip(parameters, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    numbers = np.zeros(BUCKETS, np.float32)
    numbers[used] = sharpness * (vectors.T @ (weights[:, 1] - weights[:, 0]))
    return numbers, float(bias[1] - bias[0])


class Scorer:
    """Scores texts with the numbers of a fitted model, each distinct word once."""

    def __init__(self, numbers: np.ndarray, bias: float):
        self.numbers, self.bias = numbers, bias
        self.memo: dict[str, float] = {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic class for each text; one without words has that of the bias."""
        held = vocabulary_of(texts)
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        known, keys = self.memo, held.keys.tolist()
        if missing := [i for i, key in enumerate(keys) if key not in known]:
            buckets, owner = subwords(held.spelled(missing))
            sums = np.bincount(owner, self.numbers[buckets], len(missing)) / np.bincount(owner, minlength=len(missing))
            known.update(zip([keys[i] for i in missing], sums.tolist()))
        per_word = np.fromiter(map(known.__getitem__, keys), float, len(keys))
        total = np.bincount(held.text, minlength=len(texts)) + NEUTRAL_WORDS
        score = np.bincount(held.text, per_word[held.word], len(texts)) / total + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> tuple[list[str], list[int]]:
    """At most ``most`` labelled texts, half of each class where there are enough.

    The draw follows a hash of the document's id, so it is the same however
    the tables are split.  ``labels`` has doc_id and toxic; rows without
    either, and conflicting labels of one document, don't count.
    """
    toxic = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").drop("_most"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    drawn = [toxic.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(n) for kind, n in ((1, most // 2), (0, most - most // 2))]
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(drawn[0].union(drawn[1]), "doc_id").dropDuplicates(["doc_id"]).orderBy(order).collect())
    return [r["text"] for r in rows], [int(r["toxic"]) for r in rows]


@keeps_columns("text", adds=["toxicity"])
def score_texts(docs: DataFrame, texts: list[str], toxic: list[int]) -> DataFrame:
    """Fit a model on labelled texts and add ``toxicity``, a probability, to every document.

    Keeps all columns of ``docs``; an earlier ``toxicity`` is replaced.  A
    null or empty text, or one without letters and digits, gets the
    probability of a text that says nothing.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, toxic))

    @releases_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model.value)
        for batch in batches:
            held = [t or "" for t in batch.column("text").to_pylist()]
            found = [scorer(held[a:b]) for a, b in text_chunks(held)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], names=[*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, toxicity double")
