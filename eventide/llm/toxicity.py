"""Score texts for toxicity with a small convolutional classifier.

Words are hashed together with their beginnings into an embedding table.  Filters of
several widths slide over the word vectors, their largest responses are pooled, and a
logistic layer turns these into a score.  The model learns from every labelled text: in each
round, tasks train it on their own part of the texts, and their changes are averaged.  Scores
never depend on a document's language; the threshold above which a document counts as toxic is
calibrated for each language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.similarity import bit_map, mark_in_bit_map
from eventide.session import configure, materialize, read_table

WORD = re.compile(r"\w+")
BUCKET_BITS, DIMS, WIDTHS, FILTERS = 16, 12, (1, 2, 3), 6
BUCKETS = 1 << BUCKET_BITS
#: Lengths of the beginnings of a word that are hashed, besides the whole word.
PREFIXES = (4, 5, 6)
LETTER_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, PREFIXES[-1], dtype=np.uint64) | np.uint64(1)
PAD = max(WIDTHS) - 1
#: Words whose responses are computed at a time.
CHUNK_CHARS = 1_000_000
#: Texts that one task trains on in a round, about, and how many of them it holds at a time.
TASK_TEXTS, HELD_TEXTS = 8_000, 2_000
#: Parts in which tasks send their changes, and steps in which thresholds are told apart.
PARTS, STEPS = 16, 10_000


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def buckets_of(words: list[str]) -> np.ndarray:
    """Hash buckets of each word: one for its beginning of each length in ``PREFIXES``, and one for
    the whole word."""
    letters = np.array(words, dtype=f"U{PREFIXES[-1]}").view(np.uint32).reshape(len(words), PREFIXES[-1]).astype(np.uint64)
    sums = np.cumsum(letters * LETTER_FACTORS, axis=1)[:, [n - 1 for n in PREFIXES]] + np.arange(len(PREFIXES), dtype=np.uint64)
    whole = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    sums = np.column_stack([sums, whole])
    return ((sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class Model:
    """Embeddings, one (width, filters, dims) array for each width, and the logistic layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        """Vectors of distinct words, given their buckets, and a last one of zeros for padding."""
        out = np.zeros((len(buckets) + 1, DIMS), np.float32)
        for column in buckets.T:
            out[:-1] += self.embedding[column]
        return out / np.float32(buckets.shape[1])

    def products(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The part that each word adds to a filter's response, for each place under the filter."""
        return [np.stack([row @ vectors.T for row in f]) for f in self.filters]

    def pool(self, ids: np.ndarray, products: list[np.ndarray]) -> np.ndarray:
        """Where each filter responds most over a padded text."""
        return np.concatenate([_slide(ids, f).argmax(axis=1) for f in products])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text, from 0 to 1."""
        pooled, at = np.empty((len(texts), len(self.bias)), np.float32), 0
        while at < len(texts):
            chunk, chars = [], 0
            while at + len(chunk) < len(texts) and (not chunk or chars < CHUNK_CHARS):
                chunk.append(split_words(texts[at + len(chunk)]))
                chars += len(texts[at + len(chunk) - 1] or "")
            known = {w: i for i, w in enumerate(set().union(*chunk))}
            products = self.products(self.vectors(buckets_of(list(known))))
            for k, words in enumerate(chunk):
                ids = _ids(words, known)
                pooled[at + k] = np.concatenate([_slide(ids, f).max(axis=1) for f in products])
            at += len(chunk)
        return self.chance(pooled)

    def chance(self, pooled: np.ndarray) -> np.ndarray:
        """Scores from the largest responses."""
        z = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))


def _slide(ids: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Responses of the filters of one width at each place of a padded text."""
    n = len(ids) - len(f) + 1
    z = f[0].take(ids[:n], axis=1)
    for k in range(1, len(f)):
        z += f[k].take(ids[k:k + n], axis=1)
    return z


def _ids(words: list[str], known: dict[str, int]) -> np.ndarray:
    ids = np.full(len(words) + 2 * PAD, len(known), np.int64)
    ids[PAD:PAD + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return ids


def codes_of(texts: list[str | None]) -> list[np.ndarray]:
    """The words of each text, each as one number that holds its buckets."""
    docs = [split_words(t) for t in texts]
    known = {w: i for i, w in enumerate(set().union(*docs))}
    places = np.arange(len(PREFIXES) + 1, dtype=np.uint64) * np.uint64(BUCKET_BITS)
    codes = (buckets_of(list(known)).astype(np.uint64) << places).sum(axis=1, dtype=np.uint64)
    return [codes[np.fromiter(map(known.__getitem__, words), np.int64, len(words))] for words in docs]


def _buckets_in(codes: np.ndarray) -> np.ndarray:
    places = np.arange(len(PREFIXES) + 1, dtype=np.uint64) * np.uint64(BUCKET_BITS)
    return (codes[:, None] >> places & np.uint64(BUCKETS - 1)).astype(np.int32)


def occurrences(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How many texts of each label have a word in each bucket; last, how many texts there are."""
    seen = np.zeros((2, BUCKETS + 1))
    for codes, label in zip(docs, labels):
        seen[label, np.unique(_buckets_in(codes))] += 1
        seen[label, -1] += 1
    return seen


class Trainer:
    """A model in training, with the sums of squares that set its step sizes.

    The first embedding dimension starts as how much more often a bucket occurs in toxic
    texts, so that pooling looks at telling words from the start.
    """

    def __init__(self, seen: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.n, seen = seen[:, -1], seen[:, :-1]
        odds = np.log((seen[1] + 0.5) / (self.n[1] + 1)) - np.log((seen[0] + 0.5) / (self.n[0] + 1))
        embedding = rng.normal(0, 0.05, (BUCKETS, DIMS)).astype(np.float32)
        embedding[:, 0] = np.where(seen.sum(axis=0) >= 5, odds, 0)
        filters = [rng.normal(0, 0.2, (w, FILTERS, DIMS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, :, 0] = np.abs(f[:, :, 0])
        size = len(WIDTHS) * FILTERS
        self.model = Model(embedding, filters, np.zeros(size, np.float32), np.full(size, 0.1, np.float32), -1.0)
        self.dense = [*filters, self.model.bias, self.model.weights]
        self.squares, self.row_squares = [np.full_like(a, 1e-6) for a in self.dense], np.full(BUCKETS, 1e-6, np.float32)
        self.offset_square = 1e-6

    def state(self) -> np.ndarray:
        """All that training changes."""
        arrays = [self.model.embedding, self.row_squares, *self.dense, *self.squares, np.array([self.model.offset, self.offset_square])]
        return np.concatenate([a.ravel() for a in arrays]).astype(np.float32)

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for a in [self.model.embedding, self.row_squares, *self.dense, *self.squares]:
            a[...] = state[at:at + a.size].reshape(a.shape)
            at += a.size
        self.model.offset, self.offset_square = map(float, state[at:])

    def learn(self, docs: list[np.ndarray], labels: np.ndarray, epoch: int, batch: int = 64) -> None:
        """Go over these texts once."""
        model, rate, rng = self.model, 0.1 / (1 + epoch), np.random.default_rng([epoch, len(docs)])
        # Both classes weigh the same together.
        y = labels.astype(np.float32)
        share = np.where(y == 1, 0.5 / max(1, self.n[1]), 0.5 / max(1, self.n[0])) * self.n.sum()
        for part in np.array_split(rng.permutation(len(docs)), -(-len(docs) // batch)):
            used, ids = np.unique(np.concatenate([docs[i] for i in part]), return_inverse=True)
            buckets = _buckets_in(used)
            vectors = model.vectors(buckets)
            products = model.products(vectors)
            ids = [np.pad(x, PAD, constant_values=len(used)) for x in np.split(ids, np.cumsum([len(docs[i]) for i in part])[:-1])]
            at = np.stack([model.pool(x, products) for x in ids])
            words = [[np.stack([x[row[k * FILTERS:(k + 1) * FILTERS] + j] for x, row in zip(ids, at)]) for j in range(w)] for k, w in enumerate(WIDTHS)]
            pooled = np.concatenate([sum(np.einsum("bfd,fd->bf", vectors[w], f[j]) for j, w in enumerate(ws)) for f, ws in zip(model.filters, words)], axis=1)
            g = ((model.chance(pooled) - y[part]) * share[part] / len(part)).astype(np.float32)
            down = g[:, None] * model.weights * (pooled + model.bias > 0)
            grads, word_grad = [], np.zeros_like(vectors)
            for k, (f, ws) in enumerate(zip(model.filters, words)):
                d = down[:, k * FILTERS:(k + 1) * FILTERS]
                grads.append(np.stack([np.einsum("bfd,bf->fd", vectors[w], d) for w in ws]))
                for j, w in enumerate(ws):
                    np.add.at(word_grad, w.ravel(), (d[:, :, None] * f[j]).reshape(-1, DIMS))
            grads += [down.sum(axis=0), g @ np.maximum(pooled + model.bias, 0)]
            for a, grad, s in zip(self.dense, grads, self.squares):
                s += grad * grad
                a -= rate * grad / np.sqrt(s)
            self.offset_square += float(g.sum()) ** 2
            model.offset -= rate * float(g.sum()) / self.offset_square ** 0.5
            touched = np.flatnonzero(np.abs(word_grad[:-1]).sum(axis=1))
            rows = buckets[touched].ravel()
            spread = np.repeat(word_grad[touched], buckets.shape[1], axis=0) / buckets.shape[1]
            np.add.at(self.row_squares, rows, (spread ** 2).mean(axis=1))
            np.add.at(model.embedding, rows, -rate * spread / np.sqrt(self.row_squares[rows])[:, None])


def epochs_for(texts: int) -> int:
    """How often to go over so many texts, 5 to 30 times: the fewer texts, the more."""
    return min(30, max(5, 15_000 // max(1, texts)))


def train(texts: list[str | None], labels: list[int], epochs: int | None = None) -> Model:
    """Fit a model to a few labelled texts at hand."""
    labels, docs = np.asarray(labels, dtype=int), codes_of(texts)
    trainer = Trainer(occurrences(docs, labels))
    for epoch in range((epochs or epochs_for(len(texts))) if len(texts) else 0):
        trainer.learn(docs, labels, epoch)
    return trainer.model


def _summed(rows: DataFrame, work: Callable[[Iterator[tuple[list, np.ndarray]]], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum over all tasks of the array that ``work`` makes from a task's texts and labels, and
    in how many tasks each number wasn't 0."""

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray]]:
        for frame in frames:
            for at in range(0, len(frame), HELD_TEXTS):
                part = frame.iloc[at:at + HELD_TEXTS]
                yield [np.frombuffer(codes, np.uint64) for codes in part["_words"]], part["_label"].to_numpy()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = np.array_split(work(held(frames)).astype(np.float32), PARTS)
        yield pd.DataFrame({"part": range(PARTS), "numbers": [p.tobytes() for p in parts]})

    def add(of_part: pd.DataFrame) -> pd.DataFrame:
        total, changed = 0, 0
        for numbers in of_part["numbers"]:
            numbers = np.frombuffer(numbers, np.float32).astype(np.float64)
            total, changed = total + numbers, changed + (numbers != 0)
        return pd.DataFrame({"part": of_part["part"].iloc[:1], "total": [total.tobytes()], "changed": [changed.astype(np.float64).tobytes()]})

    sums = rows.select("_words", "_label").mapInPandas(run, "part int, numbers binary").groupBy("part").applyInPandas(add, "part int, total binary, changed binary")
    sums = sorted(sums.collect(), key=lambda r: r["part"])
    return tuple(np.concatenate([np.frombuffer(r[c], np.float64) for r in sums]) for c in ("total", "changed"))


def train_on(rows: DataFrame, texts: int) -> Model:
    """Fit a model to all ``rows`` (``_words, _label``), of which there are about ``texts``."""
    rows = rows.coalesce(-(-max(1, texts) // TASK_TEXTS))
    count = lambda parts: sum((occurrences(*p) for p in parts), np.zeros((2, BUCKETS + 1))).ravel()
    seen = _summed(rows, count)[0].reshape(2, -1) if texts else np.zeros((2, BUCKETS + 1))
    trainer = Trainer(seen)
    for epoch in range(epochs_for(texts) if texts else 0):
        before = trainer.state()

        def changes(parts: Iterator[tuple[list, np.ndarray]], before: np.ndarray = before, n: np.ndarray = seen[:, -1:], epoch: int = epoch) -> np.ndarray:
            own = Trainer(np.hstack([np.zeros((2, BUCKETS)), n]))
            own.restore(before)
            for part in parts:
                own.learn(*part, epoch)
            return own.state() - before

        # A number is averaged over the tasks that changed it, so that rare words learn as fast.
        total, changed = _summed(rows, changes)
        trainer.restore(before + total / np.maximum(1, changed))
    return trainer.model


def calibrate(steps: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The threshold with the best F1; of equally good ones, the nearest to 0.5.

    At each of the ascending ``steps`` begin scores of so many ``texts``, ``toxic`` ones among them.
    """
    cuts = np.unique(np.concatenate([[0.5], (steps[1:] + steps[:-1] + 1 / STEPS) / 2]))
    at = len(steps) - np.searchsorted(steps, cuts)
    hit, said = (np.concatenate([[0], np.cumsum(n[::-1])])[at] for n in (toxic, texts))
    f1 = 2 * hit / np.maximum(1, said + toxic.sum())
    best = cuts[f1 == f1.max()]
    return float(best[np.abs(best - 0.5).argmin()])


def _threshold(steps: pd.DataFrame) -> pd.DataFrame:
    """The threshold of one language, if it has enough texts."""
    steps = steps.sort_values("step")
    toxic, texts = steps["toxic"].to_numpy(), steps["texts"].to_numpy()
    enough = min(toxic.sum(), (texts - toxic).sum()) >= 20
    return pd.DataFrame({"lang": steps["lang"].iloc[:1], "threshold": [calibrate(steps["step"].to_numpy() / STEPS, toxic, texts)]})[:int(enough)]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", lang_col: str = "lang") -> tuple[Model, dict[str, float]]:
    """A model and the threshold of each language, from all labelled documents.

    A fifth, chosen by a hash of the id, is kept from training and sets the thresholds of languages
    with at least 20 toxic and 20 other texts there.  Rows without a label, and labels without a
    document, are left out; of documents with the same id, one is taken.
    """
    labels = materialize(labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label")), "labelled_ids")
    # A bit map of fixed size keeps the other texts from being shuffled.
    labelled = mark_in_bit_map(docs, id_col, bit_map(labels, "_id"), "_marked").where("_marked").join(labels, F.col(id_col) == F.col("_id"))
    rows = labelled.groupBy("_id", "_label").agg(F.min(F.struct(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))).alias("_doc"))
    words = F.pandas_udf(lambda texts: pd.Series([codes.tobytes() for at in range(0, len(texts), HELD_TEXTS) for codes in codes_of(texts[at:at + HELD_TEXTS].tolist())], dtype=object), "binary")
    rows = rows.select("_label", "_doc.*", (F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(5)) == 0).alias("_held"))
    # Words are split and hashed once, not in every round; of texts that are held out, the text is kept.
    rows = materialize(rows.withColumns({"_words": F.when(~F.col("_held"), words("_text")), "_text": F.when(F.col("_held"), F.col("_text"))}), "labelled_texts")
    learned = rows.where("NOT _held")
    model = train_on(learned, learned.count())
    step = F.floor(toxicity_score(F.col("_text"), model) * STEPS).alias("step")
    steps = rows.where("_held AND _lang IS NOT NULL").select(F.col("_lang").alias("lang"), "_label", step) \
        .groupBy("lang", "step").agg(F.sum("_label").alias("toxic"), F.count("*").alias("texts"))
    thresholds = steps.groupBy("lang").applyInPandas(_threshold, "lang string, threshold double")
    return model, {r["lang"]: r["threshold"] for r in thresholds.collect()}


def toxicity_score(text: Column, model: Model) -> Column:
    """The score of a text column.  Null is scored as an empty text."""
    return F.pandas_udf(lambda texts: pd.Series(model.score(texts.tolist())), "double")(text)


def is_toxic(score: Column, lang: Column, thresholds: dict[str, float]) -> Column:
    """Whether a score reaches its language's threshold; 0.5 for a language without one."""
    limit = F.lit(0.5)
    for name, value in thresholds.items():
        limit = F.when(lang == name, value).otherwise(limit)
    return score >= limit


def training_labels(labels: DataFrame) -> DataFrame:
    """The labelled ids that a model may learn from; every fifth by checksum is held out."""
    return labels.where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labels that aren't held out."""
    configure(spark)
    docs = read_table(spark, data_dir, "documents")
    model, thresholds = fit(docs, training_labels(read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", "lang", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), is_toxic(F.col("score"), F.col("lang"), thresholds).alias("toxic_for_language"))
