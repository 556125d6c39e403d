"""How likely texts are under a log-bilinear language model trained on the corpus itself.

The model predicts each word's class from that of the word before. A frequent word is a class of its own;
all others share classes by their last letters, and within a class are as likely as they are frequent. So
the model stays small while every word of the corpus counts.

A class has a vector as context and one as prediction, and their product plus a bias scores a pair. They
are trained by noise-contrastive estimation: pairs seen in the corpus are told from pairs with a random
second class. Both expectations are taken over all pairs at once, from their counts in the whole training
text, so nothing is sampled. One matrix product then gives every pair's normalised probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import Batches, documents, map_batches, map_rows, stored
from jsonflow.llm.words import WordHasher

#: The hash that stands for the end of a text, which counts as a token and comes before the first word.
END = 1
#: Words with a class of their own, and classes of all other words.
OWN_CLASSES, SHARED_CLASSES = 1024, 512
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Words whose counts every worker gets; the others' are joined.
SENT_WORDS = 65_536
#: Texts whose words are handled together.
TEXTS_AT_ONCE = 256


def shared_class(endings: np.ndarray) -> np.ndarray:
    """The class of words with these endings, unless they have their own."""
    return OWN_CLASSES + (endings * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - SHARED_CLASSES.bit_length())).astype("int64")


def tokens(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of the tokens of several texts in a row, and each text's number of tokens."""
    found = [hasher.with_endings(text) for text in texts]
    hashes = np.concatenate([part for words, _ in found for part in (words, [np.uint64(END)])]).view("int64")
    endings = np.concatenate([part for _, ends in found for part in (ends, [np.uint16(0)])]).astype("uint64")
    return hashes, endings, np.array([len(words) + 1 for words, _ in found])


class LogBilinearModel:
    """Vectors of classes, trained on ``pairs``: how often each class (column) follows each other (row)."""

    def __init__(self, pairs: np.ndarray, dimensions: int = 32, noise: float = 10.0, steps: int = 120, rate: float = 0.05):
        classes = len(pairs)
        share = (pairs.sum(0) + 1) / (pairs.sum() + classes)
        seen = (pairs / max(pairs.sum(), 1)).astype("float32")
        contrast = (noise * seen.sum(1, keepdims=True) * share).astype("float32")
        expected = np.log(noise * share).astype("float32")
        rng = np.random.default_rng(0)
        self.contexts, self.words = (rng.normal(0, 0.1, (classes, dimensions)).astype("float32") for _ in range(2))
        self.bias = np.log(share).astype("float32")
        values = [self.contexts, self.words, self.bias]
        means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, steps + 1):
            real = 1 / (1 + np.exp(expected - self.scores()))
            slope = seen - (seen + contrast) * real
            for value, gradient, mean, square in zip(values, (slope @ self.words, slope.T @ self.contexts, slope.sum(0)), means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                value += rate * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)

    def scores(self) -> np.ndarray:
        return self.contexts @ self.words.T + self.bias

    def log_probabilities(self) -> np.ndarray:
        """Base-10 logarithms of each class's probability (column) after each other (row)."""
        scores = self.scores()
        scores -= scores.max(1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.float32(np.log(10))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``n`` and ``class`` (the shared one) of every distinct token of ``texts``."""

    def count(batches: Batches):
        hasher = WordHasher()
        for batch in batches:
            values = batch.column("text").to_pylist()
            for at in range(0, len(values), 16 * TEXTS_AT_ONCE):
                hashes, endings, _ = tokens(hasher, values[at : at + 16 * TEXTS_AT_ONCE])
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield from zip(words.tolist(), n.tolist(), shared_class(endings[first]).tolist())

    found = map_rows(texts.select("text"), count, "word long, n long, class int", 100_000)
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.first("class").alias("class"))


def language_scores(texts: DataFrame, learn_from: Column) -> DataFrame:
    """Each text's log-probability under a model of the texts for which ``learn_from`` is true.

    Tokens are words between white space, with A-Z as a-z, and one end. Returned are ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training tokens), ``base_score`` and
    ``score``. Both scores are sums of base-10 logarithms over the text's tokens: the first of plain word
    frequencies, each plus one, the second of the model's probabilities. Longer texts score lower; divide by
    ``n_tokens`` to compare texts.

    Null and empty texts consist of their end. Repeated rows are scored each, and count each in training;
    rows without an id as well. With nothing to learn from, every class is equally likely. Memory follows
    a few hundred texts at a time.
    """
    spark = texts.sparkSession
    rows = texts.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    counts = stored(word_counts(rows.where("learnt")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    most = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    words, times, classes = (most[name].to_numpy() for name in ("word", "n", "class"))
    own = words[:OWN_CLASSES]
    weights = np.ones(CLASSES)
    for shared, weight in counts.where(~F.col("word").isin(own.tolist())).groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        weights[shared] += weight
    classes = np.concatenate([np.arange(len(own)), classes[len(own) :]]).astype("int64")
    first = int(classes[words == END][0]) if END in words else OWN_CLASSES
    order = np.argsort(words)
    sent = spark.sparkContext.broadcast((words[order], times[order], classes[order]))

    def look_up(batch: pa.RecordBatch) -> dict:
        words, n, classes = sent.value
        hasher, values = WordHasher(), batch.column("text").to_pylist()
        out = {name: [] for name in ("n_tokens", "n_sent", "logs", "classes", "rare", "times")}
        for at in range(0, len(values), TEXTS_AT_ONCE):
            hashes, endings, lengths = tokens(hasher, values[at : at + TEXTS_AT_ONCE])
            place = np.searchsorted(words, hashes).clip(max=max(len(words) - 1, 0))
            known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
            found, logs = shared_class(endings), np.zeros(len(hashes))
            found[known], logs[known] = classes[place[known]], np.log10(n[place[known]] + 1)
            starts = np.cumsum(lengths) - lengths
            out["n_tokens"].append(lengths)
            out["n_sent"].append(np.add.reduceat(known.astype("int64"), starts))
            # A word with its own class is certain once the class is known.
            out["logs"].append(np.stack([np.add.reduceat(logs, starts), np.add.reduceat(np.where(found < OWN_CLASSES, 0, logs), starts)], 1))
            for start, length in zip(starts, lengths):
                part = slice(start, start + length)
                rare, times = np.unique(hashes[part][~known[part]], return_counts=True)
                out["classes"].append(found[part].astype("<u2").tobytes())
                out["rare"].append(rare)
                out["times"].append(times)
        logs = np.concatenate(out["logs"])
        return {
            **{name: batch.column(name) for name in ("row", "doc_id", "learnt")},
            **{name: np.concatenate(out[name]) for name in ("n_tokens", "n_sent")},
            "base_logs": logs[:, 0],
            "class_logs": logs[:, 1],
            **{name: out[name] for name in ("classes", "rare", "times")},
        }

    looked_up = "row long, doc_id long, learnt boolean, n_tokens long, n_sent long, base_logs double, class_logs double, classes binary, rare array<long>, times array<long>"
    read = stored(map_batches(rows.withColumn("row", F.monotonically_increasing_id()), look_up, looked_up), "scored-words")

    def pair_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Previous class * CLASSES + class of all tokens of several texts, and where each text starts."""
        found = np.frombuffer(b"".join(texts), "<u2").astype("int64")
        starts = np.cumsum([0, *(len(t) // 2 for t in texts[:-1])])
        before = np.roll(found, 1)
        before[starts] = first
        return before * CLASSES + found, starts

    def count_pairs(batches: Batches):
        n = np.zeros(CLASSES * CLASSES, "int64")
        for batch in batches:
            values = batch.column("classes").to_pylist()
            for at in range(0, len(values), TEXTS_AT_ONCE):
                np.add.at(n, pair_codes(values[at : at + TEXTS_AT_ONCE])[0], 1)
        pairs = np.flatnonzero(n)
        return zip(pairs.tolist(), n[pairs].tolist())

    pairs = map_rows(read.where("learnt").select("classes"), count_pairs, "pair int, n long", 100_000).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(CLASSES * CLASSES)
    matrix[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    table = spark.sparkContext.broadcast((LogBilinearModel(matrix.reshape(CLASSES, CLASSES)).log_probabilities().ravel(), np.log10(weights)))

    def score(batch: pa.RecordBatch) -> dict:
        log_probabilities, log_weights = table.value
        values, scores = batch.column("classes").to_pylist(), []
        for at in range(0, len(values), TEXTS_AT_ONCE):
            codes, starts = pair_codes(values[at : at + TEXTS_AT_ONCE])
            scores.append(np.add.reduceat(log_probabilities[codes].astype("float64") - log_weights[codes % CLASSES], starts))
        return {**{name: batch.column(name) for name in batch.schema.names if name != "classes"}, "model": np.concatenate(scores)}

    kept = ["row", "doc_id", "n_tokens", "n_sent", "base_logs", "class_logs"]
    scored = map_batches(read.select(*kept, "classes"), score, "row long, doc_id long, n_tokens long, n_sent long, base_logs double, class_logs double, model double")
    rare = read.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    rare = rare.join(counts.select(F.col("word").alias("rare"), "n"), "rare").groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    n_rare, rare_logs = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_sent") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_logs") + rare_logs - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("class_logs") + rare_logs + F.col("model")).alias("score"),
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, to find texts that don't read like the rest of the corpus.

    Documents whose id's CRC-32 leaves remainder 2 by 7 are held out from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_scores(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
