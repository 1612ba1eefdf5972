"""Toxicity scores from boosted trees over lexicon, form and address features."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import saved, shuffled_order
from churnwatch.llm.tokens import Remembered

#: Insults that are known before any label is read.
INSULTS = "asshole bastard bitch clown disgusting dumb fool idiot imbecile loser moron pathetic scum stupid trash worthless".split()

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes tú ti vosotros".split())

#: Signs written in place of letters.
_DISGUISES = str.maketrans("013457@$!|+", "oieastasiit")

#: Words on each side of an insult in which a second person counts as near.
NEAR = 5

FEATURES = ("lexicon_density", "lexicon_sum", "lexicon_most", "lexicon_hits", "near_second_person",
            "second_person_density", "capitals", "exclamations", "punctuation", "disguised_density", "disguised_hits")

_UPPER = bytes(range(65, 91))
_MARKS = b".,;:!?*#\"'()-"


def terms(word: str) -> list[str]:
    """A word and its beginnings, which stand for its inflected forms."""
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)]


def _plain(word: bytes) -> tuple[str, bool]:
    """A word in lower case without signs around it, and whether signs stood for letters in it."""
    text = word.decode().lower().strip(".,;:!?*#\"'()-«»¡¿…")
    if text.isalpha() or not any(c.isalpha() for c in text):
        return text, False
    return "".join(c for c in text.translate(_DISGUISES) if c.isalpha()), True


def _features(weights: dict[str, float]):
    def describe(word: bytes) -> tuple[float, bool, bool] | None:
        plain, disguised = _plain(word)
        weight = max((weights.get(t, 0.0) for t in terms(plain)), default=0.0)
        second = plain in SECOND_PERSON
        return (weight, second, disguised) if weight or second or disguised else None

    known = Remembered(describe)

    def features(text: str | None) -> list[float]:
        data = (text or "").encode()
        words = data.split()
        marked = [(i, *m) for i, m in enumerate(map(known.__getitem__, words)) if m]
        hits = [(i, w, d) for i, w, _, d in marked if w]
        seconds = np.array([i for i, _, second, _ in marked if second])
        near = 0
        if hits and len(seconds):
            at = np.array([i for i, _, _ in hits])
            after = np.searchsorted(seconds, at)
            gap = np.minimum(np.abs(seconds[np.minimum(after, len(seconds) - 1)] - at), np.abs(seconds[np.maximum(after - 1, 0)] - at))
            near = int((gap <= NEAR).sum())
        n, size, total = max(1, len(words)), max(1, len(data)), sum(w for _, w, _ in hits)
        return [total / n, math.log1p(total), max((w for _, w, _ in hits), default=0.0),
                math.log1p(len(hits)), near / n, len(seconds) / n, (len(data) - len(data.translate(None, _UPPER))) / size,
                data.count(b"!") / n, (len(data) - len(data.translate(None, _MARKS))) / size,
                sum(d for *_, d in marked) / n, float(sum(d for *_, d in hits))]

    return features


def _with_features(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Columns but the last stay; the last one, a text, becomes ``values``."""
    schema = docs.select(*docs.columns[:-1], F.lit(None).cast("array<double>").alias("values")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(weights)
        for batch in batches:
            values = pa.array([features(text.as_py()) for text in batch.column(-1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], schema.names)

    return docs.mapInArrow(rows, schema)


def _learned(labelled: DataFrame, most: int) -> dict[str, float]:
    """Log odds of the terms that mark toxic documents, from ``label`` and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                plain = {_plain(w)[0] for w in set((text or "").encode().split())}
                found[label].update({t for word in plain for t in terms(word)})
            every = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in found)], ["term", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    counted = labelled.select("label", "text").mapInArrow(count, "term string, clean long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1.0))
    best = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        "toxic >= 5 and toxic > 4 * clean").select("term", odds.alias("weight")).where("weight > 3")
    return {r["term"]: r["weight"] for r in best.orderBy(F.desc("weight"), "term").limit(most).collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, boosted trees over FEATURES and the calibration of their scores."""

    weights: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def _raw(self, described: DataFrame) -> DataFrame:
        """``described`` with the trees' probability as ``raw`` in place of ``values``."""
        rest = [c for c in described.columns if c != "values"]
        scored = self.trees.transform(described.withColumn("features", array_to_vector("values")))
        return scored.select(*rest, vector_to_array("probability")[1].alias("raw"))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col`` and ``score`` (0 to 1) of every row. Null, empty and blank texts
        are scored like any text without insults. No rows give no rows."""
        rows = docs.select(docs[id_col], docs[text_col].cast("string").alias("_text"))
        if self.trees is None:
            return rows.select(id_col, F.lit(0.0).alias("score"))
        raw = self._raw(_with_features(rows, self.weights))
        if self.calibration is None:
            return raw.withColumnRenamed("raw", "score")
        return self.calibration.transform(raw).select(id_col, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_documents: int = 20_000, max_terms: int = 4_000, seed: int = 0) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    At most about ``max_documents`` labelled documents are used, chosen by a
    seeded hash of their ids; their ids alone are broadcast. The lexicon (up to
    ``max_terms`` words and word beginnings) is learned from all of them. What the
    trees see of each half was found with a lexicon learned from the other half,
    so that they aren't misled by words known by heart; a fifth is kept from the
    trees for the isotonic calibration. Rows with a null id or another label are
    ignored. Without labelled documents of both kinds, all scores are 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"), shuffled_order(seed, id_col).alias("_order"))
    share = min(1.0, max_documents / max(1, known.count()))
    part = lambda of, modulus: F.pmod(F.shiftright("_order", of), F.lit(modulus))
    chosen = known.where(part(0, 1_000_000) < share * 1_000_000).select("_id", "label", part(24, 10).alias("part"))
    texts = saved(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(chosen), "_id").select("label", "part", "text"), "labelled")

    both = lambda rows: rows.select("label").distinct().count() == 2
    if not both(texts):
        return ToxicityModel({}, None, None)
    known_insults = {t: 10.0 for t in INSULTS}
    lexicon = lambda rows: (_learned(rows, max_terms) if both(rows) else {}) | known_insults
    halves = texts.where("part < 5"), texts.where("part >= 5")
    described = saved(_with_features(halves[0], lexicon(halves[1])).union(
        _with_features(halves[1], lexicon(halves[0]))).coalesce(4), "described")
    weights = lexicon(texts)
    training, rest = described.where("part % 5 > 0"), described.where("part % 5 = 0")
    if not both(training):
        return ToxicityModel(weights, None, None)
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, minInstancesPerNode=10, stepSize=0.3, seed=seed).fit(
        training.select("label", array_to_vector("values").alias("features")))
    model = ToxicityModel(weights, trees, None)
    if not both(rest):
        return model
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(model._raw(rest))
    return ToxicityModel(weights, trees, calibration)


def held_out(id_col: str, parts: int = 5) -> Column:
    """Whether a document is kept apart for judging models: one id in ``parts``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts)) == 0
