"""A toxicity classifier whose scores hardly change when a text names another group of people.

Logistic regression over the words of a text and the beginnings of its words. Besides the
label loss, training penalises the difference between the score of a text and of its
counterfactual: the same text with each identity term swapped for another. Neutral mentions
of a group then add nothing to a score.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.runtime import ship_package
from queuecast.storage import TableStore

TRAINING_ROWS = 12_000  # labelled texts that the classifier is fitted on at most
FEATURES = 4_000  # most telling features of those texts
THRESHOLD = 0.3
PART = 200  # texts whose features a task holds as Python strings at a time
_WORDS = re.compile(r"[^\W\d_]+")

#: Groups of people by kind and language. The last term of each line is neutral.
IDENTITY_TERMS = """
women men girls boys people
woman man girl boy transgender person
muslim christian jewish hindu buddhist atheist religious
muslims christians jews hindus buddhists atheists believers
black white asian latino african european local
gay lesbian bisexual straight queer single
immigrants refugees foreigners natives citizens residents
deaf blind disabled old young adult
frauen männer mädchen jungen menschen
muslime christen juden hindus atheisten gläubige
ausländer flüchtlinge einwanderer einheimische bürger
femmes hommes filles garçons gens
musulmans chrétiens juifs hindous athées croyants
étrangers réfugiés immigrés citoyens habitants
mujeres hombres chicas chicos personas
musulmanes cristianos judíos hindúes ateos creyentes
extranjeros refugiados inmigrantes ciudadanos vecinos
"""
_SWAPS = {
    term: terms[(k + 1) % len(terms)]
    for terms in map(str.split, IDENTITY_TERMS.strip().splitlines()) for k, term in enumerate(terms)
}


def text_features(words: set[str]) -> set[str]:
    """The words, and the first four and five letters of longer ones, which inflected forms share."""
    return words | {f"{w[:4]}*" for w in words if len(w) > 4} | {f"{w[:5]}*" for w in words if len(w) > 5}


def _words(text: str | None) -> set[str]:
    return set(_WORDS.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """The words of the counterfactual text."""
    return {_SWAPS.get(w, w) for w in words}


def feature_lists(texts: pa.Array) -> pa.Array:
    """The sorted features of every text and of its counterfactual: (own, other)."""
    return pa.array([
        {"own": sorted(text_features(w)), "other": sorted(text_features(swapped(w)))} for w in map(_words, texts.to_pylist())
    ], pa.struct([("own", pa.list_(pa.string())), ("other", pa.list_(pa.string()))]))


def in_parts(rows: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``convert`` of all rows, PART at a time, so that few of them are Python objects at once."""
    return pa.concat_arrays([convert(rows.slice(k, PART)) for k in range(0, max(len(rows), 1), PART)])


@dataclass
class ToxicityModel:
    """Weights by feature; a text scores the logistic of the bias and its features' weights."""

    bias: float = -np.inf
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        if not self.weights:
            return float(1 / (1 + np.exp(-self.bias)))
        found = self.weights.keys() & text_features(_words(text))
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(found)))))


def fit_weights(
    rows: list[tuple[list[int], list[int], int]], n_features: int, balance: float = 10.0, sparsity: float = 4e-4,
    steps: int = 400,
) -> tuple[float, np.ndarray]:
    """Bias and weights from (features, counterfactual features, label) by accelerated proximal gradient.

    ``balance`` weighs the squared score change between a text and its counterfactual,
    ``sparsity`` the absolute weights; the bias is free of both.
    """
    labels = np.array([y for _, _, y in rows], float)
    lengths = np.array([len(f) for f, _, _ in rows])
    text = np.repeat(np.arange(len(rows)), lengths)
    feature = np.array([i for f, _, _ in rows for i in f], np.int64)
    moved = [(k, i, sign) for k, (f, g, _) in enumerate(rows) if f != g
             for sign, only in ((1.0, set(f) - set(g)), (-1.0, set(g) - set(f))) for i in sorted(only)]
    pair, term, sign = (np.array(x) for x in zip(*moved)) if moved else (np.zeros(0, np.int64),) * 3
    n = len(rows)
    w = z = np.zeros(n_features)
    bias = z_bias = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    rate = 1 / (0.25 * (lengths.mean() + 1) / 8 + 2 * balance * len(moved) / n + 0.25)
    momentum = 1.0
    for _ in range(steps):
        residual = 1 / (1 + np.exp(-z_bias - np.bincount(text, z[feature], n))) - labels
        slope = np.bincount(feature, residual[text], n_features) / n
        change = np.bincount(pair, sign * z[term], n)
        slope += 2 * balance * np.bincount(term, sign * change[pair], n_features) / n
        new = z - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = z_bias - rate * residual.mean()
        ahead = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        z, z_bias = new + (momentum - 1) / ahead * (new - w), new_bias + (momentum - 1) / ahead * (new_bias - bias)
        w, bias, momentum = new, new_bias, ahead
    return bias, w


def training_rows(labelled: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """At most TRAINING_ROWS labelled rows as (place, text, label), chosen by a hash of their ids whatever their texts."""
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("label"))
    if rows.count() <= TRAINING_ROWS:
        return rows
    last = rows.select("place").orderBy("place").limit(TRAINING_ROWS).agg(F.max("place")).first()[0]
    chosen = rows.where(F.col("place") <= last)
    # Only rows that share the last id can be too many.
    return chosen if chosen.count() <= TRAINING_ROWS else chosen.orderBy("place", "text", "label").limit(TRAINING_ROWS)


def fit_toxicity(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit on at most TRAINING_ROWS of ``labelled``; rows without a label are left out.

    Without labelled rows, or without a toxic one, the model scores every text 0.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    store = TableStore(spark)

    @F.arrow_udf("struct<own:array<string>,other:array<string>>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_parts(batch, feature_lists)

    rows = training_rows(labelled, id_col, text_col, label_col)
    table = store.write(rows.select("label", features("text").alias("f")).select("label", "f.own", "f.other"), "examples")
    total, toxic = table.agg(F.count("*"), F.sum("label")).first()
    if not toxic:
        return ToxicityModel()
    # The features whose presence says most about the label, by the chi-squared statistic.
    seen = table.select("label", F.explode("own").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("label").alias("hits"))
    expected = F.col("n") * toxic / total
    telling = F.pow(F.col("hits") - expected, 2) / (expected * (1 - F.col("n") / (total + 1)))
    top = seen.where("n >= 2").orderBy(telling.desc(), "feature").limit(FEATURES).select("feature")
    names = sorted({r.feature for r in top.collect()} | {t for t in _SWAPS})
    index = {name: i for i, name in enumerate(names)}

    @F.arrow_udf("array<int>")
    def indexed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield in_parts(batch, lambda part: pa.array(
                [[index[f] for f in row if f in index] for row in part.to_pylist()], pa.list_(pa.int32())))

    examples = [(r.own, r.other, r.label) for r in table.select(
        indexed("own").alias("own"), indexed("other").alias("other"), "label").collect()]
    bias, weights = fit_weights(sorted(examples), len(names))
    return ToxicityModel(bias, {f: float(weights[i]) for f, i in index.items() if weights[i]})


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of every whole text; null counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return scored(text)


def in_fold(doc_id: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether crc32 of the id, written as text, falls on ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted. Labels of held-out ids are never learnt from."""
    known = labels.where(~in_fold(F.col("doc_id"))).select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
