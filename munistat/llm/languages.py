"""Language identification by the nearest of several centroids for each language.

A text becomes a TF-IDF vector of hashed character trigrams of length one. The
documents of a language fall into clusters, whose means are its centroids; a
text takes the language of the centroid with the highest cosine, and is
rejected where even that one is far more distant than it is from the documents it was learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munistat.llm.batches import Batches, map_batches, slices
from munistat.llm.words import flat_bytes
from munistat.sources.workers import ship_package

VECTOR_SIZE = 4096
TEXTS_AT_ONCE = 128
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
# Cosines grow with the square root of the number of different trigrams, up to about so many.
FULL_TRIGRAMS = 500
# A text may be half as near as the farthest documents of its language, without the last hundredth.
OUTLIERS = 0.01
NEAR_ENOUGH = 0.5
UNKNOWN = "und"


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text, a row per text.

    Trigrams are of bytes, with ASCII letters in lower case and anything else in ASCII as a space.
    """
    data, bounds = flat_bytes(texts)
    kept = np.full(256, 32, np.uint32)
    kept[97:123], kept[128:] = np.arange(97, 123), np.arange(128, 256)
    data = kept[data]
    codes = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    cells = np.repeat(np.arange(len(texts)) * VECTOR_SIZE, np.diff(bounds))[: len(codes)] + codes
    inside = np.ones(len(codes), bool)
    for back in (1, 2):
        crossing = bounds[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < len(codes))]] = False
    return np.bincount(cells[inside], minlength=len(texts) * VECTOR_SIZE).reshape(len(texts), VECTOR_SIZE)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def text_vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(trigram_counts(texts).astype(np.float32)) * rarity)


def nearness(vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The highest cosine of each vector, as if all texts were long."""
    trigrams = np.clip((vectors > 0).sum(1), 1, FULL_TRIGRAMS)
    return cosines.max(1) / np.sqrt(trigrams / FULL_TRIGRAMS)


def cluster_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit means of up to ``count`` clusters, grown from vectors far from one another."""
    means = _unit(vectors.mean(0, keepdims=True))
    while len(means) < min(count, len(vectors)):
        means = np.concatenate([means, vectors[[(vectors @ means.T).max(1).argmin()]]])
    for _ in range(10):
        nearest = (vectors @ means.T).argmax(1)
        means = _unit(np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else means[k] for k in range(len(means))]))
    return means


@dataclass(frozen=True)
class LanguageModel:
    """``rarity`` weighs the trigrams; ``languages[i]`` is the language of centroid i, ``least[i]`` how near a text must be to it."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from documents with a language; those without one, or without text, teach nothing.

    The rarity of trigrams comes from all of them. The centroids of a language
    come from ``SAMPLE_PER_LANGUAGE`` documents, chosen by a hash of their key.
    A table without a labelled document gives a model that knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))

    def occurrences(batches: Batches) -> Batches:
        seen, count = np.zeros(VECTOR_SIZE, np.int64), 0
        for batch in batches:
            for part in slices(batch.column("text"), most_rows=TEXTS_AT_ONCE):
                seen += (trigram_counts(part) > 0).sum(0)
                count += len(part)
        yield pa.record_batch({"trigram": np.arange(VECTOR_SIZE + 1), "texts": np.append(seen, count)})

    found = map_batches(rows.select("text"), occurrences, "trigram long, texts long").groupBy("trigram").agg(F.sum("texts").alias("texts")).collect()
    texts = np.zeros(VECTOR_SIZE + 1)
    for row in found:
        texts[row.trigram] = row.texts
    rarity = np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + np.float32(0.1)

    def centroids(group: pa.Table) -> pa.Table:
        vectors = np.concatenate([text_vectors(part, rarity) for part in slices(group["text"].combine_chunks(), most_rows=TEXTS_AT_ONCE)])
        means = cluster_means(vectors, CENTROIDS)
        least = NEAR_ENOUGH * float(np.quantile(nearness(vectors, vectors @ means.T), OUTLIERS))
        return pa.table({"lang": [group["lang"][0].as_py()] * len(means), "mean": [m.astype("<f4").tobytes() for m in means], "least": [least] * len(means)})

    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    sample = rows.select("key", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    chosen = rows.join(sample.select("key").distinct(), "key", "left_semi").select("lang", "text")
    means = sorted(chosen.groupBy("lang").applyInArrow(centroids, "lang string, mean binary, least double").collect())
    return LanguageModel(rarity, [m.lang for m in means], np.array([np.frombuffer(m.mean, "<f4") for m in means]).reshape(-1, VECTOR_SIZE), np.array([m.least for m in means]))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is the cosine of the nearest centroid, from 0 to 1; a text much farther
    away from it than the labelled documents of that language is rejected. A text that is null
    or has no letter is ``und``, with score 0, and is rejected. Columns of these
    names are replaced; all others stay.
    """
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, far = [], [], []
        for part in slices(texts, most_rows=TEXTS_AT_ONCE):
            vectors = text_vectors(part, model.rarity)
            cosines = vectors @ model.centroids.T
            best = cosines.argmax(1)
            langs += [model.languages[i] for i in best]
            scores.append(cosines.max(1))
            far += (nearness(vectors, cosines) < model.least[best]).tolist()
        score = np.clip(np.concatenate(scores), 0, 1).astype(np.float64) if scores else np.empty(0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score), pa.array(far, pa.bool_())], ["lang", "score", "far"])

    ship_package(documents.sparkSession)
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    if model.languages:
        # Called nondeterministic, since Spark would otherwise run it again for each filter on its result.
        found = F.arrow_udf(nearest, "lang string, score double, far boolean").asNondeterministic()(F.when(known, F.col(text)))
    else:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("far"))
    rows = documents.withColumn("lang_pred", found)
    score = F.when(known, F.col("lang_pred.score")).otherwise(0.0)
    return rows.withColumns({"score": score, "rejected": F.when(known, F.col("lang_pred.far")).otherwise(True), "lang_pred": F.when(known, F.col("lang_pred.lang")).otherwise(UNKNOWN)})
