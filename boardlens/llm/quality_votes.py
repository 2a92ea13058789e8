"""Document quality by the vote of the most similar labelled documents.

Texts are described by shares of hashed byte trigrams and of repeated words.
The main directions of the labelled texts span a latent space; there, every
document is compared with all labelled ones, and the labels of its nearest
neighbours count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Labelled documents used at most; they are compared with every document.
MOST_LABELLED = 4000
DIMENSIONS, NEIGHBOURS = 48, 15
TRIGRAMS = 2048
WORD_TERMS = 3
BLOCK = 512


def terms(text: str | None) -> np.ndarray:
    """Square roots of term shares: hashed byte trigrams, then words by whether they repeat the word before, any
    word before, or none.  All zero for a text without words."""
    out = np.zeros(TRIGRAMS + WORD_TERMS, np.float32)
    words = (text or "").split()
    if words:
        data = np.frombuffer(f" {text} ".encode(), np.uint8).astype(np.uint32)
        codes = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> np.uint32(21)
        out[:TRIGRAMS] = np.bincount(codes, minlength=TRIGRAMS) / len(codes)
        doubled, new = sum(map(eq, words, words[1:])), len(set(words))
        out[TRIGRAMS:] = np.array([doubled, len(words) - new - doubled, new]).clip(0) / len(words)
    return np.sqrt(out)


@dataclass(frozen=True)
class Voters:
    """Labelled documents in the latent space."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, described: np.ndarray) -> np.ndarray:
        latent = (described - self.mean) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, described: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, by similarity."""
        if not len(self.labels):
            return np.zeros(len(described))
        similar = self.place(described) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6).astype(np.float64)
        votes = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(described.any(axis=1), votes, 0.0).clip(0, 1)


def fit(docs: DataFrame, labels: DataFrame) -> Voters:
    """Places at most ``MOST_LABELLED`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id, quality``; null qualities are left out.
    """
    drawn = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "terms": [terms(t).tobytes() for t in batch["text"]]})

    rows = known.mapInPandas(describe, "doc_id long, quality double, terms binary").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.terms)))
    described = np.frombuffer(b"".join(r.terms for r in rows), np.float32).reshape(-1, TRIGRAMS + WORD_TERMS)
    mean = described.mean(axis=0) if len(rows) else np.zeros(TRIGRAMS + WORD_TERMS, np.float32)
    centred = described - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    voters = Voters(mean, directions[:, -DIMENSIONS:].astype(np.float32), np.empty(0), np.empty(0))
    return Voters(mean, voters.directions, voters.place(described), np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every document; texts without words score 0, as does everything without labels."""
    fitted = fit(docs, labels)
    arrays = docs.sparkSession.sparkContext.broadcast((fitted.mean, fitted.directions, fitted.vectors, fitted.labels))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(*arrays.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "score": voters.score(np.stack([terms(t) for t in part["text"]]))})

    return docs.select("doc_id", "text").mapInPandas(vote, "doc_id long, score double")
