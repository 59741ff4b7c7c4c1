"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit reads the
frequencies of byte trigrams in the whole text.  Decoding sums each classifier's
loss against every codeword, weighted by how well that bit was learnt, and takes
the language with the smallest loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.stored import beside_other_columns, stored, widened
from clickpath.llm.workers import in_slices
from clickpath.sources.tables import read_table

#: Hashed trigrams; a text's features are their relative frequencies' square roots.
FEATURES = 4096
#: Texts to learn from, over all languages.
SAMPLE_DOCS = 2_000
RIDGE = 0.02
#: Below this score the two best languages are too close to tell apart.
CLEAR_SCORE = 0.6
UNKNOWN = "und"


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the hashed byte trigrams of ASCII-lower-cased ``text``, of any length."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), 1 << 22):  # a long text in parts that overlap by two bytes
        part = np.frombuffer(text, np.uint8, min((1 << 22) + 2, len(text) - at), at)
        codes = _LOWER[part]
        if len(codes) > 2:
            hashed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
            counts += np.bincount(hashed >> np.uint32(20), minlength=FEATURES)
    return counts


_LOWER = np.arange(1, 257, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def features(texts: list[str | None]) -> np.ndarray:
    """One row of unit length per text; all zeros for texts of under three bytes."""
    counts = np.array([trigram_counts((t or "").encode("utf-8", "replace")) for t in texts]).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 bits per language.

    Up to five languages get every way to split them in two; more get random
    balanced splits, four times as many as a plain binary code needs at least.
    """
    if languages <= 5:
        splits = [(1, *bits) for bits in product((1, -1), repeat=max(languages - 1, 0)) if -1 in bits]
        return np.array(splits or [(1,) * languages], dtype=np.float32).reshape(-1, languages).T
    random = np.random.default_rng(7)
    bits = max(15, 4 * int(np.ceil(np.log2(languages))))
    balanced = np.where(np.arange(languages) % 2, 1, -1)
    while True:
        code = np.array([random.permutation(balanced) for _ in range(bits)], dtype=np.float32).T
        if len(np.unique(code, axis=0)) == languages:
            return code


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and weights, offsets and trust of the bit classifiers."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its share of the likelihood, from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = [features(texts[at : at + 256]) @ self.weights + self.offsets for at in range(0, len(texts), 256)]
        margins = np.concatenate([np.zeros((0, len(self.offsets)), np.float32), *bits])[:, None, :] * self.code[None, :, :]
        losses = (np.log1p(np.exp(-4 * margins)) * self.trust).sum(axis=2)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best = losses.argmin(axis=1)
        return [self.languages[k] for k in best], (likely.max(axis=1) / likely.sum(axis=1)).astype(np.float64)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn one ridge classifier per bit; its trust falls with its error on texts left out in turn."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    code = codewords(len(names))
    x = features(texts)
    y = code[np.searchsorted(names, languages)]
    offsets = y.mean(axis=0)
    kernel = (x @ x.T).astype(np.float64)
    inverse = np.linalg.inv(kernel + RIDGE * np.eye(len(x)))
    solved = inverse @ (y - offsets)
    left_out = y - solved / np.diag(inverse)[:, None]
    errors = (np.sign(left_out) != y).mean(axis=0)
    trust = np.log((1 - np.clip(errors, 1e-3, 0.499)) / np.clip(errors, 1e-3, 0.499))
    return LanguageModel(names, code, (x.T @ solved).astype(np.float32), offsets.astype(np.float32), trust / trust.mean())


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from at most ``sample_docs`` labelled texts that aren't held out, the same number of each language.

    The texts are those first by a hash of their id, so reruns agree.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out()).select("doc_id", "lang")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    share = max(sample_docs // max(sizes.count(), 1), 1)
    # Only ids with a small hash are ranked: some four times as many as are chosen, however large a language is.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    early = labelled.join(sizes, "lang").withColumn("place", place).filter(F.col("place") <= (4.0 * share + 100) * (1 << 40) / F.col("texts"))
    by_hash = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = early.withColumn("nth", F.row_number().over(by_hash)).filter(F.col("nth") <= share)
    sample = documents.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sample.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).dropDuplicates(["doc_id"]).orderBy("doc_id").limit(sample_docs).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """``documents`` with lang_pred, score and ambiguous.

    A text that is null or has no letter is ``und`` with score 0.  The columns
    lang, source and doc_id never enter a prediction.  Input columns of the added
    names are replaced.
    """
    model = train(documents) if model is None else model
    documents = documents.drop("lang_pred", "score", "ambiguous")
    kept = documents.columns
    added = documents.select("*", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter_"))
    schema = widened(documents.schema, "lang_pred string, score double, ambiguous boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            readable = batch["has_letter_"].to_numpy(zero_copy_only=False)
            languages, scores = model.predict([t if ok else None for t, ok in zip(batch["text"].to_pylist(), readable, strict=True)])
            scores = np.where(readable, scores, 0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[name] for name in kept),
                    pa.array([found if ok else UNKNOWN for found, ok in zip(languages, readable, strict=True)], pa.string()),
                    pa.array(scores),
                    pa.array(scores < CLEAR_SCORE),
                ],
                names=schema.names,
            )

    return added.mapInArrow(predict, schema)


def keep_identified(documents: DataFrame) -> DataFrame:
    """Documents in a language, with ``lang`` set to it; texts without any letters go.

    Where no labelled text teaches a language, ``lang`` stays as it is.
    """
    model = train(documents)
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    identified = lambda docs: identify(docs, model).filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred"))
    return beside_other_columns(documents, ["doc_id", "text", "lang"], identified)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the test fold marked."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify(documents.select("doc_id", "text"), train(documents)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
