"""Language identification for documents that may mix several languages.

Training counts letter trigrams per language over all labelled documents.  A
document is then a mixture of languages: every word is drawn from one of
them, with the product of its trigram probabilities as its likelihood, and
expectation-maximisation estimates each language's share of the words.  Sets
of languages are compared by log-likelihood less a penalty for every further
language, so stray foreign-looking words do not add one; the predicted
language holds the largest share of the best set.

Trigrams fall into a fixed number of buckets, so the model's size depends on
the number of languages alone.  Counting combines inside tasks before the
shuffle, and prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import by_slices, mixed, sliced, text_bytes

BUCKET_BITS = 16
MAX_LANGUAGES = 256
NO_LANGUAGE = "und"
EM_STEPS = 8
PENALTY = 3.0

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True


def word_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words, where each word begins among them, and each word's text.

    Words are runs of letters in lower case.  Every byte of a word is the
    middle of one trigram; what stands before and after the word counts as a
    blank.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    letter = _LETTER[data]
    padded = np.zeros(len(data) + 2, np.uint64)
    padded[1:-1] = np.where(letter, data, 0)
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = letter[begins]
    at = np.flatnonzero(letter)
    before = np.where(first[at], np.uint64(0), padded[at])
    ends = np.append(first[at][1:], True) if len(at) else np.empty(0, bool)
    after = np.where(ends, np.uint64(0), padded[at + 2])
    key = (before << np.uint64(16)) | (padded[at + 1] << np.uint64(8)) | after
    buckets = (mixed(key + np.uint64(1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    words = np.flatnonzero(first[at])
    return buckets, words, np.searchsorted(offsets, at[words], side="right") - 1


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets, one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_languages(labelled: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Count trigrams per language over every row of ``labelled`` (text, lang).

    Rows with a null language or text teach nothing.  The model sits in every
    task's memory, so a column holding more than ``max_languages`` values is
    refused: it is no language column.
    """
    size = 1 << BUCKET_BITS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in sliced(batches):
            buckets, words, text = word_trigrams(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            code = names.indices.to_numpy(zero_copy_only=False)
            lengths = np.diff(np.append(words, len(buckets)))
            owner = np.repeat(code[text], lengths) if len(words) else np.empty(0, np.int64)
            found = np.bincount(owner * size + buckets, minlength=len(names.dictionary) * size)
            for i, lang in enumerate(names.dictionary.to_pylist()):
                counts[lang] = counts.get(lang, 0) + found[i * size:(i + 1) * size]
            if len(counts) > max_languages:
                raise ValueError(f"more than {max_languages} languages")
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            at = at if len(at) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])],
                names=["lang", "bucket", "n"])

    sums = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
            .mapInArrow(counted, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    if sums.select("lang").distinct().count() > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    table = sums.toArrow().combine_chunks()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((size, len(languages)))
    column = np.searchsorted(np.array(languages, object), np.array(table["lang"].to_pylist(), object))
    counts[table["bucket"].to_numpy(), column] = table["n"].to_numpy()
    smoothed = counts + 0.05
    return LanguageModel(tuple(languages), np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _shares(likelihood: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text over its allowed languages, and the words' log-likelihood.

    ``likelihood`` has a row per word, scaled to 1 for its likeliest language;
    words of a text are adjacent and every text has some.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    lengths = np.diff(np.append(starts, len(text)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        joint = likelihood * np.repeat(share, lengths, axis=0)
        joint /= joint.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(joint, starts, axis=0) / lengths[:, None]
    total = (likelihood * np.repeat(share, lengths, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total + 1e-30), starts)


def language_shares(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Shares of every language in every text, zero for languages outside the chosen set.

    A text without letters has only zeros.
    """
    buckets, words, text = word_trigrams(column)
    result = np.zeros((len(column), len(model.languages)), np.float32)
    if not len(words) or not model.languages:
        return result
    scores = np.add.reduceat(model.log_probabilities[buckets], words, axis=0)
    likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
    rows, dense, lengths = np.unique(text, return_inverse=True, return_counts=True)
    everything = np.ones((len(rows), len(model.languages)), np.float32)
    order = np.argsort(-_shares(likelihood, dense, everything)[0], axis=1, kind="stable")
    penalty = PENALTY * np.log(lengths + 1.0)
    best = np.full(len(rows), -np.inf)
    open_rows = np.arange(len(rows))
    allowed = np.zeros_like(everything)
    for further in range(len(model.languages)):
        allowed[open_rows, order[open_rows, further]] = 1
        own = np.isin(dense, open_rows) if further else slice(None)
        share, fit = _shares(likelihood[own], dense[own], allowed[open_rows])
        fit = fit - further * penalty[open_rows]
        better = fit > best[open_rows]
        open_rows, share = open_rows[better], share[better]
        best[open_rows] = fit[better]
        result[rows[open_rows]] = share
        if not len(open_rows):
            break
    return result


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from texts to (lang, share, languages).

    ``share`` is the part of the words in ``lang``; ``languages`` are all those
    found.  Null texts and texts without a letter get ``und`` with share 0.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("languages", pa.list_(pa.string()))])

    def named(text: pa.Array) -> pa.Array:
        names = [*shared.value.languages, NO_LANGUAGE]
        shares = language_shares(text, shared.value)
        best = np.where(shares.any(axis=1), shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
        return pa.array([{"lang": names[b], "share": min(float(row.max(initial=0)), 1.0),
                          "languages": [names[k] for k in np.flatnonzero(row > 0.01)]}
                         for b, row in zip(best, shares)], kind)

    def predicted(text: pa.Array) -> pa.Array:
        return by_slices(named, text)

    # Marked so that a filter on the language does not have it worked out twice.
    predict = F.arrow_udf(predicted, "lang string, share double, languages array<string>").asNondeterministic()

    def language(text: Column) -> Column:
        return predict(F.when(text.rlike(r"\p{L}"), text))

    return language


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2):
    """True for the documents set aside to measure the predictions, by a hash of their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, learning from the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model)(F.col("text")).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"),
                    F.col("_found.share").alias("score"), "_found.languages"))
