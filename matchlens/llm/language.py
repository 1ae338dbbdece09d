"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training documents. The weights are trained with FTRL-Proximal and an
elastic-net penalty (McMahan et al., 2013): every shard of the sample starts from the same state, and the updates
are averaged after each epoch. Temperature scaling on held-out documents then converts the logits to calibrated
probabilities (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from matchlens.llm.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    map_batch_slices,
    map_texts,
    slice_batches,
    make_struct_array,
)
from matchlens.llm.words import count_by_key, get_text_bytes
from matchlens.sources.scratch import materialize
from matchlens.sources.tables import create_small_df

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_SLICE_BYTES = 1 << 17
# Augment each training text with one excerpt of each of these lengths so the model also handles short texts.
EXCERPT_LENGTHS = (8, 16, 48)
CALIBRATE_EVERY = 8


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language model.

    ``sample_per_language`` caps the expected number of documents sampled per language for training and calibration.
    ``shards`` is the number of shards trained in parallel; it is fixed so the model is the same on any cluster.
    ``alpha`` and ``beta`` control the per-coordinate learning rate, and ``l1`` and ``l2`` are the penalty strengths.
    """

    longest_ngram: int = 3
    sample_per_language: int = 2_000
    shards: int = 6
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 1


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _count_ngrams(
    texts: pa.Array, longest_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams in one slice of texts. Return per-text offsets, distinct feature indices and counts."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.fill_null("")).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        get_text_bytes(padded)[0].decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    char_rows = np.repeat(row_keys[:-1], lengths)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(longest_ngram):
        hashes = (hashes[:-1] ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        start_rows = char_rows[: len(hashes)]
        keys.append(
            (start_rows | (hashes & (NUM_FEATURES - 1)))[
                start_rows == char_rows[shift:]
            ]
        )
    unique_keys, counts = count_by_key(np.concatenate(keys))
    return (
        np.searchsorted(unique_keys, row_keys),
        (unique_keys & (NUM_FEATURES - 1)).astype(np.intp),
        counts,
    )


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Converts texts to sparse, L2-normalised TF-IDF vectors with sublinear term frequencies."""

    idf: np.ndarray
    longest_ngram: int

    @classmethod
    def fit(cls, docs: DataFrame, count: int, longest_ngram: int) -> Self:
        """Compute each feature's IDF over the ``count`` documents. Each task emits one partial histogram."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(NUM_FEATURES, np.int64)
            for batch in batches:
                np.add.at(counts, _count_ngrams(batch["text"], longest_ngram)[1], 1)
            yield pa.record_batch(
                {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
            )

        partial_counts = map_batch_slices(
            docs.select("text"),
            count_doc_freqs,
            "feature bigint, docs bigint",
            NGRAM_SLICE_BYTES,
        )
        features, totals = (
            partial_counts.groupBy("feature").sum("docs").toArrow().columns
        )
        doc_freqs = np.bincount(features.to_numpy(), totals.to_numpy(), NUM_FEATURES)
        return cls(np.float32(1 + np.log((1 + count) / (1 + doc_freqs))), longest_ngram)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text offsets, feature indices and values. Texts are space-padded, so no vector is empty."""
        offsets, features, counts = _count_ngrams(texts, self.longest_ngram)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return offsets, features, values / np.repeat(norms, np.diff(offsets))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def compute_ftrl_weights(
    grad_sum: np.ndarray, sq_grad_sum: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute the FTRL-Proximal weights from the adjusted gradient sums (z) and squared gradient sums (n)."""
    soft_thresholded = grad_sum - np.clip(grad_sum, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(sq_grad_sum)) / settings.alpha + settings.l2
    )


def _ftrl_step(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: LanguageSettings,
) -> None:
    grad_sum, sq_grad_sum = state.take(features, axis=1)
    weights = compute_ftrl_weights(grad_sum, sq_grad_sum, settings)
    errors = softmax(values @ weights)
    errors[label] -= 1
    gradient = values[:, None] * errors
    new_sq_grad_sum = sq_grad_sum + gradient * gradient
    state[0, features] = (
        grad_sum
        + gradient
        - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / settings.alpha * weights
    )
    state[1, features] = new_sq_grad_sum


def _train_shard(
    initial_state: np.ndarray,
    tfidf: TfIdfVectorizer,
    settings: LanguageSettings,
    shard: pa.Table,
) -> pa.Table:
    """Run FTRL over one shard in hash order and return the deltas of the state entries that changed."""
    state = initial_state.copy()
    for batch in slice_batches(shard.sort_by("turn").to_batches(), NGRAM_SLICE_BYTES):
        offsets, features, values = tfidf.vectors(batch["text"])
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(offsets), strict=True
        ):
            _ftrl_step(state, features[start:end], values[start:end], label, settings)
    grad_delta, sq_grad_delta = (state - initial_state).reshape(2, -1)
    indices = np.flatnonzero((grad_delta != 0) | (sq_grad_delta != 0))
    return pa.table(
        {
            "cell": indices,
            "pull": grad_delta[indices],
            "squares": sq_grad_delta[indices],
        }
    )


def _train_weights(
    examples: DataFrame,
    tfidf: TfIdfVectorizer,
    num_classes: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Train for all epochs and return the weights, one row per class."""
    state = np.zeros((2, NUM_FEATURES, num_classes), np.float32)
    sharded = examples.withColumn(
        "shard", pmod("turn", lit(settings.shards)).cast("int")
    )
    shards = sharded.repartitionById(settings.shards, "shard").groupBy("shard")

    def compute_deltas(shard: pa.Table) -> pa.Table:
        return _train_shard(state, tfidf, settings, shard)

    for _ in range(settings.epochs):
        deltas = shards.applyInArrow(
            compute_deltas, "cell bigint, pull float, squares float"
        )
        indices, *delta_sums = (
            deltas.groupBy("cell").sum("pull", "squares").toArrow().columns
        )
        state.reshape(2, -1)[:, indices.to_numpy()] += (
            np.array(delta_sums) / settings.shards
        )
    return np.ascontiguousarray(compute_ftrl_weights(*state, settings).T)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss.

    Label smoothing with one pseudo-observation keeps the optimum above 0 when every prediction is correct.
    """
    num_rows, num_classes = logits.shape
    if num_rows == 0:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_rows + 1 / num_classes) / (
        num_rows + 1
    )
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _sample_examples(
    labelled_docs: DataFrame,
    lang_counts: list[tuple[str, int]],
    settings: LanguageSettings,
) -> DataFrame:
    """Sample full texts and excerpts with their ``label``, training order (``turn``) and holdout flag (``calibrate``)."""
    fractions = [
        (lang, label, settings.sample_per_language / count)
        for label, (lang, count) in enumerate(lang_counts)
    ]
    classes = create_small_df(
        labelled_docs.sparkSession, fractions, "lang string, label int, share double"
    )
    hashed = labelled_docs.join(broadcast(classes), "lang").withColumn(
        "draw", xxhash64(lit(settings.seed), "text")
    )
    sample = hashed.filter(shiftrightunsigned("draw", 11) / 2.0**53 < col("share"))
    starts = [
        pmod(F.hash("draw", lit(n)), greatest(length("text") - n, lit(1)))
        for n in EXCERPT_LENGTHS
    ]
    excerpts = [
        substring("text", start + 1, n)
        for start, n in zip(starts, EXCERPT_LENGTHS, strict=True)
    ]
    is_holdout = pmod("draw", lit(CALIBRATE_EVERY)) == 0
    # Skip the holdout for languages with very few documents, which need all of them for training.
    has_enough_docs = col("share") <= settings.sample_per_language / (
        2 * CALIBRATE_EVERY
    )
    texts = explode(array("text", *excerpts)).alias("text")
    examples = sample.select(
        "draw", "label", (is_holdout & has_enough_docs).alias("calibrate"), texts
    )
    return materialize(
        examples.select(
            "label", "calibrate", "text", xxhash64("*").alias("turn")
        ).distinct()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``languages`` is sorted alphabetically, with one row of ``weights`` for each."""

    languages: list[str]
    tfidf: TfIdfVectorizer
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Train a model using only the ``text`` and ``lang`` columns.

        Rows with a null language or no letters are ignored, and duplicate rows count as one example. If there are no
        usable rows, the model labels every text as undetermined.
        """
        labelled_docs = docs.select("text", "lang").filter(
            col("lang").isNotNull() & _has_letter(col("text"))
        )
        lang_counts = sorted(
            map(tuple, labelled_docs.groupBy("lang").count().collect())
        )
        tfidf = TfIdfVectorizer.fit(
            labelled_docs,
            sum(count for _, count in lang_counts),
            settings.longest_ngram,
        )
        if not lang_counts:
            return cls([], tfidf, np.zeros((0, NUM_FEATURES), np.float32))
        examples = _sample_examples(labelled_docs, lang_counts, settings)
        weights = _train_weights(
            examples.filter(~col("calibrate")), tfidf, len(lang_counts), settings
        )
        model = cls([lang for lang, _ in lang_counts], tfidf, weights)
        logits = map_texts(
            lambda texts: matrix_to_list_array(model.logits(texts)),
            "array<double>",
            "text",
        ).alias("logits")
        holdout = examples.filter("calibrate").select("label", logits).toArrow()
        temperature = fit_temperature(
            list_array_to_matrix(holdout["logits"], len(lang_counts)),
            holdout["label"].to_numpy(),
        )
        return replace(model, temperature=temperature)

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        offsets, features, values = self.tfidf.vectors(texts)
        class_logits = [
            np.add.reduceat(row[features] * values, offsets[:-1])
            for row in self.weights
        ]
        return np.column_stack(class_logits).astype(np.float64) / self.temperature

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row, including duplicates.

        Predictions use only the text, without truncation. Null texts and texts with no letters get ``und`` with
        score 0. Ties are broken alphabetically by language.
        """
        if not self.languages:
            return docs.select(
                "doc_id",
                lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
                lit(0.0).alias("score"),
            )
        prediction = map_texts(
            self._best,
            "lang string, score double",
            "text",
            slice_bytes=NGRAM_SLICE_BYTES,
        )
        scored = docs.select(
            "doc_id",
            _has_letter(col("text")).alias("lettered"),
            prediction.alias("best"),
        )
        return scored.select(
            "doc_id",
            when(col("lettered"), col("best.lang"))
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            when(col("lettered"), col("best.score")).otherwise(0.0).alias("score"),
        )

    def _best(self, texts: pa.Array) -> pa.Array:
        probs = softmax(self.logits(texts))
        return make_struct_array(
            lang=pa.array(self.languages).take(probs.argmax(axis=1)),
            score=probs.max(axis=1),
        )
