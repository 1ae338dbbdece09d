"""Toxicity detection with a classifier chain (Read et al., 2009).

There is one linear model per category. Its features are the discriminative words and stems in a text, plus the
probabilities predicted by the preceding models. Training uses out-of-fold probabilities, so a later model learns
how reliable an earlier one is on unseen text.

Term features are binary rather than frequency-based, so a slur has the same weight regardless of document length.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    lit,
    log,
    lower,
    pmod,
    split,
    when,
    xxhash64,
)

from matchlens.llm.batches import (
    MAX_SLICE_BYTES,
    list_array_to_matrix,
    map_batch_slices,
    map_texts,
    make_struct_array,
)
from matchlens.llm.linear import LinearClassifier, SparseMatrix
from matchlens.llm.tables import sample_labels
from matchlens.llm.words import TokenizedTexts, count_pairs, strip_punctuation
from matchlens.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)
TYPOGRAPHIC_MARKS = "«»„“”‘’¿¡…–—"
# Seed terms assign abuse categories to documents already labelled toxic. They never mark a document as toxic.
CATEGORY_SEED_TERMS = {
    "insult": ("dumb", "fool", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "filth", "scum", "trash", "vermin", "worthless"),
    "threat": ("hurt", "kill", "murder", "shoot", "strangle"),
}


@dataclass(frozen=True)
class ChainSettings:
    """Training hyperparameters for a classifier chain.

    ``sample_rows`` caps the number of labelled training documents and ``max_terms`` the vocabulary size. A term needs
    a toxicity odds ratio of at least ``min_odds_ratio`` and a likelihood-ratio statistic of at least ``min_evidence``;
    at 15, about one term in ten thousand passes by chance. Toxic documents are rare, so they are upweighted to a
    ``toxic_weight`` fraction of the sample; otherwise the models would need several offensive terms to flag a text.
    The fraction is below 0.5 so that a text with no evidence either way is classified as non-toxic.
    """

    sample_rows: int = 20_000
    max_terms: int = 20_000
    min_odds_ratio: float = 3.0
    min_evidence: float = 15.0
    toxic_weight: float = 0.45
    folds: int = 4
    penalty: float = 0.1
    seed: int = 1


def _iter_term_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the lowercased vocabulary, then its stems of each length (e.g. ``idio*``), null for words too short."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), TYPOGRAPHIC_MARKS)
    yield normalized
    lengths = pc.utf8_length(normalized)
    for length in STEM_LENGTHS:
        stemmable = pc.if_else(pc.greater_equal(lengths, length), normalized, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(stemmable, 0, length), "*", ""
        )


def _build_term_matrix(terms: pa.Array, texts: pa.Array) -> SparseMatrix:
    """Build a binary document-term matrix with one row per text and one column per term."""
    words = TokenizedTexts.split(strip_punctuation(texts))
    term_ids = np.stack(
        [
            pc.index_in(forms, terms).fill_null(-1).to_numpy()
            for forms in _iter_term_forms(words)
        ],
        axis=1,
    )
    match_positions = np.flatnonzero((term_ids >= 0).any(axis=1)[words.codes])
    matched_ids = term_ids[words.codes[match_positions]]
    doc_indices = np.searchsorted(words.bounds, match_positions, "right") - 1
    rows, columns, _ = count_pairs(
        np.repeat(doc_indices, (matched_ids >= 0).sum(axis=1)),
        matched_ids[matched_ids >= 0],
    )
    return SparseMatrix(rows, columns, np.ones(len(rows)), (len(texts), len(terms)))


def _build_term_lists(terms: pa.Array, texts: pa.Array) -> pa.Array:
    matrix = _build_term_matrix(terms, texts)
    return pa.ListArray.from_arrays(
        np.searchsorted(matrix.rows, np.arange(len(texts) + 1)), matrix.columns
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = TokenizedTexts.split(strip_punctuation(batch["text"]))
        doc_indices, codes, _ = count_pairs(words.owners(), words.codes)
        flagged = batch["flagged"].to_numpy()
        for forms in _iter_term_forms(words):
            terms = forms.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[codes]
            rows, columns, _ = count_pairs(
                doc_indices[term_ids >= 0], term_ids[term_ids >= 0]
            )
            counts = [
                np.bincount(columns, weights, len(terms.dictionary))
                for weights in (None, flagged[rows])
            ]
            yield pa.record_batch(
                [terms.dictionary, *np.array(counts, np.int64)],
                ["term", "docs", "flagged"],
            )


def _select_vocabulary(sample: DataFrame, settings: ChainSettings) -> pa.Array:
    """Select the terms most significantly overrepresented in flagged documents, ranked by G-test statistic."""
    labelled_df = sample.select("text", array_max("targets").alias("flagged"))
    base_rate = labelled_df.agg(
        (coalesce(F.sum("flagged"), lit(0)) + 0.5) / (count("*") + 1)
    ).first()[0]
    counts = map_batch_slices(
        labelled_df,
        _count_terms,
        "term string, docs bigint, flagged bigint",
        2 * MAX_SLICE_BYTES,
    )
    totals = counts.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("flagged").alias("flagged")
    )
    doc_count = col("docs")
    flagged_count = col("flagged")

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (doc_count * expected_rate))
        ).otherwise(0)

    g_statistic = g_test_component(flagged_count, base_rate) + g_test_component(
        doc_count - flagged_count, 1 - base_rate
    )
    meets_odds_ratio = flagged_count * (
        1 - base_rate
    ) >= settings.min_odds_ratio * base_rate * (doc_count - flagged_count)
    significant_terms = totals.filter(
        meets_odds_ratio & (g_statistic >= settings.min_evidence)
    )
    return (
        significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _compute_sample_weights(labels: np.ndarray, positive_fraction: float) -> np.ndarray:
    positive_weight = (
        positive_fraction
        / (1 - positive_fraction)
        * (len(labels) - labels.sum())
        / max(labels.sum(), 1)
    )
    return np.where(labels == 1, max(positive_weight, 1.0), 1.0)


def fit_chain_classifiers(
    features: SparseMatrix,
    targets: np.ndarray,
    folds: np.ndarray,
    penalty: float,
    weights: np.ndarray | float = 1.0,
) -> Iterator[LinearClassifier]:
    """Yield one classifier per ``targets`` column, adding its out-of-fold probabilities as a feature for later ones."""
    for position, target in enumerate(targets.T, start=1):
        yield LinearClassifier.fit(features, target, penalty, weights)
        if position < targets.shape[1]:
            oof_probabilities = np.zeros(len(target))
            for fold in np.unique(folds):
                model = LinearClassifier.fit(
                    features, target, penalty, weights * (folds != fold)
                )
                oof_probabilities[folds == fold] = model.probabilities(features)[
                    folds == fold
                ]
            features = features.with_column(oof_probabilities)


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain: the vocabulary and one model per category, in chain order."""

    terms: pa.Array
    links: dict[str, LinearClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_columns: Sequence[str] = ("toxic",),
        seed_terms: Mapping[str, Sequence[str]] = CATEGORY_SEED_TERMS,
        settings: ChainSettings = ChainSettings(),
    ) -> Self:
        """Train on a sample of the documents that have ``labels``.

        ``label_columns`` lists the 0/1 columns of ``labels`` in chain order; the last is the overall toxicity label.
        The ``seed_terms`` categories come first in the chain and are weakly labelled: a document is a positive example
        if its overall label is 1 and it contains one of the category's terms. Null labels are ignored and ids are
        deduplicated. Identical texts share a fold. With no labels, every probability is 0.5.
        """
        sampled_labels = sample_labels(
            labels, docs, list(label_columns), settings.sample_rows, settings.seed
        )
        label_arrays = sampled_labels.select(
            "doc_id", array(*label_columns).alias("given")
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(label_arrays), "doc_id"
        )
        deduplicated = labelled_docs.groupBy("doc_id", "given").agg(
            F.min(coalesce("text", lit(""))).alias("text")
        )
        is_toxic = element_at("given", -1) == 1
        words = split(lower("text"), r"\P{L}+")
        weak_labels = [
            (is_toxic & arrays_overlap(words, lit(list(seeds)))).cast("int")
            for seeds in seed_terms.values()
        ]
        targets = array(
            *weak_labels, *[col("given")[index] for index in range(len(label_columns))]
        )
        sample = materialize(
            deduplicated.select("doc_id", "text", targets.alias("targets"))
        )

        terms = _select_vocabulary(sample, settings)
        term_ids = map_texts(
            partial(_build_term_lists, terms), "array<bigint>", "text"
        ).alias("held")
        fold = pmod(xxhash64(lit(settings.seed), "text"), lit(settings.folds)).alias(
            "fold"
        )
        table = (
            sample.select("doc_id", term_ids, fold, "targets")
            .toArrow()
            .sort_by("doc_id")
        )
        coords = [
            np.asarray(func(table["held"].combine_chunks()))
            for func in (pc.list_parent_indices, pc.list_flatten)
        ]
        features = SparseMatrix(
            *coords, np.ones(len(coords[0])), (len(table), len(terms))
        )
        categories = [*seed_terms, *label_columns]
        folds = table["fold"].to_numpy()
        target_matrix = list_array_to_matrix(table["targets"], len(categories))
        models = fit_chain_classifiers(
            features,
            target_matrix,
            folds,
            settings.penalty,
            _compute_sample_weights(target_matrix[:, -1], settings.toxic_weight),
        )
        return cls(terms, dict(zip(categories, models, strict=True)))

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. A null text is scored as an empty string."""
        return map_texts(
            self._predict, ", ".join(f"`{name}` double" for name in self.links), text
        )

    def verdict(self, probabilities: Column) -> Column:
        """Return the overall toxicity probability, predicted by the last classifier in the chain."""
        return probabilities[list(self.links)[-1]]

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = _build_term_matrix(self.terms, texts)
        probabilities = {}
        for name, model in self.links.items():
            probabilities[name] = model.probabilities(features)
            features = features.with_column(probabilities[name])
        return make_struct_array(**probabilities)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic`` and the ``categories`` struct for every row, including duplicates.

    Texts are never truncated. A score equal to ``threshold`` is not toxic.
    """
    scored = docs.select("doc_id", chain.probabilities("text").alias("categories"))
    score = chain.verdict(col("categories"))
    return scored.select(
        "doc_id", score.alias("score"), (score > threshold).alias("toxic"), "categories"
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return the non-toxic rows of ``docs`` unchanged. Each row is scored independently, with no shuffle."""
    return docs.filter(chain.verdict(chain.probabilities("text")) <= threshold)
