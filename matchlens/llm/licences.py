"""Licence scanning with a positional index of rare words.

The first pass computes the document frequency of each template word. The second uses the rarest words of each
template's key phrases as anchors, and keeps candidate positions where their spacing matches the template. At each
candidate, the key phrases must match exactly and the rest of the template is scored. Neither pass shuffles documents.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchlens.llm.batches import (
    sizes_to_offsets,
    map_batch_slices,
    map_texts,
    make_struct_array,
)
from matchlens.llm.licence_templates import LICENCE_TEMPLATES, LicenceTemplate
from matchlens.llm.words import TokenizedTexts, count_pairs, strip_punctuation

NUM_ANCHORS = 3
MATCH_SCHEMA = "struct<first_word: bigint, last_word: bigint, label: string, base: boolean, score: double>"


@dataclass(frozen=True)
class _Postings:
    """Positional index of the template words in a batch of texts.

    ``places`` holds positions packed as ``(text index << 32) + word position``, and ``numbers`` holds their word IDs.
    """

    word_counts: np.ndarray
    places: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Self:
        tokens = TokenizedTexts.split(strip_punctuation(texts))
        word_ids = (
            pc.index_in(tokens.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        token_indices = np.flatnonzero(word_ids >= 0)
        word_ids, token_indices, _ = count_pairs(word_ids[token_indices], token_indices)
        text_indices = tokens.owners()[token_indices]
        return cls(
            tokens.counts,
            (text_indices << 32) + token_indices - tokens.bounds[text_indices],
            word_ids,
        )

    def __getitem__(self, word: int) -> np.ndarray:
        start, end = np.searchsorted(self.numbers, [word, word + 1])
        return self.places[start:end]

    def holds(self, word: int, positions: np.ndarray, drift: int = 0) -> np.ndarray:
        """Return whether ``word`` occurs within ``drift`` words of each packed position."""
        occurrences = self[word]
        return np.searchsorted(occurrences, positions - drift) < np.searchsorted(
            occurrences, positions + drift, "right"
        )


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs, with the position ranges of its key phrases."""

    words: np.ndarray
    phrases: list[range]

    @classmethod
    def of(cls, template: LicenceTemplate, vocabulary: pa.Array) -> Self:
        parts = TokenizedTexts.split(
            strip_punctuation(pa.array(re.split(r"[\[\]]", template.wording)))
        )
        phrases = [
            range(*parts.bounds[part : part + 2])
            for part in range(1, len(parts.counts), 2)
        ]
        if not phrases or not all(phrases):
            raise ValueError(
                f"a template needs key phrases in square brackets: {template.wording!r}"
            )
        return cls(
            pc.index_in(parts.vocabulary, vocabulary).to_numpy()[parts.codes], phrases
        )


@dataclass(frozen=True)
class LicenceIndex:
    """Licence templates with the inverse document frequency of their words in a corpus.

    A match requires all key phrases and at least a ``min_score`` fraction of the template's IDF weight. Words may be
    up to ``drift`` positions from their template position, which allows for insertions and deletions.
    """

    templates: Sequence[LicenceTemplate]
    vocabulary: pa.Array
    patterns: list[_CompiledTemplate]
    idf: np.ndarray
    min_score: float
    drift: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenceTemplate] = LICENCE_TEMPLATES,
        min_score: float = 0.7,
        drift: int = 3,
    ) -> Self:
        """Compute the IDF of the template words over all of ``docs``. Each task emits one partial count per word."""
        template_texts = pa.array([template.wording for template in templates])
        vocabulary = TokenizedTexts.split(strip_punctuation(template_texts)).vocabulary
        patterns = [
            _CompiledTemplate.of(template, vocabulary) for template in templates
        ]
        doc_count_index = len(vocabulary)

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(doc_count_index + 1, np.int64)
            for batch in batches:
                postings = _Postings.of(batch["text"], vocabulary)
                np.add.at(
                    counts, count_pairs(postings.places >> 32, postings.numbers)[1], 1
                )
                counts[doc_count_index] += len(batch)
            yield pa.record_batch({"word": np.arange(len(counts)), "docs": counts})

        partial_counts = map_batch_slices(
            docs.select("text"), count_doc_freqs, "word bigint, docs bigint"
        )
        word_ids, totals = partial_counts.groupBy("word").sum("docs").toArrow().columns
        doc_freqs = np.bincount(
            word_ids.to_numpy(), totals.to_numpy(), doc_count_index + 1
        )
        idf = 1 + np.log(
            (1 + doc_freqs[doc_count_index]) / (1 + doc_freqs[:doc_count_index])
        )
        return cls(templates, vocabulary, patterns, idf, min_score, drift)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and all ``matches`` sorted by position for every row, including duplicates.

        Each match has zero-based ``first_word`` and ``last_word`` positions, its template's ``label`` and ``base``
        flag, and a ``score`` of at most 1. Matches may overlap, and those at the same position are in template order.
        Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are case-folded. Texts are never
        truncated, and null texts are treated as empty.
        """
        scan_result = map_texts(
            self._scan, f"n_words bigint, matches array<{MATCH_SCHEMA}>", "text"
        )
        return docs.select("doc_id", scan_result.alias("found")).select(
            "doc_id", "found.*"
        )

    def _match(
        self, pattern: _CompiledTemplate, postings: _Postings
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, first and last word positions, and score of each match of one template."""
        word_ids = pattern.words
        weights = self.idf[pattern.words]
        required_positions = [
            position for phrase in pattern.phrases for position in phrase
        ]
        rarest_anchor, *other_anchors = sorted(
            required_positions, key=lambda position: -weights[position]
        )[:NUM_ANCHORS]
        starts = postings[word_ids[rarest_anchor]] - rarest_anchor
        for position in other_anchors:
            starts = starts[
                postings.holds(word_ids[position], starts + position, self.drift)
            ]
        if not len(starts):
            return starts, starts, starts, np.zeros(0)
        for phrase in pattern.phrases:
            shifted = starts[:, None] + (
                0 if rarest_anchor in phrase else np.arange(-self.drift, self.drift + 1)
            )
            has_phrase = np.all(
                [
                    postings.holds(word_ids[position], shifted + position)
                    for position in phrase
                ],
                axis=0,
            )
            starts = starts[has_phrase.any(axis=1)]
        is_missing = [
            ~postings.holds(word, starts + position, self.drift)
            for position, word in enumerate(word_ids)
        ]
        scores = 1 - weights @ np.array(is_missing) / weights.sum()
        starts, scores = (
            starts[scores >= self.min_score],
            scores[scores >= self.min_score],
        )
        text_indices = (starts + rarest_anchor) >> 32
        first_word = starts - (text_indices << 32)
        return (
            text_indices,
            np.maximum(first_word, 0),
            np.minimum(first_word + len(word_ids), postings.word_counts[text_indices])
            - 1,
            scores,
        )

    def _scan(self, texts: pa.Array) -> pa.Array:
        postings = _Postings.of(texts, self.vocabulary)
        template_matches = [self._match(pattern, postings) for pattern in self.patterns]
        text_indices, first_word, last_word, scores = map(
            np.concatenate, zip(*template_matches, strict=True)
        )
        template_indices = np.repeat(
            np.arange(len(template_matches)),
            [len(columns[0]) for columns in template_matches],
        )
        labels, _, base_flags = (
            pa.array(column).take(template_indices)
            for column in zip(*self.templates, strict=True)
        )
        matches = make_struct_array(
            first_word=first_word,
            last_word=last_word,
            label=labels,
            base=base_flags,
            score=scores,
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        sorted_matches = pa.ListArray.from_arrays(
            offsets, matches.take(np.lexsort((first_word, text_indices)))
        )
        return make_struct_array(n_words=postings.word_counts, matches=sorted_matches)
