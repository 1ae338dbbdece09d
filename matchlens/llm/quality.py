"""Document quality scoring with co-training (Blum and Mitchell, 1998).

The content classifier uses character and word features. The page classifier uses only metadata: source, language,
size and line layout. In each round, both score all unlabelled documents, and each adds its most confident
predictions to the other's training set as pseudo-labels. Held-out labels are then used to calibrate both
classifiers and combine them into a single score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from matchlens.llm.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    map_texts,
    offsets_to_parent_indices,
    make_struct_array,
)
from matchlens.llm.linear import LinearClassifier, sigmoid
from matchlens.llm.tables import sample_labels
from matchlens.llm.words import TokenizedTexts, count_pairs, get_text_bytes
from matchlens.operators.joins import broadcast_if_small
from matchlens.sources.scratch import materialize

CHARACTER_GROUPS = [
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    "()[]{}",
    "<>/\\",
    "'\"`",
]
CHARACTER_GROUPS += list("!#$%&*+,-.:;=?@^_|~")
NUM_WORD_FEATURES = 7
NUM_LAYOUT_FEATURES = 7
NUM_TAG_BUCKETS = 48
VIEW_DIMENSIONS = {
    "content": len(CHARACTER_GROUPS) + NUM_WORD_FEATURES,
    "page": NUM_LAYOUT_FEATURES + NUM_TAG_BUCKETS,
}
OTHER_VIEW = {"content": "page", "page": "content"}
# Each partition's top candidates are first merged into this many groups, to bound the size of the final aggregation.
NUM_MERGE_GROUPS = 64


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    ``sample_rows`` caps the number of labelled documents; one in every ``calibrate_every`` is held out for
    calibration. ``exchanges`` is the number of rounds. In each round, a view pseudo-labels up to ``picks`` documents
    per class whose predicted probability is at least ``confidence``.
    """

    sample_rows: int = 20_000
    calibrate_every: int = 4
    exchanges: int = 3
    picks: int = 500
    confidence: float = 0.9
    penalty: float = 0.01
    seed: int = 1


def _extract_content_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return the square roots of each text's character-group, word-type and word-repetition ratios."""
    text_bytes, offsets = get_text_bytes(texts)
    other_group = len(CHARACTER_GROUPS)
    byte_to_group = np.full(256, other_group, np.uint8)
    for group_id, group in enumerate(CHARACTER_GROUPS):
        byte_to_group[list(group.encode())] = group_id
    bin_indices = np.repeat(np.arange(len(texts)) * (other_group + 1), np.diff(offsets))
    bin_indices += np.frombuffer(
        text_bytes.translate(byte_to_group.tobytes()), np.uint8
    )
    char_counts = np.bincount(
        bin_indices, minlength=len(texts) * (other_group + 1)
    ).reshape(len(texts), -1)[:, :other_group]

    doc_indices = words.owners()
    rows, codes, counts = count_pairs(doc_indices, words.codes)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_type_masks = [
        pc.utf8_is_alpha(vocabulary),
        pc.utf8_is_upper(vocabulary),
        lengths <= 3,
        lengths >= 12,
    ]
    word_stats = [
        np.bincount(rows, counts * np.asarray(mask)[codes], len(texts))
        for mask in word_type_masks
    ]
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, rows, counts - 1)
    bigram_hashes = (
        words.codes[:-1] * np.int64(0x9E3779B1) + words.codes[1:]
    ) & 0xFFFFFFFF
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    bigram_rows, _, bigram_counts = count_pairs(
        doc_indices[1:][is_same_doc], bigram_hashes[is_same_doc]
    )
    word_stats += [max_repeats, np.bincount(rows, counts - 1, len(texts))]
    word_stats += [np.bincount(bigram_rows, bigram_counts - 1, len(texts))]
    ratios = [
        char_counts.T / np.maximum(np.diff(offsets), 1),
        np.array(word_stats) / np.maximum(words.counts, 1),
    ]
    return np.sqrt(np.concatenate(ratios)).T


def _extract_layout_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return features for each text's size, line density and fractions of short and duplicate lines."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded_lines = lines.values.dictionary_encode()
    rows, codes, counts = count_pairs(
        offsets_to_parent_indices(lines.offsets.to_numpy()),
        encoded_lines.indices.to_numpy(),
    )
    lengths = pc.utf8_length(encoded_lines.dictionary).to_numpy()[codes] + 1

    def sum_by_doc(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, line_values, len(texts))

    num_chars = sum_by_doc(counts * lengths)
    num_lines = sum_by_doc(counts)
    duplicate_counts = counts - 1
    size_features = [
        np.log(num_chars) / 4,
        np.log(num_lines) / 4,
        np.log(num_chars / np.maximum(words.counts, 1)),
        num_chars**-0.5,
    ]
    ratios = [
        sum_by_doc(counts * (lengths < 40)) / num_lines,
        sum_by_doc(duplicate_counts) / num_lines,
        sum_by_doc(duplicate_counts * lengths) / num_chars,
    ]
    return np.column_stack([*size_features, *ratios])


def _extract_features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts)
    content, layout = (
        matrix_to_list_array(np.float32(extractor(texts, words)))
        for extractor in (_extract_content_features, _extract_layout_features)
    )
    return make_struct_array(content=content, layout=layout)


def build_document_views(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialise ``doc_id``, ``blank`` and the ``content`` and ``page`` feature vectors in one pass over full texts.

    ``metadata_cols`` lists the categorical columns of the page view. Null is treated as a regular category.
    """
    tag_buckets = array(
        *[pmod(F.hash(lit(name), name), lit(NUM_TAG_BUCKETS)) for name in metadata_cols]
    ).cast("array<int>")
    features_df = docs.select(
        "doc_id",
        (~coalesce(col("text").rlike(r"\S"), lit(False))).alias("blank"),
        tag_buckets.alias("tags"),
        map_texts(
            _extract_features, "content array<float>, layout array<float>", "text"
        ).alias("seen"),
    )
    indicators = array(
        *[
            array_contains("tags", bucket).cast("float")
            for bucket in range(NUM_TAG_BUCKETS)
        ]
    )
    page_features = concat("seen.layout", indicators).alias("page")
    return materialize(
        features_df.select("doc_id", "blank", "seen.content", page_features)
    )


def _margin(model: LinearClassifier, view: str) -> Column:
    @arrow_udf("double")
    def margin(vectors: pa.Array) -> pa.Array:
        return pa.array(
            model.margins(list_array_to_matrix(vectors, VIEW_DIMENSIONS[view]))
        )

    return margin(view)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LinearClassifier],
    settings: CoTrainingSettings,
) -> DataFrame:
    """Return ``doc_id``, ``teacher`` and ``label`` for each view's most confident predictions on ``unlabelled_df``."""
    predictions = [
        struct(lit(view).alias("teacher"), _margin(models[view], view).alias("margin"))
        for view in VIEW_DIMENSIONS
    ]
    scored_df = unlabelled_df.select("doc_id", inline(array(*predictions))).withColumn(
        "label", (col("margin") > 0).cast("int")
    )
    scored_df = scored_df.withColumn("doubt", -floor(F.abs("margin") * 1e6) / 1e6)
    confident_df = scored_df.filter(
        col("doubt") <= float(np.log((1 - settings.confidence) / settings.confidence))
    )
    rank = row_number().over(
        Window.partitionBy("teacher", "label", "merger").orderBy("doubt", "doc_id")
    )
    ranked_df = confident_df.withColumn(
        "merger", spark_partition_id() % NUM_MERGE_GROUPS
    ).withColumn("place", rank)
    top_candidates = F.slice(
        sort_array(collect_list(struct("doubt", "doc_id"))), 1, settings.picks
    ).alias("best")
    selected_df = (
        ranked_df.filter(col("place") <= settings.picks)
        .groupBy("teacher", "label")
        .agg(top_candidates)
    )
    return selected_df.select(
        explode("best.doc_id").alias("doc_id"), "teacher", "label"
    )


def _fit_view_classifiers(
    examples: pa.Table, penalty: float
) -> dict[str, LinearClassifier]:
    """Fit one classifier per view on the ground-truth labels and the other view's pseudo-labels."""
    training_sets = {
        view: examples.filter(pc.not_equal(examples["teacher"], view))
        for view in VIEW_DIMENSIONS
    }
    return {
        view: LinearClassifier.fit(
            list_array_to_matrix(rows[view], VIEW_DIMENSIONS[view]).astype(float),
            rows["label"].to_numpy(),
            penalty,
        )
        for view, rows in training_sets.items()
    }


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> LinearClassifier:
    """Fit a map from margin columns to probabilities. Targets are smoothed to avoid overconfidence on separable data."""
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    return LinearClassifier.fit(margins, targets, penalty=0.1)


def _collect_examples(views: DataFrame, selected_df: DataFrame) -> pa.Table:
    """Collect the feature vectors of a bounded set of documents to the driver, one row per document and teacher."""
    grouped = views.join(broadcast(selected_df), "doc_id").groupBy(
        "doc_id", "teacher", "label"
    )
    deduplicated_df = grouped.agg(
        F.min(struct(*VIEW_DIMENSIONS)).alias("views")
    ).select("doc_id", "teacher", "label", "views.*")
    return deduplicated_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("teacher", "ascending")]
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrators, the model that combines them, and each view's received pseudo-label count."""

    classifiers: dict[str, LinearClassifier]
    calibrations: dict[str, LinearClassifier]
    combination: LinearClassifier
    pseudo_labels: dict[str, int]

    @classmethod
    def fit(
        cls,
        views: DataFrame,
        labels: DataFrame,
        settings: CoTrainingSettings = CoTrainingSettings(),
    ) -> Self:
        """Train on the output of ``build_document_views`` and on ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Documents with a null label are treated as unlabelled, and duplicate ids count as one example. Ties in
        confidence are broken by the smaller id. With no labels, every probability is 0.5.
        """
        valid_df = views.filter(~col("blank") & col("doc_id").isNotNull())
        sampled_labels_df = sample_labels(
            labels, valid_df, ["quality"], settings.sample_rows, settings.seed
        )
        labelled_examples = _collect_examples(
            valid_df,
            sampled_labels_df.select(
                "doc_id", lit("").alias("teacher"), col("quality").alias("label")
            ),
        )
        labelled_examples = labelled_examples.sort_by("label")
        is_holdout = np.arange(len(labelled_examples)) % settings.calibrate_every == 1
        train_set = labelled_examples.filter(~is_holdout)
        holdout_set = labelled_examples.filter(is_holdout)

        labelled_ids_df = broadcast_if_small(
            labels.filter(col("quality").isNotNull()).select("doc_id")
        )
        unlabelled_df = valid_df.join(labelled_ids_df, "doc_id", "left_anti")
        models = _fit_view_classifiers(train_set, settings.penalty)
        for _ in range(settings.exchanges):
            pseudo_labels_df = views.sparkSession.createDataFrame(
                _select_pseudo_labels(unlabelled_df, models, settings).toArrow()
            )
            train_set = pa.concat_tables(
                [train_set, _collect_examples(valid_df, pseudo_labels_df)],
                promote_options="permissive",
            )
            models = _fit_view_classifiers(train_set, settings.penalty)
            unlabelled_df = unlabelled_df.join(
                broadcast(pseudo_labels_df), "doc_id", "left_anti"
            )

        holdout_labels = holdout_set["label"].to_numpy()
        teachers = train_set["teacher"].to_pylist()
        raw_margins = {
            view: models[view].margins(list_array_to_matrix(holdout_set[view], dim))[
                :, None
            ]
            for view, dim in VIEW_DIMENSIONS.items()
        }
        calibrations = {
            view: _fit_platt_scaling(raw_margins[view], holdout_labels)
            for view in VIEW_DIMENSIONS
        }
        calibrated_margins = np.column_stack(
            [calibrations[view].margins(raw_margins[view]) for view in VIEW_DIMENSIONS]
        )
        pseudo_label_counts = {
            view: teachers.count(OTHER_VIEW[view]) for view in VIEW_DIMENSIONS
        }
        return cls(
            models,
            calibrations,
            _fit_platt_scaling(calibrated_margins, holdout_labels),
            pseudo_label_counts,
        )

    def score(self, views: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score``, ``content_score``, ``page_score`` and ``keep`` for every row.

        Duplicate rows are preserved. Null or whitespace-only texts score 0. The ``threshold`` is inclusive.
        """

        @arrow_udf("score double, content_score double, page_score double")
        def predict_scores(*vectors: pa.Array) -> pa.Array:
            log_odds = np.column_stack(
                [
                    self._log_odds(view, rows)
                    for view, rows in zip(VIEW_DIMENSIONS, vectors, strict=True)
                ]
            )
            content_score, page_score = sigmoid(log_odds).T
            return make_struct_array(
                score=self.combination.probabilities(log_odds),
                content_score=content_score,
                page_score=page_score,
            )

        scored_df = views.select(
            "doc_id", "blank", predict_scores(*VIEW_DIMENSIONS).alias("rated")
        )
        score_names = scored_df.schema["rated"].dataType.names
        score_cols = [
            when(col("blank"), 0.0).otherwise(col("rated")[name]).alias(name)
            for name in score_names
        ]
        return scored_df.select("doc_id", *score_cols).withColumn(
            "keep", col("score") >= threshold
        )

    def _log_odds(self, view: str, vectors: pa.Array) -> np.ndarray:
        return self.calibrations[view].margins(
            self.classifiers[view].margins(
                list_array_to_matrix(vectors, VIEW_DIMENSIONS[view])
            )[:, None]
        )
