"""An exact, deterministic train/test split, stratified by label."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, lit, md5, struct, substring, when

from matchlens.schema import MATCH_KEY
from matchlens.sources.scratch import materialize

TEST_FRACTION = Fraction(3, 10)
SPLIT_SEED = 2
# Each pass extends a label's digest prefix by this many hex digits, giving 256 histogram buckets.
DIGITS_PER_PASS = 2
DIGEST_HEX_LENGTH = 32
# Maximum bucket size to collect and sort on the driver.
FINAL_BUCKET_ROWS = 500


def with_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for the rows with the smallest digests within each 0/1 ``label``, otherwise ``train``.

    The digest is the MD5 of the seed and the match key, so the split is independent of partitioning. The rows
    are not sorted or shuffled: histograms of digest prefixes locate each label's cutoff (its last test row),
    and every row is then compared with that cutoff. The result is backed by a checkpoint.
    """
    df = materialize(
        df.withColumn("digest", md5(concat_ws(":", lit(seed), *MATCH_KEY)))
    )
    sort_cols = ["digest", *MATCH_KEY]
    is_test = lit(False)
    for label, cutoff_row in _find_test_cutoffs(
        df.select("label", *sort_cols), test_fraction
    ).items():
        upper_bound = struct(
            *(
                lit(cutoff_row[name]).cast(df.schema[name].dataType)
                for name in sort_cols
            )
        )
        is_test |= (col("label") == label) & (struct(*sort_cols) <= upper_bound)
    return df.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "digest"
    )


def compute_label_quotas(
    label_counts: dict[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Return the number of test rows per label. The total is rounded up, and label 1's share is rounded half down."""
    total_rows = label_counts[0] + label_counts[1]
    test_rows = math.ceil(total_rows * test_fraction)
    positives = (
        math.ceil(Fraction(test_rows * label_counts[1], total_rows) - Fraction(1, 2))
        if total_rows
        else 0
    )
    return {0: test_rows - positives, 1: positives}


def _matches_prefix(prefixes: dict[int, str]) -> Column:
    condition = lit(False)
    for label, prefix in prefixes.items():
        condition |= (col("label") == label) & col("digest").startswith(prefix)
    return condition


def _compute_prefix_histograms(
    digests: DataFrame, prefixes: dict[int, str], prefix_length: int
) -> dict[int, list[tuple[str, int]]]:
    """Count the rows under each label's prefix, bucketed by their first ``prefix_length`` digits, in digest order."""
    buckets = (
        digests.filter(_matches_prefix(prefixes))
        .groupBy("label", substring("digest", 1, prefix_length))
        .count()
    )
    histograms = {label: [] for label in prefixes}
    for label, prefix, size in sorted(buckets.collect()):
        histograms[label].append((prefix, size))
    return histograms


def _find_bucket_for_rank(
    histogram: list[tuple[str, int]], rank: int
) -> tuple[str, int, int]:
    """Return the prefix and size of the bucket containing the row at ``rank``, and that row's rank within it."""
    for prefix, size in histogram:
        if rank <= size:
            return prefix, size, rank
        rank -= size
    raise RuntimeError("the rows changed while they were being split")


def _find_test_cutoffs(digests: DataFrame, test_fraction: Fraction) -> dict[int, Row]:
    """Return the test row with the largest digest for each label that has test rows."""
    prefix_length = DIGITS_PER_PASS
    histograms = _compute_prefix_histograms(digests, {0: "", 1: ""}, prefix_length)
    label_counts = {
        label: sum(size for _, size in histogram)
        for label, histogram in histograms.items()
    }
    ranks = {
        label: quota
        for label, quota in compute_label_quotas(label_counts, test_fraction).items()
        if quota
    }
    while True:
        prefixes, max_bucket_size = {}, 0
        for label, rank in ranks.items():
            prefixes[label], size, ranks[label] = _find_bucket_for_rank(
                histograms[label], rank
            )
            max_bucket_size = max(max_bucket_size, size)
        if max_bucket_size <= FINAL_BUCKET_ROWS:
            break
        if prefix_length >= DIGEST_HEX_LENGTH:
            raise ValueError("the rows to split must have unique match keys")
        digests = materialize(digests.filter(_matches_prefix(prefixes)))
        prefix_length = prefix_length + DIGITS_PER_PASS
        histograms = _compute_prefix_histograms(digests, prefixes, prefix_length)
    candidates = sorted(digests.filter(_matches_prefix(prefixes)).collect())
    return {
        label: [row for row in candidates if row.label == label][rank - 1]
        for label, rank in ranks.items()
    }
