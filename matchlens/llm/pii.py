"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is mapped through a keyed permutation of all valid values of its format. With the same key, equal values
therefore get the same pseudonym across documents and runs, distinct values of a format never collide, and no lookup
table is built, shuffled or stored. Anyone with the key can reverse the replacement.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from matchlens.llm.batches import map_texts, make_struct_array
from matchlens.llm.feistel import FeistelCipher
from matchlens.llm.pii_formats import PII_FORMATS

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "pseudonym": pa.string()}
)
RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, pseudonym: string>>"
)
# Every supported PII format contains a match for this pattern.
PII_PREFILTER_PATTERN = "[0-9@]|AKIA"


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])", re.ASCII)


_FORMAT_PATTERNS = [
    _compile_with_boundaries(pii_format.pattern) for pii_format in PII_FORMATS
]
_ANY_FORMAT_PATTERN = _compile_with_boundaries(
    "|".join(
        re.sub(r"\?P<\w+>", "?:", pii_format.pattern) for pii_format in PII_FORMATS
    )
)


def _iter_replacements(
    cipher: FeistelCipher, text: str
) -> Iterator[tuple[str, re.Match, str]]:
    """Yield ``(kind, match, pseudonym)`` for each valid PII value, left to right and without overlaps."""
    position = 0
    while candidate := _ANY_FORMAT_PATTERN.search(text, position):
        position = candidate.start() + 1
        for pii_format, pattern in zip(PII_FORMATS, _FORMAT_PATTERNS, strict=True):
            if (match := pattern.match(text, candidate.start())) and (
                pseudonym := pii_format.replace(cipher, match)
            ):
                yield pii_format.kind, match, pseudonym
                position = match.end()
                break


def replace_pii(
    cipher: FeistelCipher, text: str
) -> tuple[str, list[tuple[str, int, str]]]:
    """Return the text with its PII replaced, and a ``(kind, start in the new text, pseudonym)`` span per value."""
    parts = []
    spans = []
    prev_end = 0
    length_delta = 0
    for kind, match, pseudonym in _iter_replacements(cipher, text):
        parts += [text[prev_end : match.start()], pseudonym]
        spans.append((kind, match.start() + length_delta, pseudonym))
        prev_end = match.end()
        length_delta = length_delta + len(pseudonym) - len(match[0])
    return "".join([*parts, text[prev_end:]]), spans


def _replace_pii_batch(cipher: FeistelCipher, texts: pa.Array) -> pa.Array:
    new_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for row in np.flatnonzero(pc.is_valid(texts)):
        new_texts[row], spans[row] = replace_pii(cipher, texts[row].as_py())
    return make_struct_array(
        text=pa.array(new_texts, pa.string()),
        spans=pa.array(spans, pa.list_(SPAN_TYPE)),
    )


def _replace_pii_column(key: str, backward: bool) -> Column:
    """Return a struct column of the new ``text`` and its ``spans``.

    Texts that do not match the prefilter never leave the JVM and yield a null ``text``.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    candidate_text = when(col("text").rlike(PII_PREFILTER_PATTERN), col("text"))
    return map_texts(
        partial(_replace_pii_batch, FeistelCipher(key.encode(), backward)),
        RESULT_SCHEMA,
        candidate_text,
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, preserving all other columns and all rows, including duplicates.

    Covers card numbers and IBANs with valid check digits, social security and phone numbers, IPv4 addresses, valid
    dates from 1900 to 2099, email addresses and credentials. Ambiguous dates such as 03/04/2020 are parsed day first.
    Texts are never truncated. Null or empty texts, and values that fail validation, are left unchanged.
    """
    return docs.withColumn(
        "text", coalesce(_replace_pii_column(key, backward=False)["text"], "text")
    )


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise``.

    Values that are not adjacent to other digits are restored exactly, except for leading zeros in dates.
    """
    return docs.withColumn(
        "text", coalesce(_replace_pii_column(key, backward=True)["text"], "text")
    )


def build_pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, ``n_replaced`` and ``spans`` for every row.

    Each span holds the PII ``kind``, its ``start`` character offset in the new text, and the ``pseudonym``.
    """
    replaced_df = docs.select(
        "doc_id", "text", _replace_pii_column(key, backward=False).alias("new")
    )
    n_replaced = size("new.spans").cast("bigint").alias("n_replaced")
    return replaced_df.select(
        "doc_id", coalesce("new.text", "text").alias("text"), n_replaced, "new.spans"
    )
