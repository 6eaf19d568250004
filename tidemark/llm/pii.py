"""Detection and redaction of personally identifiable information (PII).

Regular expressions with validators detect fixed-format PII. A conditional random field (CRF) over
word shapes detects context-dependent or loosely formatted PII, such as names, street addresses,
passwords and local phone numbers. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from tidemark.llm.crf import Crf
from tidemark.llm.pii_examples import SPANS_SCHEMA
from tidemark.llm.word_shapes import FEATURE_COUNT, Tokens
from tidemark.llm.workers import text_udf

MAX_EXAMPLES = 10_000

Span = tuple[str, int, int]

_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


# The regex and match validator for each PII kind. The lookbehinds do not affect which text matches;
# they keep the search linear on long sequences of letters or digits.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that are valid, ordered by kind and start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match.group())
    ]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII text, and label n is ``kinds[n - 1]``."""

    kinds: list[str]
    field: Crf

    def tagged_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans of consecutive tokens that share a line and a PII label."""
        tokens = Tokens.of(texts)
        labels = self.field.viterbi(tokens.features, tokens.line_lengths)
        group_keys = tokens.lines * (len(self.kinds) + 1) + labels
        first_indices = np.flatnonzero(
            (np.diff(group_keys, prepend=-1) != 0) & (labels > 0)
        )
        last_indices = np.flatnonzero(
            (np.diff(group_keys, append=-1) != 0) & (labels > 0)
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, last in zip(first_indices, last_indices):
            span = (
                self.kinds[labels[first] - 1],
                int(tokens.starts[first]),
                int(tokens.ends[last]),
            )
            spans[tokens.owners[first]].append(span)
        return spans

    def find(self, texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield each text's regex spans, and the CRF spans that they do not fully cover."""
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        for text, is_candidate, tagged in zip(
            texts, candidate_mask, self.tagged_spans(texts)
        ):
            matched = find_pattern_spans(text.as_py()) if is_candidate else []
            covered = {
                offset for _, start, end in matched for offset in range(start, end)
            }
            yield matched, [
                span for span in tagged if not covered.issuperset(range(*span[1:]))
            ]


def fit_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on at most ``max_examples`` short texts with ``spans`` of (kind, start, end).

    Rows with null ``text`` are ignored, and null ``spans`` are treated as empty. If the training
    data has no spans, the CRF tags nothing.
    """
    labelled = labelled.select("text", "spans").dropna(subset="text")
    rows = labelled.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    tokens = Tokens.of(pa.array([row.text for row in rows], pa.string()))
    spans = [
        (doc_index, *span)
        for doc_index, row in enumerate(rows)
        for span in row.spans or []
        if span
    ]
    spans = [span for span in spans if None not in span]
    kinds = sorted({kind for _, kind, _, _ in spans})
    labels = np.zeros(len(tokens.owners), int)
    for doc_index, kind, start, end in spans:
        doc_slice = slice(*np.searchsorted(tokens.owners, [doc_index, doc_index + 1]))
        labels[doc_slice][
            (tokens.starts[doc_slice] < end) & (tokens.ends[doc_slice] > start)
        ] = (kinds.index(kind) + 1)
    shape = FEATURE_COUNT, len(kinds) + 1
    return Tagger(kinds, Crf.fit(tokens.features, tokens.line_lengths, labels, shape))


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``matched`` and ``tagged`` with the spans :meth:`Tagger.find` detects in ``text``.

    Span offsets are in code points and are end-exclusive. Null and empty texts have no spans, and
    long texts are not truncated. All rows and columns are preserved.
    """

    def detect_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"matched": _SPAN_LIST_TYPE, "tagged": _SPAN_LIST_TYPE})
        return pa.array(list(tagger.find(texts)), result_type)

    detected = _apply_tagger_udf(
        docs,
        tagger,
        detect_batch,
        f"struct<matched: {SPANS_SCHEMA}, tagged: {SPANS_SCHEMA}>",
    )
    return docs.withColumns({"matched": detected.matched, "tagged": detected.tagged})


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts remain null. All rows
    and columns are preserved.
    """

    def redact_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
        spans_per_doc = (matched + tagged for matched, tagged in tagger.find(texts))
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_per_doc)
        ]
        return pa.array(redacted, pa.string())

    redacted = _apply_tagger_udf(docs, tagger, redact_batch, "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


def _apply_tagger_udf(
    docs: DataFrame, tagger: Tagger, batch_fn: Callable, return_type: str
) -> Column:
    spark = docs.sparkSession
    tagger_bc = spark.sparkContext.broadcast(tagger)
    return text_udf(spark, lambda texts: batch_fn(tagger_bc.value, texts), return_type)(
        "text"
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
