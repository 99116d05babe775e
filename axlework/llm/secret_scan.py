"""Detect secrets using known patterns and token efficiency.

A vocabulary trained on real text encodes words, names and code as multi-character tokens, whereas a random string
splits into tokens of one or two characters. Long strings with few characters per token are therefore reported,
unless they match the format of a digest or an identifier, which look random but are not secrets.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from axlework.llm.documents import text_or_empty, select_texts
from axlework.llm.tasks import make_worker_loader, iter_text_slices


class SecretPattern(NamedTuple):
    """A regex rule that reports leftmost, non-overlapping matches whose ``group`` is at least ``min_length`` long.

    The span covers the group, or the entire match (such as a value and its name) if ``whole_match`` is set.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Built-in patterns: a credential assignment, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", re.compile(_ASSIGNMENT_PATTERN), group=2, min_length=6),
    SecretPattern("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretPattern("hex", re.compile(r"[0-9a-f]{24,}")),
)

RANDOM_KIND = "random"
MAX_CHARS_PER_TOKEN = 1.8

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# Known false positives: strings that may tokenize inefficiently but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # MD5 to SHA-512
    | sha(?:1|256|384|512)-[A-Za-z0-9+/]+={0,2}                # integrity digest of a package or script
    | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})         # UUID
    | 0[0-9A-HJKMNP-TV-Z]{25}                                  # ULID
    | [0-9+/_-]+                                               # numbers, dates and telephone numbers
    | (?:(?:[A-Z]?[a-z]{1,19}+|[A-Z]{1,19}+)?[0-9]*+(?:[/_-]++|$))++  # words and numbers between separators
    """,
    re.VERBOSE,
)

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "chars_per_token": pa.float64(),
    }
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "secrets": pa.list_(_SPAN_TYPE)})


def find_secrets(
    docs: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of spans (``kind``, ``start``, ``end``) for each row.

    Offsets are in code points and ``end`` is exclusive. ``ranks_path`` is a tiktoken rank file. Spans found by
    the token efficiency check have kind "random" and include ``chars_per_token``. Spans of different kinds may
    overlap; they are sorted by start, then in the order of ``shapes`` with "random" last. Null or empty text has
    no spans. Duplicate rows produce duplicate results, and empty input returns an empty result.
    """
    get_encoding = make_worker_loader(
        docs.sparkSession, ranks_path, _load_tiktoken_encoding
    )

    def find_spans(text: str) -> list[tuple]:
        spans = [
            *_find_pattern_spans(text, shapes),
            *_find_random_spans(text, get_encoding(), max_chars_per_token),
        ]
        return sorted(spans, key=lambda span: span[1])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                [batch["doc_id"], list(map(find_spans, batch["text"].to_pylist()))],
                schema=_FINDINGS_SCHEMA,
            )

    return select_texts(docs, id_column, text_column).mapInArrow(
        scan_batches, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def redact(text: Column | str, secrets: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace each span in ``secrets`` with ``mask``. Overlapping spans are merged into a single mask."""
    text = text_or_empty(text)

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc.end + 1, span.start - acc.end)
        segment = F.when(
            span.start >= acc.end, F.concat(preceding_text, F.lit(mask))
        ).otherwise("")
        return F.struct(
            F.concat(acc.text, segment).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        secrets,
        initial,
        mask_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )


def _find_pattern_spans(text: str, shapes: Sequence[SecretPattern]) -> Iterator[tuple]:
    for rule in shapes:
        for match in rule.pattern.finditer(text):
            start, end = match.span(rule.group)
            if end - start >= rule.min_length:
                yield rule.kind, *(
                    match.span() if rule.whole_match else (start, end)
                ), None


def _find_random_spans(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> Iterator[tuple]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        # Also skip paths in which every segment is allowlisted, such as a commit URL.
        if _ALLOWLIST_PATTERN.fullmatch(match[0]) or all(
            map(_ALLOWLIST_PATTERN.fullmatch, match[0].split("/"))
        ):
            continue
        chars_per_token = len(match[0]) / len(encoding.encode_ordinary(match[0]))
        if chars_per_token <= max_chars_per_token:
            yield RANDOM_KIND, *match.span(), chars_per_token


def _load_tiktoken_encoding(file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
