"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from axlework.llm.documents import select_texts
from axlework.llm.tasks import make_worker_loader, iter_text_slices

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BATCH_BYTES = 6 << 20
_MAX_CACHE_BYTES = 192 << 20
_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 500
_SEPARATOR = "|"


class CachingEncoder:
    """A ``tokenizers`` wrapper that caches token ids per word if the tokenizer uses whitespace only as a delimiter."""

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " Two  words,\n\tor 3 "
        self._by_word = self._ids(probe).tobytes() == b"".join(
            self._ids(word).tobytes() for word in probe.split()
        )
        self._separator = self._ids(_SEPARATOR)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = pc.ascii_split_whitespace(texts)
        dictionary_array = words.values.dictionary_encode()
        distinct_words = dictionary_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[batch_indices] = self._learn(distinct_words[batch_indices])
        ids = pa.array(encoded, pa.binary()).take(dictionary_array.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _learn(self, words: Sequence[str]) -> np.ndarray:
        encoded = self._encode_words(words)
        self._known.update(zip(words, encoded, strict=True))
        self._known_bytes += _CACHE_ENTRY_BYTES * len(words) + sum(map(len, encoded))
        return np.array(encoded, object)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode all words in one tokenizer call, falling back to per-word calls if a word has the separator token."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        boundaries = np.flatnonzero(ids == self._separator[0]).tolist()
        if len(self._separator) != 1 or len(boundaries) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        return [
            ids[prev_end + 1 : end].tobytes()
            for prev_end, end in zip([-1, *boundaries], [*boundaries, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and binary ``ids``.

    ``eos_id`` is appended to each document's tokens, so null or empty text yields that single token. Only
    documents longer than ``capacity`` are split, into full-length pieces and a remainder. Duplicate rows produce
    duplicate pieces.
    """
    get_encoder = make_worker_loader(docs.sparkSession, tokenizer_path, CachingEncoder)
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _TEXT_BATCH_BYTES):
            pieces = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"]),
                strict=True,
            ):
                ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID_DTYPE)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (doc_id, piece_index, start, len(piece), piece.tobytes())
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    return select_texts(docs, id_column, text_column).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECE_SCHEMA)
    )
