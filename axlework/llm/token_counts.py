"""Compute the exact token count of every prefix of a text using dynamic programming.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair of tokens is the encoding
of that pair's text. The last token of a prefix is therefore the unique piece ending there that can follow the last
token of the preceding prefix, and the count is that shorter prefix's count plus one. Counts are not monotonic,
since one more character can merge two tokens. Truncating an encoding therefore does not give the token count of
the truncated text, but the stored counts do.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import attrgetter, getitem

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from axlework.llm.documents import select_texts
from axlework.llm.tasks import make_worker_loader, iter_text_slices

# Per-worker cache limits, about 200 MB in total. Cached entries are evicted once a limit is exceeded.
_MAX_FRONTIERS = 250_000
_MAX_STEPS = 1_000_000
_MAX_PAIRS = 100_000
_CHARACTERS_AT_ONCE = 50_000


class _Frontier(dict):
    """Dynamic programming state for a prefix, mapping each next character to the next state.

    ``change`` is the token count delta from the prefix's last character, and ``last`` is its last token. Each
    entry of ``begun`` describes a suffix that may still extend to a piece: the preceding token, the suffix, and
    the count before the suffix relative to the current count. States recur, so transitions are memoised.
    """

    __slots__ = ("counter", "change", "last", "begun")

    def __missing__(self, character: str) -> "_Frontier":
        next_frontier = self[character] = self.counter.step(self, character)
        return next_frontier


class _PrefixCountSolver(ABC):
    """Dynamic programming solver for one ``vocabulary``, given as piece strings in token id order."""

    def __init__(self, vocabulary: Iterable[str]):
        self._pieces = {
            piece: token_id
            for token_id, piece in enumerate(vocabulary)
            if self._encode(piece) == [token_id]
        }
        self._stems = {
            piece[:end] for piece in self._pieces for end in range(1, len(piece))
        }
        self._joinable = {
            piece[i : i + 2] for piece in self._pieces for i in range(len(piece) - 1)
        }
        self._may_follow = lru_cache(_MAX_PAIRS)(self._stay_apart)
        self._frontiers: dict[tuple, _Frontier] = {}
        self._steps = 0

    @abstractmethod
    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element ``i`` is the token count of the first ``i`` code points of ``text``."""

    @abstractmethod
    def _encode(self, fragment: str) -> list[int]:
        """Encode a fragment of one or two pieces to token ids using BPE merges only."""

    def _running_counts(self, symbols: str) -> np.ndarray:
        """Return the running token count after each character of ``symbols``, which must not be empty."""
        frontier, deltas = self._frontier(0, "", ()), []
        for start in range(0, len(symbols), _CHARACTERS_AT_ONCE):
            self._forget_if_full()
            path = list(
                accumulate(
                    symbols[start : start + _CHARACTERS_AT_ONCE],
                    getitem,
                    initial=frontier,
                )
            )
            deltas.append(
                np.fromiter(map(attrgetter("change"), path), np.int32, len(path))[1:]
            )
            frontier = path[-1]
        return np.concatenate(deltas).cumsum(dtype=np.int32)

    def step(self, frontier: _Frontier, character: str) -> _Frontier:
        """Compute the next state by finding the last token of the prefix extended by ``character``."""
        self._steps += 1
        # The previous token is irrelevant if no piece spans the boundary.
        last_token = (
            frontier.last if frontier.last[-1:] + character in self._joinable else ""
        )
        candidates = [
            (prev_token, suffix + character, count)
            for prev_token, suffix, count in (*frontier.begun, (last_token, "", 0))
        ]
        for prev_token, suffix, count in candidates:
            if suffix in self._pieces and (
                not prev_token or self._may_follow(prev_token, suffix)
            ):
                token, delta = suffix, count + 1
                break
        else:
            token, delta = "", len(character.encode())
        partial_matches = tuple(
            (prev_token, suffix, count - delta)
            for prev_token, suffix, count in candidates
            if suffix in self._stems
        )
        return self._frontier(delta, token, partial_matches)

    def _frontier(self, *state) -> _Frontier:
        if state not in self._frontiers:
            frontier = self._frontiers[state] = _Frontier()
            frontier.counter, frontier.change, frontier.last, frontier.begun = (
                self,
                *state,
            )
        return self._frontiers[state]

    def _forget_if_full(self) -> None:
        if len(self._frontiers) > _MAX_FRONTIERS or self._steps > _MAX_STEPS:
            for frontier in self._frontiers.values():
                frontier.clear()
            self._frontiers, self._steps = {}, 0

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._encode(left + right) == [self._pieces[left], self._pieces[right]]


class PrefixCounter(_PrefixCountSolver):
    """Prefix token counter for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        super().__init__(
            self._model.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(self._model))
        )
        probe = " Uncharacteristically,  ﬁne\tthexylophones 42 €🜁\n"
        if self.counts(probe).tolist() != [
            len(self._model.encode(probe[:end])) for end in range(len(probe) + 1)
        ]:
            raise ValueError(
                "Prefix counts need a SentencePiece BPE model with byte fallback and no normalisation."
            )

    def counts(self, text: str) -> np.ndarray:
        # SentencePiece prepends a space to non-empty text and treats its whitespace marker (U+2581) as a space.
        counts = self._running_counts(" " + text.replace("▁", " "))
        counts[0] = 0
        return counts

    def _encode(self, fragment: str) -> list[int]:
        """Encode without the dummy prefix space, using a newline to keep it from merging with the fragment."""
        return self._model.encode("\n" + fragment)[2:]


class BytePrefixCounter(_PrefixCountSolver):
    """Prefix token counter for a ``tokenizers`` byte-level BPE, which pre-tokenizes and merges within each word."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(self._splitter, pre_tokenizers.ByteLevel)
            and not self._splitter.add_prefix_space
        )
        if (
            not is_byte_level
            or not isinstance(self._model, models.BPE)
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "Prefix counts need a byte-level BPE tokenizer that leaves its text as it is."
            )
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        super().__init__(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))

    def counts(self, text: str) -> np.ndarray:
        # A partial special token counts as ordinary text; it becomes a single token only once it is complete.
        counts = np.zeros(len(text) + 1, np.int32)
        offset = 0
        for match in self._added.finditer(text):
            counts[offset : match.end()] = counts[offset] + self._ordinary_counts(
                text[offset : match.end() - 1]
            )
            offset = match.end()
            counts[offset] = counts[match.start()] + 1
        counts[offset:] = counts[offset] + self._ordinary_counts(text[offset:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        """Return prefix counts for text without special tokens, correcting for changes in pre-tokenization.

        Truncation can re-split the last words: a leading space joins the preceding whitespace, and a contraction
        such as 're is split up.
        """
        base_counts, spans = self._counts_as_split(text)
        counts = base_counts.copy()
        for (prev_start, _), (start, end) in pairwise([(0, 0), *spans]):
            if text[start] == "'" or text[prev_start:start].isspace():
                for prefix_end in range(start + 1, min(start + 2, end) + 1):
                    suffix_counts, _ = self._counts_as_split(
                        text[prev_start:prefix_end]
                    )
                    counts[prefix_end] = base_counts[prev_start] + suffix_counts[-1]
        return counts

    def _counts_as_split(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return prefix counts assuming the word boundaries of the full text, along with the word spans."""
        words = self._splitter.pre_tokenize_str(text)
        # No piece contains a literal space, so use it as the word separator and subtract the token each one adds.
        symbols = " " + " ".join(word for word, _ in words)
        is_separator = np.frombuffer(symbols.encode("utf-32-le"), np.uint32) == ord(" ")
        counts_by_byte = (self._running_counts(symbols) - is_separator.cumsum())[
            ~is_separator
        ]
        is_char_start = np.frombuffer(f"{text} ".encode(), np.uint8) >> 6 != 0b10
        return np.append(0, counts_by_byte)[is_char_start], [span for _, span in words]

    def _encode(self, fragment: str) -> list[int]:
        return [token.id for token in self._model.tokenize(fragment)]


def count_prefix_tokens(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` for each row, excluding BOS and EOS tokens.

    ``prefix_tokens[i]`` is the token count of the first ``i`` code points, encoded on their own. Null or empty
    text yields ``[0]``. Duplicate rows produce duplicate results, and empty input returns an empty result.

    ``model_path`` is a SentencePiece model or the ``.json`` file of a byte-level BPE. As in the underlying
    libraries, a special token string is ordinary text for SentencePiece and a single token for byte-level BPE.
    """
    counter_cls = BytePrefixCounter if model_path.endswith(".json") else PrefixCounter
    get_counter = make_worker_loader(docs.sparkSession, model_path, counter_cls)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            counts_per_doc = list(map(get_counter().counts, batch["text"].to_pylist()))
            offsets = np.cumsum([0, *map(len, counts_per_doc)])
            counts = np.concatenate(counts_per_doc)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counts[offsets[1:] - 1].astype(np.int64),
                    "prefix_tokens": pa.ListArray.from_arrays(offsets, counts),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>"
    return select_texts(docs, id_column, text_column).mapInArrow(count_tokens, schema)


def tokens_in_prefix(prefix_tokens: Column | str, characters: Column | int) -> Column:
    """Return the token count of the first ``characters`` code points, or of the whole text if it is shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(characters), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix that encodes to at most ``budget`` tokens."""
    return F.array_max(
        F.transform(
            prefix_tokens,
            lambda num_tokens, characters: F.when(num_tokens <= budget, characters),
        )
    )
