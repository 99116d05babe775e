"""Render canonical turns as training text with a loss mask, and parse both back, using built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.functions.planning import bind
from axlework.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from axlework.llm.documents import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    Text is escaped so that it cannot inject a turn. A backslash is inserted after the first character of both
    markers and of the ``reserved`` strings, which tokenizers also treat as control tokens, and literal
    backslashes are doubled. Roles are percent-encoded, which leaves ordinary role names unchanged.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        for token in self._controls():
            if len(token) < 2 or "\\" in token or token[0] in token[1:]:
                raise ValueError(
                    f"{token!r} needs two characters, no backslash, and its first one only once."
                )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text,
            rf"(?s)\\|(?={'|'.join(map(_quote_regex, self._controls()))}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column | str) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans``, given as end-exclusive code point offsets."""
        suffix = self.turn_end + "\n"

        def render_turn(turn: Column) -> Column:
            prefix = F.concat(
                F.lit(self.turn_start),
                F.url_encode(text_or_empty(turn.role)),
                F.lit("\n"),
            )
            rendered = F.concat(
                prefix, self.escape(text_or_empty(turn.text)), F.lit(suffix)
            )
            is_trained = turn.role.isin(*self.trained_roles)
            return F.struct(
                rendered.alias("whole"),
                F.length(prefix).alias("opening"),
                is_trained.alias("trained"),
            )

        def compute_loss_span(part: Column, end: Column) -> Column:
            start = end - F.length(part.whole) + part.opening
            return F.when(
                part.trained,
                F.struct(start.alias("start"), (end - len(suffix)).alias("end")),
            )

        def concat_turns(parts: Column) -> Column:
            end_offsets = _prefix_sums(
                F.transform(parts, lambda part: F.length(part.whole))
            )
            spans = F.filter(
                F.zip_with(parts, end_offsets, compute_loss_span),
                lambda span: span.isNotNull(),
            )
            return F.struct(
                F.array_join(parts.whole, "").alias("text"), spans.alias("loss_spans")
            )

        return bind(F.transform(turns, render_turn), concat_turns)

    def read_turns(self, text: Column | str) -> Column:
        """Parse rendered text back into turns."""
        pattern = F.lit(
            rf"(?s){_quote_regex(self.turn_start)}(.*?)\n(.*?){_quote_regex(self.turn_end)}\n"
        )
        roles, bodies = (F.regexp_extract_all(text, pattern, group) for group in (1, 2))

        def decode_turn(role: Column, body: Column) -> Column:
            return F.struct(
                F.url_decode(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.zip_with(roles, bodies, decode_turn)

    def trained_texts(self, text: Column | str, loss_spans: Column | str) -> Column:
        """Return the unescaped substring covered by each loss span of the rendered text."""

        # UTF-32 uses four bytes per code point, so a span can be sliced without scanning from the start of the text.
        # The preceding newline is decoded too, so that a leading U+FEFF is not mistaken for a byte order mark.
        def extract_span(span: Column, encoded: Column) -> Column:
            span_bytes = F.substring(
                encoded, 4 * span.start - 3, 4 * (span.end - span.start + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return bind(
            F.encode(text, "UTF-32"),
            lambda encoded: F.transform(
                loss_spans, lambda span: extract_span(span, encoded)
            ),
        )

    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    id_column: str = "conv_id",
    json_column: str = "record",
) -> DataFrame:
    """Format JSON records of any known layout as ``conv_id``, ``fingerprint``, ``layout``, ``text`` and ``loss_spans``.

    The spans cover the text of each trained turn, excluding the markers; an empty turn has an empty span. Records
    that ``normalize_turns`` cannot parse are returned with null text and spans. No shuffle is required.
    """
    normalized_df = normalize_turns(records_df, layouts, id_column, json_column)
    return normalized_df.select(
        "conv_id", "fingerprint", "layout", F.inline(F.array(template.render("turns")))
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one sum at a time would take quadratic time."""

    def scan_step(sums: Column, offset: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )
        return F.when(offset < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(28)]), values, scan_step)
