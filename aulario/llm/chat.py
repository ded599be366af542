"""Render conversations as training text with round-trip validation, using only Spark SQL functions.

The grammar is ``conversation = turn*`` and ``turn = start role separator text end``, where neither role
nor text contains a control string. A character that would start one is escaped as ``&#<code point>;``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, let
from aulario.operators.timeline import Timeline

PART_BYTES = 4 * 1024 * 1024


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus other ``reserved`` strings that a tokenizer would treat as control tokens."""

    start: str = "<s>[INST]"
    separator: str = "[/INST]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "a control string can't be empty or start with a character of an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    @property
    def _leads(self) -> str:
        return "".join(dict.fromkeys(control[0] for control in self.controls))

    @property
    def _any_control(self) -> str:
        return "|".join(map(_escape_regex, self.controls))

    @property
    def _content(self) -> str:
        return f"((?:[^{_escape_regex(self._leads)}]++|(?!{self._any_control}).)*+)"

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the least escaping needed for ``role`` and ``text`` to round-trip.

        Tries no escaping, then escaping control strings, then escaping every potentially ambiguous character.
        """
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def try_render(escape: Callable[[Column], Column]) -> Column:
            parts = (
                F.lit(self.start),
                escape(role),
                F.lit(self.separator),
                escape(text),
                F.lit(self.end),
            )
            return let(
                F.concat(*parts),
                lambda turn: F.when(self.parse(turn) == expected, turn),
            )

        attempts = map(
            try_render,
            (lambda content: content, self._escape_controls, self._escape_all),
        )
        return F.coalesce(
            *attempts, F.raise_error("a turn doesn't parse back under this template")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn, or return null if ``formatted`` is malformed.

        The pattern never backtracks, so parsing takes linear time.
        """
        start, separator, end = map(
            _escape_regex, (self.start, self.separator, self.end)
        )
        pattern = F.lit(rf"(?s)\G{start}{self._content}{separator}{self._content}{end}")

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        roles, texts = (
            F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )
        return F.when(
            F.regexp_replace(formatted, pattern, "") == "",
            F.zip_with(roles, texts, build_turn),
        )

    def lead_of(self, turn: Column) -> Column:
        """Return the prefix of a rendered turn: its start delimiter, role and separator."""
        return F.regexp_extract(
            turn,
            f"(?s)^{_escape_regex(self.start)}{self._content}{_escape_regex(self.separator)}",
            0,
        )

    def unescape(self, content: Column) -> Column:
        for char in self._leads + "&":
            content = F.replace(content, F.lit(_to_char_reference(char)), F.lit(char))
        return content

    def _escape_controls(self, content: Column) -> Column:
        for char in self._leads:
            content = F.regexp_replace(
                content,
                f"(?={self._any_control}){_escape_regex(char)}",
                _to_char_reference(char),
            )
        return content

    def _escape_all(self, content: Column) -> Column:
        for char in "&" + self._leads:
            content = F.replace(content, F.lit(char), F.lit(_to_char_reference(char)))
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each ``conv_id`` with its ``formatted`` text, the ``turns`` parsed from it, and ``loss_spans``.

    The spans cover the rendered texts of the trained role, each with a zero-based ``start`` and a ``length``
    in UTF-8 bytes. The job fails if any text doesn't round-trip to its input.

    A conversation larger than ``part_bytes`` is split at turn boundaries into multiple rows, ordered by
    ``part``, so no task has to hold all of it. Nothing is dropped, and a long turn is never split.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows become repeated turns, and rows with a null id form one conversation. Other columns are
    ignored, and empty input produces no rows.
    """
    aliased = AliasedFrame(turns)
    turns_df = aliased.rows.select(
        aliased["conv_id"].alias("conv_id"),
        aliased["turn"].isNull().alias("unnumbered"),
        aliased["turn"].alias("turn"),
        *(
            F.coalesce(aliased[name].cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
        # Only used as a tiebreaker between otherwise identical rows.
        F.monotonically_increasing_id().alias("copy"),
    ).withColumn("written", template.render(F.col("role"), F.col("text")))
    size = F.octet_length("written")
    timeline = Timeline.of(
        turns_df, ["conv_id"], ["unnumbered", "turn", "role", "text", "copy"]
    ).running_total("stop", size)

    prefix_size = F.octet_length(template.lead_of(F.col("written")))
    entry = F.struct(
        (F.col("stop") - size).alias("offset"),
        "written",
        F.xxhash64("role", "text").alias("source"),
        prefix_size.alias("lead"),
        F.when(
            F.col("role") == template.trained_role,
            size - prefix_size - len(template.end.encode()),
        ).alias("trained"),
    )
    entries = F.col("entries")

    def to_span(turn: Column) -> Column:
        start = turn["offset"] - entries[0]["offset"] + turn["lead"]
        return F.struct(
            start.cast("int").alias("start"), turn["trained"].alias("length")
        )

    hashes_match = (
        F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
        == entries["source"]
    )
    validated = F.when(hashes_match, F.col("formatted")).otherwise(
        F.raise_error("a conversation doesn't parse back")
    )
    return (
        timeline.rows()
        .groupBy("conv_id", F.floor((F.col("stop") - size) / part_bytes).alias("part"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("formatted", F.array_join(entries["written"], ""))
        .withColumn("turns", template.parse(F.col("formatted")))
        .withColumn(
            "loss_spans",
            F.transform(
                F.filter(entries, lambda turn: turn["trained"].isNotNull()), to_span
            ),
        )
        .select("conv_id", "part", validated.alias("formatted"), "turns", "loss_spans")
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def read_span(data: Column, span: Column) -> Column:
        return template.unescape(
            F.substr(data, span["start"] + 1, span["length"]).cast("string")
        )

    texts = let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: read_span(data, span)),
    )
    return F.array_join(texts, "")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to audit the output of ``format_conversations``.

    Partial SHA-256 digests can't be merged, so unlike formatting, this requires a conversation to fit in one row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"), template)
    parts = F.sort_array(F.collect_list(F.struct("part", "lines", "trained")))
    all_lines, all_loss_text = (
        F.array_join(parts[name], "") for name in ("lines", "trained")
    )
    return (
        formatted_df.withColumns(
            {"lines": F.array_join(lines, ""), "trained": loss_text}
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sha2(all_lines, 256).alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            F.sha2(all_loss_text, 256).alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )
