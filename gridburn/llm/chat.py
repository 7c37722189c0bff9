"""Format conversations as training text with a loss mask, and parse that text for validation."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows
from gridburn.llm.chat_template import ChatTemplate, Turn
from gridburn.llm.corpus import text_or_empty

TRAINED_ROLE = "assistant"
SECTION_TURNS = 64
PART_CHARS = 1 << 18

_PARTS_SCHEMA = "conv_id bigint, section bigint, part bigint, text string, loss_spans array<struct<start:bigint,end:bigint>>"
_CONTENTS_SCHEMA = "conv_id bigint, section bigint, part bigint, n_turns bigint, transcript string, trained string, chars bigint"
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as `text` and the `loss_spans` to train on.

    Each turn is validated with a render/parse round trip, and conflicting content is escaped until
    the result matches the source. The spans cover exactly the assistant's messages.

    Most conversations produce one row. Long ones are distributed across tasks in `section`s of
    `section_turns` turn numbers, and a section starts a new `part` once the current one reaches
    `part_chars` characters. Each part contains only complete turns and can be parsed independently.

    Rows are ordered by turn, nulls last, then by role and text; duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Text
    is never split or truncated. Other columns are ignored. Empty input produces an empty result.
    """
    template = template or ChatTemplate()

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, section_rows in itertools.groupby(rows, itemgetter(0, 1)):
            parts = _render_parts(
                (Turn(role, text) for *_, role, text in section_rows),
                template,
                part_chars,
            )
            yield from (
                (*section_key, part_index, *part)
                for part_index, part in enumerate(parts)
            )

    sectioned_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.expr(f"turn div {section_turns} AS section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        *sectioned_df.columns
    )
    return map_partition_rows(sorted_df, render_partition, _PARTS_SCHEMA)


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted parts and compute per-conversation digests to validate a dataset against its source.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Parts are parsed before the shuffle. SHA-256
    is sequential, so each conversation is then streamed through a single task, one part at a time.

    Parts with a null `conv_id` form one conversation, and duplicate parts are counted each time. Other
    columns are ignored. Empty input produces an empty result.
    """
    template = template or ChatTemplate()

    def parse_partition(parts: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, text, spans in parts:
            turns = template.parse(text)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            yield *part_key, len(turns), "".join(
                f"{role}\n{content}\n" for role, content in turns
            ), loss_text, len(text)

    parsed_df = map_partition_rows(
        formatted_df.select("conv_id", "section", "part", "text", "loss_spans"),
        parse_partition,
        _CONTENTS_SCHEMA,
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return map_partition_rows(sorted_df, _compute_digests, _DIGESTS_SCHEMA)


def _render_parts(
    turns: Iterable[Turn], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list]]:
    text, spans = "", []
    for turn in turns:
        opening, body, closing = template.render(turn)
        text += opening if text else template.begin + opening
        if turn.role == TRAINED_ROLE:
            spans.append((len(text), len(text) + len(body)))
        text += body + closing
        if len(text) >= part_chars:
            yield text, spans
            text, spans = "", []
    if text:
        yield text, spans


def _compute_digests(contents: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in itertools.groupby(contents, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, turn_count, transcript, loss_text, char_count in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += turn_count
            loss_chars += len(loss_text)
            formatted_chars += char_count
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
