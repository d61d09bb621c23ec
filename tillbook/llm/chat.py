"""Format conversations for training by running a template's state machine over their turns.

Formatting never requires a whole conversation in one partition. Turns are sorted into equally sized
range partitions, and each partition runs the state machine from every possible entry state.
Chaining the partitions' exit states then gives the actual state in which a conversation entered
each partition, which selects the correct run.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ascending_sort_keys, null_to_zero
from tillbook.llm.chat_template import CHATML, REJECTED, START, ChatTemplate
from tillbook.llm.tasks import Columns, map_batches, materialize_table, text_column
from tillbook.operators.joins import join_null_safe
from tillbook.session import get_parallelism

_ENTRY_STATES_SCHEMA = "slice int, conv_id long, turns_before long, entry string"
_FORMATTED_SCHEMA = """
    conv_id long, position long, role string, exits map<string, string>,
    segments array<struct<text: string, loss: boolean>>
"""
_AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, in_order boolean, valid boolean
"""
_AUDIT_BATCH_SIZE = 4096


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return each turn's ``conv_id``, ``position``, ``role``, resulting ``state`` and ``segments``.

    A conversation's formatted text is its segments concatenated by position. Out-of-order turns are
    also formatted, with state ``rejected``; positions before the first rejected turn are valid.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and the MD5 of the text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_column("role").alias("role"),
        text_column().alias("text"),
        F.md5(text_column()).alias("digest"),
    )
    sort_keys = ascending_sort_keys("conv_id", "turn", "role", "digest")
    partitioned = normalized.repartitionByRange(
        get_parallelism(turns.sparkSession), *sort_keys
    )
    emit = partial(_emit_segments, template)
    formatted = map_batches(
        partitioned.sortWithinPartitions(*sort_keys), emit, _FORMATTED_SCHEMA
    )
    formatted = materialize_table(
        formatted.withColumn("slice", F.spark_partition_id()), "turns"
    )
    entry_states = F.broadcast(_compute_entry_states(formatted))
    exit_state = F.try_element_at("exits", F.coalesce("entry", F.lit(START)))
    return join_null_safe(formatted, entry_states, ["slice", "conv_id"]).select(
        "conv_id",
        (F.col("position") + null_to_zero("turns_before")).alias("position"),
        "role",
        F.coalesce(exit_state, F.lit(REJECTED)).alias("state"),
        "segments",
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return ``valid`` and ``first_rejected`` for each ``conv_id`` in ``format_turns`` output."""
    return formatted.groupBy("conv_id").agg(
        F.max_by("state", "position").isin(*template.accepting).alias("valid"),
        F.min(F.when(F.col("state") == REJECTED, F.col("position"))).alias(
            "first_rejected"
        ),
    )


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of ``format_turns`` and compute checksums for each conversation.

    ``turns_sha256`` covers each role and text, each followed by a newline. ``loss_sha256`` covers
    the unescaped text included in the loss. Partial SHA-256 hashes cannot be merged, so each
    conversation is streamed through a single task, one turn at a time.
    """
    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    audit_input = sorted_turns.select("conv_id", "state", "segments")
    return map_batches(audit_input, partial(_audit_batches, template), _AUDIT_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _emit_segments(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Format a partition's turns. ``exits`` maps each entry state to the state after the turn."""

    @lru_cache(maxsize=1024)
    def advance(
        exit_states: tuple[tuple[str, str], ...], role: str
    ) -> tuple[tuple[str, str], ...]:
        return tuple(
            (entry, template.step(state, role)) for entry, state in exit_states
        )

    initial_states = tuple((state, state) for state in template.transitions)
    current_conv_id, position, exit_states = None, 0, initial_states
    for batch in batches:
        rows = []
        for conv_id, role, text in _iter_rows(
            [batch.select(["conv_id", "role", "text"])]
        ):
            if conv_id != current_conv_id:
                current_conv_id, position, exit_states = conv_id, 0, initial_states
            exit_states = advance(exit_states, role)
            rows.append(
                (conv_id, position, role, exit_states, template.segments(role, text))
            )
            position += 1
        yield dict(
            zip(("conv_id", "position", "role", "exits", "segments"), zip(*rows))
        )


def _compute_entry_states(formatted: DataFrame) -> DataFrame:
    """Return the conversation that may continue into each partition, its turn count and state."""
    sort_key = F.struct(F.col("conv_id").isNull(), "conv_id", "position")
    last_turn = F.max_by(F.struct("conv_id", "position", "exits"), sort_key)
    last_turns = formatted.groupBy("slice").agg(last_turn)
    entry_states = []
    current_conv_id = None
    n_turns = 0
    state = START
    for partition_id, (conv_id, position, exit_states) in sorted(
        last_turns.collect(), key=itemgetter(0)
    ):
        entry_states.append((partition_id, current_conv_id, n_turns, state))
        if conv_id != current_conv_id:
            current_conv_id = conv_id
            n_turns = 0
            state = START
        n_turns = n_turns + position + 1
        state = exit_states.get(state, REJECTED)
    return formatted.sparkSession.createDataFrame(entry_states, _ENTRY_STATES_SCHEMA)


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    conversations = groupby(_iter_rows(batches), itemgetter(0))
    audits = (
        _audit_conversation(template, conv_id, turns)
        for conv_id, turns in conversations
    )
    while audit_batch := list(islice(audits, _AUDIT_BATCH_SIZE)):
        yield {name: [audit[name] for audit in audit_batch] for name in audit_batch[0]}


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, turns: Iterator[tuple]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, state, segments in turns:
        formatted = "".join(segment["text"] for segment in segments)
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(part["text"] for part in segments if part["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "in_order": state != REJECTED,
        "valid": state in template.accepting,
    }
