"""Formatting of conversations as token ids with a loss mask, using :mod:`~ontoloom.llm.chat_template`."""

import hashlib
from collections.abc import Collection
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.batches import sanitize_text
from ontoloom.llm.chat_template import MARKERS, ChatTemplate, Turn
from ontoloom.operators.joins import skew_join
from ontoloom.operators.ranking import with_row_number
from ontoloom.operators.tables import (
    flat_map_batches,
    expand_rows,
    repartition_and_sort,
    union_all,
)
from ontoloom.storage.scratch import materialize

TURNS_PER_PART = 256

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def _group_turns_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation ``part``, with its roles and texts in turn order and a ``last`` flag.

    Short conversations are aggregated directly. Only long ones need the more expensive distributed row numbering.
    """
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    )
    long_conversations_df = materialize(
        normalized_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part),
        "long-chats",
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    single_part_df = (
        skew_join(normalized_df, long_conversations_df, "conversation", "left_anti")
        .groupBy("conversation")
        .agg(sorted_turns)
    )
    multi_part_df = (
        with_row_number(
            skew_join(normalized_df, long_conversations_df, "conversation"),
            ["conversation"],
            _TURN_ORDER,
            "place",
        )
        .groupBy(
            "conversation", F.expr(f"int((place - 1) div {turns_per_part}) as part")
        )
        .agg(sorted_turns, F.expr("bool_or(place = count) as last"))
    )
    parts_df = union_all(
        single_part_df.withColumns({"part": F.lit(0), "last": F.lit(True)}),
        multi_part_df,
    )
    return parts_df.select(
        "conversation.id", "part", "last", "turns.role", "turns.text"
    )


def _broadcast_vocabulary(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def format_conversations(
    turns_df: DataFrame,
    vocabulary_path: str,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Tokenize rows of ``conv_id, turn, role, text`` into rows of ``conv_id, part, input_ids, loss_mask``.

    The mask covers the texts of ``loss_roles`` and, if ``loss_on_turn_end`` is set, their end-of-turn markers. Each
    conversation is one row (part 0) unless it exceeds ``turns_per_part`` turns, in which case its ids are split across
    consecutive parts. Turns are ordered by ``turn`` with nulls last, then by role and text, and are not deduplicated.
    Null roles and texts are treated as empty, and null ids form one conversation. Texts of any length are encoded
    whole, using the vocabulary's own ids. Empty input returns no rows, and other columns are ignored.
    """
    vocabulary = _broadcast_vocabulary(turns_df, vocabulary_path)

    def encode_parts(parts):
        template = ChatTemplate(vocabulary.value)
        for conv_id, part, is_last, roles, texts in parts:
            turns = list(map(Turn, roles, texts))
            yield conv_id, part, *template.assemble(
                turns, part == 0, is_last, loss_roles, loss_on_turn_end
            )

    schema = "conv_id long, part int, input_ids array<int>, loss_mask array<boolean>"
    return expand_rows(
        _group_turns_into_parts(turns_df, turns_per_part), encode_parts, schema
    )


def decode_conversations(formatted_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each formatted row into its ``roles``, ``texts``, ``loss_text`` and full rendered text (``written``)."""
    vocabulary = _broadcast_vocabulary(formatted_df, vocabulary_path)

    def decode_batches(batches):
        template = ChatTemplate(vocabulary.value)
        for conv_id, part, input_ids, loss_mask in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            input_ids = input_ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
            rendered_text, turns = template.parse(input_ids)
            yield conv_id.as_py(), part.as_py(), *zip(*turns), template.loss_text(
                input_ids, loss_mask
            ), rendered_text

    schema = "conv_id long, part int, roles array<string>, texts array<string>, loss_text string, written string"
    return flat_map_batches(
        formatted_df.select("conv_id", "part", "input_ids", "loss_mask"),
        decode_batches,
        schema,
    )


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of :func:`decode_conversations` output, to check against the source.

    ``turns_sha256`` covers each role and text, each followed by a newline, and ``loss_sha256`` covers the text selected
    by the loss mask. Single-part conversations are hashed before the shuffle. Multi-part conversations are co-located
    in one partition and hashed incrementally.
    """

    def digest_parts(sorted_parts):
        for (conv_id, is_single_part), parts in groupby(
            sorted_parts, key=itemgetter(0, 1)
        ):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            totals = (0, 0, 0)
            for _, _, turns_payload, loss_payload, *counts in parts:
                turns_hasher.update(turns_payload.encode())
                loss_hasher.update(loss_payload.encode())
                totals = tuple(map(sum, zip(totals, counts)))
            yield conv_id, *(
                (turns_payload, loss_payload)
                if is_single_part
                else (turns_hasher.hexdigest(), loss_hasher.hexdigest())
            ), *totals

    is_single_part = F.col("written").startswith(MARKERS[0]) & F.col(
        "written"
    ).endswith(MARKERS[-1])
    turns_text = F.expr(
        r"array_join(zip_with(roles, texts, (role, text) -> role || '\n' || text || '\n'), '')"
    )
    parts_df = decoded_df.select(
        "conv_id",
        "part",
        is_single_part.alias("is_whole"),
        F.when(is_single_part, F.sha2(turns_text, 256))
        .otherwise(turns_text)
        .alias("said"),
        F.when(is_single_part, F.sha2("loss_text", 256))
        .otherwise(F.col("loss_text"))
        .alias("learned"),
        F.size("roles"),
        F.length("loss_text"),
        F.length("written"),
    )
    digests_df = expand_rows(
        repartition_and_sort(parts_df, ["conv_id"], "part").drop("part"),
        digest_parts,
        "conv_id long, turns_sha256 string, loss_sha256 string, n_turns long, loss_chars long, formatted_chars long",
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
