"""Parse formatted ChatML into digests for reconciliation against the source rows."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.llm.chat import SEGMENT_SCHEMA
from mizzle.llm.chat_templates import parse_chatml, unescape
from mizzle.llm.runtime import Record, map_records

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, rewrites_history boolean"
)


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of each conversation's parsed turns and of the text its loss mask covers.

    Unsplit conversations are hashed before the shuffle. Partial SHA-256 digests cannot be merged,
    so a long conversation's segments stream in order through one task, a few at a time.
    """
    partial_df = map_records(
        formatted_df, _digest_whole, f"{SEGMENT_SCHEMA}, {_DIGEST_SCHEMA}"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("first_turn"), "part"
    )
    return map_records(sorted_df, _digest_segmented, f"conv_id long, {_DIGEST_SCHEMA}")


def _digest_whole(segments: Iterator[Record]) -> Iterator[Record]:
    for segment in segments:
        yield (
            _digest_conversation(segment["conv_id"], [segment])
            if segment["is_whole"]
            else segment
        )


def _digest_segmented(records: Iterator[Record]) -> Iterator[Record]:
    for conv_id, group in groupby(records, itemgetter("conv_id")):
        first = next(group)
        yield (
            first
            if first["n_turns"] is not None
            else _digest_conversation(conv_id, chain([first], group))
        )


def _digest_conversation(conv_id: int | None, segments: Iterable[Record]) -> Record:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        for turn in parse_chatml(segment["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in segment["loss_mask"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["text"])
        rewrites_history |= segment["rewritten_at"] is not None
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": rewrites_history,
    }
