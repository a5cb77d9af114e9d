"""Chat transcripts rebuilt from event logs and rendered with a loss mask.

A log says how messages came about: text streamed in parts, edits that replace
it, and regenerations that start an answer anew.  Events are partitioned by
message, put in sequence and folded into the final text; the messages of a
conversation are then rendered in order.  A conversation is a stream of parts
of bounded size, so a very long one never has to fit into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A part of a rendered conversation ends after the message that brings it to so many characters.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Text in which no control string can stand: every "<|" gets a backslash inside, as do those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<" in text else text


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, position, role, text): each message as its last events leave it.

    ``events`` has conv_id, message_id, seq (any type with an order), kind, role
    and text.  Kinds: "delta" adds text; "edit" and "regenerate" begin the text
    anew with their own.  An event delivered twice counts once.  A message
    stands where its first event does and has the last role given.  Null text
    is empty; other kinds and events without a message are ignored; other
    columns are dropped.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = F.array_sort(F.collect_set(event))
    # Only the parts from the last new beginning on count; they are joined once, however many there are.
    begun = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))), F.lit(0))
    text = F.array_join(F.slice(F.col("log.text"), begun + 1, F.size("log")), "")
    roles = F.filter(F.col("log.role"), lambda r: r.isNotNull())
    return (events.where("kind in ('delta', 'edit', 'regenerate') and message_id is not null")
            .groupBy("conv_id", "message_id").agg(log.alias("log")).select(
                "conv_id", "message_id", F.get("log", F.lit(0))["seq"].alias("position"),
                F.get(roles, F.size(roles) - 1).alias("role"), text.alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, part, formatted, loss_start, loss_end): conversations in the template, with spans that are trained on.

    A message is START, its role, a line break, its text, END and a line break;
    the spans are the texts of the role assistant, as characters of their part.
    The parts of a conversation follow each other in one partition; joined, they
    are the whole.  Messages stand by position, then by role and text.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, part, out, size, starts, ends = None, 0, [], 0, [], []

        def done() -> pa.RecordBatch:
            columns = [pa.array([conv], pa.int64()), pa.array([part], pa.int64()), pa.array(["".join(out)]),
                       pa.array([starts], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "formatted", "loss_start", "loss_end"])

        for batch in batches:
            for c, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if out and (c != conv or size >= PART_CHARS):
                    yield done()
                    part, out, size, starts, ends = part + 1 if c == conv else 0, [], 0, [], []
                conv = c
                head = START + escape(role or "").replace("\n", "<|line|>") + "\n"
                body = escape(text or "")
                if role == "assistant":
                    starts.append(size + len(head))
                    ends.append(size + len(head) + len(body))
                out.append(head + body + END + "\n")
                size += len(out[-1])
        if out:
            yield done()

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        parts, "conv_id long, part long, formatted string, loss_start array<long>, loss_end array<long>")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every message in rendered text."""
    at = 0
    while at < len(formatted):
        line, end = formatted.index("\n", at), formatted.index(END, at)
        yield unescape(formatted[at + len(START): line].replace("<|line|>", "\n")), unescape(formatted[line + 1: end])
        at = end + len(END) + 1


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from ``render``'s parts as they come."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv, turns = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))], pa.schema(
                [(name, pa.string() if name.endswith("256") else pa.int64()) for name in names]))

        for batch in batches:
            for c, part, formatted, starts, ends in zip(*(x.to_pylist() for x in batch.columns)):
                if part == 0:
                    if turns:
                        yield done()
                    conv, n, turns, loss, loss_chars, chars = c, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                chars += len(formatted)
                for role, text in read_turns(formatted):
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for a, b in zip(starts, ends):
                    text = unescape(formatted[a:b])
                    loss_chars += len(text)
                    loss.update(text.encode())
        if turns:
            yield done()

    return rendered.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
