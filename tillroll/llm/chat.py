"""Format conversations as training texts of a limited number of tokens, with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

#: Beginnings of control strings, of this template and of other common ones, without their
#: first character.  Inside texts, a backslash is put after that character.
_CONTROL = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")

#: Turns of a conversation formatted in one piece; the next piece repeats the last turns as history.
PIECE = 1_024
#: Tokens that a turn's marks add.
MARKS = 4

WINDOW = "piece long, window int, text string, repeated int, tokens long, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """The text without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def count_tokens(text: Column) -> Column:
    """Words and single other marks, a stand-in for a tokenizer's count."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\w+|[^\w\s]")), F.lit(0)).cast("long")


def spans(tokens: np.ndarray, budget: int, history: int, start: int = 0) -> list[tuple[int, int, int]]:
    """Windows (first repeated turn, first new turn, end) over turns of the given sizes.

    Prefix sums place each end at the last turn that fits.  A window repeats the turns before it
    that fit into ``history`` tokens, fewer if the first new turn needs the room.  A turn that
    is larger than the budget gets a window of its own.  Turns before ``start`` are only repeated.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    windows = []
    while start < len(tokens):
        spare = min(history, max(0, budget - int(tokens[start])))
        back = int(np.searchsorted(sums, sums[start] - spare, "left"))
        end = int(np.searchsorted(sums, sums[back] + budget, "right")) - 1
        windows.append((back, start, max(end, start + 1)))
        start = windows[-1][2]
    return windows


def _last_turns(turns: list[dict], history: int) -> list[dict]:
    """The last turns that fit into ``history`` tokens together."""
    at = len(turns)
    while at and turns[at - 1]["tokens"] <= history:
        at -= 1
        history -= turns[at]["tokens"]
    return turns[at:]


def _format(before: list[dict], turns: list[dict], system: dict | None, inside: bool, budget: int, history: int) -> Iterator[dict]:
    """Windows over ``turns``, which follow those ``before``; ``inside`` says that the system turn is the first of them."""
    first, turns = len(before), [*before, *turns]
    room = budget - (system["tokens"] if system else 0)
    for number, (back, start, end) in enumerate(spans(np.array([t["tokens"] for t in turns]), room, history, first)):
        shown = [*([system] if system and (back or not inside) else []), *turns[back:end]]
        out, at, loss, repeated = [], 0, [], len(shown) - (end - start)
        for i, turn in enumerate(shown):
            body = escape(turn["text"] or "")
            piece = f"{ROLE}{escape(turn['role'] or '')}{TEXT}{body}{END}"
            if i >= repeated and turn["role"] == "assistant" and body:
                loss.append({"start": at + len(piece) - len(END) - len(body), "end": at + len(piece) - len(END)})
            out.append(piece)
            at += len(piece)
        yield {"window": number, "text": "".join(out), "repeated": repeated, "tokens": sum(t["tokens"] for t in shown), "loss": loss}


def format_conversations(turns: DataFrame, budget: int = 2_048, history: int = 256, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text", tokens=count_tokens) -> DataFrame:
    """Training windows: the conversation, ``piece``, ``window``, ``text``, ``repeated``, ``tokens``, ``loss``.

    Each window fits the budget, unless a single turn doesn't.  It starts with the conversation's
    first turn, if that is a system turn, and some turns of history; ``repeated`` counts the turns that an earlier window had as new.
    ``loss`` gives the code-point spans of the new assistant texts, so each is learned once.
    Null texts and roles are formatted as empty ones.  Turns are ordered by number, null first,
    then role and text; repeated rows are turns of their own.  Conversations of more than 1,024
    turns are formatted in pieces by different tasks, each with the history that its first window repeats.
    """
    if history >= budget:
        raise ValueError("the history must leave room for new turns")
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
                        F.coalesce(F.floor(F.col(turn) / PIECE), F.lit(-1)).alias("piece"), (tokens(F.col(text)) + MARKS).alias("tokens"))
    line = F.struct("turn", "role", "text", "tokens")
    pieces = rows.groupBy("id", "piece").agg(F.array_sort(F.collect_list(line)).alias("turns"))
    kind = turns.schema[conversation].dataType.simpleString()

    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if before is None or row["of"] != current:
                    current, before = row["of"], []
                    own = row["last"][1:] if row["whole"] and row["last"][0]["role"] == "system" else row["last"]
                else:
                    out.append({"of": current, "at": row["at"], "before": before})
                    own = row["last"]
                before = _last_turns([*before, *own], history)
            yield pa.RecordBatch.from_pylist(out, pa.schema([batch.schema.field("of"), batch.schema.field("at"), batch.schema.field("last").with_name("before")]))

    # every turn has its marks, so no more turns than these fit into the history
    most = max(1, history // MARKS)
    long = rows.groupBy("id").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high").select(F.col("id").alias("of"))
    ends = (pieces.join(long, F.col("id").eqNullSafe(F.col("of")), "left_semi")
            .select(F.col("id").alias("of"), F.col("piece").alias("at"), (F.size("turns") <= most).alias("whole"),
                    F.slice("turns", F.greatest(F.size("turns") - (most - 1), F.lit(1)), most).alias("last")))
    shape = pieces.schema["turns"].dataType.simpleString()
    earlier = ends.repartition("of").sortWithinPartitions("of", "at").mapInArrow(carried, f"of {kind}, at long, before {shape}")
    pieces = (pieces.join(earlier, F.col("id").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")), "left")
              .select("id", "piece", "turns", "before"))
    system = (rows.groupBy("id").agg(F.min(F.struct("piece", "turn", "role", "text", "tokens")).alias("system"))
              .where("system.role = 'system'").withColumnRenamed("id", "of"))
    joined = pieces.join(system, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "piece", "before", "turns", "system")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                first = row["system"]
                rows += [{"id": row["id"], "piece": row["piece"], **window}
                         for window in _format(row["before"] or [], row["turns"], first, bool(first) and first["piece"] == row["piece"], budget, history)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    identity = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("id", identity), ("piece", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
                        ("tokens", pa.int64()), ("loss", pa.list_(span))])
    return joined.mapInArrow(formatted, f"id {kind}, {WINDOW}").withColumnRenamed("id", conversation)


def read_turns(text: str) -> list[tuple[str, str, int]]:
    """Role, text and the start of the escaped text of each turn of a formatted window."""
    turns, at = [], 0
    while at < len(text):
        middle = text.index(TEXT, at)
        end = text.index(END, middle)
        turns.append((unescape(text[at + len(ROLE):middle]), unescape(text[middle + len(TEXT):end]), middle + len(TEXT)))
        at = end + len(END)
    return turns


def conversation_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What formatted windows say, read back from their texts and loss spans, per conversation.

    ``turns_sha256`` covers role, newline, text and newline of every new turn in order, and
    ``loss_sha256`` all unescaped text under the loss mask.  The windows of a conversation are
    read in order as a stream, so long ones are never held whole.
    """
    kind = windows.schema[conversation].dataType.simpleString()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, state, current = [], None, None

        def close() -> None:
            if state:
                done.append((current, state["turns"], state["all"].hexdigest(), state["loss"], state["learned"].hexdigest(), state["chars"]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (ids, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

        ids = None
        for batch in batches:
            ids = batch.schema.field(0).type
            for row in batch.to_pylist():
                if state is None or row["id"] != current:
                    close()
                    current = row["id"]
                    state = {"turns": 0, "loss": 0, "chars": 0, "all": sha256(), "learned": sha256()}
                for role, text, _ in read_turns(row["text"])[row["repeated"]:]:
                    state["all"].update(f"{role}\n{text}\n".encode())
                    state["turns"] += 1
                for span in row["loss"]:
                    learned = unescape(row["text"][span["start"]:span["end"]])
                    state["learned"].update(learned.encode())
                    state["loss"] += len(learned)
                state["chars"] += len(row["text"])
            yield batch_of(done)
            done.clear()
        close()
        if done:
            yield batch_of(done)

    rows = windows.select(F.col(conversation).alias("id"), "piece", "window", "text", "repeated", "loss")
    return (rows.repartition("id").sortWithinPartitions("id", "piece", "window")
            .mapInArrow(digested, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", conversation))
