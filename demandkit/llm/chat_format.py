"""Turn conversations into training examples, one for each assistant reply.

An example holds all turns before a reply as context, then the reply, which
alone is trained on.  If turns follow the last reply, one more example without
a trained part holds the whole conversation, so that nothing is lost.

Turns are marked by control strings.  Where a text contains one, of this
template or of another common one, a backslash is put after its first
character, and backslashes are doubled.  So no text can pass for a mark, and
every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FOREIGN = "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>"
_CONTROL = re.compile(r"\\|(?=" + "|".join(map(re.escape, (TURN, TEXT, END, *FOREIGN))) + ").")
_MARKED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
EXAMPLE = "conv_id long, example long, formatted string, loss_from long, loss_until long"
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def _expand(trained_role: str):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("formatted", pa.string()),
                            ("loss_from", pa.int64()), ("loss_until", pa.int64())])
        ready: list[tuple] = []
        chars = 0
        current, context, number, complete = None, "", 0, True

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)

        for batch in batches:
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    if not complete:
                        ready.append((current, number, context, None, None))
                        chars += len(context)
                    current, context, number, complete = conv, "", 0, True
                begin = len(context) + len(head := TURN + escape(role) + TEXT)
                body = escape(text)
                context = "".join((context, head, body, END))
                complete = role == trained_role
                if complete:
                    ready.append((conv, number, context, begin, begin + len(body)))
                    number, chars = number + 1, chars + len(context)
                if chars >= BATCH_CHARS:
                    yield flush()
                    ready, chars = [], 0
        if not complete:
            ready.append((current, number, context, None, None))
        if ready:
            yield flush()

    return expand


def training_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per reply: the formatted text, and from where to where (in code points) it is trained on.

    Reads conv_id, turn, role and text.  Turns stand in order of ``turn``;
    null roles and texts count as empty, null turns come first, and rows that
    share a turn are ordered by role and text.  Rows without conv_id are one
    conversation.  Repeated rows are turns of
    their own.  A conversation's examples come together and in order.
    Memory holds one example, not a conversation's examples.
    """
    ship_with_tasks()
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text").mapInArrow(_expand(trained_role), EXAMPLE)
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in _MARKED.findall(formatted)]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, last, total, loss_chars, loss = None, "", 0, 0, hashlib.sha256()
    number, text = pa.int64(), pa.string()
    schema = pa.schema({"conv_id": number, "n_turns": number, "turns_sha256": text, "loss_chars": number,
                        "loss_sha256": text, "formatted_chars": number})

    def summary() -> dict:
        turns = read_turns(last)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        return {"conv_id": current, "n_turns": len(turns), "turns_sha256": digest.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": total}

    for batch in batches:
        done = []
        for conv, formatted, begin, end in zip(*(
                batch.column(x).to_pylist() for x in ("conv_id", "formatted", "loss_from", "loss_until"))):
            if last and conv != current:
                done.append(summary())
                total, loss_chars, loss = 0, 0, hashlib.sha256()
            current, last = conv, formatted
            total += len(formatted)
            if begin is not None:
                reply = unescape(formatted[begin:end])
                loss_chars += len(reply)
                loss.update(reply.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if last:
        yield pa.RecordBatch.from_pylist([summary()], schema)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read examples back, per conversation: turns, trained text and size.

    ``examples`` must come as ``training_examples`` gives them.  Returns
    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (all trained text) and formatted_chars.
    """
    return examples.mapInArrow(
        _summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
