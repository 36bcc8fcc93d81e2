"""Chat formatting with turn spans found by rendering.

A chat template is a black box: a function from a list of turns to a string.
To learn which characters of its output belong to which turn, successive
prefixes of the conversation are rendered and each output is compared with the
one before: what was added is the new turn's span.  Rendering the newest turn
once more with a probe as its text shows where within the span the text lies.
If an output does not continue the one before it, the template rewrites
history; then earlier spans don't hold, and the conversation is marked instead
of getting any.

The loss mask covers the texts of assistant turns.

Rows are ordered by turn, then role and text; repeated rows are turns of their
own.  NULL turns come first.  NULL roles and texts are empty strings.  Rows
without a conversation id form one conversation.  A conversation is handled as
a whole, like a document's text, so it has to fit into a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
_PROBE = "\x00"
#: Formatted characters that a task holds before it passes them on.
BATCH_CHARS = 4_000_000


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]


def escape(text: str) -> str:
    r"""Break up every opening ``<|``, so that no text can contain a control string: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: every turn between start and end marks, its role on the first line."""
    return "".join(f"{START}{_escape_role(t.role)}\n{escape(t.text)}{END}\n" for t in turns)


def read_turn(span: str) -> Turn:
    """The turn that ``marked_turns`` wrote as ``span``."""
    role, text = span.removeprefix(START).removesuffix(f"{END}\n").split("\n", 1)
    return Turn(_unescape_role(role), unescape(text))


class Formatted(NamedTuple):
    """``turns`` and ``texts`` are (start, end) in characters; both are empty if the template rewrites history."""

    text: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewrites_history: bool


def format_turns(turns: list[Turn], template: Template = marked_turns) -> Formatted:
    before = template([])
    spans, texts, rewrites = [], [], False
    for i, turn in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            rewrites = True
            break
        empty, probe = (template([*turns[:i], Turn(turn.role, text)]) for text in ("", _PROBE))
        start = len(before) + len(commonprefix([empty[len(before) :], probe[len(before) :]]))
        spans.append((len(before), len(now)))
        texts.append((start, start + len(now) - len(empty)))
        before = now
    if rewrites:
        return Formatted(template(turns), [], [], True)
    return Formatted(before, spans, texts, False)


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text); a turn without a conv_id is a conversation of its own.

    Columns: conv_id, formatted (the rendered text), turns and loss (arrays of
    start, end and role, in characters of ``formatted``; ``loss`` holds the texts of
    assistant turns), rewrites_history.
    """

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("role", pa.string())]))
    columns = pa.struct([("formatted", pa.string()), ("turns", span), ("loss", span), ("rewrites_history", pa.bool_())])

    def formatted(said: list[dict]) -> dict:
        said = [Turn(r["role"] or "", r["text"] or "") for r in said]
        done = format_turns(said, template)
        return {
            "formatted": done.text,
            "turns": [{"start": a, "end": b, "role": t.role} for t, (a, b) in zip(said, done.turns)],
            "loss": [{"start": a, "end": b, "role": t.role} for t, (a, b) in zip(said, done.texts) if t.role == "assistant"],
            "rewrites_history": done.rewrites_history,
        }

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, out = 0, 0, []
            for i, conversation in enumerate(batch.column("said"), 1):
                out.append(formatted(conversation.as_py()))
                size += len(out[-1]["formatted"])
                if size >= BATCH_CHARS or i == batch.num_rows:
                    done = pa.array(out, columns).flatten()
                    ids = batch.column("conv_id").slice(start, len(out))
                    yield pa.RecordBatch.from_arrays([ids, *done], ["conv_id", *(f.name for f in columns)])
                    start, size, out = i, 0, []

    turn = F.struct("turn", "role", "text")
    joined = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    single = turns.where("conv_id IS NULL").select("conv_id", F.array(turn).alias("said"))
    schema = StructType([turns.schema["conv_id"], *from_arrow_type(columns).fields])
    # Rows go through a map, not a column function: Spark would call that again for each field read from its result.
    return joined.unionByName(single).mapInArrow(render, schema)


_DIGESTS = pa.struct(
    [
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


@F.arrow_udf(from_arrow_type(_DIGESTS))
def digests(formatted: pa.Array, turns: pa.Array, loss: pa.Array) -> pa.Array:
    """Digests of the turns and of the text under the loss mask, read back from texts that ``marked_turns`` formatted."""
    out = []
    for row in zip(formatted, turns, loss):
        text, spans, masked = (value.as_py() for value in row)
        read = [read_turn(text[s["start"] : s["end"]]) for s in spans]
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in masked)
        out.append(
            {
                "n_turns": len(read),
                "turns_sha256": sha256("".join(f"{t.role}\n{t.text}\n" for t in read).encode()).hexdigest(),
                "loss_chars": len(learned),
                "loss_sha256": sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(text),
            }
        )
    return pa.array(out, _DIGESTS)
