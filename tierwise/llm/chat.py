"""Format conversations as token sequences with a loss mask, and read them back.

Every role and text is encoded on its own, and reserved token ids beyond the
vocabulary are put between them, so no text can produce a marker. Where a text
contains a marker's string, a backslash is slipped in behind its first character;
the sequence can thus also be written out as plain text and still be taken apart.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tierwise.config import Bounds
from tierwise.operators.bounded import broadcast_if_bounded

# How the rank files' tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that are encoded at a time; the splitter fails on far longer white space.
_SLICE = 100_000
# Conversations with more turns than this are cut into several rows.
LONG_TURNS = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """``begin`` role ``say`` text ``end``, for every turn. The three markers share a
    first character that comes nowhere else in them. ``learned``: roles whose texts
    the loss mask covers."""

    begin: str = "<turn>"
    say: str = "<text>"
    end: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        lead = self.begin[:1]
        if not lead or lead == "\\" or any(m[:1] != lead or lead in m[1:] or "\\" in m for m in self.markers) or len(set(self.markers)) < 3:
            raise ValueError("markers need one common first character that comes nowhere else in them, and no backslash")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.begin, self.say, self.end

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        lead, rest = re.escape(self.begin[0]), "|".join(re.escape(m[1:]) for m in self.markers)
        return re.compile(rf"(?<={lead})(?=\\*(?:{rest}))"), re.compile(rf"(?<={lead})\\(?=\\*(?:{rest}))")

    def escape(self, text: str) -> str:
        """The text without any marker's string."""
        return self._patterns[0].sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub("", text)


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary's rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names. Read once, where the job is started."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def _encode(encoding, text: str) -> np.ndarray:
    parts = [encoding.encode_ordinary(text[i : i + _SLICE]) for i in range(0, len(text), _SLICE)]
    return np.array([t for part in parts for t in part], np.int32)


def assemble(turns: list[tuple[str, str]], template: ChatTemplate, encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of ``(role, text)`` turns one after the other, their loss mask, and where
    each turn ends."""
    begin, say, end = (np.array([encoding.n_vocab + i], np.int32) for i in range(3))
    parts = [p for role, text in turns for p in (begin, _encode(encoding, template.escape(role)), say, _encode(encoding, template.escape(text)), end)]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    learned = np.flatnonzero([role in template.learned for role, _ in turns])
    # One up where a learned text begins and one down behind it: the running sum is the mask.
    steps = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(steps, ends[5 * learned + 2], 1)
    np.add.at(steps, ends[5 * learned + 3], -1)
    return np.concatenate(parts), np.cumsum(steps[:-1], dtype=np.int8).astype(bool), ends[4::5]


def disassemble(tokens: np.ndarray, mask: np.ndarray, template: ChatTemplate, encoding) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, learned part of the text and written-out length of every turn."""
    marks = np.flatnonzero(tokens >= encoding.n_vocab)
    extra = sum(map(len, template.markers))
    for begin, say, end in marks.reshape(-1, 3).tolist():
        role, text = (encoding.decode_bytes(tokens[a + 1 : b].tolist()).decode() for a, b in ((begin, say), (say, end)))
        under = tokens[begin : end + 1][mask[begin : end + 1]]
        learned = encoding.decode_bytes(under[under < encoding.n_vocab].tolist()).decode()
        yield template.unescape(role), template.unescape(text), template.unescape(learned), len(role) + len(text) + extra


def format_conversations(turns: DataFrame, ranks: bytes, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``whole``, ``n_turns``, ``tokens`` and
    ``loss_mask`` (true where the model learns).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each other by
    ``turn``, null first; equal ones by role and then in a fixed order of their texts.
    Repeated rows stay. A null role or text counts as empty, and a null ``conv_id`` is
    a conversation like any other. Other columns are ignored. The ids of the
    markers follow the vocabulary's last id.

    Conversations of more than 10,000 turns are formatted by many tasks, so each
    fills several rows; ``part`` gives their order and ``whole`` is false.
    """
    spark = turns.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text).alias("tie"), text.alias("text"))
    order = ["conv_id", "turn", "role", "tie"]
    types = [turns.schema["conv_id"], StructField("part", LongType()), StructField("whole", BooleanType()), StructField("n_turns", LongType())]
    schema = StructType([*types, StructField("tokens", ArrayType(IntegerType())), StructField("loss_mask", ArrayType(BooleanType()))])

    def formatter(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoding, done = _encoding(shared.value), 0
            conversations, held = None, []

            def rows_of(ids: pa.Array, held: list[tuple[str, str]], done: int) -> pa.RecordBatch:
                codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
                last = np.append(np.flatnonzero(np.diff(codes)), len(codes) - 1)
                tokens, mask, ends = assemble(held, template, encoding)
                offsets = pa.array(np.concatenate([[0], ends[last]]), pa.int32())
                part = (TaskContext.get().partitionId() << 33) + done + np.arange(len(last))
                columns = [ids.take(pa.array(last)), part, np.full(len(last), whole), np.diff(last, prepend=-1)]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (tokens, mask)]
                return pa.RecordBatch.from_arrays([*(c if isinstance(c, pa.Array) else pa.array(c) for c in columns), *lists], names=schema.names)

            for batch in batches:
                new = batch.column("conv_id")
                conversations = new if conversations is None else pa.concat_arrays([conversations, new])
                held += zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
                # The last conversation may go on in the next batch.
                codes = conversations.dictionary_encode(null_encoding="encode").indices.to_numpy()
                ready = int(np.searchsorted(codes, codes[-1])) if whole and len(codes) else len(codes)
                if ready:
                    out = rows_of(conversations[:ready], held[:ready], done)
                    done += out.num_rows
                    yield out
                    conversations, held = conversations[ready:], held[ready:]
            if held:
                yield rows_of(conversations, held, done)

        return run

    sizes = rows.groupBy(F.col("conv_id").alias("_long")).count().where(F.col("count") > LONG_TURNS).select("_long")
    long, n_long = sizes, sizes.count()
    usual = rows
    if n_long:
        long, _ = broadcast_if_bounded(sizes, Bounds().max_broadcast_rows, n_long)
        usual = rows.join(long, rows["conv_id"].eqNullSafe(long["_long"]), "left_anti")
    usual = usual.repartition("conv_id").sortWithinPartitions(*order)
    result = usual.select("conv_id", "role", "text").mapInArrow(formatter(True), schema)
    if n_long:
        cut = rows.join(long, rows["conv_id"].eqNullSafe(long["_long"]), "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
        result = result.unionByName(cut.select("conv_id", "role", "text").mapInArrow(formatter(False), schema))
    return result


def conversation_digests(formatted: DataFrame, ranks: bytes, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline
    for every turn), ``loss_chars`` and ``loss_sha256`` of all text under the loss mask,
    and ``formatted_chars`` of the sequence written out. A conversation in several
    rows is digested in order, one row at a time.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    conv_id = formatted.schema["conv_id"]
    counts = [StructField(c, LongType()) for c in ("part", "n_turns", "loss_chars", "formatted_chars")]
    read = StructType([conv_id, *counts, StructField("whole", BooleanType()), StructField("turns", BinaryType()), StructField("loss", BinaryType())])
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    digested = StructType([conv_id, *(StructField(n, StringType() if n.endswith("sha256") else LongType()) for n in names)])

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            out = []
            for tokens, mask, whole in zip(batch.column("tokens"), batch.column("loss_mask"), batch.column("whole").to_pylist()):
                turns = list(disassemble(tokens.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), template, encoding))
                said = "".join(f"{role}\n{text}\n" for role, text, _, _ in turns).encode()
                loss = "".join(learned for _, _, learned, _ in turns)
                lengths = len(loss), sum(t[3] for t in turns)
                # Only conversations in several rows still need their texts.
                out.append((len(turns), *lengths, *(sha256(x).digest() if whole else x for x in (said, loss.encode()))))
            n, chars, written, said, loss = (list(x) for x in zip(*out)) if out else [[]] * 5
            numbers = [pa.array(x, pa.int64()) for x in (n, chars, written)]
            columns = [batch.column("conv_id"), batch.column("part"), *numbers, batch.column("whole"), pa.array(said, pa.binary()), pa.array(loss, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=read.names)

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers, hashes = None, [], []

        def result() -> tuple:
            return current[0], numbers[0], hashes[0].hexdigest(), numbers[1], hashes[1].hexdigest(), numbers[2]

        for batch in batches:
            out = []
            for row in zip(*(batch.column(c) for c in read.names)):
                conv, _, *new, whole, said, loss = (x.as_py() for x in row)
                if current != (conv,) and current is not None:
                    out.append(result())
                    current = None
                if whole:
                    out.append((conv, new[0], said.hex(), new[1], loss.hex(), new[2]))
                    continue
                if current is None:
                    current, numbers, hashes = (conv,), [0, 0, 0], [sha256(), sha256()]
                numbers = [a + b for a, b in zip(numbers, new)]
                hashes[0].update(said)
                hashes[1].update(loss)
            yield _batch(out, batch.schema.field("conv_id").type, digested)
        if current is not None:
            yield _batch([result()], None, digested)

    parts = formatted.mapInArrow(take_apart, read)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(join_parts, digested)


def _batch(rows: list[tuple], first: pa.DataType | None, schema: StructType) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    types = [first, *(pa.string() if isinstance(f.dataType, StringType) else pa.int64() for f in schema.fields[1:])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)
