"""Byte-pair encoding of whole documents with a public vocabulary, and back.

Merges run over all new words of a batch at once. An index maps every adjacent
pair of symbols to its positions; the pair with the lowest rank is merged at all
its positions before the next one is looked at, and only the lists of the
neighbouring pairs change. Words seen before come from a bounded memory.

Supported are vocabulary files of the ``tokenizers`` library that lower-case and
split on words before a byte-level model, and that have no decoder of their own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

# Below this character all Unicode versions in use agree on letters, digits and case.
_SETTLED = "\u0530"
_MEMORY_WORDS = 300_000
# Bytes of text or tokens that are converted at a time, besides the last document's.
_SLICE = 1 << 20
_TOKENS = StructField("tokens", ArrayType(IntegerType(), True))
_DIGESTS = (("n_tokens", LongType()), ("ids_sha256", StringType()), ("decoded_sha256", StringType()))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is visible, else the next unused one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes texts with the vocabulary whose JSON is ``spec``."""

    def __init__(self, spec: str):
        import tokenizers

        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or data.get("decoder") or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only byte-level BPE vocabularies without a decoder are supported")
        self._library = tokenizers.Tokenizer.from_str(spec)
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        end = model.get("end_of_word_suffix") or ""
        self._inner = [vocab[c] for c in byte_characters()]
        self._last = [vocab[c + end] for c in byte_characters()]
        added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self._added = added
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        split = data["pre_tokenizer"]["pretokenizers"][0]
        self._words = regex.compile(split["pattern"]["Regex"])
        self._known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words that the merges work on, as the vocabulary's own rules cut them."""
        if text.isascii() or max(text) < _SETTLED:
            # The vocabulary lower-cases one character at a time, so a sigma at a word's end is like any other.
            return self._words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        plain = self._library.normalizer.normalize_str(text)
        return [plain[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(plain)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words together through the pair index."""
        symbol: list[int] = []
        after: list[int] = []
        before: list[int] = []
        starts = []
        for word in words:
            raw = word.encode()
            start = len(symbol)
            starts.append(start)
            symbol += [self._inner[b] for b in raw[:-1]]
            symbol.append(self._last[raw[-1]])
            n = len(raw)
            after += [*range(start + 1, start + n), -1]
            before += [-1, *range(start, start + n - 1)]
        places: dict[tuple[int, int], list[int]] = {}
        ranks: list[tuple[int, tuple[int, int]]] = []
        merges = self._merges

        def note(at: int) -> None:
            pair = (symbol[at], symbol[after[at]])
            if pair in places:
                places[pair].append(at)
            elif pair in merges:
                places[pair] = [at]
                heappush(ranks, (merges[pair][0], pair))

        for at, following in enumerate(after):
            if following >= 0:
                note(at)
        while ranks:
            _, pair = heappop(ranks)
            merged = merges[pair][1]
            for at in sorted(places.pop(pair)):
                following = after[at]
                if following < 0 or symbol[at] != pair[0] or symbol[following] != pair[1]:
                    continue  # an earlier merge took one of the two
                symbol[at], symbol[following] = merged, -1
                after[at] = after[following]
                if after[at] >= 0:
                    before[after[at]] = at
                    note(at)
                if before[at] >= 0:
                    note(before[at])
        for word, start in zip(words, starts):
            ids = []
            while start >= 0:
                ids.append(symbol[start])
                start = after[start]
            self._known[word] = np.array(ids, "<u4").tobytes()

    def encode_batch(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a null or empty text has none. The strings of the
        added tokens are encoded as those tokens."""
        parts = []
        for text in texts:
            pieces = self._added_pattern.split(text or "") if self._added_pattern else [text or ""]
            parts.append([piece if piece in self._added else self.words(piece) for piece in pieces])
        new = {w for pieces in parts for piece in pieces if not isinstance(piece, str) for w in piece if w not in self._known}
        if len(self._known) + len(new) > _MEMORY_WORDS:
            self._known.clear()
            new = {w for pieces in parts for piece in pieces if not isinstance(piece, str) for w in piece}
        self._learn(list(new))
        known = self._known
        for pieces in parts:
            raw = b"".join(
                self._added[piece].to_bytes(4, "little") if isinstance(piece, str) else b"".join([known[w] for w in piece]) for piece in pieces
            )
            yield np.frombuffer(raw, "<u4")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PairIndexEncoder:
    return PairIndexEncoder(spec)


@lru_cache(maxsize=2)
def _token_strings(spec: str) -> dict[int, str]:
    data = json.loads(spec)
    return {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data.get("added_tokens", [])}


def decode(ids: np.ndarray, tokens: dict[int, str]) -> str:
    """The tokens' strings joined by spaces, as the library joins them when the
    vocabulary has no decoder."""
    return " ".join([tokens[i] for i in ids.tolist()])


def read_vocabulary(path: str | None = None) -> str:
    """The JSON of a vocabulary file, by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names. Read once, where the job is started."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded size: a new one begins where the texts or
    token lists of ``column`` have filled another ``_SLICE`` bytes or tokens."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    filled = np.cumsum(length(values).fill_null(0).to_numpy(zero_copy_only=False)) // _SLICE
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _replace_column(df: DataFrame, column: str, new: list[StructField], convert) -> DataFrame:
    """``df`` with ``column`` replaced by the columns ``new``, converted in slices of bounded size."""
    at = df.columns.index(column)
    schema = StructType([*df.schema.fields[:at], *new, *df.schema.fields[at + 1 :]])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, column):
                columns = [*part.columns]
                columns[at : at + 1] = convert(part.column(at))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, schema)


def _token_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``tokens array<int>``; other columns stay.

    A null or empty text has an empty list. ``vocabulary`` is the JSON of the
    vocabulary file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    return _replace_column(docs, text, [_TOKENS], lambda texts: [_token_lists(list(_encoder(shared.value).encode_batch(texts.to_pylist())))])


def encode_round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``tokens`` and ``decoded_sha256``, the digest of the text that
    they decode to; other columns stay. One Python worker does both for a task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(texts: pa.Array) -> list[pa.Array]:
        tokens = _token_strings(shared.value)
        ids = list(_encoder(shared.value).encode_batch(texts.to_pylist()))
        return [_token_lists(ids), pa.array([sha256(decode(x, tokens).encode()).hexdigest() for x in ids], pa.string())]

    return _replace_column(docs, text, [_TOKENS, StructField("decoded_sha256", StringType())], convert)


def decode_documents(encoded: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """Replace ``tokens`` by the decoded ``text``; other columns stay. A null list
    decodes to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(lists: pa.Array) -> list[pa.Array]:
        tokens = _token_strings(shared.value)
        return [pa.array([decode(x.values.to_numpy(zero_copy_only=False), tokens) if x.is_valid else "" for x in lists], pa.string())]

    return _replace_column(encoded, tokens, [StructField("text", StringType())], convert)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each document's tokens (as
    little-endian unsigned 32-bit numbers) and of their decoded text.

    Both directions run in one pass, so neither tokens nor decoded texts leave
    the task's Python worker. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([docs.schema["doc_id"], *(StructField(n, t) for n, t in _DIGESTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _encoder(shared.value), _token_strings(shared.value)
        for batch in batches:
            for part in _slices(batch, "text"):
                counts, encoded, decoded = [], [], []
                for ids in encoder.encode_batch(part.column("text").to_pylist()):
                    counts.append(len(ids))
                    encoded.append(sha256(ids).hexdigest())
                    decoded.append(sha256(decode(ids, tokens).encode()).hexdigest())
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
