"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

A rank file lists every token's bytes with its id. The ``tokenizers`` library
works on characters, so each byte stands for one printable character while it
merges; decoding reverses that table. Texts are first cut into the pieces of the
split pattern, since no token crosses two pieces. Each distinct piece is encoded
once by a task, and its tokens are then placed wherever the piece occurs.

A character of several bytes can be split over several tokens. All of them carry
that character's offsets, and decoding joins the bytes of a whole row before they
are read as text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from tradewind.llm.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rank file in the folder of tokenizers.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters that are cut into pieces at a time; texts are cut where two pieces always meet.
BLOCK = 1_000_000
#: Distinct pieces that a task remembers before it starts anew.
MOST_PIECES = 400_000
#: Pieces that are looked up together.
MOST_WAITING = 200_000
#: Bytes or tokens that are converted before their rows are passed on.
SLICE = 1_000_000

_PIECES = regex.compile(SPLIT)
_PIECE_END = regex.compile(r"\S(?= \S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_names(tokens: Iterable[bytes]) -> dict[bytes, str]:
    """Each token written with the characters that stand for its bytes."""
    table = byte_characters()
    return {token: "".join(table[b] for b in token) for token in tokens}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer for single pieces that merges whatever pair gives the token of the lowest rank."""
    names = token_names(ranks)
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:k], token[k:]) for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        halves.sort(key=lambda pair: max(ranks[pair[0]], ranks[pair[1]]))
        merges += [(names[a], names[b]) for a, b in halves]
    tokenizer = Tokenizer(models.BPE(vocab={names[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def pieces_of(text: str) -> Iterator[list[str]]:
    """The pieces of a text in order, one list for each block of it."""
    at = 0
    while at < len(text):
        cut = _PIECE_END.search(text, at + BLOCK) if len(text) > at + BLOCK else None
        end = cut.end() if cut else len(text)
        yield _PIECES.findall(text[at:end])
        at = end


class PieceEncoder:
    """Encodes texts and remembers the tokens of each distinct piece."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer_from_ranks(read_ranks(path))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.first, self.count, self.length = array("q"), array("q"), array("q")
        self.ids, self.starts, self.ends = array("i"), array("i"), array("i")

    def _learn(self, pieces: list[str]) -> None:
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        count = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        offsets = np.array(found.offsets, np.int32)
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))
        self.first.frombytes((len(self.ids) + np.cumsum(count) - count).tobytes())
        self.count.frombytes(count.tobytes())
        self.length.extend(map(len, pieces))
        self.ids.extend(found.ids)
        self.starts.frombytes(offsets[:, 0].tobytes())
        self.ends.frombytes(offsets[:, 1].tobytes())

    def _tokens(self, pieces: list[str], at: int) -> tuple[np.ndarray, ...]:
        """For each piece its number of tokens, and for each token its id, start and end; the first piece starts at ``at``."""
        if len(self.places) > MOST_PIECES:
            self._forget()
        new = set(pieces).difference(self.places)
        if new:
            self._learn(list(new))
        place = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        count, length = np.frombuffer(self.count, np.int64)[place], np.frombuffer(self.length, np.int64)[place]
        row = np.repeat(np.frombuffer(self.first, np.int64)[place] - np.cumsum(count) + count, count)
        row += np.arange(len(row))
        begin = np.repeat(at + np.cumsum(length) - length, count)
        return (count, np.frombuffer(self.ids, np.int32)[row], np.frombuffer(self.starts, np.int32)[row] + begin,
                np.frombuffer(self.ends, np.int32)[row] + begin)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of tokens of each text, and for all tokens the id, its first character and the one after its last."""
        counts, parts = np.zeros(len(texts), np.int64), [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))]
        pieces, blocks, at = [], [], 0

        def look_up() -> None:
            nonlocal at
            rows, sizes = np.array(blocks).reshape(-1, 2).T
            count, *tokens = self._tokens(pieces, at)
            parts.append(tokens)
            counts[:] += np.bincount(np.repeat(rows, sizes), count, len(texts)).astype(np.int64)
            at += sum(map(len, pieces))
            pieces.clear(), blocks.clear()

        for row, text in enumerate(texts):
            for block in pieces_of(text):
                pieces.extend(block)
                blocks.append((row, len(block)))
                if len(pieces) >= MOST_WAITING:
                    look_up()
        if pieces:
            look_up()
        ids, starts, ends = (np.concatenate(part) for part in zip(*parts, strict=True))
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        before = np.repeat(np.cumsum(length) - length, counts)
        return counts, ids, (starts - before).astype(np.int32), (ends - before).astype(np.int32)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


class ByteDecoder:
    """Reads token ids back as bytes."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        names = token_names(ranks)
        back = {ord(character): byte for byte, character in enumerate(byte_characters())}
        self.length = np.zeros(max(ranks.values()) + 2, np.int64)  # the last place is for unknown ids
        self.first = np.zeros_like(self.length)
        numbers = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.length[numbers] = [len(token) for token in ranks]
        self.first[numbers] = np.cumsum(self.length[numbers]) - self.length[numbers]
        self.bytes = np.frombuffer("".join(map(names.get, ranks)).translate(back).encode("latin-1"), np.uint8)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The bytes of each row's ids in order; null for null rows and rows with unknown or null ids."""
        bounds = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        ids = pc.fill_null(rows.flatten(), -1).to_numpy().astype(np.int64)
        ids = np.where((ids < 0) | (ids >= len(self.length)), len(self.length) - 1, ids)
        length = self.length[ids]
        ends = np.cumsum(length)
        place = np.repeat(self.first[ids] - ends + length, length)
        place += np.arange(len(place))
        unknown = np.concatenate([[0], np.cumsum(length == 0)])[bounds]
        data = np.concatenate([[0], ends])[bounds].astype(np.int32)
        decoded = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(data), pa.py_buffer(self.bytes[place])])
        return pc.if_else(pc.and_(rows.is_valid(), pa.array(np.diff(unknown) == 0)), decoded, pa.scalar(None, pa.binary()))


@lru_cache(maxsize=1)
def byte_decoder(path: str) -> ByteDecoder:
    return ByteDecoder(path)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose last column holds about ``SLICE`` bytes or items together."""
    values = batch.column(batch.num_columns - 1)
    size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    part = np.cumsum(pc.fill_null(size(values), 0).to_numpy(zero_copy_only=False)) // SLICE
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def _with_columns(df: DataFrame, source: str, fields: list[tuple[str, T.DataType]], convert) -> DataFrame:
    """Add columns that ``convert`` makes from the values of one column, replacing columns of the same names."""
    new = {name.lower() for name, _ in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept] + [name for name, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *convert(rows.column(rows.num_columns - 1))], names=names)

    rows = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{source}`").alias("__source"))
    return rows.mapInArrow(run, T.StructType(kept + [T.StructField(name, kind) for name, kind in fields]))


def encode_texts(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends``: each token's id, its first character and the one after its last.

    ``path`` is a rank file that every executor can read. Special tokens are
    ordinary text. A null text counts as empty and gives empty arrays. Existing
    columns with these names are replaced; all others are kept.
    """
    def convert(texts: pa.Array) -> list[pa.Array]:
        counts, *tokens = piece_encoder(path).encode([text or "" for text in texts.to_pylist()])
        bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in tokens]

    numbers = T.ArrayType(T.IntegerType())
    return _with_columns(documents, text, [("ids", numbers), ("starts", numbers), ("ends", numbers)], convert)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's token ids joined in order.

    Null ids give null, and so does a row with an id that the rank file lacks.
    An existing column ``decoded`` is replaced. ``decoded_text`` reads the bytes as text.
    """
    def convert(rows: pa.Array) -> list[pa.Array]:
        return [byte_decoder(path).decode(rows)]

    return _with_columns(encoded, ids, [("decoded", T.BinaryType())], convert)


def decoded_text(decoded: Column) -> Column:
    """Decoded bytes as text; a character whose other bytes are missing becomes U+FFFD."""
    return F.make_valid_utf8(decoded.cast("string"))


def split_characters(starts: Column, ends: Column) -> Column:
    """Number of characters whose bytes are split over several tokens: those where a token begins before the last one ends."""
    shared = F.transform(starts, lambda start, k: F.when(start < F.get(ends, k - 1), start))
    return F.size(F.array_distinct(F.array_compact(shared))).cast("bigint")


def encoded_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the bytes that they decode to.

    ``path`` is the rank file; by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    facts = encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                           split_characters(F.col("starts"), F.col("ends")).alias("n_split"))
    return decode_ids(facts, path).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_split")
