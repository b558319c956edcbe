"""Byte-level BPE: texts to token ids with their places, and ids back to bytes.

A rank file lists tokens (base64) with their ids; a smaller id merges first. The
tokenizers library works on characters, so every byte is shown as one printable
character, and every way to join two known tokens into a third becomes a merge.
The ids are then those of a direct byte-pair search by rank. Decoding turns the
characters back to bytes; tokens may split a character, so texts are only put
together from all bytes of a row.

Texts are encoded in Arrow batches on the executors, in blocks of about a megabyte.
No token reaches from a word into the white space after it, so a block is cut there and
a piece that comes again takes the ids it had before (pieces are told apart by 64-bit hashes).

Edge cases: a null or empty text has no tokens, a null list of ids decodes to
nothing. Ids that the vocabulary lacks add no bytes. Strings that look like special
tokens are ordinary text. Input columns named like an added one are replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from logsignal.llm.text import TextBlock, per_row, text_blocks
from logsignal.session import ship_package

BLOCK_IDS = 1 << 19
KEPT_PIECES = 500_000
WORD_END = np.isin(np.arange(256), np.arange(33, 127))  # visible ASCII characters
GAP_BEGIN = np.isin(np.arange(256), [10, 32])


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    shown, spare = [], 256
    for byte in range(256):
        printable = 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173
        shown.append(chr(byte if printable else spare))
        spare += not printable
    return shown


class Vocabulary:
    """Tokens by id, read from the lines of a rank file."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines() if rank_lines else [])}

    def tokenizer(self):
        """The encoder: splits words, numbers, signs and white space, then merges inside each piece."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs tasks side by side already
        from tokenizers import Tokenizer, models, pre_tokenizers

        shown = byte_characters()

        def characters(token: bytes) -> str:
            return "".join(map(shown.__getitem__, token))

        merges = [(characters(token[:i]), characters(token[i:])) for token in sorted(self.ranks, key=self.ranks.get)
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        found = Tokenizer(models.BPE(vocab={characters(t): i for t, i in self.ranks.items()}, merges=merges, ignore_merges=True))
        found.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return found

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in the order of their ids, and the place where each id starts."""
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)


def read_vocabulary(path: str) -> bytes:
    """The lines of a rank file on the machine that starts the job; tasks get them with their code."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Encodes blocks of texts, and remembers the ids of up to ``KEPT_PIECES`` pieces between blocks."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.begins = self.lengths = np.zeros(0, dtype=np.int64)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.begins, self.lengths = np.concatenate([self.begins, begins])[order], np.concatenate([self.lengths, lengths])[order]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and how many each row has."""
        cuts = np.flatnonzero(WORD_END[block.data[:-1]] & GAP_BEGIN[block.data[1:]]) + 1
        begins = np.zeros(len(block.data) + 1, dtype=bool)
        begins[cuts] = begins[block.bounds] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(block.data))[:len(starts)]
        hashes, first, piece = np.unique(block.span_hash(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_PIECES:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        data, spans = block.data.tobytes(), zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        self.learn(hashes[new], [data[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.hashes, hashes)[piece]
        counts = self.lengths[place]
        return self.ids[_places(self.begins[place], counts)], per_row(counts, np.searchsorted(starts, block.bounds))


def _places(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for each begin, ``count`` numbers each."""
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def _starts(data: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For tokens of consecutive rows, the character of its own row in which each begins."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    begin = np.cumsum(lengths) - lengths
    row_begin = np.zeros(len(counts), dtype=np.int64)
    filled = counts > 0
    first_token = (np.cumsum(counts) - counts)[filled]
    row_begin[filled] = character[begin[first_token]]
    return character[begin] - np.repeat(row_begin, counts)


def _with_columns(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], names=[*batch.schema.names, *added])


def _few_ids(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of whole rows with about ``BLOCK_IDS`` ids."""
    for batch in batches:
        total = np.cumsum(batch.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + BLOCK_IDS, "right")))
            yield batch.slice(row, end - row)
            row = end


def encoded(batches: Iterator[pa.RecordBatch], at: int, rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    """Record batches with the ids and starts of the texts in column ``at``."""
    vocabulary = Vocabulary(rank_lines)
    encoder, offsets = Encoder(vocabulary.tokenizer()), vocabulary.table()[1]
    del vocabulary
    for batch in batches:
        for block in text_blocks(batch.column(at)):
            ids, counts = encoder.encode(block)
            starts = _starts(block.data, offsets[ids + 1] - offsets[ids], counts)
            yield _with_columns(batch.slice(block.first_row, block.rows), token_ids=_lists(ids, counts), token_starts=_lists(starts, counts))


def decoded(batches: Iterator[pa.RecordBatch], at: int, rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    """Record batches with the bytes of the ids in column ``at``."""
    data, offsets = Vocabulary(rank_lines).table()
    widths = np.append(np.diff(offsets), 0)  # the last entry stands for unknown ids
    for batch in _few_ids(batches, at):
        column = batch.column(at)
        ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ids = np.where((ids >= 0) & (ids < len(offsets) - 1), ids, len(offsets) - 1)
        lengths = widths[ids]
        joined = data[_places(offsets[ids], lengths)].tobytes()
        counts = np.cumsum(np.concatenate([[0], column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)]))
        ends = np.concatenate([[0], np.cumsum(lengths)])[counts]
        yield _with_columns(batch, decoded=pa.array([joined[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()))


def encode_texts(rows: DataFrame, rank_lines: bytes, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_starts``, the character (from 0) in which each token begins."""
    ship_package(rows.sparkSession)
    rows = rows.drop("token_ids", "token_starts")
    at = rows.columns.index(text_col)
    schema = StructType([*rows.schema.fields]).add("token_ids", ArrayType(IntegerType())).add("token_starts", ArrayType(IntegerType()))
    return rows.mapInArrow(lambda batches: encoded(batches, at, rank_lines), schema)


def decode_tokens(rows: DataFrame, rank_lines: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens, and ``decoded_text``.

    Where the ids begin or end inside a character, the text has the replacement character U+FFFD.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("decoded", "decoded_text")
    at = rows.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded(batches, at, rank_lines):
            texts = [found.decode("utf-8", "replace") for found in batch.column("decoded").to_pylist()]
            yield _with_columns(batch, decoded_text=pa.array(texts, pa.string()))

    return rows.mapInArrow(decode, StructType([*rows.schema.fields]).add("decoded", BinaryType()).add("decoded_text", StringType()))


def round_trip_digests(rows: DataFrame, rank_lines: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_tokens, ids_sha256, decoded_sha256)``: proof of what was encoded, without the ids themselves.

    The ids are hashed as little-endian 32-bit numbers, then decoded in the same task and their bytes hashed.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded(encoded(batches, 1, rank_lines), 2, rank_lines):
            ids, found = batch.column("token_ids"), batch.column("decoded").to_pylist()
            raw = ids.flatten().to_numpy().astype("<i4").tobytes()
            counts = ids.value_lengths().to_numpy()
            ends = 4 * np.concatenate([[0], np.cumsum(counts)])
            sums = [[hashlib.sha256(x).hexdigest() for x in part] for part in ((raw[a:b] for a, b in zip(ends, ends[1:], strict=False)), found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *map(pa.array, sums)],
                                             names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    ship_package(rows.sparkSession)
    rows = rows.select(id_col, text_col)
    schema = StructType([rows.schema[0]]).add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())
    return rows.mapInArrow(digest, schema)
