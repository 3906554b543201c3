"""Which tokens of two tokenizers stand for the same bytes of a text.

A tokenization is an incidence matrix of tokens and bytes, held as compressed rows. The product of
one with the transpose of the other gives every pair of tokens that overlap. Byte offsets where
tokens of both sides end cut a text into groups, and the product of the two incidence matrices of
tokens and groups gives every pair that shares a group.

Neither tokenizer joins characters across a space or line end after a visible character, so
texts are cut there and each distinct piece is aligned once.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import by_size, col, new_folder
from tidemark.llm.tokens import BYTE_SIGNS

#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of that pattern, and what of it doesn't cut a text into pieces.
WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
JOINS = WHITE.replace(r" \t-\r", r"\t\x0b-\r")
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{JOINS}][{WHITE}]*(?:[^{WHITE}]+|\\Z))*|[{WHITE}]+")
UNEVEN = re.compile(f"[{WHITE}][ \\n]")
#: Pieces in the memo before half of them go.
MEMO_PIECES = 250_000
#: Pieces that are encoded in one go.
RUN_PIECES = 256
#: Text that is aligned at once.
STEP_BYTES = 2 << 20

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def multiply(left: Rows, right: Rows, width: int) -> Rows:
    """Product of two sparse matrices row by row; each is (row starts, columns, values).

    Every entry (i, k) of ``left`` adds its multiple of row k of ``right`` to row i. ``width`` is the
    number of columns of ``right``.
    """
    (starts, columns, values), (to, right_columns, right_values) = left, right
    lengths = np.diff(to)[columns]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) + np.repeat(to[columns] - first, lengths)
    row = np.repeat(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), lengths)
    key, value = row * width + right_columns[place], np.repeat(values, lengths) * right_values[place]
    if (key[1:] < key[:-1]).any():
        order = np.argsort(key, kind="stable")
        key, value = key[order], value[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    key, value = key[new], np.add.reduceat(value, new) if len(new) else value
    return np.searchsorted(key, np.arange(len(starts)) * width), key % width, value


def _by_group(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of occurrences, in order of groups: repeated tokens of a group are one entry."""
    key, times = np.unique(groups * size + ids, return_counts=True)
    return key // size, key % size, times


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each stretch of the last axis; ``ends`` starts with zero."""
    total = np.cumsum(values, axis=-1, dtype=np.int64)
    return np.diff(np.concatenate((np.zeros((*values.shape[:-1], 1), np.int64), total), axis=-1)[..., ends])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all stretches, one stretch after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Alignment:
    """Two tokenizers, and what they make of every piece of text seen so far, piece by piece."""

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            tokenizer = json.load(file)
        signs = {chr(sign): byte for byte, sign in ({b: b for b in range(256)} | BYTE_SIGNS).items()}
        special = {token["id"] for token in tokenizer["added_tokens"]}  # ordinary text wherever they stand
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in tokenizer["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_b = [self._bytes_of(i) for i in range(len(self.b))]
        self.length_b = np.array([len(token) for token in self.bytes_b])
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        #: Every id with each of the signs that can follow it.
        self.size = max(len(self.length_a), len(self.length_b))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.size)]
        self.written_length = np.array(list(map(len, self.written)))
        self.row: dict[str, int] = {}
        self.groups: list[str] = []
        #: Tokens a, tokens b, groups, overlaps and pairs that share a group; all 0 if tokens don't spell the piece.
        self.numbers = np.zeros((5, 0), np.int64)
        self.links = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _bytes_of(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        """Only the most used half of the memo stays."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:MEMO_PIECES // 2])
        names, many = list(self.row), self.numbers[2]
        self.row = {names[i]: place for place, i in enumerate(keep.tolist())}
        self.groups = [self.groups[i] for i in keep.tolist()]
        self.links = self.links[_ranges((np.cumsum(many) - many)[keep], many[keep])]
        self.numbers, self.uses = self.numbers[:, keep], self.uses[keep] // 2

    def keys(self, text: str) -> list[str]:
        """The pieces of a space and the text; a key without white space in front stands for one with a space."""
        if UNEVEN.search(" " + text):
            return PIECE.findall(" " + text)
        return text.replace("\n", " \n").split(" ")

    def rows(self, keys: list[str]) -> np.ndarray:
        """Where ``groups`` and ``numbers`` hold the keys; new ones are aligned first."""
        if len(self.row) > MEMO_PIECES:
            self._forget()
        found = np.fromiter(map(self.row.get, keys, repeat(-1)), np.int64, len(keys))
        if len(new := np.flatnonzero(found < 0)):
            unknown = [keys[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            found[new] = list(map(self.row.__getitem__, unknown))
        self.uses = np.bincount(found, minlength=len(self.row)) + np.pad(self.uses, (0, len(self.row) - len(self.uses)))
        return found

    def _learn(self, keys: list[str]) -> None:
        # What ends in white space can't stand before another piece.
        closed = [key for key in keys if key and not key[-1].isspace()]
        runs = [closed[i:i + RUN_PIECES] for i in range(0, len(closed), RUN_PIECES)] + [[key] for key in keys if not key or key[-1].isspace()]
        a, b, lengths = [], [], []
        while runs:
            run = runs.pop()
            pieces = [key if key[:1] in (" ", "\n") and key else " " + key for key in run]
            found = self._encode("".join(pieces))
            if not found and len(run) > 1:
                runs += [run[:len(run) // 2], run[len(run) // 2:]]
                continue
            self.row.update(zip(run, range(len(self.row), len(self.row) + len(run))))
            lengths += [len(piece) if piece.isascii() else len(piece.encode()) for piece in pieces] if found else [0]
            a += found[0] if found else []
            b += found[1] if found else []
        self._align(np.array(a, np.int64), np.array(b, np.int64), np.cumsum([0, *lengths]))

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Token ids of both sides; None if the second can't spell the text."""
        # The piece model puts a space before whatever it encodes.
        b = self.b.encode(text)[1:] if text[0] == "\n" else self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]
        return (self.a.encode_ordinary(text), b) if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode() else None

    def _align(self, a: np.ndarray, b: np.ndarray, pieces: np.ndarray) -> None:
        """Tokens of new pieces, which stand one after the other on one axis of bytes and end at ``pieces``."""
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        axis, one = int(pieces[-1]), np.ones(int(pieces[-1]), np.int64)
        by_bytes = np.concatenate(([0], end_a)), np.arange(axis), one
        owners = np.arange(axis + 1), np.repeat(np.arange(len(b)), self.length_b[b]), one
        starts, other, _ = multiply(by_bytes, owners, max(len(b), 1))
        token = np.repeat(np.arange(len(a)), np.diff(starts))
        together = end_a[token] == end_b[other]
        last_a, last_b = token[together], other[together]

        groups = np.arange(len(last_a) + 1)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        (at, _, times), (to, id_b, times_b) = _by_group(group_a, a, self.size), _by_group(group_b, b, self.size)
        rows, _, shared = multiply((np.arange(len(at) + 1), at, times), (np.searchsorted(to, groups), id_b, times_b), self.size)

        # Where each piece's tokens, groups and entries end.
        of_a, of_b = np.searchsorted(end_a, pieces, "right"), np.searchsorted(end_b, pieces, "right")
        of_groups = np.searchsorted(last_a, of_a)
        self.numbers = np.concatenate((self.numbers, [np.diff(of_a), np.diff(of_b), np.diff(of_groups), np.diff(starts[of_a]),
                                                      _sums(shared, rows[np.searchsorted(at, of_groups)])]), axis=1)
        self.links = np.concatenate((self.links, (a[last_a] << 32) + b[last_b]))

        # Both sides' ids group by group, each with the sign that follows it.
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = sign_a * self.size + a
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = sign_b * self.size + b
        text = "".join(map(self.written.__getitem__, written.tolist()))
        ends = np.concatenate(([0], np.cumsum(self.written_length[written])))[of_a + of_b].tolist()
        self.groups += [text[lo:hi - 1] for lo, hi in zip(ends, ends[1:])]

    def documents(self, texts: list[str | None]) -> dict:
        """Columns of ``align_documents``, but for the id."""
        keys = [self.keys(text) if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, keys)])
        rows = self.rows(list(chain.from_iterable(keys)))
        numbers = self.numbers[:, rows]
        lost = np.repeat(_sums(numbers[0] == 0, ends) > 0, np.diff(ends))
        numbers[:, lost] = 0
        first = (np.cumsum(self.numbers[2]) - self.numbers[2])[rows]
        links = self.links[_ranges(first, numbers[2])]
        totals = _sums(numbers, ends)
        listed, bounds = rows.tolist(), ends.tolist()
        groups = [";".join(map(self.groups.__getitem__, listed[lo:hi])) if n else "" for lo, hi, n in zip(bounds, bounds[1:], totals[0].tolist())]
        return dict(zip(("n_a", "n_b", "n_groups", "n_overlaps", "n_shared"), totals)) | {
            "groups": groups, "links": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(totals[2]))).astype(np.int32), links)}


@functools.cache
def alignment(byte_level: str, pieces: str) -> Alignment:
    """One memo for each Python worker and pair of tokenizers."""
    return Alignment(byte_level, pieces)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                    write_groups: Callable[[str], str] = str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_overlaps, n_shared, groups, links): one row for each row of ``docs``.

    ``byte_level`` is the file of a byte-level BPE tokenizer (a), ``pieces`` that of a piece model with
    byte fallback (b). Both read a space and the text. ``groups`` lists the token ids between
    offsets where both end, like ``a1,a2|b1;a3|b2,b3``, as ``write_groups`` puts it (a digest, say); ``n_overlaps`` counts pairs of tokens with a byte in common, ``n_shared``
    pairs in the same group, and ``links`` holds the pairs that end together as ``(a << 32) + b``.
    NULL and empty texts, and texts that either tokenizer doesn't give back byte by byte, have no
    tokens. NULL and repeated ids stay as they are; an empty table gives no rows.
    """
    def align(batch: pa.RecordBatch) -> dict:
        found = alignment(byte_level, pieces).documents(batch.column(1).to_pylist())
        return {"doc_id": batch.column(0)} | found | {"groups": list(map(write_groups, found["groups"]))}

    return docs.select(col(id_col).cast("long").alias("doc_id"), col(text_col).cast("string")).mapInArrow(
        by_size(align, STEP_BYTES), "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_shared long, "
        "groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how often each pair of token ids ends together in the whole corpus.

    The shorter token of such a pair is the end of the longer one, so there are at most as many pairs as
    both vocabularies have bytes, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch.column(0).flatten().to_numpy())
                size += len(held[-1])
            if held and (batch is None or size > 4_000_000):
                link, n = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_pydict({"link": link, "n": n})
                held, size = [], 0

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    ``count_sum`` adds up how often the corpus holds each link's pair of ids. ``n_best`` counts the links
    whose pair is the most frequent one of its b id, ties included. ``aligned`` is read twice, so save it first.
    """
    table = link_counts(aligned).toArrow().sort_by("link")  # bounded by the vocabularies
    link, n = table.column("link").to_numpy(), table.column("n").to_numpy()
    b = link & 0xFFFFFFFF
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == most[b]))

    def rate(batch: pa.RecordBatch) -> dict:
        known, times, is_best = shared.value
        links = batch.column("links")
        ends = links.offsets.to_numpy() - links.offsets[0].as_py()
        place = np.searchsorted(known, links.flatten().to_numpy())
        return {name: batch.column(name) for name in kept} | {"n_best": _sums(is_best[place], ends), "count_sum": _sums(times[place], ends)}

    kept = [name for name in aligned.columns if name != "links"]
    schema = aligned.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(by_size(rate), schema)


def save_aligned(aligned: DataFrame) -> DataFrame:
    """``aligned`` written to the shared folder and read back."""
    path = new_folder(aligned.sparkSession, "aligned")
    aligned.write.parquet(path, compression="zstd")
    return aligned.sparkSession.read.parquet(path)
