"""Byte-level BPE encoding and decoding by replaying merges over a whole batch.

The split pattern cuts every text into pieces.  All different pieces of a batch
of documents lie in one array of tokens, at first one per byte, with links to
the neighbours.  An inverted index leads from each merge to the positions whose
token pair it joins.  The merges are applied in rank order, each to all its
positions at once, and only the pairs next to a merged position are looked up
again and enter the index.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from hirelake.llm.common import read

#: How a text is cut into pieces before the merges; pieces never join.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Characters of text handled together.
BATCH_CHARS = 1 << 23
NONE = np.iinfo(np.int32).max


class Vocabulary:
    """A rank file: one line per token with its bytes in base64 and its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        joins = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * len(self.tokens) + right] = rank
        self.pairs = np.array(sorted(joins), np.int64)
        self.merged = np.array([joins[p] for p in self.pairs.tolist()], np.int32)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that joins each pair of tokens, NONE where no merge does."""
        pair = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece starts in it (one more at the end)."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(pieces) else 0
        token = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends[sizes > 0] - 1] = -1
        before[(ends - sizes)[sizes > 0]] = -1

        merge = np.full(n, NONE, np.int32)
        inner = np.flatnonzero(after >= 0)
        merge[inner] = self._merge_of(token[inner], token[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def enter(positions: np.ndarray) -> None:
            positions = positions[merge[positions] != NONE]
            if len(positions):
                positions = positions[np.argsort(merge[positions], kind="stable")]
                own = merge[positions]
                cuts = np.flatnonzero(np.diff(own)) + 1
                for rank, part in zip(own[np.r_[0, cuts]].tolist(), np.split(positions, cuts)):
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(ranks, rank)
                    index[rank].append(part)

        enter(inner)
        early = []  # positions where a merge made way for one of lower rank
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[merge[at] == rank]
            if not len(at):
                continue
            chained = np.r_[False, after[at[:-1]] == at[1:]]
            if chained.any():  # as in "aaa": every second pair of such a run, from its left
                order = np.arange(len(at))
                first = np.maximum.accumulate(np.where(chained, 0, order))
                at = at[(order - first) % 2 == 0]
            gone = after[at]
            follow = after[gone]
            token[at] = rank
            token[gone] = -1
            merge[gone] = NONE
            after[at] = follow
            before[follow[follow >= 0]] = at[follow >= 0]
            lead = before[at]
            touched = np.concatenate([at[follow >= 0], lead[lead >= 0]])
            merge[at[follow < 0]] = NONE
            merge[touched] = self._merge_of(token[touched], token[after[touched]])
            if (merge[touched] < rank).any():
                early.append(touched[merge[touched] < rank])
            enter(touched)

        starts = np.r_[0, np.cumsum(token >= 0)][np.r_[0, ends]]
        ids = token[token >= 0]
        whole = {i: [self.ranks[p]] for i, p in enumerate(pieces) if p in self.ranks and starts[i + 1] - starts[i] != 1}
        if early:
            for i in np.unique(np.searchsorted(ends, np.concatenate(early), "right")).tolist():
                whole.setdefault(i, self._encode_alone(pieces[i]))
        if whole:
            parts = [whole.get(i, ids[starts[i]:starts[i + 1]]) for i in range(len(pieces))]
            starts = np.r_[0, np.cumsum([len(p) for p in parts])]
            ids = np.concatenate([np.asarray(p, np.int32) for p in parts])
        return ids, starts

    def _encode_alone(self, piece: bytes) -> list[int]:
        """One piece, always joining its leftmost pair of lowest rank."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NONE:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def decode(self, ids) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, in runs of bounded total length."""
    run, held = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= BATCH_CHARS:
            yield run
            run, held = [], 0
    if run:
        yield run


def _encoded(texts: list[str], vocabulary: Vocabulary) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text as numbers of pieces, and the ids of all different pieces with their starts."""
    numbers, find = _Numbers(), regex.compile(SPLIT).findall
    rows = []
    for text in texts:
        pieces = find(text)
        rows.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
    ids, starts = vocabulary.encode_pieces([piece.encode() for piece in numbers])
    return rows, ids, starts


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in place of the text.

    Null and empty texts get an empty list; a column already named ``ids_col`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    schema = docs.select(*[f"`{c}`" for c in others]).schema.add(ids_col, ArrayType(IntegerType()))

    def run(batches):
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(batch.schema.get_field_index(text_col))):
                rows, ids, starts = _encoded(texts, vocabulary)
                lists = []
                for row in rows:
                    sizes = starts[row + 1] - starts[row]
                    ends = np.cumsum(sizes)
                    lists.append(ids[np.repeat(starts[row] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
                offsets = np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int32)
                kept = [batch.column(batch.schema.get_field_index(c)).slice(at, len(texts)) for c in others]
                column = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *lists]), pa.int32()))
                yield pa.RecordBatch.from_arrays([*kept, column], names=[*others, ids_col])
                at += len(texts)

    return docs.select(*[f"`{c}`" for c in others], text_col).mapInArrow(run, schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and return checksums of both.

    Returns ``id_col``, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes); null counts as empty.
    """
    rows = docs.select(id_col, text_col)
    schema = rows.select(id_col).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")

    def run(batches):
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                rows, ids, starts = _encoded(texts, vocabulary)
                sizes, cuts, ids = np.diff(starts), starts.tolist(), ids.tolist()
                pieces = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
                written = [",".join(map(str, piece)) for piece in pieces]
                decoded = [vocabulary.decode(piece) for piece in pieces]
                counts, id_sums, text_sums = [], [], []
                for row in rows:
                    order = row.tolist()
                    counts.append(int(sizes[row].sum()))
                    id_sums.append(hashlib.sha256(",".join([written[i] for i in order]).encode()).hexdigest())
                    text_sums.append(hashlib.sha256(b"".join([decoded[i] for i in order])).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())], names=schema.names)
                at += len(texts)

    return rows.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The round trip of all stored documents; ``tokenizers`` is the folder of the rank file (``TOKENIZER_DIR``)."""
    vocabulary = Vocabulary.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return round_trip(read(spark, folder, "documents"), vocabulary)
