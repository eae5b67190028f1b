"""Packing of tokenised documents into training sequences by bulk-synchronous best fit.

Pieces of documents are taken by falling length. In each step all pieces of one length
look for the smallest gaps that hold them: pieces and gaps of one size are alike, so they
are matched by rank, whole runs at a time, and the gaps shrink before the next step. The
steps need only the number of pieces of each length, which is a table no longer than a
sequence; the ranks and the resulting places are computed for all pieces in parallel.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.numbering import numbered
from marketlens.llm.store import bound_batches, stored

CAPACITY = 2048
SEPARATOR = 0
CELL_ROWS = 50_000
#: How the byte-level vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the fast encoder could run out of stack on it.
_LONG_SPACE = re.compile(r"\s{1000}")
_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    vocabulary: str | None = None,
) -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens.

    A document is its text's token ids and one separator id; null counts as empty. Only a
    longer document is cut, into full pieces after a first one that may be shorter.
    ``vocabulary`` is a byte-level rank file and defaults to ``byte_bpe_50k.tiktoken`` in
    the folder named by TOKENIZER_DIR; the tokenizer itself, which defines the ids, lies
    beside it as ``.json``. Returns a row per piece: ``doc_id, piece, start``
    (tokens of the document before it), ``length, ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``. Rows without or with repeated ids are
    packed like any other; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(
        docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(_tokenised(path, capacity), _SCHEMA), "pieces"
    )
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = best_fit(counts, capacity)
    cells = 1 + sum(counts.values()) // CELL_ROWS
    ranked = numbered(pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells))), "length", "cell", ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(_placed(places), f"{_SCHEMA}, sequence_id long, offset long")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of equal treatment.

    ``counts`` has the number of pieces of each length. A row of the result says that
    the pieces of ``length`` with ranks from ``rank`` on go, one each, to the sequences from
    ``sequence`` on, at ``offset``; it holds until the next row of the same length.
    """
    runs, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: first sequence and number of sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for gap in sorted(size for size, held in gaps.items() if size >= length and held):
            # A gap that took a piece may hold another one; its rest is then the smallest gap that fits.
            while left and gaps[gap]:
                first, free = gaps[gap].pop()
                rest = gap
                while left and rest >= length:
                    taken = min(left, free)
                    runs.append((length, rank, first, capacity - rest))
                    rank, left = rank + taken, left - taken
                    if taken < free:
                        gaps[rest].append((first + taken, free - taken))
                    free, rest = taken, rest - length
                gaps[rest].append((first, free))
            if not left:
                break
        while left:
            fresh = max(1, left // (capacity // length))
            first, opened, rest = opened, opened + fresh, capacity
            while left and rest >= length:
                taken = min(left, fresh)
                runs.append((length, rank, first, capacity - rest))
                rank, left, rest = rank + taken, left - taken, rest - length
            gaps[rest].append((first, fresh))
    return np.array(runs, np.int64).reshape(-1, 4)


def _tokenised(path: str, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> list[int]:
            # Both give the same ids, but the fast encoder knows no added tokens.
            if any(token in text for token in added) or _LONG_SPACE.search(text):
                return tokenizer.encode(text, add_special_tokens=False).ids
            return encoding.encode_ordinary(text)

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), SEPARATOR], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                doc = doc.as_py()
                rows += [(doc, i, a, b - a, crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return pieces


def _placed(runs: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = (runs[:, 0] << 48) + runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    return place
