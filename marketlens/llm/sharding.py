"""Shards of nearly equal bytes by a histogram sort.

Documents are sorted by a hash, which also shuffles them. The borders between shards
are found before any document moves: exact bytes are counted between candidate borders,
and only the intervals that still hold a wanted border are counted again, more finely,
until every border is close enough. Then the documents are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.numbering import numbered
from marketlens.llm.store import stored

#: Bits of the key that each count resolves further.
BITS = 10
CELL_BYTES = 16 << 20
_KEY, _SIZE, _CELL = "_sort_key", "_bytes", "_cell"


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: float = 0.001,
) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size.

    A document's size is its UTF-8 bytes plus 1; a null text has none. Returns the columns
    of ``docs`` and ``shard`` and ``slot``, the gapless place within the shard; columns of
    these names are replaced. A border lies within ``tolerance`` of a shard's size from the
    exact place, or as near as whole documents allow. Rows that are equal in id and text
    stay together. An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    rows = docs.drop("shard", "slot").withColumn(_KEY, F.xxhash64(id_column, text_column))
    sizes = stored(rows.select(_KEY, size.alias(_SIZE)), "sizes")
    total = sizes.agg(F.sum(_SIZE)).first()[0] or 0
    borders = _borders(sizes, total, shards, tolerance)
    shard = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<bigint>"), lambda border: border <= F.col(_KEY)))
    cell_bits = max(8, (total // CELL_BYTES).bit_length())
    rows = rows.withColumns({"shard": shard, _CELL: F.shiftright(_KEY, 64 - cell_bits)})
    return numbered(rows, "shard", _CELL, [_KEY, id_column], "slot").select(*docs.drop("shard", "slot").columns, "shard", "slot")


def _borders(sizes: DataFrame, total: int, shards: int, tolerance: float) -> list[int]:
    """The keys at which shards 1, 2, ... begin."""
    wanted = {i: total * i / shards for i in range(1, shards)} if total else {}
    near = tolerance * total / shards
    found: dict[int, int] = {}
    depth, inside = 0, {i: (0, 0) for i in wanted}  # the interval that holds the border, and the bytes below it
    while inside:
        parents = sorted({parent for parent, _ in inside.values()})
        step = min(BITS, 64 - depth)
        depth += step
        rows = sizes.where(F.shiftright(_KEY, 64 - depth + step).isin(parents)) if depth > step else sizes
        counts = rows.groupBy(F.shiftright(_KEY, 64 - depth).alias("cell")).agg(F.sum(_SIZE).alias("bytes"), F.count("*").alias("rows")).collect()
        cells: dict[int, list] = {}
        for row in sorted(counts):
            cells.setdefault(row.cell >> step if depth > step else 0, []).append(row)
        unresolved = {}
        for i, (parent, below) in inside.items():
            held = cells[parent]
            ends = list(accumulate((row.bytes for row in held), initial=below))
            at = min(bisect_right(ends, wanted[i]) - 1, len(held) - 1)
            lower = wanted[i] - ends[at] <= ends[at + 1] - wanted[i]
            miss = min(abs(wanted[i] - ends[at]), abs(ends[at + 1] - wanted[i]))
            if miss <= near or held[at].rows == 1 or depth == 64:
                found[i] = min((held[at].cell + (not lower)) << (64 - depth), 2**63 - 1)
            else:
                unresolved[i] = (held[at].cell, ends[at])
        inside = unresolved
    return [found[i] for i in sorted(found)]
