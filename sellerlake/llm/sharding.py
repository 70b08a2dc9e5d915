"""Placing documents in training shards through a tree of regions, racks and shards.

Every shard draws a number from a hash of the document's key and the shard's name, scaled by the shard's weight. A rack's
draw is the least of its shards' draws, and a region's the least of its racks'. That is distributed as one draw scaled
by the sum of the weights below. A document descends the tree to the least draw at each level. A change of a
shard's weight thus moves documents only into or out of that shard and the rack and region that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import FILE_PLACE, running_total, with_file_rows

#: Rows of a file that are numbered in one go.
BLOCK = 4096


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard; only shards have a number and a weight, the share of rows they should hold."""

    children: tuple[Node, ...] = ()
    shard: int | None = None
    weight: float = 1.0

    def shards(self) -> list[Node]:
        return [self] if self.shard is not None else [shard for child in self.children for shard in child.shards()]


def tree(shards: int, per_rack: int = 4, racks: int = 2) -> Node:
    """A root over shards 0 to ``shards`` - 1, in regions of ``racks`` racks of ``per_rack`` shards."""
    leaves = [Node(shard=i) for i in range(shards)]
    grouped = lambda nodes, n: [Node(tuple(nodes[i : i + n])) for i in range(0, len(nodes), n)]
    return Node(tuple(grouped(grouped(leaves, per_rack), racks)))


def draw(key: Column, shard: Node) -> Column:
    """The shard's draw for a key: the least of several is one's own with a chance equal to its weight's share."""
    # The top 53 bits of the hash as a number in (0, 1).
    chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard{shard.shard}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(chance) / shard.weight


def place(draws: Column, node: Node) -> Column:
    """The shard reached from ``node``; ``draws`` is the array of the draws of all shards by number."""
    if node.shard is not None:
        return F.lit(node.shard)
    least = lambda nodes: F.array_min(F.array(*(draws[s.shard] for n in nodes for s in n.shards())))
    target = place(draws, node.children[-1])
    for child in reversed(node.children[:-1]):
        target = F.when(least([child]) == least(node.children), place(draws, child)).otherwise(target)
    return target


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", as_written: bool = False) -> DataFrame:
    """``docs`` with its ``shard``, its ``slot`` there, counted from 0 without gaps, and ``grown_shard``.

    ``grown_shard`` is the shard the row would have with one shard more. The key alone decides, so repeated
    keys, null keys among them, share a shard, each row in a slot of its own. Slots follow a hash of the key, or
    with ``as_written`` the order of the rows in the Parquet files that ``docs`` was read from. Texts are not
    read; empty tables give empty results. Columns of these names in ``docs`` are replaced.
    """
    rows = with_file_rows(docs) if as_written else docs
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    drawn = rows.select(*kept, F.array(*(draw(F.col(key), shard) for shard in tree(shards + 1).shards())).alias("(draws)"))
    placed = drawn.select(
        *kept, place(F.col("(draws)"), tree(shards)).cast("int").alias("shard"),
        place(F.col("(draws)"), tree(shards + 1)).cast("int").alias("grown_shard"),
    )
    one = F.lit(1).cast("long")
    if not as_written:
        return running_total(placed, ["shard"], one, [F.col(key)], "slot")
    part, file, row = FILE_PLACE
    blocks = F.struct(part, file, F.floor(F.col(row) / BLOCK))
    return running_total(placed, ["shard"], one, [F.col(row)], "slot", blocks).drop(*FILE_PLACE)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder of Parquet files per shard; ``path`` must not exist yet."""
    sharded.write.partitionBy("shard").parquet(path)
