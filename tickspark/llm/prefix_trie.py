"""The prefix trie of a conversation corpus: which openings are shared, and what sharing them saves.

Conversations are sorted by their turns over the whole cluster, so that a node's members stand
next to each other. Every task builds the trie of its own range from a matrix of turn numbers;
only nodes on the path of its first or last conversation can go on in another range, and these
few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.storage import stored
from tickspark.session import ship_package

#: Columns of turns that are sorted at once.
COLUMNS = 32
#: Bytes of a turn's digest.
WIDTH = 16

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([
    ("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), *[(x, pa.int64()) for x in _COUNTS], ("ends", pa.string()),
    ("edge", pa.struct([("first", pa.binary()), ("sizes", pa.list_(pa.int32())), ("last", pa.binary())])),
])
_NODES_DDL = (
    "shard int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string, edge struct<first:binary,sizes:array<int>,last:binary>"
)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from (conv_id, turn, role, text) rows; turns are (role, text) in order.

    A null turn comes first, equal ones go by role and text, and a null role or text is empty.
    Rows without a conv_id belong to no conversation. A conversation's turns come together in
    one row, as a document's text does.
    """
    at = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(at)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def sorted_rows(rank: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Order of the rows by their turns' ranks (a row's begin at ``first``), then by ``conv``.

    Rows are laid out as matrices of ``COLUMNS`` turns, padded with 0; the next columns are only
    looked at for rows that are still equal, so one long row costs no more than its own length.
    """
    order = np.lexsort((conv,))
    group = np.zeros(len(order), np.int64)  # where the row's group of equal rows begins
    tied = np.arange(len(order))
    for at in range(0, int(length.max(initial=0)), COLUMNS):
        rows = order[tied]
        column = at + np.arange(COLUMNS)
        inside = column < length[rows, None]
        matrix = np.where(inside, rank[np.where(inside, first[rows, None] + column, 0)], 0)
        place = np.lexsort((conv[rows], *matrix.T[::-1], group[tied]))
        order[tied], matrix = rows[place], matrix[place]
        differs = np.ones(len(tied), bool)
        differs[1:] = (group[tied][1:] != group[tied][:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)
        begins = np.flatnonzero(differs)
        sizes = np.diff(np.append(begins, len(tied)))
        group[tied] = np.repeat(tied[begins], sizes)
        more = (np.maximum.reduceat(length[order[tied]], begins) > at + COLUMNS) & (sizes > 1)
        tied = tied[np.repeat(more, sizes)]
        if not len(tied):
            break
    return order


def path_keys(turns: bytes) -> list[bytes]:
    """The key of each node on the path of these turn digests, the root's first."""
    path = hashlib.sha256()
    keys = [path.digest()[:WIDTH]]
    for at in range(0, len(turns), WIDTH):
        path.update(turns[at : at + WIDTH])
        keys.append(path.copy().digest()[:WIDTH])
    return keys


def shard_nodes(shard: int, conv: np.ndarray, turns: list[bytes], sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The trie of one range of conversations, depth by depth; ``sizes`` has all turns' sizes, row after row.

    A node that may go on in another range has a key and its members' ids as ``ends``, any other
    one the digest of them. The last batch holds the first and the last conversation.
    """
    length = np.array([len(x) // WIDTH for x in turns], np.int64)
    first = np.cumsum(length) - length
    high, low = np.frombuffer(b"".join(turns), ">u8").astype(np.uint64).reshape(-1, 2).T
    place = np.lexsort((low, high))
    rank = np.zeros(len(place), np.int64)
    rank[place] = 1 + np.cumsum(np.append(False, (high[place][1:] != high[place][:-1]) | (low[place][1:] != low[place][:-1]))[: len(place)])

    order = sorted_rows(rank, first, length, conv)
    conv, length, first, count = conv[order], length[order], first[order], len(order)
    keys = path_keys(turns[order[0]]), path_keys(turns[order[-1]])

    # A change in one column starts a new node there and in all later columns.
    changed = np.zeros(count, bool)
    changed[0] = True
    node = np.zeros(count, np.int64)  # each row's node at the depth above
    rows = np.arange(count)
    levels = []
    for depth in range(int(length.max()) + 1):
        rows = rows[length[rows] >= depth]
        if depth:
            turn, before = first[rows] + depth - 1, np.maximum(rows - 1, 0)
            longer = length[before] >= depth
            changed[rows] |= ~longer | (rank[turn] != rank[np.where(longer, first[before] + depth - 1, 0)])
        starts = np.flatnonzero(changed[rows])
        members = np.diff(np.append(starts, len(rows)))
        size = sizes[turn[starts]] if depth else np.zeros(1, np.int64)
        levels.append({
            "start": rows[starts], "parent": node[rows[starts]], "conv_id": np.minimum.reduceat(conv[rows], starts), "n_convs": members,
            "saved_tokens": (members - 1) * size, "last": len(starts) - 1 if rows[-1] == count - 1 else -1,
        })
        node[rows] = np.repeat(np.arange(len(starts)), members)

    for depth in range(len(levels) - 1, -1, -1):
        level, below = levels[depth], levels[depth + 1] if depth + 1 < len(levels) else None
        level["n_children"] = np.zeros(len(level["start"]), np.int64)
        level["n_leaves"] = np.zeros(len(level["start"]), np.int64)
        if below:
            for name, value in (("n_children", 1), ("n_leaves", below["n_leaves"]), ("saved_tokens", below["saved_tokens"])):
                np.add.at(level[name], below["parent"], value)
        level["n_leaves"] += level["n_children"] == 0

    copies = np.append(False, (length[1:] == length[:-1]) & ~changed[1:])
    begins = np.flatnonzero(~copies)
    until = np.append(begins, count)[np.cumsum(~copies)]  # where the copies of each row end
    names = pa.array(conv).cast(pa.string()).to_pylist()
    nothing = hashlib.sha256().hexdigest()
    open_above: dict[int, bytes] = {}
    for depth, level in enumerate(levels):
        open_here = {}
        if level["last"] >= 0:
            open_here[level["last"]] = keys[1][depth]
        if level["start"][0] == 0:
            open_here[0] = keys[0][depth]
        key, parent_key, ends = ([None] * len(level["start"]) for _ in range(3))
        for k, start in enumerate(level["start"].tolist()):
            ids = ",".join(names[start : until[start]]) if length[start] == depth else ""
            ends[k] = ids if k in open_here else hashlib.sha256(ids.encode()).hexdigest() if ids else nothing
        for k, x in open_here.items():
            key[k] = x
        above = level["parent"]
        for k, x in open_above.items() if depth else ():
            for child in np.flatnonzero(above == k).tolist():
                parent_key[child] = x
        known = levels[depth - 1]["conv_id"][above] if depth else np.zeros(1, np.int64)
        parent = pa.array(known, mask=np.array([x is not None or not depth for x in parent_key]))
        values = [key, parent_key, level["conv_id"], np.full(len(key), depth), parent, *[level[x] for x in _COUNTS], ends]
        yield _batch(shard, len(key), values)
        open_above = open_here
    edge = {"first": turns[order[0]], "sizes": sizes[first[0] : first[0] + length[0]].tolist(), "last": turns[order[-1]]}
    yield pa.RecordBatch.from_pylist([{"shard": shard, "depth": -1, "edge": edge}], schema=_NODES)


def _batch(shard: int, rows: int, values: list) -> pa.RecordBatch:
    columns = [np.full(rows, shard), *values, [None] * rows]
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, _NODES, strict=True)], schema=_NODES)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [x for x in batches if x.num_rows]
    if found:
        rows = pa.Table.from_batches(found)
        sizes = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in rows["sizes"].chunks]).astype(np.int64)
        yield from shard_nodes(rows["shard"][0].as_py(), rows["conv_id"].to_numpy(), rows["turns"].to_pylist(), sizes)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring ranges count twice, or do not count, on the path that they share."""
    for batch in batches:
        for row in batch.to_pylist():
            before, first, sizes = row["before"], row["first"], np.array([0, *row["sizes"]], np.int64)
            shared, most = 0, min(len(before), len(first)) // WIDTH
            while shared < most and before[shared * WIDTH : (shared + 1) * WIDTH] == first[shared * WIDTH : (shared + 1) * WIDTH]:
                shared += 1
            depth = np.arange(shared + 1)
            total = np.cumsum(sizes)
            keys = path_keys(first[: shared * WIDTH])
            leaves = np.full(len(depth), -1 if shared * WIDTH == len(before) else 0)
            saved = total[shared] - total[np.maximum(depth - 1, 0)]
            none = [None] * len(depth)
            yield _batch(row["shard"], len(depth), [keys, [None, *keys[:-1]], none, depth, none, np.zeros(len(depth)), -(depth < shared).astype(int), leaves, saved, [""] * len(depth)])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key from rows sorted by key and range; members' ids pass through without being kept."""
    node, ends, any_end = None, hashlib.sha256(), False
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if node is None or row["key"] != node["key"]:
                if node:
                    done.append(node | {"ends": ends.hexdigest()})
                node, ends, any_end = row, hashlib.sha256(), False
            else:
                node |= {x: node[x] + row[x] for x in _COUNTS}
                node["conv_id"] = min((x for x in (node["conv_id"], row["conv_id"]) if x is not None), default=None)
            if row["ends"]:
                ends.update(("," if any_end else "").encode() + row["ends"].encode())
                any_end = True
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_NODES)
    if node:
        yield pa.RecordBatch.from_pylist([node | {"ends": ends.hexdigest()}], schema=_NODES)


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations (conv_id, turns), the empty one included.

    ``turns`` are (role, text) structs, as :func:`ordered_turns` makes them. An opening of
    ``depth`` turns is a node, the conversations that begin with it are its members, and conv_id,
    the smallest of them, names it together with its depth. Returns conv_id, depth,
    parent_conv_id (the parent's conv_id; null for the root), n_convs, n_children, n_leaves
    (nodes without children from here down), saved_tokens (characters of turns that need not be
    stored or computed again, from here down) and ends_sha256, the digest of the ids of members
    that end here. Copies of a conversation are members of their own; a conversation without
    turns is one of the root; no conversations give no nodes. Other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    # Lengths keep role and text apart.
    turn = F.transform("turns", lambda x: F.md5(F.concat(F.length(x["role"]).cast("string"), F.lit(":"), x["role"], x["text"]).cast("binary")))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(turn, "")).alias("turns"), F.transform("turns", lambda x: F.length(x["text"])).alias("sizes")
    )
    by = ["turns", "conv_id"]
    ranges = rows.repartitionByRange(shards, *by) if shards else rows.repartitionByRange(*by)
    nodes = stored(ranges.select(F.spark_partition_id().alias("shard"), "conv_id", "turns", "sizes").mapInArrow(_build, _NODES_DDL), "prefix-trie")

    # One row for each range.
    edges = nodes.where("depth < 0").select("shard", "edge.*")
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("shard"))).where("before is not null")
    open_nodes = nodes.where("depth >= 0 and key is not null")
    parts = open_nodes.unionByName(edges.mapInArrow(_overlaps, _NODES_DDL))
    whole = stored(parts.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_joined, _NODES_DDL), "prefix-trie-joined")

    names = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    # A range has its own row for each parent, so that no parent's children come together.
    near = open_nodes.select("shard", F.col("key").alias("parent_key")).join(names, "parent_key")
    closed = nodes.where("depth >= 0 and key is null")
    found = [
        closed.where("parent_key is null").withColumn("_parent", F.col("parent_conv_id")),
        closed.where("parent_key is not null").join(near, ["shard", "parent_key"]),
        whole.join(names, "parent_key", "left"),
    ]
    columns = ["conv_id", "depth", F.col("_parent").alias("parent_conv_id"), *_COUNTS, F.col("ends").alias("ends_sha256")]
    return found[0].select(*columns).unionByName(found[1].select(*columns)).unionByName(found[2].select(*columns))
