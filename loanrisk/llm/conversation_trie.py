"""A trie of conversations: every opening that conversations share, with how many share it and what storing it once saves.

Conversations are sorted by their turns, so those with a common opening stand side by side. How many turns
neighbours share is kept in a sparse table of range minima, in which each opening looks up the first and the last
conversation that has it. Sorted conversations are handled in blocks of bounded size. Openings that may go on in
the next block, those of a block's first and last conversation, are completed from all blocks afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm import texts

DIGEST = 16
COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
EMPTY = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order, each as a ``digest`` of role and text and the UTF-8 ``size`` of its text.

    Rows are ordered by ``turn``, null first, and by role and text where it repeats. A null role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are left out; other columns do not matter.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    placed = turns.select("conv_id", F.row_number().over(order).alias("place"), digest.alias("digest"), F.octet_length("text").alias("size"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "size")))
    return placed.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t.digest, t["size"])).alias("turns"))


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of the 2**k values from i on."""
    table = [values]
    while len(table[-1]) > (step := 1 << (len(table) - 1)):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def _last_member(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row that shares ``depth`` turns with ``row``; value i of the table is what rows i - 1 and i share."""
    row = row.copy()
    for k in reversed(range(len(table))):
        fits = row + 1 < len(table[k])
        fits[fits] = table[k][row[fits] + 1] >= depth[fits]
        row[fits] += 1 << k
    return row


def _first_member(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first row that shares ``depth`` turns with ``row``."""
    row = row.copy()
    for k in reversed(range(len(table))):
        start = row + 1 - (1 << k)
        fits = start > 0
        fits[fits] = table[k][start[fits]] >= depth[fits]
        row[fits] -= 1 << k
    return row


def _shared(a: bytes, b: bytes) -> int:
    """How many leading digests two conversations share."""
    most = min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    low, high = 0, most
    while high - low > 1:
        half = (low + high) // 2
        low, high = (half, high) if a[: half * DIGEST] == b[: half * DIGEST] else (low, half)
    return low


def _edge_keys(path: bytes) -> list[str]:
    """A key for each opening of a conversation, the empty one first."""
    running, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(running.hexdigest())
        running.update(path[at : at + DIGEST])
    return keys


def block_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray]) -> pd.DataFrame:
    """The trie's nodes within one block of sorted conversations.

    A node is new in the first conversation that has it, so nodes by row and depth stand in preorder and a
    subtree is one range of them. Nodes of the first and last conversation get an ``edge`` key; their counts
    cover only what lies below them and off these two paths, and ``ends`` lists the conversations that end there.
    """
    rows = len(ids)
    turns = np.array([len(p) // DIGEST for p in paths], np.int64)
    shared = np.array([-1] + [_shared(a, b) for a, b in zip(paths, paths[1:])], np.int64)
    table = range_minima(shared)
    made = turns - shared
    begin = np.cumsum(made) - made
    row = np.repeat(np.arange(rows), made)
    depth = np.arange(len(row)) - begin[row] + shared[row] + 1
    last = _last_member(table, row, depth)
    over = _first_member(table, row, depth - 1)
    parent = begin[over] + depth - 1 - (shared[over] + 1)
    parent[0] = -1
    below = np.searchsorted(row, last, side="right")

    lowest, span = range_minima(ids), last - row + 1
    level = np.frexp(span)[1] - 1
    first_id = np.empty(len(row), np.int64)
    for k in np.unique(level):
        at = level == k
        first_id[at] = np.minimum(lowest[k][row[at]], lowest[k][last[at] + 1 - (1 << k)])

    offset = np.cumsum(turns) - turns
    flat = np.concatenate([*sizes, np.zeros(1, np.int64)]).astype(np.int64)
    size = np.where(depth > 0, flat[np.maximum(offset[row] + depth - 1, 0)], 0)
    edge = (row == 0) | (last == rows - 1)
    children = np.bincount(parent[1:][~edge[1:]], minlength=len(row))
    leaves = np.concatenate([[0], np.cumsum(~edge & (children == 0))])
    saved = np.concatenate([[0], np.cumsum(np.where(edge, 0, (span - 1) * size))])
    here = np.arange(len(row))

    edge_key = np.full(len(row), None, object)
    for r in (0, rows - 1):
        on_path = edge & (row <= r) & (last >= r)
        edge_key[on_path] = np.array(_edge_keys(paths[r]), object)[depth[on_path]]
    ends = np.full(len(row), None, object)
    ending = np.flatnonzero(depth == turns[row])
    for node, r, s in zip(ending, row[ending], [*row[ending][1:], rows]):
        joined = ",".join(map(str, ids[r:s].tolist()))
        ends[node] = joined if edge[node] else hashlib.sha256(joined.encode()).hexdigest()
    return pd.DataFrame({
        "conv_id": first_id, "depth": depth, "parent_conv_id": np.where(parent >= 0, first_id[parent], -1), "n_convs": span,
        "n_children": children, "n_leaves": leaves[below] - leaves[here], "saved_tokens": saved[below] - saved[here],
        "ends_sha256": ends, "edge": edge_key, "parent_edge": np.where(parent >= 0, edge_key[parent], None), "size": size,
    })


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch])
        while len(held) >= rows:
            yield held[:rows]
            held = held[rows:]
    if len(held):
        yield held


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 per edge node over its lists of ids, which arrive in order, so that no list is ever held whole."""
    node, running = None, None
    for batch in batches:
        done = []
        for edge, ends in zip(batch["edge"], batch["ends_sha256"]):
            if edge != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = edge, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["edge", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, running.hexdigest())], columns=["edge", "ends_sha256"])


def _complete_edges(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add to each edge node what its descendants among the edge nodes count."""
    nodes = nodes.sort_values("depth", kind="stable").reset_index(drop=True)
    place = {edge: i for i, edge in enumerate(nodes["edge"])}
    parent = [place.get(p, -1) for p in nodes["parent_edge"]]
    children, leaves, saved = (nodes[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    for up in parent[1:]:
        children[up] += 1
    own_saved = ((nodes["n_convs"] - 1) * nodes["size"]).tolist()
    own_leaf = [int(c == 0) for c in children]
    for i in range(len(nodes) - 1, -1, -1):
        leaves[i] += own_leaf[i]
        saved[i] += own_saved[i]
        if parent[i] >= 0:
            own_leaf[parent[i]] += own_leaf[i]
            own_saved[parent[i]] += own_saved[i]
    first = nodes["conv_id"]
    above = pd.Series([first[p] if p >= 0 else None for p in parent], dtype="Int64")
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=above)


def prefix_trie(sequences: DataFrame, block: int = 50_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``sequences`` (``conv_id``, unique, and ``turns``).

    A node is a sequence of first turns, from the root without any (depth 0); its members are the conversations
    that begin with it, also one without turns. Columns:

    - ``conv_id``: the smallest member, ``parent_conv_id``: that of the node one turn shorter (root: null)
    - ``depth``, ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes of the subtree, itself included
    - ``saved_tokens``: UTF-8 bytes of text saved by storing each turn of the subtree once instead of per member
    - ``ends_sha256``: SHA-256 of the ids of members that end here, ascending, joined by commas

    Without conversations there are no nodes. A task holds at most ``block`` conversations at a time, so a group of equal
    conversations may be of any size. The nodes completed across blocks, two paths per block, pass one task.
    """
    def partial_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _blocks(batches, block):
            yield block_nodes(part["conv_id"].to_numpy(np.int64), part["path"].tolist(), part["sizes"].tolist())

    path = F.unhex(F.array_join("turns.digest", ""))
    stored = texts.stored(sequences.select("conv_id", path.alias("path"), F.col("turns.size").cast("array<long>").alias("sizes")), "turn_paths")
    in_order = stored.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    partial = texts.stored(in_order.mapInPandas(partial_nodes, f"{COLUMNS}, edge string, parent_edge string, size long"), "trie_nodes")

    names = [c.split()[0] for c in COLUMNS.split(", ")]
    edges = partial.where("edge IS NOT NULL")
    merged = edges.groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_edge").alias("parent_edge"),
        F.first("size").alias("size"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    whole = merged.groupBy().applyInPandas(_complete_edges, T.StructType([*merged.schema, T.StructField("parent_conv_id", T.LongType())]))
    ends = edges.where("ends_sha256 IS NOT NULL").withColumn("start", F.substring_index("ends_sha256", ",", 1).cast("long"))
    ends = ends.repartition("edge").sortWithinPartitions("edge", "start").select("edge", "ends_sha256").mapInPandas(
        _hash_ends, "edge string, ends_sha256 string"
    )
    whole = texts.stored(whole.join(ends, "edge", "left").select(*names, "edge"), "trie_edges")

    inner = partial.where("edge IS NULL")
    above = whole.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("above"))
    under_edge = inner.where("parent_edge IS NOT NULL").join(above, "parent_edge").withColumn("parent_conv_id", F.col("above"))
    nodes = inner.where("parent_edge IS NULL").select(*names).union(under_edge.select(*names)).union(whole.select(*names))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY)))
