"""The tree of conversation openings: which turns conversations have in common.

A turn is a number of fixed width, most significant byte first: a 128-bit hash
of its role and text, then the length of the text. A conversation is the string
of its turns' numbers. Conversations are sorted into ranges of about equal size,
whatever they have in common, and each task keeps its range in an adaptive
radix tree. Only depths where a turn ends are nodes of the result.

Openings that reach over the border of two ranges are few: they begin the first
or the last conversation of a range. What the ranges know of them is added up,
and what neighbours count twice is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.radix_tree import RadixTree
from shopsight.session import cut_lineage

WIDTH, LENGTH = 20, 4
#: Turns in a range, some 20 MB in a task. Equal conversations count once.
RANGE = 50_000
#: Ids of equal conversations that travel in one row.
IDS = 65_536
NODE = pa.schema([("path", pa.string()), ("parent_path", pa.string()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                  ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
NODE_DDL = ", ".join(f"{x.name} {'string' if x.type == pa.string() else 'long'}" for x in NODE)


def turn_number(role: Column, text: Column) -> Column:
    """A turn's number in hexadecimal digits. Null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)),
                    F.lpad(F.hex(F.char_length(text)), 2 * LENGTH, "0"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct opening, the empty one (the root) included.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so,
    and ``parent_conv_id`` that of the opening without its last turn.
    ``n_leaves`` counts openings below that nothing continues, or the opening
    itself. ``saved_tokens`` is the number of characters that conversations
    repeat from here on. ``ends_sha256`` hashes the ids, in order and joined by
    commas, of those that end here.

    Turns go by ``turn``, null first; equal ones by what they hold. Rows without
    a conversation are left out. Ids are whole numbers. ``conversations`` may
    name further ids, which count even if they have no turns. A conversation's
    turn numbers fit in one row (20 bytes a turn); its texts need not. Other
    columns are ignored, and an empty table gives no rows.
    """
    numbers = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.struct(F.col(turn).alias("turn"), turn_number(F.col(role), F.col(text)).alias("number")).alias("x"))
    if conversations is not None:
        nothing = F.lit(None).cast(numbers.schema["x"].dataType)
        numbers = numbers.union(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id), nothing))
    whole = numbers.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x")).select(
        "conv_id", F.unhex(F.array_join("x.number", "")).alias("key"))
    # A million equal conversations are a few rows from here on.
    ends = cut_lineage(whole.groupBy("key", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")))
    size = ends.agg(F.sum(F.length("key") + WIDTH)).first()[0] or 0
    ranges = cut_lineage(ends.repartitionByRange(max(1, -(-size // (WIDTH * RANGE))), "key").sortWithinPartitions("key", "part"))

    nodes = cut_lineage(ranges.mapInArrow(tree_nodes, NODE_DDL))
    borders = ranges.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "last", F.lead("first").over(Window.orderBy("first")).alias("next")).where("next is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    known = lambda c: F.first(c, ignorenulls=True).alias(c)
    split = cut_lineage(nodes.where("path is not null").union(borders.mapInArrow(counted_twice, NODE_DDL)).groupBy("path").agg(
        known("parent_path"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), known("parent_conv_id"), *sums,
        known("ends_sha256")).select(NODE.names))
    rows = nodes.where("path is null").union(split)
    parents = split.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    below = rows.where("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("above"))
    return rows.where("parent_path is null").select(NODE.names).union(below.select(NODE.names)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range. Those on the way to its first and last conversation have a ``path``, the others are final."""
    tree, first, last = RadixTree(), None, b""
    rows = ((key, ids) for b in batches for key, ids in zip(b.column("key").to_pylist(), b.column("ids")))
    for last, parts in groupby(rows, key=lambda x: x[0]):
        first = last if first is None else first
        n, least, ends = 0, None, hashlib.sha256()
        for _, ids in parts:
            ids = ids.as_py()
            ends.update(("," * (n > 0) + ",".join(map(str, ids))).encode())
            n, least = n + len(ids), ids[0] if least is None else least
        tree.put(last, (n, least, ends.hexdigest()))
    if first is None:
        return
    border = {id(node): names for key in (first, last) for names in [path_names(key)] for node in tree.way(key)}

    found, open_nodes = [], []
    for node, top, branches in tree.bottom_up():
        n, least, ends = node.value or (0, None, None)
        leaves, saved, children = 0, 0, []
        for m, other, more, length, rest in open_nodes[len(open_nodes) - branches:]:
            n, least, leaves, saved = n + m, other if least is None else min(least, other), leaves + more, saved + length
            children = rest + children if len(rest) > len(children) else children + rest
        del open_nodes[len(open_nodes) - branches:]
        bottom = top + len(node.prefix)
        depth = bottom // WIDTH
        while depth * WIDTH > top or node is tree.root:
            path = border[id(node)][depth] if id(node) in border else None
            at = depth * WIDTH - top
            leaves, saved = max(leaves, 1), saved + (n - 1) * int.from_bytes(node.prefix[max(0, at - LENGTH):at])
            for child in children:
                found[child][1 if path else 4] = path or least
            children, k = [len(found)], len(children)
            found.append([path, None, depth, least, None, n, k, leaves, saved, ends if depth * WIDTH == bottom else None])
            depth -= 1
            if node is tree.root:
                break
        open_nodes.append((n, least, leaves, saved, children))
    for i in range(0, len(found), 50_000):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found[i:i + 50_000]), NODE.types)], NODE.names)


def path_names(key: bytes) -> list[str]:
    """A name for each opening of a conversation, from the root down."""
    state = hashlib.md5()
    names = [state.hexdigest()]
    for i in range(0, len(key), WIDTH):
        state.update(key[i:i + WIDTH])
        names.append(state.hexdigest())
    return names


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for openings that the last conversation of a range and the first of the next have in common."""
    for last, after in ((x["last"], x["next"]) for b in batches for x in b.to_pylist()):
        common = 0
        while common < len(last) and last[common:common + WIDTH] == after[common:common + WIDTH]:
            common += WIDTH
        names, saved, rows = path_names(last[:common]), 0, []
        for depth in range(common // WIDTH, -1, -1):
            # Both ranges took one conversation off as the one that does not repeat the text.
            saved += int.from_bytes(last[max(0, depth * WIDTH - LENGTH):depth * WIDTH])
            rows.append((names[depth], None, depth, None, None, 0, -(depth * WIDTH < common), -(common == len(last)), saved, None))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), NODE.types)], NODE.names)
