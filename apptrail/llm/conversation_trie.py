"""The prefix trie of conversations: what is shared by conversations that begin alike.

Every turn gets a number of 16 bytes from its role and text, so a conversation is the
string of its turns' numbers, and conversations that begin with the same turns are
neighbours in the order of these strings. Equal conversations are made one first. The
strings are then dealt to tasks by range, and each batch of them becomes an adaptive
radix tree, of which only depths at the end of a turn are nodes of the trie.

Each batch knows the string before and after it. Nodes that it shares with these
neighbours, at most one path on either side, come out as parts that Spark adds up;
all others are complete. So no beginning, however common, collects in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.radix_tree import RadixTree, shared_length
from apptrail.llm.shipping import map_batches
from apptrail.llm.tables import stored
from apptrail.session import checkpoint_dir

#: Bytes of a turn's number.
WIDTH = 16
#: Equal conversations whose ids fall into one block of this length are joined first.
BLOCK = 4096
NO_ENDS = hashlib.sha256().hexdigest()
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Every distinct conversation: its path, text sizes, number of copies, least id and digest of all ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
    one = F.struct("turn", number.alias("number"), F.octet_length(text).alias("size"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("turn").isNotNull(), one))).alias("t"))
    whole = whole.select("conv_id", F.unhex(F.array_join("t.number", "")).alias("path"), F.col("t.size").alias("sizes"))
    blocks = whole.groupBy("path", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    by_path = blocks.repartition("path").sortWithinPartitions("path", "block")
    schema = "path binary, sizes array<int>, n bigint, conv_id bigint, ends string"

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if open_ is None or row["path"] != open_["path"]:
                    if open_ is not None:
                        done.append(open_ | {"ends": digest.hexdigest()})
                    open_, digest = {c: row[c] for c in ("path", "sizes", "n", "conv_id")}, hashlib.sha256(row["ids"].encode())
                else:
                    open_["n"] += row["n"]
                    digest.update(b"," + row["ids"].encode())
            yield _rows(done)
        if open_ is not None:
            yield _rows([open_ | {"ends": digest.hexdigest()}])

    def _rows(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            ("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())]))

    return map_batches(by_path, close, schema)


def trie_nodes(rows: dict[str, list], before: bytes | None, after: bytes | None) -> list[dict]:
    """Nodes of one batch of paths in order; those shared with the path before or after it carry a key."""
    paths, last = rows["path"], len(rows["path"]) - 1
    shared_before = -1 if before is None else shared_length(before, paths[0]) // WIDTH
    shared_after = -1 if after is None else shared_length(after, paths[last]) // WIDTH
    keys = {side: _prefix_keys(path, shared) for side, path, shared in (("first", paths[0], shared_before), ("last", paths[last], shared_after))}
    out: list[dict] = []
    below: dict[int, tuple] = {}
    for node in RadixTree(paths).bottom_up():
        parts = [below.pop(id(child)) for child in node.children]
        tops = [i for part in parts for i in part[0]]
        low, high = (parts[0][1], parts[-1][2]) if parts else (node.held, node.held)
        n, conv_id = sum(part[3] for part in parts), min((part[4] for part in parts), default=None)
        held = node.held
        if held >= 0:
            low, n = held, n + rows["n"][held]
            high = max(high, held)
            conv_id = rows["conv_id"][held] if conv_id is None else min(conv_id, rows["conv_id"][held])
        # The root's own depth is 0; other nodes start below their parent's last byte.
        for depth in range(node.end // WIDTH, (node.start // WIDTH if node.end else -1), -1):
            known = low == 0 and depth <= shared_before
            key = keys["first"][depth] if known else keys["last"][depth] if high == last and depth <= shared_after else None
            ends = held >= 0 and depth * WIDTH == len(paths[held])
            extended = high == last and depth <= shared_after
            size = rows["sizes"][low][depth - 1] if depth else 0
            out.append({
                "conv_id": conv_id, "depth": depth, "parent_conv_id": None, "n_convs": n, "n_children": sum(not out[i]["known"] for i in tops),
                "n_leaves": sum(out[i]["n_leaves"] for i in tops) + (not tops and not extended), "saved_tokens": sum(out[i]["saved_tokens"] for i in tops) + (n - (not known)) * size,
                "ends_sha256": rows["ends"][held] if ends else NO_ENDS, "key": key, "parent_key": None, "known": known})
            for i in tops:
                out[i]["parent_conv_id" if key is None else "parent_key"] = conv_id if key is None else key
            tops = [len(out) - 1]
        below[id(node)] = (tops, low, high, n, conv_id)
    return out


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the path's first 0, 1, ... `depth` turns."""
    digest, keys = hashlib.blake2b(digest_size=WIDTH), []
    for d in range(depth + 1):
        keys.append(digest.copy().digest())
        digest.update(path[d * WIDTH:(d + 1) * WIDTH])
    return keys


def build_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie: a distinct sequence of first turns, from the root without turns on.

    `turns` has conv_id, turn, role and text. A row without `turn` only says that the
    conversation exists, so one without turns can be given; a null role or text counts as
    empty; turns of one number stand in a fixed order. `conv_id` and `parent_conv_id` are
    the least ids that begin with the node's and its parent's turns, `saved_tokens` the
    bytes of text below and at the node that repeat what another conversation holds,
    `ends_sha256` the digest of the ids that end at the node. Without conversations there
    are no nodes.
    """
    paths = conversation_paths(turns.select("conv_id", "turn", "role", "text"))
    checkpoint_dir(turns.sparkSession)
    ordered = paths.repartitionByRange("path").sortWithinPartitions("path").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("row", 33)
    # One row for each task.
    by_task = Window.orderBy("task")
    ends = ordered.groupBy(task.alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.select(F.shiftleft("task", 33).alias("row"), F.lag("last").over(by_task).alias("before"), F.lead("first").over(by_task).alias("after"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                            ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())])
        waiting, before, after = None, None, None
        for batch in batches:
            rows = batch.to_pydict()
            if not rows["path"]:
                continue
            if waiting is None:
                before, after = rows["before"][0], rows["after"][0]
            else:
                yield pa.RecordBatch.from_pylist(trie_nodes(waiting, before, rows["path"][0]), schema)
                before = waiting["path"][-1]
            waiting = rows
        if waiting is not None:
            yield pa.RecordBatch.from_pylist(trie_nodes(waiting, before, after), schema)

    parts = stored(map_batches(ordered.join(F.broadcast(ends), "row", "left"), grow, NODES))
    shared = stored(parts.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends"), F.max("parent_key").alias("parent_key")))
    merged = shared.withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = parts.where("key is null").select(*columns, "parent_key").union(merged.select(*columns, "parent_key"))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    lifted = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent_key is null").select(*columns).union(lifted.select(*columns))
