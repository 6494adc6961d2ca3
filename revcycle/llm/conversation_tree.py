"""The tree of conversation beginnings, to find turns that many conversations share.

Each node stands for the first d turns of one or more conversations: training or
serving them together processes the shared turns once.  Equal conversations are
collapsed to one weighted sequence first, and only these sequences are taken apart
into their beginnings.  Turns travel as hashes; texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    Returns (conv_id, depth, node, parent, words, whole): `node` names the sequence
    of the first `depth` turns by 128 bits, `parent` the one a turn shorter, `words`
    counts the words of the last turn, and `whole` marks the full conversation.  A
    long conversation passes through a window row by row and may spill to disk.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = (turns.where("conv_id is not null")
            .select("conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"),
                    F.xxhash64(F.lit(2), text, role).alias("y"), F.regexp_count(text, F.lit(WORD)).alias("words"))
            .unionByName(conversations.where("conv_id is not null").select("conv_id").distinct()
                         .select("conv_id", F.lit(0).alias("level")), allowMissingColumns=True))
    turn = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "x", "y")
    placed = rows.select("*", (F.row_number().over(turn) - 1).alias("depth"),
                         F.lead("level").over(turn).isNull().alias("whole"))

    # A sequence is named by the exclusive-or of its turns, each hashed with its place.
    placed = placed.withColumns({n: F.when(F.col("depth") > 0, F.xxhash64("depth", n)).otherwise(0) for n in "xy"})
    names = {n: F.bit_xor(n).over(turn) for n in "xy"}
    return placed.select(
        "conv_id", "depth", F.struct(names["x"].alias("x"), names["y"].alias("y")).alias("node"),
        F.struct(names["x"].bitwiseXOR(F.col("x")).alias("x"), names["y"].bitwiseXOR(F.col("y")).alias("y")).alias("parent"),
        F.coalesce("words", F.lit(0)).cast("long").alias("words"), "whole")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the tree of all beginnings; returns its nodes and where conversations end.

    `turns` holds (conv_id, turn, role, text), in any order.  Turns are ordered by
    `turn`, missing numbers first and equal ones by a hash of their content; a missing
    role or text is empty.  `conversations` may name further conversations (conv_id),
    which have no turns.  Rows without a conv_id belong to no conversation.  Other
    columns aren't read.

    Nodes: `node` (its name), conv_id (the smallest of its conversations) and depth,
    which together tell where to find its turns; parent_conv_id; n_convs, n_children
    and n_leaves (nodes without children at or below it); saved_tokens, the words at
    or below it that needn't be processed again.  The root has depth 0 and no parent.
    Ends: (node, conv_id) of every conversation.
    """
    conversations = turns.select("conv_id") if conversations is None else (
        turns.select("conv_id").unionAll(conversations.select("conv_id")))
    paths = stored(beginnings(turns, conversations), "conversation-beginnings")
    ends = paths.where("whole").select("node", "conv_id")

    # Equal conversations become one sequence, told by the smallest conv_id.
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    leaves = (sequences.join(paths.where("not whole").select("node"), "node", "left_anti")
              .select("conv_id", F.lit(1).alias("leaf")))
    steps = stored(paths.join(sequences.drop("node"), "conv_id").join(leaves, "conv_id", "left"), "weighted-sequences")
    nodes = stored(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")), "conversation-nodes")

    # A node's words are needed once, which its first sequence pays for.  What each
    # sequence saves from a turn on is added up over the sequences of a node.
    onwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    owned = nodes.select("conv_id", "depth", F.lit(1).alias("first"))
    saved = (steps.join(owned, ["conv_id", "depth"], "left")
             .withColumn("saved", F.sum((F.col("weight") - F.coalesce("first", F.lit(0))) * F.col("words")).over(onwards))
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    below = nodes.where("depth > 0")
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.join(saved, "node").join(children, "node", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(above, "parent", "left"))
    return tree.select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                       F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending, with commas between.

    The ids stream through the hash, so that a node may end any number of conversations.
    """
    schema = ends.select("node").schema
    sorted_ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").select(
        "node.x", "node.y", F.col("conv_id").cast("string").alias("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *node, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    digest.update(b"," + conv.encode())
                    continue
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(conv.encode())
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(*current, digest.hexdigest())])
    found = sorted_ends.mapInArrow(run, "x long, y long, ends_sha256 string")
    return found.select(F.struct("x", "y").cast(schema["node"].dataType).alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digests, pa.string())],
                                      ["x", "y", "ends_sha256"])


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `conversation_tree`, each with a checksum of the conversations that end there."""
    nodes, ends = conversation_tree(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(end_digests(ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))))
