"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

The rows of each group (for example, a source) are the leaves of one tree, and the group roots (subroots) are the leaves
of a top-level tree. Each tree is stored as a postorder log. Trees are built in aligned chunks of a few thousand nodes,
and proofs in blocks of as many leaves, so neither a large group nor a large number of groups overloads a single task.

Digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cytolake.llm import frames
from cytolake.llm.postorder import TreeLayout, TreeShape
from cytolake.operators.ranking import add_running_totals
from cytolake.runtime import lookup, materialize, materialize_with_cleanup
from cytolake.sources.dataset import Dataset, DatasetWriter

PROOF_TYPE = "array<struct<left: string, right: string>>"
# Each proof is several kilobytes, so tasks emit them in small batches.
PROOFS_PER_BATCH = 512


class MerkleForest(NamedTuple):
    """Merkle trees keyed by ``tree``, a struct wrapping the group value.

    ``log`` has ``tree, position, level, index, digest`` per node, and ``trees`` has ``tree, n_leaves, digest``.
    """

    log: DataFrame
    trees: DataFrame


@dataclass(frozen=True)
class Manifest:
    """``entries`` holds each row with its ``leaf_index`` within its group. Each group's root is a leaf of ``top``."""

    entries: DataFrame
    groups: MerkleForest
    top: MerkleForest
    group_col: str
    shape: TreeShape

    @functools.cached_property
    def root(self) -> str | None:
        """The root digest to publish, or None for an empty dataset."""
        return self.top.trees.agg(F.min("digest")).first()[0]


def leaf_digest(*values: Column | str) -> Column:
    """Hash a row's values, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""

    def encode_value(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_value, values)), 256)


def build_manifest(
    df: DataFrame,
    shape: TreeShape = TreeShape(),
    leaf_col: str = "leaf",
    group_col: str = "source",
    id_col: str = "doc_id",
) -> Manifest:
    """Build a manifest from rows that have a ``leaf_digest``. The rows are shuffled, so drop text columns first.

    Leaves are sorted by id within each group, and groups by value. Both sorts are ascending with nulls first, and
    strings compare bytewise. Ties on id are broken by leaf digest, and duplicate rows each get a leaf. A null leaf is
    treated as the digest of a single null value. ``entries`` keeps all columns, but an existing ``leaf_index`` is
    replaced. Empty input gives an empty manifest. Texts, whether long, empty or null, matter only through their digest.
    """
    spark = df.sparkSession

    def index_leaves() -> DataFrame:
        leaf = F.coalesce(leaf_col, leaf_digest(F.lit(None))).alias("digest")
        sort_key = F.struct(
            F.col(id_col).alias("id"),
            leaf,
            F.monotonically_increasing_id().alias("serial"),
        )
        keyed = df.drop("leaf_index").select(
            _tree_key(group_col), sort_key.alias("order"), F.struct("*").alias("row")
        )
        return _with_leaf_index(materialize(keyed)).select(
            "tree", "leaf_index", "order.digest", "row"
        )

    leaves = materialize_with_cleanup(spark, index_leaves)
    groups = _build_forest(leaves, shape)
    subroots = groups.trees.selectExpr(
        "struct(0 AS group) AS tree", "tree AS order", "n_leaves", "digest"
    )
    subroots = materialize_with_cleanup(
        spark, lambda: _with_leaf_index(subroots, groups.trees.count())
    )
    indexed_trees = subroots.selectExpr(
        "order AS tree", "n_leaves", "digest", "tree AS top_tree", "leaf_index"
    )
    groups = groups._replace(trees=indexed_trees)
    return Manifest(
        leaves.select("row.*", "leaf_index"),
        groups,
        _build_forest(subroots, shape),
        group_col,
        shape,
    )


def inclusion_proofs(manifest: Manifest, entries: DataFrame | None = None) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to the manifest's ``entries``, or to a given subset of them.

    Existing columns with those names are replaced. A proof lists the ``left`` and ``right`` siblings at each level up
    to the root. Proofs are larger than most rows, so they are built after the last shuffle.
    """
    entries = (manifest.entries if entries is None else entries).drop(
        "subroot", "root", "proof"
    )
    target_leaves = entries.select(
        _tree_key(manifest.group_col), "leaf_index", F.struct("*").alias("row")
    )
    subroots = manifest.groups.trees.selectExpr(
        "top_tree AS tree", "leaf_index", "struct(*) AS row"
    )
    top = manifest.top.trees.withColumn("onward", F.array().cast(PROOF_TYPE))
    groups = _with_proofs(subroots, manifest.top.log, top, manifest.shape).selectExpr(
        "row.*", "proof AS onward"
    )
    proofs = _with_proofs(target_leaves, manifest.groups.log, groups, manifest.shape)
    root = F.lit(manifest.root).cast("string").alias("root")
    return proofs.select("row.*", F.col("digest").alias("subroot"), root, "proof")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256),
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest as a dataset in a single commit, recording the root in the dataset's ``notes``."""
    with DatasetWriter(manifest.entries.sparkSession, path) as writer:
        writer.notes.update(
            root=manifest.root,
            group_col=manifest.group_col,
            shape=dataclasses.asdict(manifest.shape),
        )
        writer.put("entries", manifest.entries)
        for name, table in itertools.product(("groups", "top"), MerkleForest._fields):
            writer.put(f"{name}/{table}", getattr(getattr(manifest, name), table))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    dataset = Dataset.open(spark, path)
    forests = [
        MerkleForest(*[dataset[f"{name}/{table}"] for table in MerkleForest._fields])
        for name in ("groups", "top")
    ]
    return Manifest(
        dataset["entries"],
        *forests,
        dataset.notes["group_col"],
        TreeShape(**dataset.notes["shape"]),
    )


def _tree_key(group_col: str) -> Column:
    """Wrap the group column in a struct to get a null-safe join key."""
    return F.struct(F.col(group_col).alias("group")).alias("tree")


def _with_leaf_index(df: DataFrame, max_tree_size: int | None = None) -> DataFrame:
    numbered = add_running_totals(
        df, ["tree"], "order", {"rows": F.lit(1)}, max_tree_size
    )
    return numbered.withColumn("leaf_index", F.col("rows_through") - 1)


def _build_forest(leaves: DataFrame, shape: TreeShape) -> MerkleForest:
    """Build trees from materialized ``(tree, leaf_index, digest)`` rows. Each tier's subtree roots feed the next."""
    sizes = lookup(leaves.groupBy("tree").agg(F.count("*").alias("n_leaves")))
    max_height = TreeLayout(shape, sizes.agg(F.max("n_leaves")).first()[0] or 1).height
    node_fields = StructType.fromDDL(
        "position long, level int, index long, digest string, is_root boolean"
    )
    schema = StructType([leaves.schema["tree"], *node_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in frames.iter_single_rows(batches):
            tree = TreeLayout(shape, chunk["n_leaves"][0].as_py())
            nodes = list(
                tree.append(
                    *[
                        chunk[name][0].as_py()
                        for name in ("level", "first_index", "digests")
                    ]
                )
            )
            root_position = tree.position(tree.height, 0)
            is_root = [node.position == root_position for node in nodes]
            yield pa.record_batch(
                [pa.repeat(chunk["tree"][0], len(nodes)), *zip(*nodes), is_root],
                arrow_schema,
            )

    tiers = []
    inputs = leaves.selectExpr("tree", "0 AS level", "leaf_index AS index", "digest")
    for level in range(0, max(max_height, 1), shape.builder_levels):
        chunks = inputs.groupBy(
            "tree", "level", F.expr(f"index DIV {shape.builder_nodes}")
        ).agg(
            F.expr("min(index) AS first_index"),
            F.expr("sort_array(collect_list(struct(index, digest))).digest AS digests"),
        )
        tiers.append(
            materialize(chunks.join(sizes, "tree").mapInArrow(build_subtrees, schema))
        )
        inputs = tiers[-1].where(
            f"level = {level + shape.builder_levels} AND NOT is_root"
        )
    log = functools.reduce(DataFrame.union, tiers)
    roots = (
        log.where("is_root").join(sizes, "tree").select("tree", "n_leaves", "digest")
    )
    return MerkleForest(log.drop("is_root"), materialize(roots))


def _with_proofs(
    target_leaves: DataFrame, log: DataFrame, trees: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the ``row``, the tree's ``digest`` and a ``proof`` for each ``(tree, leaf_index, row)``.

    The tree's ``onward`` steps are appended to each proof. Nearby leaves share most of their siblings, so log
    lookups are batched by block of leaves.
    """
    target_leaves = target_leaves.withColumn(
        "block", F.expr(f"leaf_index DIV {shape.builder_nodes}")
    )
    blocks = target_leaves.groupBy("tree", "block").agg(
        F.collect_list("leaf_index").alias("indexes")
    )
    trees = lookup(trees.select("tree", "n_leaves", "digest", "onward"))
    proof_type = DataType.fromDDL(PROOF_TYPE)
    arrow_proof_type = to_arrow_type(proof_type)

    @F.arrow_udf("array<long>")
    def sibling_positions(n_leaves: pa.Array, indexes: pa.Array) -> pa.Array:
        positions = (
            TreeLayout(shape, size.as_py()).sibling_positions(block.as_py())
            for size, block in zip(n_leaves, indexes)
        )
        return pa.array(positions, pa.list_(pa.int64()))

    def assemble_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in frames.iter_single_rows(batches):
            leaves, proof_suffix = block["leaves"].flatten(), [
                tuple(step.values()) for step in block["onward"][0].as_py()
            ]
            tree = TreeLayout(shape, block["n_leaves"][0].as_py())
            digests = dict(block["siblings"][0].as_py() or ())
            proofs = tree.proofs(leaves.field("leaf_index").to_pylist(), digests)
            for start in range(0, len(leaves), PROOFS_PER_BATCH):
                rows = leaves.field("row")[start : start + PROOFS_PER_BATCH]
                full_proofs = pa.array(
                    [
                        steps + proof_suffix
                        for steps in itertools.islice(proofs, len(rows))
                    ],
                    arrow_proof_type,
                )
                yield pa.record_batch(
                    {
                        "row": rows,
                        "digest": pa.repeat(block["digest"][0], len(rows)),
                        "proof": full_proofs,
                    }
                )

    position = F.explode(sibling_positions("n_leaves", "indexes")).alias("position")
    sibling_keys = blocks.join(trees, "tree").select("tree", "block", position)
    siblings = (
        sibling_keys.hint("merge")
        .join(log, ["tree", "position"])
        .select("tree", "block", "position", "digest")
    )
    leaves_and_siblings = target_leaves.unionByName(siblings, allowMissingColumns=True)
    proof_inputs = leaves_and_siblings.groupBy("tree", "block").agg(
        F.expr(
            "collect_list(struct(leaf_index, row)) FILTER (WHERE position IS NULL) AS leaves"
        ),
        F.expr(
            "map_from_entries(collect_list(struct(position, digest)) FILTER (WHERE position >= 0)) AS siblings"
        ),
    )
    schema = (
        StructType([target_leaves.schema["row"]])
        .add("digest", "string")
        .add("proof", proof_type)
        .toNullable()
    )
    return proof_inputs.join(trees, "tree").mapInArrow(assemble_proofs, schema)
