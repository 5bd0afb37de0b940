"""Build a Merkle manifest for a dataset: a root hash over all rows and an inclusion proof for each row.

Leaves are partitioned into superblocks, each an entire subtree. The bottom-up pass reduces each superblock to its
root. The top-down pass cogroups its leaves with a single row holding the proof suffix they all share, and one task
rebuilds the subtree, concatenates the two parts of each proof and verifies it. Superblock roots are processed in
the same way, so no level of the tree is ever joined to the leaves, broadcast or collected.
"""

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.numbering import add_row_numbers
from leadmill.core.scratch import Scratch, materialize
from leadmill.llm.documents import column

# A proof step concatenates sibling digests, with this placeholder at the position of the node being proved.
PROOF_SELF_MARKER = "*"

_SUPERBLOCK_KEYS = ["tree", "block"]


def leaf_digest(*fields: Column) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as '<byte length>:<text>', or as '-' if null."""
    texts = (field.cast("string") for field in fields)
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, for verifying rows against a stored manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.replace(step, F.lit(PROOF_SELF_MARKER), node), 256),
    )


def extract_proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, level by level and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(PROOF_SELF_MARKER))


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree layout: `fanout` children per parent and `block_levels` levels per superblock."""

    fanout: int = 2
    block_levels: int = 10

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2 and superblocks of at least one level"
            )

    @property
    def block_nodes(self) -> int:
        """The maximum number of nodes per level held by a single task."""
        return self.fanout**self.block_levels

    def levels(self, block: pd.DataFrame) -> list[list[str]]:
        """Return the digests at each level of a sorted superblock, from the bottom up.

        A tree's last superblock has the same height as the others, even if it is only partly filled.
        """
        levels = [block["digest"].tolist()]
        width = int(block["size"].iloc[0])
        while width > 1 and len(levels) <= self.block_levels:
            nodes, width = levels[-1], -(-width // self.fanout)
            levels.append(
                [
                    _sha256_hex("".join(nodes[i : i + self.fanout]))
                    for i in range(0, len(nodes), self.fanout)
                ]
            )
        return levels

    def step(self, nodes: list[str], index: int) -> str:
        """Return the proof step from the node at `index` to its parent."""
        start = index - index % self.fanout
        return "".join(
            [
                *nodes[start:index],
                PROOF_SELF_MARKER,
                *nodes[index + 1 : start + self.fanout],
            ]
        )


def build_manifest(
    df: DataFrame,
    leaf: Column,
    claimed_leaf: Column | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return each row's id, group, `position` within the group, `leaf`, `subroot`, `root` and `proof`.

    Leaves are sorted by id within each group. Each chunk of `fanout` nodes, including a shorter final chunk, is
    hashed with SHA-256 until one node remains: the group's subroot. The subroots, sorted by group, are reduced to
    the root in the same way. Every proof is also verified, starting from `claimed_leaf` where provided:
    `folded_root` is the recomputed root, and `verified` indicates whether it matches `root`.

    Null is a valid group and sorts first; null ids sort last. Ties on id are broken by leaf, and each duplicate row
    gets its own leaf. With `leaf_digest`, null and empty text hash differently, and text is never truncated or
    shuffled. A null `leaf` is treated as ''. Other columns are ignored, and empty input returns no rows.
    """
    # Wrapping the group in a struct makes nulls compare equal. The last sort key spreads identical rows across partitions.
    group = F.struct(column(group_col).alias("name"))
    sort_keys = ["group", F.asc_nulls_last("id"), "digest", "claimed", "row"]
    projected = df.select(
        group.alias("group"),
        column(id_col).alias("id"),
        F.coalesce(leaf, F.lit("")).alias("digest"),
        (F.lit(None) if claimed_leaf is None else claimed_leaf)
        .cast("string")
        .alias("claimed"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Scratch() as scratch:
        hashed = scratch.materialize(
            projected.withColumn("claimed", F.nullif("claimed", "digest"))
        )
        numbered = add_row_numbers(hashed, sort_keys, "place", scratch=scratch)
        group_ranges = numbered.groupBy("group").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
        trees = scratch.materialize(
            add_row_numbers(group_ranges, ["group"], "tree", scratch=scratch)
        )
        tree_count, max_tree_size = trees.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()
        # Cast ids and groups to strings so they round-trip through pandas losslessly, even in columns with nulls.
        labels = F.col("id").cast("string"), F.col("group.name").cast("string").alias(
            "name"
        )
        position = (F.col("place") - F.col("first")).alias("position")
        leaves = skew_aware_join(numbered, trees, ["group"]).select(
            "tree", position, "size", "digest", "claimed", *labels
        )
        lower_tiers = _build_tiers(materialize(leaves), max_tree_size, shape, scratch)

        upper_tree_columns = {
            "tree": F.lit(0).cast("long"),
            "position": F.col("tree"),
            "size": F.lit(tree_count).cast("long"),
        }
        upper_tiers = _build_tiers(
            lower_tiers[-1].withColumns(upper_tree_columns), tree_count, shape, scratch
        )
        root_columns = {
            "proof": F.array().cast("array<string>"),
            "subroot": F.col("digest"),
            "root": F.col("digest"),
        }
        subroots = _propagate_proofs(
            upper_tiers[:-1], upper_tiers[-1].withColumns(root_columns), shape
        )
        subroot_columns = {
            "tree": F.col("position"),
            "position": F.lit(0).cast("long"),
            "subroot": F.col("digest"),
        }
        block_proofs = materialize(
            _propagate_proofs(
                lower_tiers[1:-1], subroots.withColumns(subroot_columns), shape
            )
        )

    return _propagate_proofs(lower_tiers[:1], block_proofs, shape).select(
        F.col("id").cast(projected.schema["id"].dataType).alias(id_col),
        F.col("name")
        .cast(projected.schema["group"].dataType["name"].dataType)
        .alias(group_col),
        "position",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _assign_superblocks(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    return nodes.withColumn(
        "block", F.call_function("div", F.col("position"), F.lit(shape.block_nodes))
    )


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, shape: MerkleTreeShape, scratch: Scratch
) -> list[DataFrame]:
    """Return `nodes` followed by successive tiers of superblock roots, ending with one node per tree."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        (digest,), first_row = (
            shape.levels(block.sort_values("position"))[-1],
            block.iloc[0],
        )
        size = -(-first_row["size"] // shape.block_nodes)
        return pd.DataFrame(
            {
                "tree": [first_row["tree"]],
                "position": [first_row["block"]],
                "size": [size],
                "digest": [digest],
            }
        )

    tiers = [nodes]
    while len(tiers) == 1 or max_tree_size > 1:
        blocks = _assign_superblocks(
            tiers[-1].select("tree", "position", "size", "digest"), shape
        ).groupBy(*_SUPERBLOCK_KEYS)
        block_roots = blocks.applyInPandas(
            compute_block_root, "tree LONG, position LONG, size LONG, digest STRING"
        )
        tiers.append(scratch.materialize(block_roots))
        max_tree_size = -(-max_tree_size // shape.block_nodes)
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], proved_tier: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Propagate proofs down from `proved_tier`, the tier directly above the last of `tiers`.

    Returns the first tier with `proof`, `subroot`, `root` and `folded_root` added.
    """

    def build_block_proofs(
        block: pd.DataFrame, block_root: pd.DataFrame
    ) -> pd.DataFrame:
        block = block.sort_values("position")
        parent = block_root.iloc[0]
        proofs = [list(parent["proof"])]
        for nodes in reversed(shape.levels(block)[:-1]):
            proofs = [
                [shape.step(nodes, i), *proofs[i // shape.fanout]]
                for i in range(len(nodes))
            ]
        claimed = block.get("claimed", block["digest"])
        computed_roots = list(
            map(_apply_proof, claimed.where(claimed.notna(), block["digest"]), proofs)
        )
        proof_series = pd.Series(proofs, block.index, dtype=object)
        return block.assign(
            proof=proof_series,
            subroot=parent["subroot"],
            root=parent["root"],
            folded_root=computed_roots,
        )

    for nodes in reversed(tiers):
        blocks = _assign_superblocks(nodes, shape)
        block_roots = proved_tier.select(
            F.col("tree").alias("tree"),
            F.col("position").alias("block"),
            "proof",
            "subroot",
            "root",
        )
        schema = f"{blocks.schema.toDDL()}, proof ARRAY<STRING>, subroot STRING, root STRING, folded_root STRING"
        proved_tier = (
            blocks.groupBy(*_SUPERBLOCK_KEYS)
            .cogroup(block_roots.groupBy(*_SUPERBLOCK_KEYS))
            .applyInPandas(build_block_proofs, schema)
        )
    return proved_tier


def _apply_proof(node: str, proof: list[str]) -> str:
    for step in proof:
        node = _sha256_hex(step.replace(PROOF_SELF_MARKER, node))
    return node
