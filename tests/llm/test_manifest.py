"""Test manifests against a reference Merkle tree built node by node."""

import pytest
from pyspark.sql import functions as F

from leadmill.llm.manifest import (
    MerkleTreeShape,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from leadmill.llm.queries import document_manifest
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS, create_documents_df, documents_table
from tests.support import assert_same_rows, rows

# Group sizes around the capacity boundaries of one and two tiers of superblocks of size four.
GROUP_SIZES = (1, 2, 3, 4, 5, 16, 17)
UNEVEN_DOCUMENTS = [
    (2**62 + 100 * size + i, "text", f"é{size}" if size > 1 else None)
    for size in GROUP_SIZES
    for i in range(size)
]


@pytest.mark.parametrize(
    ("documents", "shape"),
    [
        (DOCUMENTS, MerkleTreeShape()),
        ([*UNEVEN_DOCUMENTS, (None, None, "é2"), (7, "", "z")], MerkleTreeShape(2, 2)),
        (UNEVEN_DOCUMENTS, MerkleTreeShape(3, 2)),
        (UNEVEN_DOCUMENTS[:1], MerkleTreeShape()),
    ],
)
def test_manifest_matches_brute_force(spark, documents, shape):
    manifest_df = document_manifest(create_documents_df(spark, documents), shape=shape)
    actual = manifest_df.withColumn(
        "refolded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    expected = brute_force.manifest(
        documents_table(documents).to_pylist(), shape.fanout
    )
    assert_same_rows(
        [
            (row.doc_id, row.lang, row.leaf, row.subroot, row.root, tuple(row.proof))
            for row in actual
        ],
        [(record["doc_id"], record["lang"], *digests) for record, *digests in expected],
    )
    assert all(
        row.verified and row.folded_root == row.refolded == row.root for row in actual
    )


def test_only_modified_rows_fail_verification(spark):
    modified_text = (
        F.when(F.col("doc_id") == 1, F.lit(None))
        .when(F.col("doc_id") == 3, "other")
        .otherwise(F.col("text"))
    )
    docs_df = create_documents_df(
        spark, [(doc_id, "") for doc_id in range(5)]
    ).withColumn("delivered", modified_text)
    manifest_df = document_manifest(docs_df, claimed={"text": "delivered"})
    assert rows(manifest_df.where("NOT verified"), "doc_id", "position") == [
        (1, 1),
        (3, 3),
    ]


def test_empty_table_produces_empty_manifest(spark):
    assert (
        build_manifest(
            create_documents_df(spark, []), leaf_digest(F.col("text"))
        ).collect()
        == []
    )
