"""Merkle manifest of a corpus: a root hash that commits to every row, with a short inclusion proof for each.

Each source has a Merkle tree over its rows, whose root is the source's subroot. A top-level tree over the subroots
produces the manifest root. Rows are hashed map-side, so only hashes are shuffled. Leaves are indexed with a range
sort and assigned to builders in fixed-size segments, so the work stays balanced regardless of the size or number
of sources. Only the root is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, sha2

from tastegrid.llm.append_log import (
    PROOF_TYPE,
    Tier,
    build_tiers,
    compute_root_from_proof,
)
from tastegrid.plans.joins import lookup
from tastegrid.plans.ranking import with_index
from tastegrid.plans.staging import Staged, checkpoint, stage
from tastegrid.sources.store import Version

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Id of the top-level tree. Source trees are numbered from 0.
ROOT_TREE = -1

# Each builder processes up to 16^3 nodes.
BUILDER_LEVELS = 3


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's concatenated fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = [
        col("`" + name.replace("`", "``") + "`").cast("string") for name in fields
    ]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle root, entry and source tables, and node logs of a corpus.

    ``entries`` has columns ``(doc_id, source, copy, leaf, tree, place)`` and ``sources`` has columns
    ``(tree, source, n_leaves, subroot)``. ``copy`` distinguishes rows with the same source and id. ``root`` is
    ``None`` for an empty corpus.
    """

    root: str | None
    fields: Sequence[str]
    entries: DataFrame
    sources: Staged
    source_tiers: Sequence[Tier]
    root_tiers: Sequence[Tier]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        builder_levels: int = BUILDER_LEVELS,
    ) -> Manifest:
        """Build a manifest with one leaf per row, hashed from ``fields``.

        The only other columns read are ``doc_id`` and ``source``. Sources are sorted bytewise and leaves by
        ``doc_id`` within each source, nulls first in both cases. A null source is treated as a regular source.
        Ties are broken by leaf hash, and each duplicate row gets its own leaf. Null, the empty string and ``-``
        all hash differently. A text of any length uses twice its size in memory.
        """
        if builder_levels < 1:
            raise ValueError("builder_levels must be at least 1")
        indexed = _build_indexed_leaves(docs, fields).selectExpr(
            "*", "struct(source) AS key"
        )
        stats = indexed.groupBy("key").agg(
            expr("min(index) AS first"), expr("count(1) AS n_leaves")
        )
        stats = stage(
            stats, total="nvl(sum(n_leaves), 0)", largest="nvl(max(n_leaves), 0)"
        )
        trees = with_index(stats.df, ["first"], "tree")
        entries = lookup(indexed, trees, "key").selectExpr(
            "*", "index - first AS place"
        )

        leaves = entries.selectExpr("tree", "n_leaves", "place", "leaf AS hash")
        source_tiers = build_tiers(
            leaves,
            trees.rows,
            stats.metrics["total"],
            stats.metrics["largest"],
            builder_levels,
        )
        source_roots = trees.df.join(
            source_tiers[-1].tops().select("tree", "hash"), "tree"
        )
        sources = stage(
            source_roots.selectExpr("tree", "key.source", "n_leaves", "hash AS subroot")
        )

        subroots = sources.df.selectExpr(
            f"{ROOT_TREE}L", f"{sources.rows}L", "tree", "subroot"
        ).toDF(*leaves.columns)
        root_tiers = build_tiers(
            subroots, 1, sources.rows, sources.rows, builder_levels
        )
        root = root_tiers[-1].tops().selectExpr("max(hash)").first()[0]
        entries = entries.select("doc_id", "source", "copy", "leaf", "tree", "place")
        return cls(root, tuple(fields), entries, sources, source_tiers, root_tiers)

    @classmethod
    def load(cls, version: Version) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        source_tiers, root_tiers = (
            [
                Tier(version.read(f"{kind}_log_{i}"), *shape)
                for i, shape in enumerate(version.notes[f"{kind}_tiers"])
            ]
            for kind in ("source", "root")
        )
        tables = version.read("entries"), stage(version.read("sources"))
        return cls(
            version.notes["root"],
            tuple(version.notes["fields"]),
            *tables,
            source_tiers,
            root_tiers,
        )

    def save(self, version: Version) -> None:
        """Write the tables and node logs, and record the root in ``version.notes``."""
        version.notes.update(root=self.root, fields=self.fields)
        version.write("entries", self.entries)
        version.write("sources", self.sources.df)
        for kind, tiers in (("source", self.source_tiers), ("root", self.root_tiers)):
            version.notes[f"{kind}_tiers"] = [
                (tier.level, tier.levels, tier.n_nodes) for tier in tiers
            ]
            for i, tier in enumerate(tiers):
                version.write(f"{kind}_log_{i}", tier.segments)

    def log(self) -> DataFrame:
        """Return ``(tree, position, hash)`` for every node of every tree, numbered from 0 in postorder."""
        node_dfs = []
        for tiers in (self.source_tiers, self.root_tiers):
            node_dfs += [
                *(tier.below_tops() for tier in tiers),
                tiers[-1].tops().select("tree", "position", "hash"),
            ]
        return reduce(DataFrame.union, node_dfs)

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add the ``subroot`` and an inclusion ``proof`` up to the manifest root to each entry.

        ``entries`` must be distinct and defaults to all entries in the manifest.
        """
        parent_proofs = (
            self.root_tiers[-1]
            .tops()
            .selectExpr("tree", "place", f"CAST(array() AS {PROOF_TYPE}) AS proof")
        )
        subroots = self.sources.df.selectExpr(f"{ROOT_TREE}L", "tree").toDF(
            "tree", "place"
        )
        parent_proofs = (
            _build_leaf_proofs(self.root_tiers, subroots, parent_proofs)
            .selectExpr("place", "0L", "proof")
            .toDF(*parent_proofs.columns)
        )
        target_leaves = lookup(
            self.entries if entries is None else entries,
            self.sources.select("tree", "subroot"),
            "tree",
        )
        return _build_leaf_proofs(self.source_tiers, target_leaves, parent_proofs)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus against the manifest, row by row.

        Rows are joined to entries on ``(source, doc_id, copy)``. Returns ``doc_id``, ``source``, the entry's
        ``leaf``, ``subroot`` and ``proof``, ``folded_root`` (the root recomputed from the proof and the row's
        current contents) and ``verified`` (whether that matches the manifest root). A row missing from ``docs``
        has a null ``folded_root``. A row missing from the manifest also has a null ``leaf``, ``subroot`` and
        ``proof``. Both fail verification.
        """
        join_key_expr = "struct(source, doc_id, copy) AS address"
        expected = self.entries.selectExpr(join_key_expr, "leaf", "tree", "place")
        actual = _build_indexed_leaves(docs, self.fields).selectExpr(
            join_key_expr, "leaf AS shown"
        )
        joined = expected.join(actual, "address", "full")
        comparison = checkpoint(
            joined.selectExpr("address.doc_id", "address.source", "* EXCEPT (address)")
        )
        with_proofs = self.proofs(comparison.where("leaf IS NOT NULL"))
        return (
            with_proofs.unionByName(
                comparison.where("leaf IS NULL"), allowMissingColumns=True
            )
            .select(
                "doc_id",
                "source",
                "leaf",
                "subroot",
                "proof",
                compute_root_from_proof("shown", "proof").alias("folded_root"),
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
            )
        )


def _build_indexed_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(source, doc_id, leaf)`` with a global ``index`` in that sort order and a ``copy`` number."""
    hashed = docs.select(
        expr("string(source) AS source"),
        expr("bigint(doc_id) AS doc_id"),
        leaf_hash(fields),
    )
    # Checkpoint so that sampling for range partitioning does not read and hash every text a second time.
    indexed = with_index(
        checkpoint(hashed.toDF("source", "doc_id", "leaf")),
        ["source", "doc_id", "leaf"],
        "index",
    )
    keyed = indexed.df.selectExpr("*", "struct(source, doc_id) AS name")
    key_counts = keyed.groupBy("name").agg(
        expr("min(index) AS earliest"), expr("count(1) AS n")
    )
    with_duplicate_stats = lookup(
        keyed, stage(key_counts.where("n > 1")), "name", "left"
    )
    return with_duplicate_stats.selectExpr(
        *indexed.df.columns, "nvl(index - earliest, 0) AS copy"
    )


def _build_leaf_proofs(
    tiers: Sequence[Tier], target_leaves: DataFrame, parent_proofs: DataFrame
) -> DataFrame:
    """Build proofs for the target leaves by extending the proofs of the tree roots down through each tier."""
    for upper_tier, lower_tier in zip(tiers[:0:-1], tiers[-2::-1]):
        parent_proofs = upper_tier.prove(
            lower_tier.tops().select("tree", "place"), parent_proofs
        )
    return tiers[0].prove(target_leaves, parent_proofs)
