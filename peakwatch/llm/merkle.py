"""A Merkle manifest: a root digest that identifies a dataset, and an inclusion proof for each row.

Rows are leaves, ranked by section (the language) and id. Each section has its own tree, whose root
is its ``subroot``. A top-level tree over the subroots, stored as the ``crown`` tier, gives the
manifest root. A parent's digest is the SHA-256 of its children's concatenated hex digests.

Instead of pointers, each node stores the interval ``[lo, hi)`` of leaf ranks it covers:

- Its ancestors are the nodes whose intervals contain its own. A single range join, bucketed by
  level and position, finds them at every level.
- Its siblings are the children that lie inside its parent's interval but outside its own.

Nodes near the root are replicated across buckets to avoid join key skew in large sections.
Ancestors are looked up once per group of sibling leaves. Texts are hashed before any shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_between
from peakwatch.functions.numeric import ColumnOrName, as_column, integer_divide
from peakwatch.llm.frames import broadcast_if_small
from peakwatch.operators.ordering import with_overall_position
from peakwatch.sources.workspace import materialize_to_parquet

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# The leaf rank interval of the tree that a node belongs to.
_TREE = ["tree_lo", "tree_hi"]

_DIGEST_LENGTH = 64

# ``children`` holds the concatenated child digests, and ``ends`` holds each child's ``hi`` bound.
_INNER_SCHEMA = (
    "level int, tree_lo long, pos long, last_pos long, "
    "lo long, hi long, digest string, ends array<long>, children string"
)

# A node that covers more level-0 nodes than this is split across several buckets.
_LEAST_BUCKET = 1 << 15


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row with SHA-256, encoding each field as ``<byte count>:<text>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    fields = (F.concat(F.octet_length(value), F.lit(":"), value) for value in values)
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def compute_root_from_path(leaf: ColumnOrName, path: ColumnOrName) -> Column:
    """Compute the Merkle root from a leaf digest and the sibling digests in its proof path."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], digest, step["right"]), 256)

    return F.aggregate(path, as_column(leaf), hash_parent)


def proof_digest(path: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof path, level by level and from left to right."""
    siblings = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """A manifest directory with one Parquet table per level. ``root`` is None if it is empty."""

    spark: SparkSession
    path: str
    columns: Sequence[str]
    fanout: int
    n_levels: dict[str, int]
    root: str | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest written by ``build_manifest``."""
        return cls(
            spark, path, **json.loads(spark.read.parquet(f"{path}/summary").first()[0])
        )

    def sections(self) -> DataFrame:
        """Return each ``section`` with its ``n_leaves``, its ``subroot`` and the ``root``."""
        return self._bottom("crown").select(
            "section",
            (F.col("hi") - F.col("lo")).alias("n_leaves"),
            F.col("digest").alias("subroot"),
            self._root().alias("root"),
        )

    def proofs(self) -> DataFrame:
        """Return each ``leaf`` with its ``doc_id``, ``rank``, ``subroot``, ``root`` and ``path``.

        A path has one step per ancestor, from the parent up. Each step holds the ancestor's
        interval and the sibling digests to the ``left`` and ``right`` of the child on the path.
        """
        return self._with_paths(self._bottom("sections"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the ``proofs``, recomputing each root from the row in ``docs`` with the leaf's id.

        ``verified`` is true if the recomputed ``folded_root`` equals the root. If several rows
        share the id, the one matching the leaf is used, falling back to the smallest digest. If no
        row has the id, ``folded_root`` is null. Use ``changes`` to list rows that have no leaf.
        """
        computed_root = compute_root_from_path("presented", "path")
        proofs = self._with_paths(self._with_presented(docs), "presented")
        recomputed = proofs.withColumn("folded_root", computed_root).drop("presented")
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` that was altered, removed or added since the manifest was built.

        Duplicate rows are counted, so adding or removing a duplicate is also a ``change``.
        """
        expected = self._bottom("sections").select(
            "doc_id", "digest", F.lit(-1).alias("more")
        )
        actual = _compute_leaf_digests(docs, self.columns).withColumn("more", F.lit(1))
        deltas = (
            expected.union(actual)
            .groupBy("doc_id", "digest")
            .agg(F.sum("more").alias("more"))
        )
        change = F.when(F.max("more") < 0, "removed").when(F.min("more") > 0, "added")
        changed_by_id = deltas.filter(F.col("more") != 0).groupBy("doc_id")
        return changed_by_id.agg(change.otherwise("altered").alias("change"))

    def _with_presented(self, docs: DataFrame) -> DataFrame:
        """Return the leaves with ``presented``, the digest of the row in ``docs`` to verify."""
        digests = materialize_to_parquet(
            _compute_leaf_digests(docs, self.columns).distinct()
        )
        by_digest = digests.select("digest", F.col("digest").alias("own"))
        by_id = digests.groupBy(F.col("doc_id").alias("id")).agg(
            F.min("digest").alias("least")
        )
        return (
            self._bottom("sections")
            .join(by_digest.hint("merge"), "digest", "left")
            .join(by_id.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .withColumn("presented", F.coalesce("own", "least"))
            .drop("own", "id", "least")
        )

    def _with_paths(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        height, crown_height = (
            self.n_levels[tier] - 1 for tier in ("sections", "crown")
        )
        spans = [
            self._bucket_span(level)
            for level in range(1, max(height, crown_height) + 1)
        ]
        # Treat a subroot's ancestors as additional levels of its section's tree.
        subroot_ancestors = _join_ancestors(
            self._bottom("crown"), self._inner("crown"), spans[:crown_height]
        )
        ancestors = self._inner("sections").unionByName(
            subroot_ancestors.select(
                F.col("lo").alias("tree_lo"),
                (F.col("level") + height).alias("level"),
                F.lit(0).alias("pos"),
                (F.col("hi") - F.col("lo") - 1).alias("last_pos"),
                "node",
            )
        )
        spans = spans[:height] + [self._bucket_span(height)] * crown_height
        first_siblings = self._bottom("sections").filter(
            F.col("pos") % self.fanout == 0
        )
        parent_index = integer_divide("pos", self.fanout).alias("run")
        ancestor_chains = (
            _join_ancestors(first_siblings, ancestors, spans)
            .groupBy("tree_lo", parent_index)
            .agg(
                F.sort_array(F.collect_list(F.struct("level", "node.*"))).alias("line")
            )
        )
        chain = F.coalesce("line", F.array())
        section_chain = F.filter(chain, lambda node: node["level"] <= height)
        joined = leaves.select("*", parent_index).join(
            ancestor_chains.hint("merge"), ["tree_lo", "run"], "left"
        )
        return joined.select(
            "doc_id",
            F.col("lo").alias("rank"),
            F.col("digest").alias("leaf"),
            F.coalesce(
                F.try_element_at(section_chain["digest"], F.lit(-1)), "digest"
            ).alias("subroot"),
            self._root().alias("root"),
            F.transform(chain, _build_proof_step).alias("path"),
            *extra_cols,
        )

    def _bucket_span(self, level: int) -> int:
        """Return the bucket size in level-0 nodes. Wide nodes use their width's square root."""
        width = self.fanout**level
        return min(width, max(math.isqrt(width), _LEAST_BUCKET))

    def _bottom(self, tier: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{tier}/level=0")

    def _inner(self, tier: str) -> DataFrame:
        nodes = self.spark.read.schema(_INNER_SCHEMA).parquet(f"{self.path}/{tier}")
        node = F.struct("lo", "hi", "digest", "ends", "children").alias("node")
        return nodes.filter(F.col("level") > 0).select(
            "tree_lo", "level", "pos", "last_pos", node
        )

    def _root(self) -> Column:
        return F.lit(self.root).cast("string")


def build_manifest(
    docs: DataFrame,
    path: str,
    columns: Sequence[str] = LEAF_COLUMNS,
    section: str = "lang",
    fanout: int = 8,
) -> Manifest:
    """Write a manifest of ``columns``, which must include ``doc_id``, to a new directory.

    Each level groups ``fanout`` consecutive nodes under a parent, including a final partial group,
    until one node remains. A single leaf is its own subroot, and a single subroot is the root.

    Every row becomes a leaf, including duplicates, and texts are never truncated. Null and empty
    values hash differently. Leaves are sorted by section (in byte order), id and digest, with nulls
    first. Other columns are ignored regardless of their names. Empty input produces a manifest with
    no leaves and no root.
    """
    require_between(2, 1024, fanout=fanout)
    if "doc_id" not in columns:
        raise ValueError("columns must include doc_id")
    digests = materialize_to_parquet(
        _compute_leaf_digests(
            docs, columns, F.col(section).cast("string").alias("section")
        )
    )
    levels = _grow(_leaves(digests), f"{path}/sections", fanout)
    roots_by_level = (
        nodes.filter(_is_root()).select("section", "lo", "hi", "digest")
        for nodes in levels
    )
    subroots = with_overall_position(
        reduce(DataFrame.union, roots_by_level), ["lo"]
    ).drop("n_rows")
    tree_bounds = {
        "tree_lo": F.lit(0).cast("long"),
        "tree_hi": F.lit(digests.count()).cast("long"),
    }
    crown_levels = _grow(subroots.withColumns(tree_bounds), f"{path}/crown", fanout)
    summary = {
        "columns": list(columns),
        "fanout": fanout,
        "n_levels": {"sections": len(levels), "crown": len(crown_levels)},
        "root": crown_levels[-1].agg(F.max("digest")).first()[0],
    }
    # Write the summary last so that a partially written manifest cannot be loaded.
    summary_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(json.dumps(summary))
    )
    summary_df.toDF("summary").write.parquet(f"{path}/summary")
    return Manifest(docs.sparkSession, path, **summary)


def _compute_leaf_digests(
    docs: DataFrame, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), leaf_digest(columns).alias("digest"), *extra_cols
    )


def _leaves(digests: DataFrame) -> DataFrame:
    """Build the leaf nodes. A node's ``pos`` is the index of its first level-0 node in its tree."""
    ranked = with_overall_position(digests, ["section", "doc_id", "digest"])
    rank = F.col("pos")
    tree_bounds = ranked.groupBy(F.col("section").alias("name")).agg(
        F.min(rank).alias("tree_lo"), (F.max(rank) + 1).alias("tree_hi")
    )
    same_section = F.col("section").eqNullSafe(F.col("name"))
    joined = ranked.join(
        broadcast_if_small(materialize_to_parquet(tree_bounds)), same_section
    ).drop("name", "n_rows")
    return joined.withColumns(
        {"lo": rank, "hi": rank + 1, "pos": rank - F.col("tree_lo")}
    )


def _is_root() -> Column:
    return (F.col("lo") == F.col("tree_lo")) & (F.col("hi") == F.col("tree_hi"))


def _grow(leaves: DataFrame, path: str, fanout: int) -> list[DataFrame]:
    """Write ``leaves`` as level 0, then write parent levels until every tree has a single root."""

    def write_level(nodes: DataFrame, level: int) -> DataFrame:
        nodes.write.parquet(f"{path}/level={level}")
        return nodes.sparkSession.read.schema(nodes.schema).parquet(
            f"{path}/level={level}"
        )

    levels = [write_level(leaves.withColumn("last_pos", F.col("pos")), 0)]
    last_pos = levels[0].agg(F.zeroifnull(F.max("pos"))).first()[0]
    while fanout ** (len(levels) - 1) <= last_pos:
        parent_index = integer_divide("pos", fanout ** len(levels)).alias("run")
        sibling_groups = levels[-1].filter(~_is_root()).groupBy(*_TREE, parent_index)
        children = F.sort_array(F.collect_list(F.struct("hi", "digest")))
        parents = sibling_groups.agg(
            *(F.min(name).alias(name) for name in ("section", "pos", "lo")),
            *(F.max(name).alias(name) for name in ("last_pos", "hi")),
            children["hi"].alias("ends"),
            F.array_join(children["digest"], "").alias("children"),
        )
        hashed_parents = parents.drop("run").withColumn(
            "digest", F.sha2("children", 256)
        )
        levels.append(write_level(hashed_parents, len(levels)))
    return levels


def _join_ancestors(
    nodes: DataFrame, ancestors: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Join level-0 nodes to each ancestor ``node``. ``spans`` holds each level's bucket size."""
    span = F.element_at(F.lit(list(spans)).cast("array<long>"), F.col("level"))
    first_bucket, last_bucket = (
        F.call_function("div", F.col(name), span) for name in ("pos", "last_pos")
    )
    buckets = F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket")
    levels = F.lit(list(range(1, len(spans) + 1))).cast("array<int>")
    bucketed_ancestors = ancestors.select("tree_lo", "level", buckets, "node").hint(
        "merge"
    )
    return (
        nodes.withColumn("level", F.explode(levels))
        .withColumn("bucket", first_bucket)
        .join(bucketed_ancestors, ["tree_lo", "level", "bucket"])
        .filter((F.col("node.lo") <= F.col("lo")) & (F.col("hi") <= F.col("node.hi")))
    )


def _build_proof_step(ancestor: Column) -> Column:
    """Return an ancestor's interval and its child digests left and right of the leaf's path."""
    n_left = F.size(F.filter(ancestor["ends"], lambda end: end <= F.col("lo")))
    left = F.left(ancestor["children"], n_left * _DIGEST_LENGTH)
    right = F.substr(ancestor["children"], (n_left + 1) * _DIGEST_LENGTH + 1)
    interval = (ancestor[name].alias(name) for name in ("lo", "hi"))
    return F.struct(*interval, left.alias("left"), right.alias("right"))
