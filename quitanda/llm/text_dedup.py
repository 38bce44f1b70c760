"""Near-duplicate text detection using Order MinHash, verified by banded alignment.

1. Sketch every text in one pass. Link exact duplicates to their first occurrence and exclude them
   from the remaining steps.
2. Compare texts that share a bucket in one task, which returns a spanning forest of the verified
   pairs. Only these texts are shuffled. Buckets too large for one task are split into blocks.
3. Run an exact search for pairs that span blocks. By this point large groups of duplicates are
   already clustered, and a k-mer count filter prunes texts that only share a passage, so few
   cross-block comparisons remain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.llm.components import find_component_roots
from quitanda.llm.frames import (
    broadcast_if_small,
    lookup_ids,
    text_or_empty,
    temp_column_name,
)
from quitanda.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from quitanda.llm.tasks import sliced_udf
from quitanda.sources.parquet import WorkTables, materialize

# A text uses one unit of block capacity (``places``), plus one for every this many k-mers.
_KMERS_PER_PLACE = 2048


def find_near_duplicate_clusters(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``class_id``, ``kept`` and ``n_rows`` per integer id.

    A cluster is a connected component of the near-duplicate graph. Its ``class_id`` is the smallest
    document id, and that document is marked ``kept``. ``block_size`` is the bucket size, in short
    texts, above which a bucket is split; splitting does not lose any matches.

    Texts are compared in full, regardless of length. Null texts are treated as empty, and all texts
    without words are duplicates of each other. Rows that share an id form one document of
    ``n_rows`` rows, which can match on any of its texts. Rows with a null id never match and are
    kept with a null ``class_id``. An empty table returns no rows, and other columns are ignored.
    """
    ids = F.col(id_column).cast("long").alias("id")
    texts = docs.select(ids, text_or_empty(text_column).alias("text"))
    with WorkTables() as work_tables:
        roots = _NearDuplicateSearch(
            texts.where(F.col("id").isNotNull()), method, block_size, work_tables
        ).roots()
    cluster_id = F.coalesce("root", "id")
    return (
        texts.groupBy("id")
        .agg(F.count("*").alias("n_rows"))
        .join(roots, "id", "left")
        .select(
            F.col("id").alias(id_column),
            cluster_id.alias("class_id"),
            cluster_id.eqNullSafe(F.col("id")).alias("kept"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicate_clusters``, with all columns unchanged.

    If several rows share the kept id, one with the lexicographically smallest text is retained.
    All rows with a null id are retained.
    """
    clusters = find_near_duplicate_clusters(docs, method, id_column, text_column)
    temp_column = temp_column_name()
    duplicates = clusters.where(~F.col("kept") | (F.col("n_rows") > 1))
    duplicates = materialize(
        duplicates.select(F.col(id_column).alias(temp_column), "kept"), "duplicates"
    )
    join_condition = F.col(id_column) == F.col(temp_column)
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select(temp_column)), join_condition, "anti"
    )

    repeated_ids = duplicates.where("kept").select(temp_column)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), join_condition, "semi")
    canonical_row = F.min_by(F.struct("*"), text_or_empty(text_column)).alias(
        temp_column
    )
    return unique_docs.union(
        repeated_docs.groupBy(id_column).agg(canonical_row).select(f"{temp_column}.*")
    )


def _assign_block(count_column: str) -> Column:
    """Hash a text to a block, salted by bucket so that overlapping blocks connect a cluster."""
    return F.pmod(F.xxhash64("bucket", "id"), count_column)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """A single near-duplicate search over ``texts`` (``id``, ``text``)."""

    texts: DataFrame
    method: OrderMinHash
    block_size: int
    work: WorkTables

    def roots(self) -> DataFrame:
        """Return each ``id`` that has a duplicate, with the ``root`` of its cluster."""
        distinct_sketches, exact_edges = self._sketch()
        members = self._bucket_members(distinct_sketches)
        # Unsplit buckets with the same leader overlap heavily, so verify them as one group.
        group_key = F.when(F.col("blocks") == 1, F.col("leader"))
        group_key = group_key.otherwise(F.xxhash64("bucket", _assign_block("blocks")))
        assignments = members.select(
            group_key.alias("group"), "id", F.col("id").alias("node")
        )
        roots = find_component_roots(
            self._verify(assignments.distinct()).union(exact_edges)
        )

        split_members = members.where(F.col("blocks") > 1).select(
            "bucket", "id", "places"
        )
        if split_members.isEmpty():
            return roots
        split_members = split_members.join(broadcast_if_small(roots), "id", "left")
        split_members = split_members.withColumn("node", F.coalesce("root", "id"))
        cross_block_edges = self._verify(
            self._seats_across_blocks(self._still_open(split_members))
        )
        return find_component_roots(cross_block_edges.union(roots))

    def _sketch(self) -> tuple[DataFrame, DataFrame]:
        """Return each distinct text's sketch under its smallest id, and exact-duplicate edges."""
        sketch_udf = sliced_udf(
            self.texts.sparkSession, self.method.sketch, SKETCH_SCHEMA
        )
        sketches = self.texts.select("id", sketch_udf("text").alias("sketch")).select(
            "id", "sketch.*"
        )
        sketches = self.work.add(sketches, "sketches")
        canonical_ids = sketches.groupBy("digest").agg(
            F.min("id").alias("b"), F.count("*").alias("rows")
        )
        canonical_ids = self.work.cached(
            canonical_ids.where(F.col("rows") > 1).drop("rows")
        )
        exact_edges = lookup_ids(
            sketches.select("digest", F.col("id").alias("a")), canonical_ids, "digest"
        )
        exact_edges = self.work.cached(exact_edges.where(F.col("a") != F.col("b")))
        duplicate_keys = broadcast_if_small(
            exact_edges.select(F.col("a").alias("id"), "digest")
        )
        return sketches.join(
            duplicate_keys, ["id", "digest"], "anti"
        ), exact_edges.select("a", "b")

    def _bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return members of shared buckets, with the smallest id (``leader``) and block count."""
        weight = (1 + F.floor(F.col("kmers") / _KMERS_PER_PLACE)).alias("places")
        entries = sketches.select(F.explode("buckets").alias("bucket"), "id", weight)
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(
                F.min("id").alias("leader"),
                F.max("id").alias("last"),
                self._blocks(F.sum("places")).alias("blocks"),
            )
            .where(F.col("leader") != F.col("last"))
            .drop("last")
        )
        return self.work.add(
            lookup_ids(entries, self.work.cached(shared_buckets), "bucket"), "members"
        )

    def _blocks(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self.block_size)

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return self.texts.join(broadcast_if_small(self.work.cached(df)), "id")

    def _verify(self, assignments: DataFrame) -> DataFrame:
        """Return edges between the ``node``s of near duplicates assigned to the same ``group``."""
        members = F.collect_set(F.struct("node", "text")).alias("members")
        groups = self._with_texts(assignments).groupBy("group").agg(members)
        return groups.select("members").mapInArrow(self.method.link, "a long, b long")

    def _still_open(self, members: DataFrame) -> DataFrame:
        """Keep members that share enough k-mers with other clusters to potentially match one."""
        kmers_udf = sliced_udf(
            self.texts.sparkSession, self.method.distinct_kmers, "array<long>"
        )
        texts = self._with_texts(members.select("id", "node").distinct())
        kmer_sets = self.work.add(
            texts.select("id", "node", kmers_udf("text").alias("kmers")), "kmers"
        )
        kmer_sets = kmer_sets.withColumn("size", F.size("kmers"))
        kmers = kmer_sets.select("id", "node", "size", F.explode("kmers").alias("kmer"))
        shared_kmers = kmers.groupBy("kmer").agg(
            (F.min("node") < F.max("node")).alias("crosses")
        )
        shared_kmers = self.work.cached(shared_kmers.where("crosses").select("kmer"))
        counts = lookup_ids(kmers, shared_kmers, "kmer").groupBy("id", "size").count()
        candidates = counts.where(
            F.col("count") >= F.floor(F.col("size") * self.method.similarity)
        )
        candidates = broadcast_if_small(self.work.cached(candidates.select("id")))
        return self.work.add(members.join(candidates, "id", "semi"), "open")

    def _seats_across_blocks(self, members: DataFrame) -> DataFrame:
        """Pair each block of a bucket with each block of members outside its largest cluster."""
        cluster_weights = members.groupBy("bucket", "node").agg(
            F.sum("places").alias("places")
        )
        layout = cluster_weights.groupBy("bucket").agg(
            F.max_by("node", F.struct("places", "node")).alias("main"),
            self._blocks(F.sum("places")).alias("blocks"),
            self._blocks(F.sum("places") - F.max("places")).alias("stray_blocks"),
        )

        def block_range(count_column: str) -> Column:
            return F.sequence(F.lit(0), F.col(count_column) - 1)

        left_groups = F.transform(
            block_range("stray_blocks"),
            lambda right: F.xxhash64("bucket", _assign_block("blocks"), right),
        )
        right_groups = F.transform(
            block_range("blocks"),
            lambda left: F.xxhash64("bucket", left, _assign_block("stray_blocks")),
        )
        groups = F.when(F.col("node") == F.col("main"), left_groups)
        groups = groups.otherwise(F.array_union(left_groups, right_groups))
        with_layout = lookup_ids(
            members, self.work.cached(layout.where("stray_blocks > 0")), "bucket"
        )
        return with_layout.select(F.explode(groups).alias("group"), "id", "node")
