"""Exact Jaccard similarity self-join on document word shingles, using T-occurrence search.

1. Deduplicate identical shingle sets and prune sets with too many shingles that occur in no other
   set (see `shingles`).
2. Partition the remaining sets into small blocks, co-locating near duplicates, and search each
   block's inverted index in a task (see `occurrences`).
3. Apply prefix filtering: two similar sets must share a shingle in their prefixes (their rarest
   shingles), so a set is routed as a query only to blocks that contain one of its prefix shingles.

Finding connected components doesn't require every edge. Each set first probes its own block and one
block per prefix shingle, which connects a large group of near duplicates in linear time. It then
probes only blocks that contain a candidate from a different component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import filter_rows, row_key
from lastleg.llm.occurrences import InvertedIndex
from lastleg.llm.shingles import describe_sets, find_candidate_sets
from lastleg.llm.tasks import Columns, map_groups
from lastleg.operators.components import find_component_roots
from lastleg.operators.joins import join_null_safe, lookup
from lastleg.operators.lineage import written


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents with at least `min_percent` Jaccard similarity on `shingle_words`-grams.

    `block_sets` and `block_shingles` are approximate limits on the size of a block and on the
    queries per task. They affect performance only, never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_sets: int = 128
    block_shingles: int = 2**19

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100%"
            )


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than the shingle size
    yields one shingle. Null or blank texts have no shingles and never match, even each other.
    Texts are never truncated, and the similarity threshold is inclusive. Rows are keyed by id and
    text, so ids may be null or duplicated; a group with only null ids has a null `component_id`.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return _assign_groups(docs, config).select(
        "row_key.doc_id", "n_shingles", F.col("first_key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_duplicate_groups`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    """
    is_canonical = F.col("row_key") == F.col("first_key")
    canonical = written(
        _assign_groups(docs, config).where(is_canonical).groupBy("row_key").count()
    )
    key = row_key("text")
    duplicates = canonical.where(F.col("count") > 1)
    unique = filter_rows(docs, key, canonical.where(F.col("count") == 1), "semi")
    if duplicates.isEmpty():
        return unique
    return unique.union(
        filter_rows(docs, key, duplicates, "semi").dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and all similar pairs of distinct sets.

    The first DataFrame has `doc_id`, `set_id` and `n_shingles`; the second has `set_a`, `set_b` and
    `jaccard`, one row per pair. Edge cases are handled as in `find_duplicate_groups`. The number of
    pairs is quadratic in the size of a near-duplicate group, a cost `find_duplicate_groups` avoids.
    """
    doc_sets, search = _prepare_search(docs, config)
    edges = search.links(
        search.own_visits().union(search.visits_upward(F.col("block"))), False
    )
    for side, id_col in (("query", "set_a"), ("member", "set_b")):
        edges = lookup(
            edges, search.sets.select("node", "set_id").toDF(side, id_col), [side]
        )
    return (
        doc_sets.select("row_key.doc_id", "set_id", "n_shingles"),
        edges.select("set_a", "set_b", "jaccard"),
    )


def _prepare_search(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, "_Search"]:
    texts = docs.select(row_key("text").alias("row_key"), "text")
    doc_sets = written(describe_sets(texts, config.shingle_words))
    candidates = find_candidate_sets(
        texts, doc_sets, config.shingle_words, config.min_percent
    )
    nodes = written(candidates.withColumn("node", F.monotonically_increasing_id()))
    return doc_sets, _Search(nodes, config)


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and its group's canonical key, `first_key`."""
    doc_sets, search = _prepare_search(docs, config)
    roots = search.sets.select("node", "set_id").join(
        search.components(), "node", "left"
    )
    roots = roots.select("set_id", F.coalesce("root", "node").alias("root"))
    group_key = F.struct(
        "root", F.when(F.col("root").isNull(), F.col("set_id")).alias("set_id")
    )
    rows = written(lookup(doc_sets, roots, ["set_id"]).withColumn("group", group_key))
    min_key = F.min(F.struct(F.col("row_key.doc_id").isNull(), "row_key"))["row_key"]
    canonical = (
        rows.where(F.col("n_shingles") > 0)
        .groupBy("group")
        .agg(min_key.alias("first_key"))
    )
    return lookup(rows, canonical, ["group"]).select(
        "row_key", "n_shingles", F.coalesce("first_key", "row_key").alias("first_key")
    )


class _Search:
    """Blocked similarity search over `sets`, each with `shingles` and a unique `node` id."""

    def __init__(self, sets: DataFrame, config: SimilarityConfig):
        self.sets = sets
        self._similarity = config
        prefixes = written(self._prefixes())
        partition_counts = prefixes.groupBy("anchor").agg(
            self._parts_needed().alias("parts")
        )
        block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("parts")))
        assignments = lookup(prefixes, partition_counts, ["anchor"]).withColumn(
            "block", block_id
        )
        self._members = written(assignments.select("node", "size", "prefix", "block"))

    def _parts_needed(self) -> Column:
        """Return the number of partitions a group of sets needs for each to fit in a task."""
        by_sets = F.count("*") / self._similarity.block_sets
        return F.ceil(
            F.greatest(by_sets, F.sum("size") / self._similarity.block_shingles)
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's `size`, `prefix` and `anchor` (smallest node in the prefix's postings).

        A prefix shingle's `reach` is the largest set size that could meet the threshold if this is
        the rarest shingle the two sets share, so that only it and later shingles can overlap.
        """
        min_percent = self._similarity.min_percent
        size = F.col("size")
        postings = self.sets.withColumn(
            "size", F.size("shingles").cast("bigint")
        ).select("node", "size", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("node").alias("first")
        )
        ranked = (
            join_null_safe(
                postings, shingle_stats.where(F.col("n") > 1), ["shingle"], "inner"
            )
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("n", "shingle", "first"))).alias(
                    "shared"
                )
            )
            .withColumn("n_shared", F.size("shared").cast("bigint"))
        )
        prefix_length = F.col("n_shared") - F.ceil(min_percent * size / 100) + 1
        prefix = F.slice("shared", 1, prefix_length.cast("int"))

        def build_prefix_entry(posting: Column, index: Column) -> Column:
            max_size = (
                F.floor((F.col("n_shared") - index) * (100 + min_percent) / min_percent)
                - size
            )
            return F.struct(
                posting["shingle"].alias("shingle"), max_size.alias("reach")
            )

        return ranked.where(prefix_length > 0).select(
            "node",
            "size",
            F.transform(prefix, build_prefix_entry).alias("prefix"),
            F.array_min(prefix["first"]).alias("anchor"),
        )

    def components(self) -> DataFrame:
        """Map each non-root `node` to `root`, the smallest node in its connected component."""
        seed_edges = self.links(self.own_visits().union(self._hub_visits()), True)
        roots = find_component_roots(seed_edges.select("query", "member"))
        labelled = self._members.join(roots, "node", "left")
        labelled = labelled.withColumn("root", F.coalesce("root", "node"))
        with_sizes = written(
            lookup(labelled, labelled.groupBy("root").count(), ["root"])
        )
        # Probe from smaller components into larger ones to avoid shuffling most of a large one.
        new_edges = written(
            self.links(self.visits_upward(F.struct("count", "root"), with_sizes), True)
        )
        if new_edges.isEmpty():
            return roots
        return find_component_roots(roots.union(new_edges.select("query", "member")))

    def own_visits(self) -> DataFrame:
        return self._members.select("node", "size", "block")

    def _hub_visits(self) -> DataFrame:
        """Return probes of one block per prefix shingle, among those where it is most frequent."""
        entries = self._members.select("node", "size", "block", F.inline("prefix"))
        hubs = (
            entries.groupBy("shingle", "block")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct(F.floor(F.log(8.0, "count")), "block"))["block"],
                F.count("*"),
            )
            .toDF("shingle", "hub", "blocks")
            .where(F.col("blocks") > 1)
        )
        probes = join_null_safe(entries, hubs, ["shingle"], "inner")
        return (
            probes.where(F.col("hub") != F.col("block"))
            .select("node", "size", "hub")
            .distinct()
        )

    def visits_upward(
        self, rank: Column, members: DataFrame | None = None
    ) -> DataFrame:
        """Return probes of every other block that contains a candidate with a higher `rank`."""
        members = self._members if members is None else members
        entries = members.select(
            "node", "size", "block", rank.alias("rank"), F.inline("prefix")
        )
        spans_blocks = F.min("block") != F.max("block")
        max_ranks = entries.groupBy("shingle").agg(
            F.when(spans_blocks, F.max("rank")).alias("top")
        )
        queries = join_null_safe(entries, max_ranks.dropna(), ["shingle"], "inner")
        target_blocks = entries.groupBy("shingle", F.col("block").alias("host")).agg(
            F.max("rank").alias("host_rank"),
            F.min("size").alias("host_size"),
            F.max("reach").alias("host_reach"),
        )
        return (
            join_null_safe(
                queries.where("rank < top"), target_blocks, ["shingle"], "inner"
            )
            .where("host != block AND rank < host_rank")
            .where("size <= host_reach AND host_size <= reach")
            .select("node", "size", F.col("host").alias("block"))
            .distinct()
        )

    def links(self, probes: DataFrame, spanning_only: bool) -> DataFrame:
        """Run the probes and return the matching edges as `query`, `member` and `jaccard`.

        With `spanning_only`, each task omits edges between sets it has already connected.
        """
        probes = written(probes)
        partition_counts = probes.groupBy("block").agg(
            self._parts_needed().alias("parts")
        )
        queries = lookup(probes, partition_counts, ["block"]).select(
            "node",
            "block",
            F.pmod(F.xxhash64("block", "node"), F.col("parts")),
            F.lit(False),
        )
        replicated_members = self._members.join(partition_counts, "block").select(
            "node",
            "block",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
            F.lit(True),
        )
        rows = queries.union(replicated_members).toDF(
            "node", "block", "part", "is_member"
        )
        rows = lookup(rows, self.sets, ["node"]).select(
            F.concat_ws("/", "block", "part").alias("task"),
            "node",
            "is_member",
            "shingles",
        )
        min_percent = self._similarity.min_percent
        schema = "query bigint, member bigint, jaccard double"
        # Partition by range to avoid skew: hashing can put a large group's full blocks in one task.
        balanced = rows.repartitionByRange("task")
        return map_groups(
            balanced,
            "task",
            lambda block: _search_block(block, min_percent, spanning_only),
            schema,
        )


def _search_block(block: pa.Table, min_percent: int, spanning_only: bool) -> Columns:
    shingles = block["shingles"].combine_chunks()
    sets = np.split(shingles.values.to_numpy(), shingles.offsets.to_numpy())[1:-1]
    nodes = block["node"].to_numpy()
    is_member = block["is_member"].to_numpy()
    members = nodes[is_member]
    index = InvertedIndex([sets[row] for row in np.flatnonzero(is_member)])
    component_ids = np.arange(len(members))
    edges = {"query": [], "member": [], "jaccard": []}
    for row in np.flatnonzero(~is_member):
        matches, similarities = index.similar(sets[row], min_percent)
        if spanning_only:
            merged_ids, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.max(
                initial=0
            )
            selected = first_indices[members[matches[first_indices]] != nodes[row]]
        else:
            # Members of the same block match in both directions, so emit each pair only once.
            selected = (members[matches] > nodes[row]) | (nodes[row] not in members)
        edges["query"] += [nodes[row]] * len(matches[selected])
        edges["member"] += members[matches[selected]].tolist()
        edges["jaccard"] += similarities[selected].tolist()
    return edges
