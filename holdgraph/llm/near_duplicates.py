"""Near-duplicate clustering using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are linked directly, and one representative continues.
2. Each representative is indexed under every (coordinate, value) of its signature. Two documents
   with ``t`` collisions must share a posting list outside the ``t - 1`` longest of either, so
   prefix filtering skips those, along with singleton lists. The remaining keys form the
   document's prefix, which is empty for most documents.
3. Each posting list takes the member with the highest total key frequency as its leader, and
   lists with the same leader are merged. Members are first compared only with their leader, which
   resolves large groups of duplicates in linear time.
4. Members outside a list's largest cluster then probe the whole list, so that no edge is missed.
   When there are many probes, as with pages from one template, members with too much unique text
   to reach the threshold are pruned first, using counts and without generating pairs.

Both comparison passes run in tiles of bounded size and emit only edges that merge two clusters.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.llm.columns import wrap_with_document_key
from holdgraph.llm.minhash import SHINGLES_SCHEMA, SKETCH_SCHEMA, MinHash
from holdgraph.llm.texts import map_text_chunks
from holdgraph.operators.components import connected_components
from holdgraph.plans.lookups import join_sparse, join_stage
from holdgraph.plans.skew import skew_join
from holdgraph.plans.stages import Stage, materialize, read_stages, stage

# Each side of a tile has about this many documents or bytes of text, whichever comes first.
TILE_DOCUMENTS = 200
TILE_BYTES = 4 * 2**20
_LINKS_PER_TASK = 500_000
_MEMBER = ["leader", "doc_id", "text_hash"]


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest ID in the connected component, and that document is kept.
    Texts without words never match. Neither do rows with a null ID, which are kept with a null
    component. Rows that share an ID count as one document, which can match on any of its texts.
    """
    sketches = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            map_text_chunks(minhash.sketch, SKETCH_SCHEMA).alias("sketch"),
        ).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("dst"))
    exact_edges = stage(
        skew_join(
            valid_sketches.selectExpr("doc_id AS src", "digest"),
            canonical_ids,
            "digest",
        ).where("src != dst")
    )
    representatives = join_stage(
        valid_sketches.withColumn("src", F.col("doc_id")),
        exact_edges,
        ["src", "digest"],
        "left_anti",
    )
    members = _with_texts(
        _merge_posting_lists(_prefixes(representatives, minhash.min_collisions)), docs
    )

    is_leader = F.col("doc_id") == F.col("leader")
    leader_edges = _compare(
        members.withColumns({"cluster": "doc_id", "probes": is_leader}), minhash
    )
    clusters = _build_clusters([leader_edges, exact_edges])
    remaining_edges = _compare(
        _get_unresolved_members(members.where(~is_leader), clusters, minhash), minhash
    )
    if remaining_edges.count:
        clusters = _build_clusters([leader_edges, exact_edges, remaining_edges])

    return _with_cluster(sketches, clusters).select(
        "doc_id",
        "n_shingles",
        F.col("cluster").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("cluster")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, deduplicated on ID and text."""
    duplicate_ids = stage(
        cluster_near_duplicates(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .where("count > 1 OR NOT kept"),
        repeated=F.count_if("kept"),
    )
    rows = wrap_with_document_key(docs).withColumn(
        "doc_id", F.col("row.doc_id").cast("bigint")
    )
    rows = join_sparse(rows, duplicate_ids, "doc_id").where("kept IS NOT false")
    if duplicate_ids["repeated"]:
        needs_dedup = F.expr("kept IS NOT NULL OR doc_id IS NULL")
        rows = rows.where(~needs_dedup).union(
            rows.where(needs_dedup).dropDuplicates(["document"])
        )
    return rows.select("row.*")


def _prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return (doc_id, typicality, key) postings after singleton removal and prefix filtering."""
    postings = sketches.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = postings.groupBy("key").count().where("count > 1")
    prefix = F.slice("lists.key", 1, F.size("lists") - (min_collisions - 1))
    return materialize(
        skew_join(postings, shared_keys, "key")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "key"))).alias("lists"),
            F.sum("count").alias("typicality"),
        )
        .where(F.size("lists") >= min_collisions)
        .select("doc_id", "typicality", F.explode(prefix).alias("key"))
    )


def _merge_posting_lists(postings: DataFrame) -> Stage:
    """Merge posting lists by leader into (leader, doc_id, prefix).

    ``prefix`` holds the keys of that leader's lists that contain the document.
    """
    leaders = (
        postings.groupBy("key")
        .agg(
            F.min_by("doc_id", F.struct(-F.col("typicality"), "doc_id")).alias(
                "leader"
            ),
            F.count("*").alias("size"),
        )
        .where("size > 1")
    )
    return stage(
        skew_join(postings, leaders, "key")
        .groupBy("leader", "doc_id")
        .agg(F.collect_list("key").alias("prefix"))
    )


def _with_texts(members: Stage, docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return materialize(
        join_stage(texts, members, "doc_id")
        .where(F.col("text").rlike(r"\S"))
        .withColumns({"text_hash": F.xxhash64("text"), "bytes": F.octet_length("text")})
        .dropDuplicates(_MEMBER)
    )


def _build_clusters(edge_stages: list[Stage]) -> Stage:
    """Compute connected components and return (doc_id, cluster) for each linked document."""
    n_partitions = (
        ceil(sum(edges.count for edges in edge_stages) / _LINKS_PER_TASK) or 1
    )
    components = connected_components(read_stages(edge_stages).coalesce(n_partitions))
    return stage(components.selectExpr("id AS doc_id", "component AS cluster"))


def _with_cluster(rows: DataFrame, clusters: Stage) -> DataFrame:
    joined = join_stage(rows, clusters, "doc_id", "left")
    return joined.withColumn("cluster", F.coalesce("cluster", "doc_id"))


def _get_unresolved_members(
    members: DataFrame, clusters: Stage, minhash: MinHash
) -> DataFrame:
    """Return the members of posting lists that span multiple clusters.

    Members outside their list's largest cluster are flagged as probes.
    """
    members = _with_cluster(members, clusters)
    is_oversized = F.col("n_probes") > TILE_DOCUMENTS
    unresolved_lists = stage(
        members.groupBy("leader", "cluster")
        .count()
        .groupBy("leader")
        .agg(
            F.max_by("cluster", F.struct("count", "cluster")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
        )
        .where("n_probes > 0"),
        crowded=F.count_if(is_oversized),
    )
    is_probe = F.col("cluster") != F.col("largest")
    members = join_stage(members, unresolved_lists, "leader").withColumn(
        "probes", is_probe
    )
    if not unresolved_lists["crowded"]:
        return members
    members_to_prune = members.where(is_oversized)
    candidates = join_stage(
        members_to_prune, _prune_candidates(members_to_prune, minhash), _MEMBER
    )
    return members.where(~is_oversized).unionByName(candidates)


def _prune_candidates(members: DataFrame, minhash: MinHash) -> Stage:
    """Return (leader, doc_id, text_hash) for members that may match another cluster in their list.

    A shingle found in no other cluster counts towards the union of a cross-cluster pair, but never
    the intersection. A member's ``excess`` is the ratio of these shingles to its remaining ones.
    Two members can match only if their excesses sum to at most ``minhash.slack``.
    """
    shingle_sets = members.withColumn(
        "set", map_text_chunks(minhash.shingles, SHINGLES_SCHEMA)
    )
    member_shingles = shingle_sets.select(
        *_MEMBER, "cluster", "probes", "set.*"
    ).withColumn("shingle", F.explode("shingles"))
    shared_shingles = stage(
        member_shingles.groupBy("leader", "shingle")
        .agg((F.min("cluster") != F.max("cluster")).alias("is_shared"))
        .where("is_shared")
    )
    excess_ratios = materialize(
        join_stage(
            member_shingles.drop("shingles"), shared_shingles, ["leader", "shingle"]
        )
        .groupBy(*_MEMBER, "probes")
        .agg((F.max("n_shingles") / F.count("*") - 1).alias("excess"))
    )
    excess = F.col("excess")
    is_probe = F.col("probes")
    min_excess = excess_ratios.groupBy("leader").agg(
        F.min(excess).alias("of_all"),
        F.min(F.when(is_probe, excess)).alias("of_probes"),
    )
    min_other_excess = F.when(is_probe, F.col("of_all")).otherwise(F.col("of_probes"))
    can_match = excess + min_other_excess <= minhash.slack
    return stage(
        skew_join(excess_ratios, min_excess, "leader").where(can_match).select(_MEMBER)
    )


def _compare(members: DataFrame, minhash: MinHash) -> Stage:
    """Compare probes with the members of their list and return (src, dst) edges.

    Work is split into one grid of tiles per leader, with probes as rows and members as columns.
    """

    def count_blocks(condition: Column) -> Column:
        blocks_by_bytes = F.sum(F.when(condition, F.col("bytes"))) / TILE_BYTES
        n_blocks = F.ceil(
            F.greatest(F.count_if(condition) / TILE_DOCUMENTS, blocks_by_bytes)
        )
        return F.greatest(F.least(n_blocks, F.count_if(condition)), F.lit(1))

    grid_sizes = stage(
        members.groupBy("leader").agg(
            count_blocks(F.col("probes")).alias("height"),
            count_blocks(F.lit(True)).alias("width"),
        )
    )
    height, width = F.col("height"), F.col("width")
    row_start = F.pmod(F.xxhash64("doc_id"), height) * width
    row_end = row_start + width - 1
    column_tiles = F.sequence(
        F.pmod(F.xxhash64("doc_id"), width), height * width - 1, width
    )
    probe_tiles = F.when(
        F.col("probes"), F.array_union(column_tiles, F.sequence(row_start, row_end))
    )
    # Assign a grid's tiles to consecutive partitions, which balances better than hashing each tile.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (
        F.pmod(F.hash("leader") + F.col("tile"), n_partitions).cast("int").alias("task")
    )
    return stage(
        join_stage(members, grid_sizes, "leader")
        .withColumn("tile", F.explode(probe_tiles.otherwise(column_tiles)))
        .withColumn(
            "probes", F.col("probes") & F.col("tile").between(row_start, row_end)
        )
        .select(
            partition_id,
            "leader",
            "tile",
            "doc_id",
            "text",
            "prefix",
            "cluster",
            "probes",
        )
        .repartitionById(n_partitions, "task")
        .groupBy("task", "leader", "tile")
        .applyInArrow(lambda tile: minhash.link(tile), "src bigint, dst bigint")
    )
