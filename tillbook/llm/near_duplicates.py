"""Find near-duplicate documents with a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed, so they add no cost to later steps.
2. MinHash band hashes are shuffled without the text. Each LSH bucket's leader is its first text.
3. Buckets with the same leader are merged into one group, so a text is shuffled to a few groups
   rather than once per band.
4. A large group has a core: the texts within half the maximum distance of its centroid shingle
   set. Jaccard distance is a metric, so all core pairs match and are counted without comparison.
5. Groups are split into blocks, and every block pair except core-core pairs is sent to a task,
   which computes the exact similarity of texts that share a band. Pairs are never materialized as
   rows: a task returns each text's link count and one edge of a spanning forest.
6. The connected components of those edges are the clusters.

Memory per task is bounded regardless of group size. A group's compute cost is proportional to its
size times its number of non-core texts, since each of their links is verified and counted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import null_to_zero
from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.minhash import (
    Banding,
    pairwise_jaccard,
    find_majority_shingles,
    similarity_to_sets,
)
from tillbook.llm.tasks import (
    Columns,
    text_digest,
    make_text_udf,
    materialize_table,
    text_column,
)
from tillbook.llm.words import build_shingles
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import join_null_safe, union_all
from tillbook.operators.ordering import top_rows_per_group
from tillbook.session import get_parallelism

# Number of texts sampled for a large group's centroid. Results are correct for any centroid.
_CENTROID_SAMPLE_SIZE = 9

# Blocks shrink by at most this factor, since halving the block size doubles text replication.
_FINEST_CUT = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Matching criteria and partitioning settings for the similarity join.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. The block sizes bound memory per task and do not affect which links are found.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block_texts: int = 1024
    block_bytes: int = 1 << 21

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if their texts are identical or their similarity, ignoring case and
    punctuation, is at least ``threshold``. ``n_links`` counts the other rows linked to a row. Each
    cluster is a connected component of these links, and ``class_id`` is its smallest ``doc_id``.

    Null text is treated as empty. A text shorter than the shingle size forms a single shingle, and
    one with no words links only to identical texts. Duplicate rows count like any other copy, and
    ids may be null or duplicated. Other columns are ignored.
    """
    doc_digests, texts = _assign_clusters(docs, join)
    cluster_ids = texts.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    clusters = join_null_safe(
        texts.select("digest", "root", "n_links"), cluster_ids, ["root"]
    )
    return join_null_safe(doc_digests, clusters, ["digest"]).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate_by_cluster(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and the text digest breaks ties.
    """
    _, texts = _assign_clusters(docs, join)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    canonical_keys = texts.groupBy("root").agg(
        F.min_by(_row_key(F.col("digest")), sort_key).alias("row_key")
    )
    return (
        _build_keyed_rows(docs)
        .join(canonical_keys, "row_key", "left_semi")
        .select("row.*")
    )


def _row_key(digest: Column) -> Column:
    return F.concat(
        digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _build_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return one ``row`` per (id, text). The key includes the id to avoid skew on duplicate texts."""
    keyed = docs.select(
        _row_key(text_digest()).alias("row_key"), F.struct("*").alias("row")
    )
    return keyed.dropDuplicates(["row_key"])


def _assign_clusters(
    docs: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and each distinct text's smallest id, component and link count."""
    band_keys_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_band_keys, join.shingle_words, join.banding),
        "keys array<long>",
    )
    hashed_docs = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_number"),
        text_digest().alias("digest"),
        band_keys_udf(text_column())["keys"].alias("keys"),
    )
    hashed_docs = materialize_table(hashed_docs, "band-keys")
    texts = hashed_docs.groupBy("digest").agg(
        F.min("row_number").alias("node"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    texts = materialize_table(texts, "distinct-texts")
    candidates = materialize_table(_candidates(docs, texts, join), "candidates")
    cores = materialize_table(_find_core_members(candidates, join), "cores")
    verified_links = _verify_candidates(
        candidates.join(cores.drop("copies"), "node", "left"), join
    )
    links = materialize_table(union_all([verified_links, _link_cores(cores)]), "links")

    roots = connected_components(links.select("node", "joined_to"))
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    clustered = texts.join(roots, "node", "left").join(link_counts, "node", "left")
    return hashed_docs.select("doc_id", "digest"), clustered.select(
        "digest",
        "doc_id",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + null_to_zero("partners")).alias("n_links"),
    )


def _compute_band_keys(
    shingle_words: int, banding: Banding, texts: pa.Array
) -> Columns:
    shingles = build_shingles(texts, shingle_words)
    offsets = sizes_to_offsets((np.diff(shingles.bounds) > 0) * banding.bands)
    return {"keys": pa.ListArray.from_arrays(offsets, banding.keys(shingles).ravel())}


def _candidates(
    docs: DataFrame, texts: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return texts that share an LSH bucket, with their ``groups`` and size in a block (``room``).

    ``leaders`` holds the leader of the text's bucket in each band, which identifies the bucket.
    """
    buckets = texts.select("node", F.posexplode("keys").alias("band", "key"))
    shared_buckets = (
        buckets.groupBy("band", "key")
        .agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    memberships = (
        join_null_safe(buckets, shared_buckets, ["band", "key"], "inner")
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias(
                "seats"
            )
        )
    )
    bands = F.sequence(F.lit(0), F.lit(join.banding.bands - 1))
    leaders = F.transform(
        bands, lambda band: F.coalesce(F.try_element_at("seats", band), "node")
    )
    capped_size = F.least(F.octet_length("row.text"), F.lit(join.block_bytes))
    candidates = memberships.join(texts, "node").withColumn(
        "row_key", _row_key(F.col("digest"))
    )
    return candidates.join(
        _build_keyed_rows(docs.select("doc_id", "text")), "row_key"
    ).select(
        "node",
        "copies",
        "digest",
        leaders.alias("leaders"),
        F.array_distinct(F.map_values("seats")).alias("groups"),
        F.greatest(capped_size, F.lit(-(-join.block_bytes // join.block_texts))).alias(
            "room"
        ),
        text_column("row.text").alias("text"),
    )


def _find_core_members(candidates: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the texts in the ``core`` of their largest group, if that group exceeds one block."""
    members = candidates.select("node", "room", F.explode("groups").alias("core"))
    group_sizes = members.groupBy("core").agg(F.sum("room").alias("total"))
    largest_groups = (
        join_null_safe(
            members,
            group_sizes.filter(F.col("total") > join.block_bytes),
            ["core"],
            "inner",
        )
        .groupBy("node")
        .agg(F.max_by("core", F.struct("total", "core")).alias("core"))
    )
    core_candidates = candidates.join(
        materialize_table(largest_groups, "largest-groups"), "node"
    )
    centroids = (
        top_rows_per_group(
            core_candidates, ["core"], [F.col("digest")], _CENTROID_SAMPLE_SIZE
        )
        .select("core", "text")
        .groupBy("core")
        .applyInArrow(
            lambda sample: _compute_centroid(sample, join), "core long, centre binary"
        )
    )
    is_near_udf = make_text_udf(
        candidates.sparkSession, partial(_is_near_centroid, join), "near boolean"
    )
    with_centroids = core_candidates.join(
        materialize_table(centroids, "centres"), "core"
    )
    return with_centroids.filter(is_near_udf("text", "centre")["near"]).select(
        "node", "core", "copies"
    )


def _compute_centroid(sample: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    centroid = find_majority_shingles(
        build_shingles(sample["text"], join.shingle_words)
    )
    return pa.table({"core": sample["core"][:1], "centre": [centroid.tobytes()]})


def _is_near_centroid(
    join: JaccardJoinConfig, texts: pa.Array, centres: pa.Array
) -> Columns:
    centroid_sets = (
        np.frombuffer(centroid.as_buffer(), np.uint64) for centroid in centres
    )
    similarities = similarity_to_sets(
        build_shingles(texts, join.shingle_words), centroid_sets
    )
    return {"near": similarities > (1 + join.threshold) / 2}


def _link_cores(cores: DataFrame) -> DataFrame:
    core_stats = cores.groupBy("core").agg(
        F.min("node").alias("joined_to"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("partners")
    return join_null_safe(cores, core_stats, ["core"]).select(
        "node", "joined_to", link_count
    )


def _blocks(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each group's ``main_core`` and the block counts for that core and the remaining texts.

    The block size is reduced when it would exceed the average data size per task.
    """
    bytes_per_task = members.agg(null_to_zero(F.sum("room"))).first()[
        0
    ] // get_parallelism(members.sparkSession)
    block_size = min(
        max(bytes_per_task, join.block_bytes / _FINEST_CUT), join.block_bytes
    )
    core_size = F.when(F.col("core").isNotNull(), F.col("room"))
    main_core_size = null_to_zero(F.max(core_size))
    return (
        members.groupBy("group", "core")
        .agg(F.sum("room").alias("room"))
        .groupBy("group")
        .agg(
            F.max_by("core", core_size).alias("main_core"),
            F.ceil(main_core_size / block_size).alias("inner"),
            F.ceil((F.sum("room") - main_core_size) / block_size).alias("outer"),
        )
    )


def _verify_candidates(candidates: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compare each non-core block with every block in its group and link the matching texts."""
    members = candidates.withColumn("group", F.explode("groups"))
    in_core = F.col("core") == F.col("main_core")
    n_core_blocks = F.col("inner")
    n_non_core_blocks = F.col("outer")
    text_hash = F.xxhash64("digest")
    block = F.when(
        in_core, n_non_core_blocks + F.pmod(text_hash, n_core_blocks)
    ).otherwise(F.pmod(text_hash, n_non_core_blocks))
    n_replicas = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + n_core_blocks
    )
    replicated = members.join(
        materialize_table(_blocks(members, join), "group-blocks"), "group"
    ).select(
        *("group", "node", "core", "copies", "leaders", "text"),
        block.alias("block"),
        F.explode(F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1))).alias(
            "other"
        ),
    )
    pair_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return (
        replicated.withColumns(pair_columns)
        .repartition(get_parallelism(candidates.sparkSession), "group", *pair_columns)
        .groupBy("group", *pair_columns)
        .applyInArrow(
            lambda texts: _link_blocks(texts, join),
            "node long, joined_to long, partners long",
        )
    )


def _link_blocks(block_pair: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    nodes, copies, blocks = (
        block_pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    group, low, high = (
        block_pair[name][0].as_py() for name in ("group", "low", "high")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    leaders = (
        block_pair["leaders"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block_pair), -1)
    )

    # A pair can occur in several groups, so count it only in the group of its first shared band.
    shared_bands = leaders[left, None] == leaders[None, right]
    first_leader = np.take_along_axis(
        leaders[left], shared_bands.argmax(axis=2), axis=1
    )
    is_linked = shared_bands.any(axis=2) & (first_leader == group)
    cores = block_pair["core"].fill_null(-1).to_numpy()
    is_linked &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        left_shingles = build_shingles(
            block_pair["text"].take(left), join.shingle_words
        )
        right_shingles = (
            left_shingles
            if low == high
            else build_shingles(block_pair["text"].take(right), join.shingle_words)
        )
        is_linked &= pairwise_jaccard(left_shingles, right_shingles) >= join.threshold

    link_counts = np.zeros(len(block_pair), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    left_matches, right_matches = np.nonzero(is_linked)
    roots = _find_connected_components(
        len(block_pair), left[left_matches], right[right_matches]
    )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    links = pa.table(
        {"node": nodes, "joined_to": min_nodes[roots], "partners": link_counts}
    )
    return links.filter(link_counts > 0)


def _find_connected_components(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` vertices with the smallest vertex in its connected component."""
    roots = np.arange(count)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[first] != roots[second]
        first = roots[first[is_unmerged]]
        second = roots[second[is_unmerged]]
    return roots
