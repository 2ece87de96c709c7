"""Near-duplicate detection using BagMinHash, LSH banding and an exact multiset overlap check.

Texts that share a band share a bucket. A bucket may hold a third of the corpus, so its pairs are
never enumerated. Instead, each step reduces the candidates for the next:

1. Collapse exact duplicates into one node.
2. Compare each node with one of its bucket leaders to connect groups of near duplicates.
3. Prune buckets whose nodes are all connected, and nodes that share too few shingles with other
   components, such as a text that only quotes a popular passage.
4. Compare the remaining nodes of each bucket exactly, in blocks of bounded size.

The resulting classes are the same as with an all-pairs comparison within each bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.frames import (
    ROW_KEY,
    TEXT,
    VALID_TEXT,
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
)
from lodgelens.llm.resemblance import Resemblance
from lodgelens.operators.components import connected_components, with_component
from lodgelens.operators.joins import top_n_per_group, join_null_safe, union_by_name
from lodgelens.operators.sizing import task_count
from lodgelens.storage.scratch import ScratchSpace, materialize_to_parquet

BLOCK_BYTES = 2**20

# Per-row overhead added to each text's size, which also bounds the number of pairs in a block.
_ROW_BYTES = 1024
# Maximum rounds of leader selection. Only affects how much work is left for block comparison.
_LEADER_ROUNDS = 3
_EDGE_SCHEMA = "a long, b long"


def near_duplicate_classes(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``class_size`` (in rows).

    A class is a connected component of identical or near-duplicate texts. Its ID is its smallest
    ``doc_id``, or null if all are null. Case and punctuation are ignored. A text without words is
    grouped only with identical texts; null and empty texts form one class. Duplicate rows are each
    counted and returned, and rows that share a ``doc_id`` are clustered by their own texts.
    """
    return _cluster_documents(docs, resemblance, block_bytes).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one unchanged row per class, choosing one with the smallest ``doc_id``."""
    representatives = _cluster_documents(docs, resemblance, block_bytes).filter(
        "row_key = keeper"
    )
    df = top_n_per_group(
        pack_columns(docs, f"{ROW_KEY} AS row_key"), ["row_key"], ["row_key"]
    )
    return unpack_columns(
        df.join(representatives.hint("shuffle_hash"), "row_key", "left_semi")
    )


def _cluster_documents(
    docs: DataFrame, resemblance: Resemblance, block_bytes: int
) -> DataFrame:
    docs = limit_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{ROW_KEY} AS row_key",
        f"substring(unhex(sha2({TEXT}, 256)), 1, 16) AS digest",
        f"bigint(octet_length({TEXT})) + {_ROW_BYTES} AS bytes",
        f"{VALID_TEXT} AS text",
    )
    bucketed_schema = (
        docs.drop("text").withColumn("buckets", F.lit(None).cast("array<long>")).schema
    )
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first")
    with ScratchSpace(docs.sparkSession) as scratch:
        df = scratch.write(docs.mapInArrow(resemblance.with_buckets, bucketed_schema))
        text_aggs = [F.first(column).alias(column) for column in ("bytes", "buckets")]
        nodes = df.groupBy("digest").agg(
            first_row, F.count("*").alias("copies"), *text_aggs
        )
        # Materialize to make the node IDs stable. Results do not depend on how they are assigned.
        nodes = scratch.write(nodes.withColumn("node", F.monotonically_increasing_id()))

        edge_finder = _EdgeFinder(scratch, resemblance, block_bytes)
        nodes = with_component(
            nodes.drop("buckets"), "node", edge_finder.components(nodes, docs)
        )
        classes = nodes.groupBy("component").agg(
            F.min("first").doc_id.alias("class_id"),
            F.min("first").row_key.alias("keeper"),
            F.sum("copies").alias("class_size"),
        )
        df = df.join(join_null_safe(nodes, classes, ["component"]), "digest")
        return materialize_to_parquet(
            df.select("doc_id", "row_key", "class_id", "class_size", "keeper")
        )


class _EdgeFinder:
    """Implements steps 2 to 4. A ``members`` DataFrame has one row per ``bucket`` and ``node``."""

    def __init__(
        self, scratch: ScratchSpace, resemblance: Resemblance, block_bytes: int
    ):
        self._store = scratch.write
        self._tasks = task_count(scratch.folder.spark)
        self._resemblance = resemblance
        self._block_bytes = block_bytes

    def components(self, nodes: DataFrame, docs: DataFrame) -> DataFrame:
        members = self._store(
            self._shared_buckets(nodes).withColumn("component", F.col("node"))
        )
        texts = self._store(
            _get_node_texts(nodes.join(members, "node", "left_semi"), docs)
        )
        edges = []
        for round_index in range(_LEADER_ROUNDS):
            edges.append(self._store(self._leader_links(members, texts, round_index)))
            components = connected_components(union_by_name(edges))
            members = self._unsettled(
                with_component(members.drop("component"), "node", components)
            )
            if members.filter("other_blocks > 1").isEmpty():
                break
        if members.isEmpty():
            return components
        members = self._unsettled(
            members.join(self._linkable(members, texts), "node", "left_semi")
        )
        return connected_components(
            union_by_name([*edges, self._block_links(members, texts)])
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return the members of multi-node buckets, each with its number of matching ``bands``.

        A group of near duplicates has a bucket in every band, mostly with the same few leaders.
        Buckets with the same leader are merged to avoid searching the group once per band.
        """
        members = nodes.selectExpr(
            "node", "xxhash64(digest) lot", "bytes", "explode(buckets) band"
        )
        bands = members.groupBy("band").agg(
            F.count("*").alias("n"), F.min(_leader_priority(0)).alias("bucket")
        )
        members = members.join(
            self._store(bands.filter("n > 1")).hint("shuffle_hash"), "band"
        )
        return members.groupBy("bucket", "node", "lot", "bytes").agg(
            F.count("*").alias("bands")
        )

    def _leader_links(
        self, members: DataFrame, texts: DataFrame, seed: int
    ) -> DataFrame:
        """Compare each node with the leader from another component that shares the most bands."""
        leader_aggs = [
            F.min_by(name, _leader_priority(seed)) for name in ("node", "component")
        ]
        leaders = (
            members.groupBy("bucket")
            .agg(*leader_aggs)
            .toDF("bucket", "b", "leading_class")
        )
        candidates = join_null_safe(members, leaders, ["bucket"]).filter(
            "component != leading_class"
        )
        band_counts = candidates.groupBy(F.col("node").alias("a"), "b").agg(
            F.sum("bands").alias("bands")
        )
        pairs = top_n_per_group(band_counts, ["a"], [F.desc("bands"), "b"]).select(
            "a", "b"
        )
        pairs = pairs.join(texts.toDF("b", "other_text").hint("shuffle_hash"), "b")
        pairs = pairs.repartition(self._tasks, "a").join(texts.toDF("a", "text"), "a")
        return pairs.mapInArrow(self._resemblance.linked_pairs, _EDGE_SCHEMA)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components, with bucket block counts."""
        members = self._store(members.drop("main_class", "main_blocks", "other_blocks"))
        component_sizes = members.groupBy("bucket", "component").agg(
            F.sum("bytes").alias("bytes")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("bytes", "component")).component.alias("main_class"),
            F.ceil(F.max("bytes") / self._block_bytes).alias("main_blocks"),
            F.ceil((F.sum("bytes") - F.max("bytes")) / self._block_bytes).alias(
                "other_blocks"
            ),
        )
        return self._store(
            join_null_safe(members, buckets.filter("other_blocks > 0"), ["bucket"])
        )

    def _linkable(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other components to allow a match."""
        nodes = texts.join(members.select("node", "component").distinct(), "node")
        tokenized = nodes.repartition(self._tasks, "node").mapInArrow(
            self._resemblance.as_tokens, "node long, component long, tokens array<long>"
        )
        tokens = self._store(tokenized.withColumn("size", F.size("tokens")))
        tokens = tokens.selectExpr(
            "node", "component", "size", "explode(tokens) AS token"
        )
        is_shared = F.min("component") != F.max("component")
        shared_tokens = (
            tokens.groupBy("token")
            .agg(is_shared.alias("is_shared"))
            .filter("is_shared")
        )
        overlap = tokens.join(
            self._store(shared_tokens).hint("shuffle_hash"), "token", "left_semi"
        )
        overlap = overlap.groupBy("node", "size").count()
        return overlap.filter(
            F.col("count") / F.col("size") >= self._resemblance.threshold
        )

    def _block_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each bucket's blocks pairwise, skipping pairs within its largest component."""
        blocks = members.selectExpr(
            "bucket",
            "node",
            """if(component = main_class,
                other_blocks + pmod(xxhash64(node), main_blocks),
                pmod(xxhash64(node), other_blocks)) AS block""",
            """explode(sequence(0L, other_blocks - 1 + if(component = main_class, 0, main_blocks)))
                AS partner""",
        )
        block_pairs = blocks.filter("block != partner").selectExpr(
            "bucket",
            "node",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        pair_keys = ["bucket", "low", "high"]
        grouped = (
            block_pairs.join(texts, "node")
            .repartition(self._tasks, *pair_keys)
            .groupBy(*pair_keys)
        )
        resemblance = self._resemblance
        return grouped.applyInArrow(
            lambda group: resemblance.spanning_links(group), _EDGE_SCHEMA
        )


def _leader_priority(seed: int) -> Column:
    """Return the hash used for leader selection; the node with the lowest value is the leader.

    For a given seed it depends only on the text, so bucket merging is deterministic.
    """
    return F.xxhash64(F.lit(seed), "lot")


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``node`` and ``text``, joining on each node's first row to avoid duplicate skew."""
    node_keys = nodes.selectExpr("node", "first.row_key").hint("shuffle_hash")
    return (
        docs.join(node_keys, "row_key").select("node", "text").dropDuplicates(["node"])
    )
