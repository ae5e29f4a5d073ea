"""Exact deduplication with an extendible hash index, using only built-in Spark functions.

The leading bits of a text's hash select a directory slot, which points to a bucket. An overflowing
bucket is split on the next bit, and the directory doubles when a bucket's local depth exceeds the
global depth. Each task handles a range of buckets and compares their texts byte by byte, resolving
hash collisions by chaining. The index is written to the shared directory and then probed for every
document.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.corpus import (
    broadcast_if_few_rows,
    assign_row_keys,
    get_shuffle_partitions,
)
from rooftally.scratch import Scratch

# Buckets are not split beyond this many bits; a task with an oversized bucket spills to disk.
MAX_DEPTH = 24


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 2**22, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. The row with the most code points in its original text is kept, with ties
    broken by smallest id, nulls last. Exactly one row per group is ``kept``, even among identical
    rows. ``text_sha256`` is the digest of the text with whitespace removed.

    ``bucket_bytes`` and ``hash_bits`` tune the index layout and do not affect the result.
    """
    if bucket_bytes < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("Expected a positive bucket size and 1 to 64 hash bits")
    with Scratch(docs.sparkSession) as scratch:
        keyed_docs = assign_row_keys(docs.select("doc_id", "text"), scratch.store)
        entries = scratch.store(_build_hash_entries(keyed_docs, hash_bits))
        records, bytes_per_hash = _preaggregate_hot_texts(
            entries, bucket_bytes, scratch
        )
        directory, global_depth = build_directory(bytes_per_hash, bucket_bytes, scratch)
        index = scratch.store(_build_index(records, directory, global_depth))
        return scratch.keep(
            _probe_index(entries, index).select(
                F.col("claim.doc_id"),
                F.col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (F.col("claim.key") == F.col("keeper.key")).alias("kept"),
                "text_sha256",
            )
        )


def build_directory(
    bytes_per_hash: DataFrame, bucket_bytes: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the occupied ``slot, bucket`` pairs and global depth, given ``bytes`` per ``hash``.

    All splits are computed at once: a hash prefix is a bucket if it fits in ``bucket_bytes`` and
    its parent does not. A bucket whose local depth is below the global depth covers every slot
    with its prefix, and uses the first of those slots as its id.
    """
    total_bytes = bytes_per_hash.agg(F.sum("bytes")).first()[0] or 0
    depth_limit = min(MAX_DEPTH, math.ceil(total_bytes / bucket_bytes).bit_length() + 3)
    cells = bytes_per_hash.groupBy(_hash_prefix(depth_limit).alias("cell")).agg(
        F.sum("bytes").alias("bytes")
    )
    prefixes = (
        cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth_limit))))
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {depth_limit} - depth)").alias("prefix")
        )
        .agg(F.sum("bytes").alias("bytes"))
    )
    parent_bytes = F.sum("bytes").over(
        Window.partitionBy("depth", F.shiftright("prefix", 1))
    )
    fits_bucket = (F.col("bytes") <= bucket_bytes) | (F.col("depth") == depth_limit)
    is_reachable = (parent_bytes > bucket_bytes) | (F.col("depth") == 0)
    buckets = scratch.store(
        prefixes.withColumn("is_bucket", fits_bucket & is_reachable).filter("is_bucket")
    )
    global_depth = buckets.agg(F.max("depth")).first()[0] or 0
    num_slots = F.expr(f"shiftleft(1L, {global_depth} - depth)")
    first_slot = F.col("prefix") * num_slots
    directory = buckets.select(
        F.explode(F.sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
    )
    return directory, global_depth


def _hash_prefix(num_bits: int) -> Column:
    return (
        F.shiftrightunsigned("hash", 64 - num_bits)
        if num_bits
        else F.lit(0).cast("long")
    )


def _build_hash_entries(df: DataFrame, hash_bits: int) -> DataFrame:
    """Return each row's ``content``, hash, size and ``claim`` sort key (the smallest is kept)."""
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary")
    sort_key = F.struct((-F.char_length("text")).alias("shortness"), "key", "doc_id")
    return df.select(sort_key.alias("claim"), content.alias("content")).withColumns(
        {
            "hash": F.shiftleft(F.xxhash64("content"), 64 - hash_bits),
            "bytes": F.octet_length("content") + 64,
        }
    )


def _preaggregate_hot_texts(
    entries: DataFrame, bucket_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate hot keys and return the records to index and their size in bytes per hash.

    Splitting a bucket cannot separate copies of the same text. Duplicates that would skew a bucket
    are merged into one record first, using map-side partial aggregation.
    """
    is_hot = (F.count("*") > 1) & (F.sum("bytes") > bucket_bytes / 16)
    bytes_per_hash = scratch.store(
        entries.groupBy("hash").agg(
            is_hot.alias("hot"),
            F.when(is_hot, F.max("bytes")).otherwise(F.sum("bytes")).alias("bytes"),
        )
    )
    hot_hashes = broadcast_if_few_rows(bytes_per_hash.filter("hot").select("hash"))
    records = entries.select(
        "hash", "content", F.col("claim").alias("keeper"), F.lit(1).alias("group_size")
    )
    merged = _merge_duplicates(records.join(hot_hashes, "hash", "left_semi"), "hash")
    return (
        records.join(hot_hashes, "hash", "left_anti").unionByName(merged),
        bytes_per_hash,
    )


def _merge_duplicates(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys, "content").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _build_index(
    records: DataFrame, directory: DataFrame, global_depth: int
) -> DataFrame:
    """Build one record per distinct text, retaining ``content`` only to resolve hash collisions."""
    num_partitions = min(get_shuffle_partitions(records.sparkSession), 2**global_depth)
    bucketed = (
        records.withColumn("slot", _hash_prefix(global_depth))
        .join(broadcast_if_few_rows(directory), "slot")
        .withColumn(
            "owner",
            F.shiftright(F.col("bucket") * num_partitions, global_depth).cast("int"),
        )
    )
    deduplicated = _merge_duplicates(
        bucketed.repartitionById(num_partitions, "owner"), "owner", "hash"
    )
    has_collision = F.count("*").over(Window.partitionBy("owner", "hash")) > 1
    return deduplicated.select(
        "hash",
        F.when(has_collision, F.col("content")).alias("content"),
        F.sha2("content", 256).alias("text_sha256"),
        "keeper",
        "group_size",
    )


def _probe_index(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Join entries to the index on ``hash``, and also on ``content`` where hashes collide."""
    matched = entries.drop("content").join(index.filter("content IS NULL"), "hash")
    chains = index.filter("content IS NOT NULL")
    if chains.isEmpty():
        return matched
    colliding = entries.join(
        broadcast_if_few_rows(chains.select("hash")), "hash", "left_semi"
    )
    return matched.unionByName(colliding.join(chains, ["hash", "content"]))
