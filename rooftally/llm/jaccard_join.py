"""Near-duplicate detection by an exact Jaccard join on word shingles, using parity sketches.

A document's shingles are hashed into blocks, each holding the XOR of its shingles. Shared shingles
cancel out, so two sketches differ in no more positions than their sets do. Similar sets in a size
band differ by at most ``k`` shingles, so by the pigeonhole principle they share one of their
``k + 1`` rarest blocks, which serve as join keys. The Hamming distance between compact bit sketches
then prunes most candidates, and the rest are verified against the actual words.

``find_similar_pairs`` returns every edge of the similarity graph. Clustering needs only enough
edges to connect each component: each document is first compared with the most typical member
(pivot) of its buckets, which resolves a large group of near duplicates in linear time. After that,
only documents in different clusters are compared.
"""

import functools
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    TokenizedTexts,
    hamming_distances,
    mix64,
    concat_ranges,
    run_starts,
    rebatch_by_size,
    make_span_hasher,
)
from rooftally.llm.corpus import broadcast_if_few_rows, assign_row_keys
from rooftally.llm.repeats import Entries, find_duplicate_entries
from rooftally.llm.tiles import search_groups
from rooftally.operators.components import connected_components
from rooftally.operators.joins import lookup_join
from rooftally.scratch import Scratch

# Initial limit on candidates per document and tile, and the factor by which the limit grows on
# each pass until all candidates have been checked.
FIRST_QUOTA = 8


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity (``least``) between sets of ``words``-word shingles."""

    words: int
    least: Fraction

    @classmethod
    def of(cls, shingle_words: int, min_similarity: float) -> "Similarity":
        if shingle_words < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "Expected at least one word per shingle and a similarity in (0, 1]"
            )
        return cls(shingle_words, Fraction(min_similarity).limit_denominator(10**6))

    def bands(self, size: int) -> range:
        """Return the size bands to search. A pair's band is the bit length of its smaller size."""
        return range(math.ceil(size * self.least).bit_length(), size.bit_length() + 1)

    def most_differences(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set and any match in ``band``."""
        return math.floor(min(size, 2**band - 1) * (1 / self.least - 1))

    def blocks(self, band: int) -> int:
        """Return the block count: a third more than can differ, to skip empty and common blocks."""
        return 4 * (self.most_differences(2**band, band) // 3 + 3)

    def allows(self, differences, total_size):
        """Return whether sets with this symmetric difference and total size meet the threshold."""
        numerator, denominator = self.least.as_integer_ratio()
        return differences * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result. Each distinct shingle set is represented by its first document.

    ``links`` has ``doc_id, other_id, jaccard`` for each pair of similar representatives, earlier
    document first. ``membership`` has ``doc_id, n_shingles, representative_id`` for every row.
    """

    links: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, with their exact Jaccard similarity.

    Shingling and matching follow ``cluster_near_duplicates``. Null or blank text represents only
    itself, duplicate rows share a representative, and rows with a null id sort last. Duplicates
    are not expanded into pairs, but n distinct, mutually similar texts produce n (n - 1) / 2
    pairs, so prefer clustering where it is sufficient.
    """
    similarity = Similarity.of(shingle_words, min_similarity)
    with Scratch(docs.sparkSession) as scratch:
        sets, members, texts = _generate_candidates(docs, similarity, scratch)
        labelled = members.withColumns({"label": F.col("key"), "seeks": F.lit(True)})
        candidates = _select_candidate_pairs(
            labelled, texts, similarity, sys.maxsize, scratch
        )
        pairs = candidates.filter("key < other").select("key", "other").distinct()
        edges = scratch.store(_verify_pairs(scratch.store(pairs), texts, similarity))
        ids = sets.select("key", "doc_id")
        edges = edges.join(ids, "key").join(ids.toDF("other", "other_id"), "other")
        membership = sets.join(ids.toDF("leader", "representative_id"), "leader")
        return SimilarPairs(
            scratch.keep(edges.select("doc_id", "other_id", "jaccard")),
            scratch.keep(
                membership.select("doc_id", "n_shingles", "representative_id")
            ),
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Each document is a set of ASCII-lowercased shingles of ``shingle_words`` words; a shorter text
    is a single shingle. Documents match if their Jaccard similarity is at least ``min_similarity``.
    ``component_id`` is the id of the first document in the connected component, and ``kept`` marks
    that document. Null or blank text has an empty set and matches nothing. Repeated rows match
    like any other duplicates, and rows with a null id sort last in their cluster.
    """
    similarity = Similarity.of(shingle_words, min_similarity)
    with Scratch(docs.sparkSession) as scratch:
        sets, members, texts = _generate_candidates(docs, similarity, scratch)
        roots = _find_components(members, texts, similarity, scratch).toDF(
            "leader", "root"
        )
        clustered = sets.join(roots, "leader", "left").withColumn(
            "root", F.coalesce("root", "leader")
        )
        component_ids = sets.select("key", "doc_id").toDF("root", "component_id")
        return scratch.keep(
            clustered.join(component_ids, "root").select(
                "doc_id",
                "n_shingles",
                "component_id",
                F.expr("key = root").alias("kept"),
            )
        )


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set metadata, candidate groups of representatives, and their texts."""
    keyed_docs = assign_row_keys(docs.select("doc_id", "text"), scratch.store).drop(
        "row"
    )
    sets = _group_identical_sets(keyed_docs, similarity, scratch)
    skipped_keys = sets.filter("key != leader OR n_shingles = 0").select("key")
    representatives = keyed_docs.select("key", "text").join(
        broadcast_if_few_rows(skipped_keys), "key", "left_anti"
    )
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    members = _assign_candidate_groups(
        representatives, similarity, total_shingles, scratch
    )
    member_keys = broadcast_if_few_rows(members.select("key").distinct())
    return (
        sets,
        members,
        scratch.store(
            keyed_docs.select("key", "text").join(member_keys, "key", "left_semi")
        ),
    )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    for hashes in np.split(
        make_span_hasher(words.hashes())(starts, ends), np.cumsum(counts)[:-1]
    ):
        hashes.sort()
        yield hashes[run_starts(hashes)]


def _block_numbers(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_blocks) >> 32).astype(np.int64)


def _group_identical_sets(
    df: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return each document's shingle count and ``leader``, the first document with the same set."""

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sets = list(_shingle_sets(batch["text"], similarity.words))
            fingerprints = [
                hashes.sum().tobytes() + mix64(hashes).sum().tobytes()
                for hashes in sets
            ]
            yield pa.record_batch(
                [batch["key"], batch["doc_id"], list(map(len, sets)), fingerprints],
                ["key", "doc_id", "n_shingles", "fingerprint"],
            )

    sets = scratch.store(
        df.mapInArrow(
            compute_fingerprints,
            "key long, doc_id long, n_shingles long, fingerprint binary",
        )
    )
    representatives = (
        sets.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("key").alias("leader"))
    )
    return scratch.store(
        lookup_join(sets, representatives, ["fingerprint"]).select(
            "key", "doc_id", "n_shingles", F.coalesce("leader", "key").alias("leader")
        )
    )


def _parity_blocks(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[Entries]:
    """Yield each sketch's non-empty blocks, their count, and how many of them the join can skip.

    Two similar sets can match on empty blocks alone only if neither has any blocks to skip. Such
    sets get an extra sentinel that represents the empty block.
    """
    for batch in rebatch_by_size(batches):
        sets = _shingle_sets(batch["text"], similarity.words)
        for key, hashes in zip(batch["key"].to_pylist(), sets):
            for band in similarity.bands(len(hashes)):
                starts = run_starts(_block_numbers(hashes, similarity.blocks(band)))
                blocks = np.bitwise_xor.reduceat(hashes, starts)
                num_skippable = (
                    len(blocks) - similarity.most_differences(len(hashes), band) - 1
                )
                if num_skippable < 0:
                    blocks = np.append(blocks, np.uint64(0))
                    num_skippable = 0
                yield mix64(blocks + np.uint64(band)), key, band, len(
                    blocks
                ), num_skippable


def _assign_candidate_groups(
    representatives: DataFrame,
    similarity: Similarity,
    total_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Run the pigeonhole join and return ``key, band, group``. Similar documents share a group.

    A bucket's pivot is the member with the most frequent blocks, and buckets with the same pivot
    form a group. Unshared blocks are the rarest, so a document that shares no more blocks than it
    can skip has no match.
    """
    shared_blocks = find_duplicate_entries(
        representatives,
        functools.partial(_parity_blocks, similarity=similarity),
        hashes=["block"],
        payload=["key", "band", "blocks", "spare"],
        expected=total_shingles // 2,
    ).drop("first")
    sketch_window = Window.partitionBy("key", "band")
    shared_blocks = scratch.store(
        shared_blocks.withColumn("shares", F.count("*").over(sketch_window)).filter(
            "shares > spare"
        )
    )
    ranked_blocks = lookup_join(
        shared_blocks, shared_blocks.groupBy("block").count(), ["block"], "inner"
    ).withColumns(
        {
            "place": F.row_number().over(
                sketch_window.orderBy(F.desc("count"), "block")
            ),
            "oddness": -F.sum("count").over(sketch_window) / F.col("blocks"),
        }
    )
    rarest_blocks = scratch.store(
        ranked_blocks.filter("place > spare AND count > 1").select(
            "block", "band", "oddness", "key"
        )
    )
    group = F.min(F.struct("oddness", F.col("key").alias("pivot"), "band"))
    buckets = rarest_blocks.groupBy("block").agg(
        group.alias("group"), F.count("*").alias("size")
    )
    members = lookup_join(rarest_blocks, buckets.filter("size > 1"), ["block"], "inner")
    return scratch.store(members.select("key", "band", "group").distinct())


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``node, root`` for every document transitively connected to an earlier one."""
    checked_pairs = (
        members.groupBy("key")
        .agg(F.min("group")["pivot"].alias("other"))
        .filter("key != other")
    )
    clusters = scratch.store(
        _verify_pairs(checked_pairs, texts, similarity).drop("jaccard")
    )
    checked_pairs = _canonicalize_pairs(checked_pairs)
    probes = _members_outside_pivot_cluster(members, clusters)
    quota = FIRST_QUOTA
    while True:
        labelled = _attach_cluster_labels(members, clusters).join(
            probes, ["key", "group"], "left"
        )
        candidates = _select_candidate_pairs(
            labelled.fillna({"seeks": False}), texts, similarity, quota, scratch
        )
        candidates = scratch.store(candidates.distinct())
        new_pairs = (
            _canonicalize_pairs(candidates)
            .distinct()
            .join(checked_pairs, ["key", "other"], "left_anti")
        )
        edges = _verify_pairs(new_pairs, texts, similarity).drop("jaccard")
        clusters = connected_components(clusters.union(edges))
        pending = members.join(candidates.filter("more"), "key", "left_semi")
        probes = scratch.store(_members_outside_pivot_cluster(pending, clusters))
        if probes.isEmpty():
            return clusters
        checked_pairs = checked_pairs.union(_canonicalize_pairs(candidates))
        quota = quota * FIRST_QUOTA


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("key", "other"), F.greatest("key", "other")).toDF(
        "key", "other"
    )


def _attach_cluster_labels(members: DataFrame, clusters: DataFrame) -> DataFrame:
    labelled = members.join(clusters.toDF("key", "label"), "key", "left")
    return labelled.withColumn("label", F.coalesce("label", "key"))


def _members_outside_pivot_cluster(
    members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return members outside their pivot's cluster. Any pair that merges clusters includes one."""
    pivots = clusters.toDF("pivot", "pivot_label")
    return (
        _attach_cluster_labels(members, clusters)
        .join(pivots, F.col("group.pivot") == F.col("pivot"), "left")
        .filter(F.col("label") != F.coalesce("pivot_label", "group.pivot"))
        .select("key", "group", F.lit(True).alias("seeks"))
    )


def _select_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    quota: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``key, other, more`` with up to ``quota`` candidates per tile per ``seeks`` member."""
    sketches = texts.mapInArrow(
        functools.partial(_bit_sketches, similarity=similarity),
        "key long, band long, size long, sketch binary",
    )
    return search_groups(
        scratch.store(members.withColumn("bytes", F.pow(2, "band"))),
        sketches,
        functools.partial(_closest_sketches, similarity=similarity, quota=quota),
        "key long, other long, more boolean",
    )


def _bit_sketches(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Build compact parity sketches, where each shingle flips one of the 16 bits in its block."""
    for batch in rebatch_by_size(batches):
        sketches = []
        sets = _shingle_sets(batch["text"], similarity.words)
        for key, hashes in zip(batch["key"].to_pylist(), sets):
            for band in similarity.bands(len(hashes)):
                num_bits = 16 * similarity.blocks(band)
                parity = (
                    np.bincount(_block_numbers(hashes, num_bits), minlength=num_bits)
                    % 2
                )
                sketch = np.packbits(parity).tobytes()
                sketches.append(
                    {"key": key, "band": band, "size": len(hashes), "sketch": sketch}
                )
        yield pa.RecordBatch.from_pylist(sketches)


def _closest_sketches(
    seekers: list[dict], targets: list[dict], similarity: Similarity, quota: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield each probe's nearest candidates in other clusters, and whether more remain."""
    sketches = np.stack(
        [np.frombuffer(target["sketch"], np.uint64) for target in targets]
    )
    sizes, labels = np.array(
        [(target["size"], target["label"]) for target in targets]
    ).T
    for probe in seekers:
        distances = hamming_distances(
            sketches, np.frombuffer(probe["sketch"], np.uint64)
        )
        distances = np.maximum(distances, np.abs(sizes - probe["size"]))
        may_match = similarity.allows(distances, sizes + probe["size"])
        candidates = np.flatnonzero(may_match & (labels != probe["label"]))
        for target_index in candidates[
            np.argsort(distances[candidates], kind="stable")[:quota]
        ]:
            yield probe["key"], targets[target_index]["key"], len(candidates) > quota


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``key, other, jaccard`` for pairs whose exact similarity meets the threshold."""

    def extract_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().encode().lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(similarity.words, len(words))))
            )
        )

    def score_pair(text: pa.Scalar, other_text: pa.Scalar) -> float | None:
        left = extract_shingles(text)
        right = extract_shingles(other_text)
        overlap = len(left & right)
        total = len(left) + len(right)
        return (
            overlap / (total - overlap)
            if similarity.allows(total - 2 * overlap, total)
            else None
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(
                map(score_pair, batch["text"], batch["other_text"]), pa.float64()
            )
            yield batch.select(["key", "other"]).append_column(
                "jaccard", scores
            ).drop_null()

    text_pairs = pairs.join(texts, "key").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.mapInArrow(verify_batches, "key long, other long, jaccard double")
