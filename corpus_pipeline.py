"""From raw documents to token ids: language filtering, deduplication, source mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with all their
columns. Every row is treated as a document, even if its id is null or duplicated, and null text is
treated as empty. Empty input produces empty output.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import byte_bpe
from rooftally.llm.corpus import broadcast_if_few_rows, assign_row_keys, read_corpus
from rooftally.llm.exact_dedup import find_exact_duplicates
from rooftally.llm.jaccard_join import cluster_near_duplicates
from rooftally.llm.jobs import BYTE_VOCABULARY
from rooftally.llm.language_id import fit_language_model
from rooftally.llm.mixing import cyclic_weights, mix_sources
from rooftally.scratch import Scratch
from rooftally.session import materialize_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not resemble any language in column ``lang``."""
    return docs.filter(~fit_language_model(docs).predict()["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return _repeat_rows(
        docs, lambda df: find_exact_duplicates(df).select("doc_id", "kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return _repeat_rows(
        docs, lambda df: cluster_near_duplicates(df).select("doc_id", "kept")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""

    def count_copies(df: DataFrame) -> DataFrame:
        return mix_sources(df, cyclic_weights(df)).select(
            "doc_id", F.array_size("offsets")
        )

    return _repeat_rows(docs, count_copies, "row.source")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` and the SHA-256 of the decoded bytes for each row."""
    vocabulary = byte_bpe.Vocabulary.load(BYTE_VOCABULARY)
    return byte_bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each result to the shared directory.

    A stage's Parquet table is deleted as soon as the next one is written, so the shared directory
    holds at most two of them at a time, and only the token ids at the end.
    """
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(Scratch(spark)).store(
                    stage(spark, docs, sf_dir)
                )
        return materialize_as_table(final_stage(spark, docs, sf_dir))


def _repeat_rows(
    docs: DataFrame, count_fn: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    """Replicate rows using ``count_fn``, which receives unique ids and returns (id, count) rows."""
    keyed_df = assign_row_keys(docs, materialize_as_table)
    raw_counts_df = count_fn(
        keyed_df.select(F.col("key").alias("doc_id"), "text", *columns)
    )
    counts_df = raw_counts_df.toDF("key", "copies").withColumn(
        "copies", F.col("copies").cast("int")
    )
    joined_df = keyed_df.join(
        broadcast_if_few_rows(counts_df.filter("copies != 1")), "key", "left"
    )
    return joined_df.select(
        F.inline(F.array_repeat("row", F.coalesce("copies", F.lit(1))))
    )
