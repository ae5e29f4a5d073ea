"""Jobs that run each operator on the full ``documents`` table of a corpus directory.

Jobs that train a model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import bm25_search, byte_bpe
from rooftally.llm.corpus import in_fold, read_corpus
from rooftally.llm.exact_dedup import find_exact_duplicates
from rooftally.llm.jaccard_join import cluster_near_duplicates
from rooftally.llm.language_id import fit_language_model
from rooftally.llm.lattice_lm import Pieces, score_documents
from rooftally.llm.line_dedup import deduplicate_lines
from rooftally.llm.mixing import cyclic_weights, mix_sources
from rooftally.llm.quality import fit_quality_model
from rooftally.llm.substring_dedup import remove_repeated_passages

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score documents with a subword lattice model and a word-level baseline, holding out 10%."""
    pieces = Pieces.load(PIECE_VOCABULARY, tokenizer_dir, ranked=True)
    return score_documents(read_corpus(spark, data_dir), pieces, in_fold(0, 10))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 matches for each document whose id is divisible by 100."""
    docs = read_corpus(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % 100 == 0)
    return bm25_search.search(
        docs, queries.select(F.col("doc_id").alias("query_id"), "text")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    ids = F.col("token_ids")
    return byte_bpe.encode(
        read_corpus(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.array_size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag those that match none, holding out 25%."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document a corpus-sized mix samples, with weights 1, 2, 3, 1, ..."""
    docs = read_corpus(spark, data_dir)
    return mix_sources(docs, cyclic_weights(docs)).drop("offsets")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line from each document."""
    return deduplicate_lines(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeats of earlier 20-word passages, and hash the rest."""
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.rtrim(normalized_text), 256).alias("kept_sha256"),
    )
