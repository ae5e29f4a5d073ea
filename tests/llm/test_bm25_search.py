import math
import random
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from rooftally.llm import bm25_search, inverted_index
from rooftally.llm.inverted_index import build_index
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_edge_case_texts,
    generate_text,
    words_of,
)
from tests.tables import create_df


def search(spark, rows: list, queries: list, **options):
    queries_df = create_df(spark, queries, "query_id long, text string")
    return bm25_search.search(documents(spark, rows), queries_df, **options)


def brute_force(texts: list, queries: list, k: int) -> dict[tuple, float]:
    term_freqs = [Counter(words_of(text, lower=True)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_score(tf: Counter, terms: set) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            / (1 + length_norm / tf[term])
            for term in terms & tf.keys()
        )

    hits = {}
    for query_id, query in enumerate(queries):
        terms = set(words_of(query, lower=True))
        top_k = sorted(
            (-bm25_score(tf, terms), doc_id) for doc_id, tf in enumerate(term_freqs)
        )[:k]
        hits |= {
            (query_id, rank, doc_id): -neg_score
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        }
    return hits


@pytest.mark.parametrize(
    "k, shard_postings, block_bytes", [(10, 10**6, 2**24), (3, 500, 10**5)]
)
def test_sharded_search_with_pruning_matches_brute_force(
    spark, settings, monkeypatch, k, shard_postings, block_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(bm25_search, "SHARD_POSTINGS", shard_postings)
    rng = random.Random(k)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(1200)]
    texts += [texts[0]] * 40 + generate_edge_case_texts(rng)
    queries = [*texts[:30], *texts[-9:], "W1", "w1 w2 w3", "unheard-of"]
    rng.shuffle(texts)

    result_df = search(
        spark, [*enumerate(texts)], [*enumerate(queries)], k=k, block_bytes=block_bytes
    )
    hits = {row[:3]: row[3] for row in collect_sorted_rows(result_df)}
    assert hits == pytest.approx(brute_force(texts, queries, k), rel=1e-6)


def test_index_is_reusable_without_source_documents(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "documents")
    texts = [
        generate_text(rng, rng.randint(1, 60)) for _ in range(200)
    ] + generate_edge_case_texts(rng)
    documents(spark, [*enumerate(texts)]).write.parquet(path)
    index = build_index(spark.read.parquet(path))
    documents(spark, []).write.parquet(path, mode="overwrite")

    tokenized_docs = [words_of(text, lower=True) for text in texts]
    assert dict(index.terms.collect()) == Counter(
        term for tokens in tokenized_docs for term in set(tokens)
    )
    assert (index.documents, index.words) == (
        len(tokenized_docs),
        sum(map(len, tokenized_docs)),
    )
    for queries in (texts[:5], ["É", "ONE unheard-of"]):
        queries_df = create_df(
            spark, [*enumerate(queries)], "query_id long, text string"
        )
        hits = {
            row[:3]: row[3]
            for row in collect_sorted_rows(bm25_search.search_index(index, queries_df))
        }
        assert hits == pytest.approx(brute_force(texts, queries, 10), rel=1e-6)


def test_query_block_exceeds_size_limit_by_at_most_one_query(spark, monkeypatch):
    block_sizes = []
    original_query_block = bm25_search._query_block

    def query_block_spy(queries, vocabulary):
        block_sizes.append(queries.count())
        return original_query_block(queries, vocabulary)

    monkeypatch.setattr(bm25_search, "_query_block", query_block_spy)
    result_df = search(
        spark, [(1, "word")], [(n, "word") for n in range(25)], k=1, block_bytes=200
    )
    assert result_df.count() == 25 and sorted(block_sizes) == [5, 10, 10]


def test_handles_duplicate_rows_and_null_ids_in_documents_and_queries(spark):
    result_df = search(
        spark, [(None, "a"), (7, "a"), (7, "a"), (8, "b")], [(None, "a"), (1, "b")] * 2
    )
    expected = [(None, 1, 7), (None, 2, 7), (None, 3, None), (1, 1, 8)]
    assert collect_sorted_rows(result_df.drop("score")) == [
        hit for hit in expected for _ in range(2)
    ]


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, " ")], [(1, "a")])],
)
def test_empty_documents_or_queries_return_no_hits(spark, rows, queries):
    assert collect_sorted_rows(search(spark, rows, queries)) == []


def test_long_queries_need_one_vocabulary_lookup_and_few_exact_scores(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(100, 300)) for _ in range(1000)] + [
        "w1 w2 " * 300
    ]
    queries = [*texts[:19], "w1 w2"]
    index = build_index(documents(spark, [*enumerate(texts)]))
    vocabulary = index.terms.toArrow()
    segments = index.segments.toArrow().to_batches()
    query_terms = [
        (n, sorted(set(words_of(query, lower=True)))) for n, query in enumerate(queries)
    ]
    query_terms = create_df(spark, query_terms, "key long, terms array<string>")
    block = bm25_search._query_block(query_terms, vocabulary["term"].combine_chunks())
    bm25 = bm25_search._Bm25.over(index, vocabulary["holders"].to_numpy(), 1.2, 0.75)

    shard_cls = bm25_search._Shard
    pc = inverted_index.pc
    with (
        mock.patch.object(pc, "index_in", wraps=pc.index_in) as lookup_spy,
        mock.patch.object(
            shard_cls, "_finished", autospec=True, side_effect=shard_cls._finished
        ) as exact_score_spy,
    ):
        (result_batch,) = bm25_search._search_shards(segments, block, bm25, 5)
    hits = {
        (hit["query"], hit["key"]): hit["score"] for hit in result_batch.to_pylist()
    }
    expected = {
        (n, doc_id): score
        for (n, _, doc_id), score in brute_force(texts, queries, 5).items()
    }
    assert hits == pytest.approx(expected, rel=1e-6)
    assert lookup_spy.call_count == 1
    assert sum(
        len(call.args[-1]) for call in exact_score_spy.call_args_list
    ) <= 12 * len(queries)
