import random

import pytest
import tiktoken

from rooftally.llm.byte_bpe import PRETOKEN_PATTERN, Vocabulary, decode, encode
from rooftally.llm.jobs import BYTE_VOCABULARY
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_edge_case_texts
from tests.tables import create_df


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(2**15, 256), (40, 16)])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, chunk_chars, overlap_chars
):
    rng = random.Random(1)
    fragments = [
        *"al's 1.\n\té語🙂\xa0\x1c\x85",
        "  ",
        "'ll",
        "'re",
        " word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(300)]
    texts += [
        text and text[: 100 * chunk_chars] for text in generate_edge_case_texts(rng)
    ] + [" " * 300 + "a"]
    texts += [
        "".join(rng.choices("aehnrsté語", k=length)) for length in range(80, 140, 5)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=PRETOKEN_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    docs_df = documents(spark, rows)
    encoded_df = encode(
        docs_df, vocabulary, chunk_chars, overlap_chars, round_trip=True
    )
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, vocabulary):
    ids_df = create_df(spark, [[None], [[vocabulary.ranks[b"\xc3"]]]], "ids array<int>")
    assert collect_sorted_rows(ids_df.select(decode("ids", vocabulary))) == [
        (b"",),
        (b"\xc3",),
    ]


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert collect_sorted_rows(encode(documents(spark, []), vocabulary)) == []
