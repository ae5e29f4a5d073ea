"""Language model scoring that marginalizes over all subword segmentations of a text.

Pieces never cross a word boundary, so a text's lattice is the concatenation of its word lattices,
and its marginal probability is the product of the word marginals and that of one end token. The
forward algorithm therefore runs once per distinct word in the corpus. The vocabulary is fixed; its
scores are the initial weights, which expectation-maximization (EM) can adapt to the training set.
"""

import functools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    TokenizedTexts,
    concat_ranges,
    to_raw_bytes,
    rebatch_by_size,
)
from rooftally.llm.corpus import assign_row_keys
from rooftally.scratch import Scratch

# Words contain no whitespace, so it can safely mark word starts, text ends and lattice boundaries.
WORD_START, END, _GAP = " ", "\t", "\n"

# Additive smoothing constant for the word-level baseline.
SMOOTHING = 0.1
# Weight of the vocabulary's original scores, as a pseudocount of training pieces.
PRIOR_PIECES = 10_000.0


@dataclass(frozen=True)
class Pieces:
    """Subword vocabulary, including all single bytes, with natural log probabilities."""

    spellings: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "Pieces":
        """Normalize log scores. Missing bytes are added with the lowest score."""
        byte_fallbacks = {bytes([byte]): min(scores.values()) for byte in range(256)}
        valid_scores = {
            spelling: score
            for spelling, score in (byte_fallbacks | scores).items()
            if _GAP.encode() not in spelling
        }
        values = np.array(list(valid_scores.values()))
        return cls(list(valid_scores), values - np.logaddexp.reduce(values))

    @classmethod
    def load(
        cls, name: str, model_dir: str | None = None, ranked: bool = False
    ) -> "Pieces":
        """Load a SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``.

        Unigram model scores are log probabilities, but BPE scores only rank the pieces. For BPE
        models, set ``ranked`` to convert the ranks to probabilities using Zipf's law.
        """
        path = Path(model_dir or os.environ["TOKENIZER_DIR"], name)
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = [
            piece
            for piece in range(len(model))
            if not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_byte(piece)
            )
        ]
        scores = np.array([model.get_score(piece) for piece in ids])
        if ranked:
            scores = -np.log(1.0 + np.argsort(np.argsort(-scores, kind="stable")))
        spellings = [
            model.id_to_piece(piece).replace("▁", WORD_START).encode() for piece in ids
        ]
        return cls.from_scores(dict(zip(spellings, scores)))


class _Trie:
    """Prefix tree of the pieces. Node 0 is the root; transition ``n`` leads to node ``n + 1``."""

    def __init__(self, spellings: list[bytes]):
        transitions, terminals = {}, {}
        for piece, spelling in enumerate(spellings):
            node = 0
            for byte in spelling:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece
        self._steps = pd.Index(list(transitions))
        self._pieces = np.full(len(transitions) + 1, -1)
        self._pieces[list(terminals)] = list(terminals.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the ``starts`` where a piece of that length matches, and its ids."""
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            pieces = self._pieces[nodes]
            yield length, starts[pieces >= 0], pieces[pieces >= 0]


class _Lattices:
    """Segmentation lattices, traversed one byte at a time and vectorized across words."""

    def __init__(self, words: pa.Array, trie: _Trie):
        prefixes = pc.if_else(pc.equal(words, END), "", WORD_START)
        data, offsets = to_raw_bytes(
            pc.binary_join_element_wise(prefixes, words, _GAP, "")
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._sizes = np.diff(offsets)
        depths = concat_ranges(np.zeros_like(self._sizes), self._sizes)
        self._depths = range(self._sizes.max() - 1)
        depth_bounds = np.arange(self._sizes.max())
        self._edges = [
            (length, starts, pieces, np.searchsorted(depths[starts], depth_bounds))
            for length, starts, pieces in trie.matches(
                data, np.argsort(depths, kind="stable")
            )
        ]

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over its segmentations."""
        return self._forward(log_probs)[self._lasts]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        forward = self._forward(log_probs)
        backward = np.full(len(forward), -np.inf)
        backward[self._lasts] = np.log(word_counts) - forward[self._lasts]
        for starts, ends, pieces in self._steps(reversed(self._depths)):
            backward[starts] = np.logaddexp(
                backward[starts], backward[ends] + log_probs[pieces]
            )
        piece_counts = np.zeros(len(log_probs))
        for length, starts, pieces, _ in self._edges:
            edge_counts = np.exp(
                forward[starts] + log_probs[pieces] + backward[starts + length]
            )
            piece_counts += np.bincount(pieces, edge_counts, len(piece_counts))
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full(self._sizes.sum(), -np.inf)
        forward[self._firsts] = 0
        for starts, ends, pieces in self._steps(self._depths):
            forward[ends] = np.logaddexp(
                forward[ends], forward[starts] + log_probs[pieces]
            )
        return forward

    def _steps(self, depths: Iterable[int]) -> Iterator[tuple[np.ndarray, ...]]:
        for depth in depths:
            for length, starts, pieces, depth_offsets in self._edges:
                low = depth_offsets[depth]
                high = depth_offsets[depth + 1]
                if low < high:
                    yield starts[low:high], starts[low:high] + length, pieces[low:high]


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    held_out: Column,
    em_iterations: int = 1,
    max_broadcast_tokens: int = 250_000,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    Tokens are the words, with A-Z lowercased, plus one end token; null and blank texts have only
    the end token. Rows where ``held_out`` is true are scored but excluded from training, and
    duplicate rows are each counted. ``score`` is the log10 marginal probability of the text after
    ``em_iterations`` EM steps. ``base_score`` is its log10 probability under a smoothed word
    unigram model, and ``n_known`` counts its tokens that were seen in training.

    Up to ``max_broadcast_tokens`` of the most frequent tokens are broadcast and the rest are
    joined, which keeps hot keys out of the shuffle. This limit does not affect the result.
    """
    flagged = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    trie = _Trie(pieces.spellings)
    with Scratch(docs.sparkSession) as scratch:
        keyed_docs = assign_row_keys(flagged, scratch.store).select(
            "key", "doc_id", "row.held_out", "text"
        )
        token_counts = scratch.store(_token_counts(keyed_docs))
        train_vocab = token_counts.where("trained > 0")
        n_train_tokens, vocab_size = train_vocab.agg(
            F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")
        ).first()
        adapted = pieces
        for _ in range(em_iterations):
            adapted = _run_em_step(adapted, pieces, trie, train_vocab)
        token_scores = scratch.store(_score_tokens(token_counts, adapted, trie))
        doc_totals = _aggregate_by_document(
            keyed_docs.select("key", "text"), token_scores, max_broadcast_tokens
        )
        log_normalizer = np.log10(n_train_tokens + SMOOTHING * (vocab_size + 1))
        return scratch.keep(
            keyed_docs.join(doc_totals, "key").select(
                "doc_id",
                "held_out",
                "n_tokens",
                F.col("known").cast("long").alias("n_known"),
                F.lit(n_train_tokens).cast("long").alias("train_tokens"),
                (F.col("log_count") - F.col("n_tokens") * float(log_normalizer)).alias(
                    "base_score"
                ),
                "score",
            )
        )


def _token_counts(docs: DataFrame) -> DataFrame:
    """Count each token (``text``) overall (``seen``) and in the training set (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"], lower=True)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_train = ~np.asarray(batch["held_out"])
        train_counts = np.bincount(
            codes[is_train[words.owners]], minlength=len(encoded.dictionary)
        )
        return pa.record_batch(
            {
                "text": pa.concat_arrays([encoded.dictionary, pa.array([END])]),
                "seen": np.append(np.bincount(codes), len(batch)),
                "trained": np.append(train_counts, is_train.sum()),
            }
        )

    partial_counts = docs.select("text", "held_out").mapInArrow(
        lambda batches: map(count_batch, rebatch_by_size(batches, 2**23, 2**16)),
        "text string, seen long, trained long",
    )
    return partial_counts.groupBy("text").agg(
        *[F.sum(name).alias(name) for name in ("seen", "trained")]
    )


def _run_em_step(
    current: Pieces, prior: Pieces, trie: _Trie, train_vocab: DataFrame
) -> Pieces:
    """Run one EM step, collecting only one expected count per piece to the driver."""
    log_probs = current.log_probs

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probs))
        for batch in rebatch_by_size(batches, most_rows=2**16):
            lattices = _Lattices(batch["text"], trie)
            counts += lattices.expected_uses(log_probs, batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    expected_counts = train_vocab.select("text", "trained").mapInArrow(
        run_e_step, "piece long, uses double"
    )
    weights = PRIOR_PIECES * np.exp(prior.log_probs)
    for piece, count in expected_counts.groupBy("piece").sum("uses").collect():
        weights[piece] += count
    return replace(current, log_probs=np.log(weights / weights.sum()))


def _score_tokens(token_counts: DataFrame, pieces: Pieces, trie: _Trie) -> DataFrame:
    """Compute each token's per-occurrence metrics: ``known, log_count, score``."""
    log_probs = pieces.log_probs

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, most_rows=2**16):
            log_marginals = _Lattices(batch["text"], trie).log_marginals(log_probs)
            yield batch.append_column("score", log_marginals / np.log(10))

    return token_counts.mapInArrow(
        score_batches, f"{token_counts.schema.toDDL()}, score double"
    ).select(
        "text",
        "seen",
        (F.col("trained") > 0).cast("double").alias("known"),
        F.log10(F.col("trained") + SMOOTHING).alias("log_count"),
        "score",
    )


def _most_frequent_tokens(token_scores: DataFrame, max_tokens: int) -> DataFrame:
    """Select up to ``max_tokens`` of the most frequent tokens using a frequency cutoff.

    The unpartitioned window stays small: n occurrences give under sqrt(2n) distinct frequencies.
    """
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy(F.desc("seen")))
    frequencies = token_scores.groupBy("seen").agg(cumulative_count.alias("tokens"))
    cutoff = (
        frequencies.where(F.col("tokens") > max_tokens).agg(F.max("seen")).first()[0]
    )
    return token_scores.where(F.col("seen") > (cutoff or 0))


def _aggregate_by_document(
    docs: DataFrame, token_scores: DataFrame, max_broadcast_tokens: int
) -> DataFrame:
    """Compute ``n_tokens`` and sum the token metrics for each document."""
    metric_cols = token_scores.drop("text", "seen").columns
    frequent = (
        _most_frequent_tokens(token_scores, max_broadcast_tokens).drop("seen").toArrow()
    )
    partial_sums = docs.mapInArrow(
        functools.partial(_sum_frequent_tokens, frequent=frequent.combine_chunks()),
        "key long, n_tokens long, rare array<string>, "
        + ", ".join(f"frequent_{name} double" for name in metric_cols),
    )
    rare_tokens = partial_sums.select(
        "*", F.posexplode_outer("rare").alias("place", "text")
    )
    is_first_row = F.coalesce(F.col("place") == 0, F.lit(True))
    rare_tokens = rare_tokens.select(
        "key",
        F.coalesce("text", F.concat(F.lit(_GAP), "key")).alias("text"),
        *[
            F.when(is_first_row, F.col(name)).alias(name)
            for name in partial_sums.drop("key", "rare").columns
        ],
    )
    return (
        rare_tokens.join(token_scores, "text", "left")
        .groupBy("key")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            *[
                (F.sum(f"frequent_{name}") + F.coalesce(F.sum(name), F.lit(0.0))).alias(
                    name
                )
                for name in metric_cols
            ],
        )
    )


def _sum_frequent_tokens(
    batches: Iterable[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Sum the metrics of each document's frequent tokens and list its remaining tokens."""
    for batch in rebatch_by_size(batches, 2**23, 2**16):
        words = TokenizedTexts(batch["text"], lower=True)
        tokens = pa.concat_arrays([words.strings(), pa.repeat(END, len(batch))])
        doc_indices = np.append(words.owners, np.arange(len(batch)))
        lookup_indices = pc.index_in(tokens, frequent["text"]).fill_null(-1).to_numpy()
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_indices = rare_indices[
            np.argsort(doc_indices[rare_indices], kind="stable")
        ]
        offsets = np.searchsorted(
            doc_indices[rare_indices], np.arange(len(batch) + 1)
        ).astype(np.int32)
        columns = {
            "key": batch["key"],
            "n_tokens": words.counts + 1,
            "rare": pa.ListArray.from_arrays(offsets, tokens.take(rare_indices)),
        }
        for name in frequent.drop_columns("text").column_names:
            values = np.append(frequent[name].to_numpy(), 0.0)
            columns[f"frequent_{name}"] = np.bincount(
                doc_indices, values[lookup_indices]
            )
        yield pa.record_batch(columns)
