"""Score documents with a Katz backoff language model trained on the full corpus.

Implements Katz, "Estimation of probabilities from sparse data" (1987). Given counts c, Good-Turing discounts d, a
context h and its backoff context h' (h without its first word),

    P(w | h) = (c(h w) - d) / c(h)     if h w was seen,
    P(w | h) = backoff(h) P(w | h')    otherwise,

where backoff(h) normalises the distribution for h to sum to exactly 1. Unigrams are discounted in the same way, and
the discounted mass is split evenly across V + 1 assumed out-of-vocabulary (OOV) words, where V is the vocabulary
size. With a single OOV token, gibberish would score better than prose. No n-grams are pruned.

The recursion is evaluated bottom-up, one order at a time for all tokens. Each chunk of documents looks up its distinct
n-grams in that order's sharded table and updates its token probabilities from the results. To limit skew, a frequent
n-gram costs one entry per chunk, and a hot context is split across shards. No table is broadcast or collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, get, lit, pmod, sequence, when

from firnline.llm.arrays import factorize, iter_runs
from firnline.llm.frames import shuffle_file_cleanup, shuffle_partitions
from firnline.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    Chunk,
    Counts,
    ShardLayout,
    Ngrams,
    Shard,
    ShardIndex,
    look_up_discounts,
    good_turing_discounts,
)
from firnline.llm.packing import pack, unpack
from firnline.llm.vocabulary import (
    BOUNDARY_TOKEN,
    count_words,
    chunk_documents,
    look_up_words,
)
from firnline.sources.folders import Folder, materialize, release_materialized

# Sized for Python workers with 400 MB. Increase both for a large corpus so each chunk has many n-grams per shard.
DEFAULT_CHUNK_BYTES = 12 * 2**20
DEFAULT_SHARD_TOKENS = 2_000_000

_SPLITS_PER_SHARD = 4
_SMALL_COUNTS = range(MAX_DISCOUNTED_COUNT + 2)
_MASS_COLUMNS = ("total", "freed", "lower_mass")

_CHUNK_SCHEMA = "chunk long, doc_ids array<long>, n_tokens long, packed binary"
_BLOCK_SCHEMA = "chunk long, shard long, packed binary"
_SHARD_SCHEMA = "shard long, packed binary"
_HOT_CONTEXT_SCHEMA = (
    "context long, n_pieces long, total double, freed double, lower_mass double"
)
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelStatistics:
    """Model-wide statistics sent to every task. `discounts` has one entry per order, starting with unigrams."""

    n_tokens: int
    n_words: int
    n_documents: int
    boundary_id: int
    unknown_count: float
    layout: ShardLayout
    discounts: Sequence[Sequence[float]]

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        pseudocount = self.unknown_count == 0
        count_per_oov_word = (self.unknown_count + pseudocount) / (self.n_words + 1)
        discounted = np.where(
            counts > 0,
            counts - look_up_discounts(counts, self.discounts[0]),
            count_per_oov_word,
        )
        return discounted / (self.n_tokens + pseudocount)

    def ngrams(self, chunk: Chunk, order: int) -> Ngrams:
        """Return a chunk's n-grams of the given `order`.

        Documents are left-padded with a single boundary token, so longer start contexts are treated as unseen.
        """
        start_context = (self.boundary_id, self.n_documents) if order == 2 else (0, 0)
        return chunk.next_order(self.layout, *start_context)


@dataclass(frozen=True)
class KatzModel:
    """Katz backoff n-gram language model.

    Holds a `vocabulary` (`word`, `count`, `word_id`) and, for each order from 2, a table with one row per shard.

    Documents are tokenized into words, with A-Z lowercased, plus an end token. Null and empty texts contain only the
    end token, and long texts are not truncated. Every row is counted and scored, including duplicates and rows with
    null ids. Columns other than `doc_id` and `text` are ignored. A model trained on no documents has an empty
    vocabulary and scores every text 0.
    """

    vocabulary: DataFrame
    tables: Sequence[DataFrame]
    statistics: ModelStatistics

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 2, **size_options: int
    ) -> KatzModel:
        """Fit a model on all documents. Unless it is saved, its tables last only for the current session."""
        return cls.fit_and_score(documents, lit(True), order, **size_options)[0]

    @classmethod
    def fit_and_score(
        cls,
        documents: DataFrame,
        train_filter: Column,
        order: int = 2,
        *,
        chunk_bytes: int = DEFAULT_CHUNK_BYTES,
        shard_tokens: int = DEFAULT_SHARD_TOKENS,
    ) -> tuple[KatzModel, DataFrame]:
        """Fit on the documents matching `train_filter` and score all documents, reading the texts only once."""
        if order < 2:
            raise ValueError("A backoff model has an order of at least 2.")
        with shuffle_file_cleanup(documents.sparkSession):
            raw_chunks = chunk_documents(documents, train_filter, chunk_bytes)
            vocabulary = count_words(raw_chunks)
            model = cls(vocabulary, (), _word_statistics(vocabulary, shard_tokens))
            chunks = model._evaluate_words(raw_chunks)
            model = model._with_next_order(chunks)
            for lower_order in range(2, order):
                chunks = _materialize_and_release(
                    model._evaluate_order(chunks, lower_order), chunks
                )
                model = model._with_next_order(chunks)
        return model, model._evaluate_order(chunks, order, is_last=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        version = Folder(spark, path).current_version()
        if version is None:
            raise LookupError(f"There is no model at {path}.")
        fields = json.loads(
            spark.read.text(version.child("statistics").path).first()[0]
        )
        statistics = ModelStatistics(
            **fields | {"layout": ShardLayout(*fields["layout"])}
        )
        orders = range(2, len(statistics.discounts) + 1)
        tables = [
            spark.read.parquet(version.child(f"ngrams/order={order}").path)
            for order in orders
        ]
        return cls(
            spark.read.parquet(version.child("vocabulary").path), tables, statistics
        )

    @property
    def order(self) -> int:
        return len(self.tables) + 1

    def save(self, path: str) -> None:
        """Write the model as a new version of `path`."""
        spark = self.vocabulary.sparkSession
        with Folder(spark, path).new_version() as version:
            self.vocabulary.write.parquet(version.child("vocabulary").path)
            for order, table in enumerate(self.tables, 2):
                table.write.parquet(version.child(f"ngrams/order={order}").path)
            statistics = spark.range(1, numPartitions=1).select(
                lit(json.dumps(vars(self.statistics)))
            )
            statistics.write.text(version.child("statistics").path)

    def score(
        self, documents: DataFrame, chunk_bytes: int = DEFAULT_CHUNK_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `learned`, `n_tokens`, `n_known` and two log10 probabilities for each document.

        `score` comes from the Katz model, and `base_score` from an add-one smoothed unigram baseline.
        """
        with shuffle_file_cleanup(documents.sparkSession):
            raw_chunks = chunk_documents(documents, lit(False), chunk_bytes)
            chunks = self._evaluate_words(raw_chunks)
            for lower_order in range(2, self.order):
                chunks = _materialize_and_release(
                    self._evaluate_order(chunks, lower_order), chunks
                )
        return self._evaluate_order(chunks, self.order, is_last=True)

    def _evaluate_words(self, raw_chunks: DataFrame) -> DataFrame:
        """Compute unigram probabilities for each chunk, materialize the result and release `raw_chunks`."""
        statistics = self.statistics

        def evaluate(row: pa.Table, matches: pa.Table) -> pa.Table:
            n_tokens, train_flags, codes = _unpack_row(row)
            ids, counts = np.zeros((2, codes.max() + 1), np.int64)
            entries = matches["entry"].to_numpy()
            ids[entries], counts[entries] = (
                matches["word_id"].to_numpy(),
                matches["count"].to_numpy(),
            )
            first_indices, id_codes = factorize(ids)
            codes, ids, counts = (
                id_codes[codes],
                ids[first_indices],
                counts[first_indices],
            )
            smoothed = np.log10(
                (counts + 1) / (statistics.n_tokens + statistics.n_words + 1)
            )
            n_known, base_scores = (
                _sum_per_document(values[codes], n_tokens)
                for values in (np.sign(counts), smoothed)
            )
            unigrams = ids, ids, counts, statistics.word_probabilities(counts)
            return _chunk_row(
                row,
                Chunk(n_tokens, train_flags, n_known, base_scores, codes, *unigrams),
            )

        tokens = raw_chunks.select("chunk", "doc_ids", "packed")
        matches = look_up_words(raw_chunks, self.vocabulary)
        return _materialize_and_release(
            _cogroup(tokens, matches, "chunk").applyInArrow(evaluate, _CHUNK_SCHEMA),
            raw_chunks,
            matches,
        )

    def _with_next_order(self, chunks: DataFrame) -> KatzModel:
        """Return the model extended by one n-gram order. `chunks` must be evaluated up to the current order."""
        shard_counts = materialize(
            _count_ngrams(chunks, self.statistics, self.order + 1)
        )
        totals = shard_counts.agg(
            *(F.sum(get("counts_of_counts", count)) for count in _SMALL_COUNTS)
        ).first()
        discounts = good_turing_discounts([total or 0 for total in totals])
        table = _materialize_and_release(
            _normalise(shard_counts, discounts, self.statistics.layout), shard_counts
        )
        statistics = replace(
            self.statistics, discounts=[*self.statistics.discounts, discounts]
        )
        return KatzModel(self.vocabulary, [*self.tables, table], statistics)

    def _evaluate_order(
        self, chunks: DataFrame, order: int, is_last: bool = False
    ) -> DataFrame:
        """Run one backoff step. Return the chunks evaluated at `order`, or the document scores if `is_last`."""
        statistics = self.statistics
        lookup_results = _look_up_ngrams(
            chunks, self.tables[order - 2], statistics, order, with_ids=not is_last
        )

        def evaluate(row: pa.Table, blocks: pa.Table) -> pa.Table:
            chunk = Chunk(*_unpack_row(row))
            ngrams = statistics.ngrams(chunk, order)
            probabilities, (ids, counts) = ngrams.lower_probabilities, np.zeros(
                (2, len(ngrams.words)), np.int64
            )
            shard_spans = dict(iter_runs(ngrams.shards))
            for shard, packed in zip(blocks["shard"].to_pylist(), blocks["packed"]):
                span = shard_spans[shard]
                counts[span], totals, backoffs, rows = unpack(packed.as_py())
                discounted = (
                    counts[span]
                    - look_up_discounts(counts[span], statistics.discounts[order - 1])
                ) / totals
                probabilities[span] = np.where(
                    counts[span] > 0, discounted, backoffs * probabilities[span]
                )
                ids[span] = np.where(
                    rows > 0, rows * statistics.layout.n_shards + shard, 0
                )
            chunk = chunk._replace(
                codes=ngrams.codes,
                words=ngrams.words,
                ids=ids,
                counts=counts,
                probabilities=probabilities,
            )
            return _score_rows(row, chunk) if is_last else _chunk_row(row, chunk)

        return _cogroup(chunks, lookup_results, "chunk").applyInArrow(
            evaluate, _SCORES_SCHEMA if is_last else _CHUNK_SCHEMA
        )


def _word_statistics(vocabulary: DataFrame, shard_tokens: int) -> ModelStatistics:
    count = col("count")
    is_boundary = col("word") == BOUNDARY_TOKEN
    totals = vocabulary.agg(
        F.sum(count),
        F.count("*"),
        F.max(when(is_boundary, count)),
        F.max(when(is_boundary, col("word_id"))),
        *(count_if(count == frequency) for frequency in _SMALL_COUNTS),
    ).first()
    n_tokens, n_words, n_documents, boundary_id, *counts_of_counts = (
        total or 0 for total in totals
    )
    discounts = good_turing_discounts(counts_of_counts)
    n_shards = max(
        math.ceil(n_tokens / shard_tokens), shuffle_partitions(vocabulary.sparkSession)
    )
    layout = ShardLayout(
        n_shards, math.ceil(max(n_tokens, 1) / n_shards / _SPLITS_PER_SHARD)
    )
    unknown_count = float(np.dot(discounts, counts_of_counts))
    return ModelStatistics(
        n_tokens, n_words, n_documents, boundary_id, unknown_count, layout, [discounts]
    )


def _count_ngrams(
    chunks: DataFrame, statistics: ModelStatistics, order: int
) -> DataFrame:
    """Count the training n-grams, returning each shard's packed `Counts` and Good-Turing counts of counts."""

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, arrays in _unpack_rows(batches, "chunk"):
            chunk = Chunk(*arrays)
            train_mask = chunk.learned > 0
            train_chunk = chunk._replace(
                n_tokens=chunk.n_tokens[train_mask],
                codes=chunk.codes[np.repeat(train_mask, chunk.n_tokens)],
            )
            codes, shards, *ngram_columns = statistics.ngrams(train_chunk, order)
            yield _build_shard_blocks(
                chunk_id, shards, statistics.layout, *ngram_columns, np.bincount(codes)
            )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        columns = zip(*(unpack(packed.as_py()) for packed in blocks["packed"]))
        merged = Counts.add_up(*[np.concatenate(parts) for parts in columns])
        counts_of_counts = [
            np.count_nonzero(merged.counts == frequency) for frequency in _SMALL_COUNTS
        ]
        return pa.table(
            {
                "shard": blocks["shard"][:1],
                "packed": [pack(*merged)],
                "counts_of_counts": [counts_of_counts],
            }
        )

    blocks = chunks.select("chunk", "packed").mapInArrow(count_in_chunks, _BLOCK_SCHEMA)
    return blocks.groupBy("shard").applyInArrow(
        merge_counts, f"{_SHARD_SCHEMA}, counts_of_counts array<long>"
    )


def _normalise(
    shard_counts: DataFrame, discounts: Sequence[float], layout: ShardLayout
) -> DataFrame:
    """Normalise counts into `Shard`s. A hot context's masses are summed across its shards and sent back to each."""

    def compute_partial_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, arrays in _unpack_rows(batches, "shard"):
            counts = Counts(*arrays)
            is_hot = counts.n_pieces > 1
            columns = [
                counts.contexts[is_hot],
                counts.n_pieces[is_hot],
                *counts.masses(discounts)[is_hot].T,
            ]
            yield pa.record_batch(columns, ["context", "n_pieces", *_MASS_COLUMNS])

    def normalise_shard(
        key: tuple[pa.Scalar, ...], row: pa.Table, hot_contexts: pa.Table
    ) -> pa.Table:
        counts = Counts(
            *(
                _unpack_row(row)
                if len(row)
                else np.empty((len(Counts._fields), 0), np.int64)
            )
        )
        masses = np.column_stack(
            [hot_contexts[name].to_numpy() for name in _MASS_COLUMNS]
        )
        shard = Shard.normalise(
            counts, discounts, hot_contexts["context"].to_numpy(), masses
        )
        return pa.table({"shard": [key[0].as_py()], "packed": [pack(*shard)]})

    shards = shard_counts.select("shard", "packed")
    partial_masses = shards.mapInArrow(compute_partial_masses, _HOT_CONTEXT_SCHEMA)
    totals = partial_masses.groupBy("context", "n_pieces").agg(
        *(F.sum(name).alias(name) for name in _MASS_COLUMNS)
    )
    splits = totals.withColumn("piece", explode(sequence(lit(0), col("n_pieces") - 1)))
    hot_contexts = splits.select(
        ((col("context") + col("piece")) % layout.n_shards).alias("shard"),
        "context",
        *_MASS_COLUMNS,
    )
    return _cogroup(shards, hot_contexts, "shard").applyInArrow(
        normalise_shard, _SHARD_SCHEMA
    )


def _look_up_ngrams(
    chunks: DataFrame,
    table: DataFrame,
    statistics: ModelStatistics,
    order: int,
    with_ids: bool,
) -> DataFrame:
    """Return the `ShardIndex.look_up` results for each (chunk, shard) pair, in request order."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, arrays in _unpack_rows(batches, "chunk"):
            ngrams = statistics.ngrams(Chunk(*arrays), order)
            yield _build_shard_blocks(
                chunk_id,
                ngrams.shards,
                statistics.layout,
                ngrams.contexts,
                ngrams.words,
            )

    def probe_shard(blocks: pa.Table, row: pa.Table) -> pa.Table:
        if not len(row):
            return blocks.drop_columns("lane")[:0]
        index = ShardIndex(Shard(*_unpack_row(row)))
        results = []
        for packed in blocks["packed"]:
            *ngram_stats, rows = index.look_up(*unpack(packed.as_py()))
            results.append(pack(*ngram_stats, rows * with_ids))
        return blocks.select(["chunk", "shard"]).append_column(
            "packed", pa.array(results, pa.binary())
        )

    # If the input is larger than the training corpus, salt the requests (`lane`) and replicate the shards per salt.
    layout = statistics.layout
    tokens_per_replica = (
        max(layout.piece_tokens * _SPLITS_PER_SHARD, DEFAULT_SHARD_TOKENS)
        * layout.n_shards
    )
    n_replicas = max(
        (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // tokens_per_replica, 1
    )
    requests = chunks.select("chunk", "packed").mapInArrow(
        build_requests, _BLOCK_SCHEMA
    )
    requests = requests.withColumn("lane", pmod(F.hash("chunk"), lit(n_replicas)))
    replicas = table.withColumn("lane", explode(sequence(lit(0), lit(n_replicas - 1))))
    return _cogroup(requests, replicas, "shard", "lane").applyInArrow(
        probe_shard, _BLOCK_SCHEMA
    )


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames on `keys`, re-aliasing the right side to avoid ambiguous columns from shared lineage."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def _materialize_and_release(df: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize `df`, then release the upstream DataFrames it was derived from."""
    materialized = materialize(df)
    release_materialized(*upstream_dfs)
    return materialized


def _build_shard_blocks(
    chunk_id: int, shards: np.ndarray, layout: ShardLayout, *columns: np.ndarray
) -> pa.RecordBatch:
    """Split `columns` by shard and return one packed row per shard."""
    shard_spans = iter_runs(shards[shards < layout.n_shards])
    parts = {
        shard: pack(*(column[span] for column in columns))
        for shard, span in shard_spans
    }
    fields = [
        np.full(len(parts), chunk_id),
        pa.array(parts.keys(), pa.int64()),
        pa.array(parts.values(), pa.binary()),
    ]
    return pa.record_batch(fields, ["chunk", "shard", "packed"])


def _unpack_row(row: pa.Table) -> list[np.ndarray]:
    return unpack(row["packed"][0].as_py())


def _unpack_rows(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, list[np.ndarray]]]:
    for batch in batches:
        for key, packed in zip(batch[key_column], batch["packed"]):
            yield key.as_py(), unpack(packed.as_py())


def _chunk_row(row: pa.Table, chunk: Chunk) -> pa.Table:
    contents = {"n_tokens": [len(chunk.codes)], "packed": [pack(*chunk)]}
    return pa.table({"chunk": row["chunk"], "doc_ids": row["doc_ids"], **contents})


def _score_rows(row: pa.Table, chunk: Chunk) -> pa.Table:
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "learned": chunk.learned > 0,
            "n_tokens": chunk.n_tokens,
            "n_known": chunk.n_known,
            "base_score": chunk.base_scores,
            "score": _sum_per_document(
                np.log10(chunk.probabilities)[chunk.codes], chunk.n_tokens
            ),
        }
    )


def _sum_per_document(values: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n_tokens) - n_tokens)
