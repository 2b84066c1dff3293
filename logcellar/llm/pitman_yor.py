"""Text scoring with a hierarchical Pitman-Yor language model.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the words that follow it. Each of its tables contributes one customer to a parent restaurant
shared by all contexts, whose base distribution is uniform over the vocabulary plus one unknown word
(Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", ACL 2006). The seating
arrangement is sampled with blocked Gibbs sweeps, and a token's probability is the mean of its
predictive probabilities over the last few sweeps.

The model grows with the corpus and is never collected or broadcast. Three kinds of task, each of
bounded size, exchange messages (see `parcels`):

- A *block* holds a few megabytes of text. It looks up each of its distinct words and bigrams once.
- A *word shard* holds, for the words hashed to it, their restaurant totals and their table counts
  in the parent restaurant.
- A *bigram shard* holds the table counts of the bigrams hashed to it, so even the restaurant of the
  most frequent word is spread across all shards. A bigram seen once has one table and needs no
  sampling.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, zeroifnull

from logcellar.frames import create_local_df, materialize
from logcellar.llm import seating
from logcellar.llm.arrays import lengths_to_offsets
from logcellar.llm.pair_counts import (
    BigramBlock,
    CountedCorpus,
    VocabularyLayout,
    count_corpus,
    send_table_deficits,
)
from logcellar.llm.parcels import (
    Inbox,
    MessageBatches,
    StoredMessages,
    deliver,
    report_metrics,
    pack_messages,
)
from logcellar.llm.workspace import Workspace, workspace

PARENT_STRENGTH = 1.0

_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " base_score DOUBLE, score DOUBLE, perplexity DOUBLE"
)
_BYTES_PER_ROW = 8
_WORD_DRAWS, _PAIR_DRAWS, _GLOBAL_DRAWS = range(3)


@dataclass(frozen=True)
class PitmanYor:
    """A bigram language model, averaged over `n_samples` Gibbs sweeps after `burn_in` sweeps.

    All restaurants share the same `discount`. The strength parameter of the context restaurants is
    sampled during burn-in and then fixed. `block_bytes` and `shard_bytes` set the amount of text
    per block and per shard, which bounds a task's memory usage.
    """

    discount: float = 0.75
    burn_in: int = 4
    n_samples: int = 3
    seed: int = 0
    block_bytes: int = 6 * 1024 * 1024
    shard_bytes: int = 12 * 1024 * 1024

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or min(self.burn_in, self.n_samples) < 1:
            raise ValueError(
                "the discount must lie between 0 and 1, and both phases need a sweep"
            )

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on the rows of `docs` (`doc_id`, `text`) that are not `held_out`; score all rows.

        Each text is tokenized into ASCII-lowercased words plus one end-of-text token. Returns
        `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the
        log10 probabilities `base_score` (add-one smoothed unigram baseline) and `score` (this
        model), and the model's `perplexity`. Results depend on the seed but not on partitioning.

        A null or empty text yields only the end-of-text token, and long texts are not truncated. A
        null `held_out` is treated as false. Every row is counted and scored, including duplicates
        and null ids. If there are no training rows, every token is unknown and both scores are 0.
        Empty input yields an empty result. Other columns are ignored.
        """
        texts = docs.select(
            col("doc_id").cast("long"),
            "text",
            coalesce(~held_out, lit(True)).alias("trains"),
        )
        n_bytes = texts.agg(
            F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
        ).first()[0]
        if not n_bytes:
            return create_local_df(docs.sparkSession, [], _SCORES_SCHEMA)
        with workspace(docs.sparkSession) as work:
            corpus = count_corpus(
                work, texts, n_bytes // self.shard_bytes + 1, self.block_bytes
            )
            samples = self._sample(work, corpus)
            return materialize(self._predict(work, corpus, samples), "scores")

    def _sample(self, work: Workspace, corpus: CountedCorpus) -> _Samples:
        """Run Gibbs sweeps that alternately resample the parent and context restaurants."""
        rng = np.random.default_rng([self.seed, _GLOBAL_DRAWS])
        vocab_size = corpus.layout.n_words + 1
        strength = 1.0
        parent_tables = corpus.layout.n_words
        contexts, sweeps = corpus.pairs, []
        for sweep in range(self.burn_in + self.n_samples):
            rate = seating.sample_new_table_rates(
                parent_tables, PARENT_STRENGTH, self.discount, rng
            )
            resample = partial(self._reseat_parent, sweep, strength, rate / vocab_size)
            inputs = corpus.words.of_kind("vocabulary"), contexts.of_kind("sharers")
            parent = StoredMessages(
                work, deliver(resample, *inputs), 3 + len(seating.STRENGTH_GRID)
            )
            contexts.discard("sharers")
            parent_customers, parent_tables, total_weight = parent.sums[:3]
            sweeps.append((contexts, parent, parent_customers, parent_tables))
            if sweep + 1 < self.burn_in:
                gumbel_scores = parent.sums[3:] + rng.gumbel(
                    size=len(seating.STRENGTH_GRID)
                )
                strength = seating.STRENGTH_GRID[np.argmax(gumbel_scores)]
            if len(sweeps) < self.burn_in + self.n_samples:
                resample = partial(
                    self._reseat_contexts, sweep + 1, corpus.layout, total_weight
                )
                inputs = corpus.pairs.of_kind("cells", "cell_words"), parent.of_kind(
                    "odds"
                )
                contexts = StoredMessages(work, deliver(resample, *inputs))
            parent.discard("odds")
        context_samples, parent_samples, customers, tables = zip(
            *sweeps[self.burn_in :]
        )
        return _Samples(
            [sample.of_kind("tables") for sample in context_samples],
            [sample.of_kind("seating") for sample in parent_samples],
            _Totals(strength, np.array(customers)[:, None], np.array(tables)[:, None]),
        )

    def _reseat_parent(
        self, sweep: int, strength: float, table_weight: float, inbox: Inbox
    ) -> MessageBatches:
        """Resample a word shard's parent table counts and the next sweep's rates and weights."""
        rng = np.random.default_rng([self.seed, _WORD_DRAWS, sweep, inbox.address])
        (counts,) = inbox.read("vocabulary", 1)
        ranks, *deficits = inbox.read("sharers", 3)
        context_tables, customers = (
            counts - np.bincount(ranks, column, len(counts)).astype(np.int64)
            for column in deficits
        )
        tables = seating.sample_table_counts(
            customers, table_weight, self.discount, rng
        )
        word_weights = rng.gamma(customers - self.discount * tables + table_weight)
        rates = seating.sample_new_table_rates(
            context_tables, strength, self.discount, rng
        )
        payload = (
            arr[ranks].astype(np.float32).view(np.uint32)
            for arr in (rates, word_weights)
        )
        yield pack_messages("odds", inbox.address, inbox.senders("sharers"), *payload)
        yield pack_messages(
            "seating", sweep, inbox.address, context_tables, customers, tables
        )
        log_likelihoods = seating.strength_log_likelihoods(
            counts, context_tables, self.discount
        )
        yield report_metrics(
            customers.sum(),
            tables.sum(),
            word_weights[counts > 0].sum(),
            *log_likelihoods,
        )

    def _reseat_contexts(
        self, sweep: int, layout: VocabularyLayout, total_weight: float, inbox: Inbox
    ) -> MessageBatches:
        """Resample the table count of each bigram in a shard that was seen more than once."""
        rng = np.random.default_rng([self.seed, _PAIR_DRAWS, sweep, inbox.address])
        customers, context, target = inbox.read("cells", 3)
        (words,) = inbox.read("cell_words", 1)
        rates, weights = (
            bits.astype(np.uint32).view(np.float32) for bits in inbox.read("odds", 2)
        )
        table_weights = rates[context].astype(float) * weights[target] / total_weight
        tables = seating.sample_table_counts(
            customers, table_weights, self.discount, rng
        )
        yield pack_messages("tables", sweep, inbox.address, tables)
        yield send_table_deficits(
            layout, inbox.address, words, context, target, customers - tables
        )

    def _predict(
        self, work: Workspace, corpus: CountedCorpus, samples: _Samples
    ) -> DataFrame:
        inputs = corpus.words.of_kind("vocabulary"), corpus.words.back_to_sender(
            "ranks"
        )
        word_stats = deliver(self._answer_words, *inputs, *samples.seatings)
        inputs = corpus.pairs.of_kind("cells"), corpus.pairs.back_to_sender("pointers")
        bigram_stats = deliver(self._answer_pairs, *inputs, *samples.tables)
        stats = StoredMessages(work, word_stats.union(bigram_stats))
        corpus.pairs.discard("cells", "cell_words", "pointers")
        score_block = partial(self._score_block, corpus.layout, samples.totals)
        return (
            corpus.blocks.of_kind("documents", "codes")
            .union(stats.of_kind("word_facts", "pair_facts"))
            .union(corpus.words.of_kind("ranks"))
            .groupBy("address")
            .applyInArrow(lambda messages: score_block(Inbox(messages)), _SCORES_SCHEMA)
        )

    def _answer_words(self, inbox: Inbox) -> MessageBatches:
        (counts,), (ranks,) = inbox.read("vocabulary", 1), inbox.read("ranks", 1)
        samples = np.concatenate(inbox.read("seating", 3)).reshape(-1, len(counts))
        stats = (column[ranks] for column in (counts, *samples))
        yield pack_messages("word_facts", inbox.address, inbox.senders("ranks"), *stats)

    def _answer_pairs(self, inbox: Inbox) -> MessageBatches:
        (customers,), (pointers,) = inbox.read("cells", 1), inbox.read("pointers", 1)
        table_sums = inbox.read("tables", 1)[0].reshape(self.n_samples, -1).sum(axis=0)
        stats = (
            np.r_[0, 1, customers][pointers],
            np.r_[0, self.n_samples, table_sums][pointers],
        )
        yield pack_messages(
            "pair_facts", inbox.address, inbox.senders("pointers"), *stats
        )

    def _score_block(
        self, layout: VocabularyLayout, totals: _Totals, inbox: Inbox
    ) -> pa.Table:
        block = BigramBlock(inbox, layout)
        counts, *samples = inbox.read("word_facts", 1 + 3 * self.n_samples)
        context_tables, customers, tables = np.split(np.array(samples), 3)
        base_mass = (PARENT_STRENGTH + self.discount * totals.parent_tables) / (
            layout.n_words + 1
        )
        parent_probs = customers - self.discount * tables + base_mass
        parent_probs /= PARENT_STRENGTH + totals.parent_customers
        backoff_mass = totals.strength + self.discount * context_tables

        bigram_counts, table_sums = inbox.read("pair_facts", 2)
        backoff_sums = sum(
            mass[block.context] * prob[block.dish]
            for mass, prob in zip(backoff_mass, parent_probs)
        )
        mass = (
            bigram_counts + (backoff_sums - self.discount * table_sums) / self.n_samples
        )
        bigram_scores = np.log10(mass / (totals.strength + counts[block.context]))
        unigram_scores = np.log10((counts + 1) / (layout.n_tokens + layout.n_words + 1))

        sum_per_doc = partial(
            np.add.reduceat, indices=lengths_to_offsets(block.n_tokens)[:-1]
        )
        scores = sum_per_doc(bigram_scores[block.pair_of_token])
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.has_id == 0),
                "held_out": block.trains == 0,
                "n_tokens": block.n_tokens,
                "n_known": sum_per_doc(np.minimum(counts, 1)[block.codes]),
                "train_tokens": np.full(len(scores), layout.n_tokens),
                "base_score": sum_per_doc(unigram_scores[block.codes]),
                "score": scores,
                "perplexity": 10 ** (-scores / block.n_tokens),
            }
        )


@dataclass(frozen=True)
class _Totals:
    """The context strength parameter, and the parent's per-sample totals as column vectors."""

    strength: float
    parent_customers: np.ndarray
    parent_tables: np.ndarray


@dataclass(frozen=True)
class _Samples:
    tables: list[DataFrame]
    seatings: list[DataFrame]
    totals: _Totals
