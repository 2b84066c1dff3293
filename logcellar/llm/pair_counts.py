"""Sharded word and bigram counts of a corpus, used to build a language model.

Message kinds (see `parcels`), grouped by route:

- to a block: its `documents`, its tokens as `codes` indexing its own sorted words, and the `ranks`
  of those words within their shards;
- to a word shard: a block's `words`, and the training counts of the shard's entire `vocabulary`;
- to a bigram shard: a block's bigrams as `pairs`, and the bigrams seen more than once as `cells`,
  which reference their two words by index into `cell_words`;
- from a bigram shard: `pointers`, which mark each of a block's bigrams as unseen (0), seen once
  (1), or cell n (n + 2); and `sharers`, the table deficits (customers minus tables) in the Chinese
  restaurant process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logcellar.llm.arrays import hash_combine, lengths_to_offsets, split_words
from logcellar.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    MessageBatches,
    StoredMessages,
    deliver,
    report_metrics,
    pack_messages,
)
from logcellar.llm.tasks import iter_text_slices
from logcellar.llm.workspace import Workspace
from logcellar.workers import map_batches

_BOUNDARY_HASH = np.uint64(0)
"""Sentinel hash for the end-of-text token, which is also the context of a text's first token."""

_INITIAL_EXPONENT = 0.75
"""Before sampling, the table count for c customers is initialized to about c to this power."""


@dataclass(frozen=True)
class VocabularyLayout:
    """Shard layout, training token count and vocabulary size. Word id = shard * `stride` + rank."""

    n_shards: int
    stride: int
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class CountedCorpus:
    """The stored messages emitted by the blocks, word shards and bigram shards."""

    layout: VocabularyLayout
    blocks: StoredMessages
    words: StoredMessages
    pairs: StoredMessages


def count_corpus(
    work: Workspace, texts: DataFrame, n_shards: int, block_bytes: int
) -> CountedCorpus:
    """Index all of `texts` (`doc_id`, `text`, `trains`) and count n-grams in the training rows."""
    split_blocks = partial(
        _split_into_blocks, n_shards=n_shards, block_bytes=block_bytes
    )
    blocks = StoredMessages(work, map_batches(texts, split_blocks, MESSAGE_SCHEMA))
    words = StoredMessages(
        work, deliver(_count_words, blocks.of_kind("words")), n_figures=3
    )
    blocks.discard("words")
    layout = VocabularyLayout(
        n_shards, int(words.maxima[0]), int(words.sums[1]), int(words.sums[2])
    )
    block_bigrams = deliver(
        partial(_emit_bigrams, layout),
        blocks.of_kind("documents", "codes"),
        words.of_kind("ranks"),
    )
    bigrams = StoredMessages(
        work, deliver(partial(_count_bigrams, layout), block_bigrams)
    )
    return CountedCorpus(layout, blocks, words, bigrams)


class BigramBlock:
    """A block's documents and distinct bigrams, ordered to match the bigram shards' responses."""

    def __init__(self, inbox: Inbox, layout: VocabularyLayout) -> None:
        self.doc_ids, self.has_id, self.trains, self.n_tokens = inbox.read(
            "documents", 4
        )
        (self.codes,) = inbox.read("codes", 1)
        self.word_ids = (
            inbox.senders("ranks") * layout.stride + inbox.read("ranks", 1)[0]
        )
        # Each text ends with the boundary token, which becomes the next text's first context.
        keys = np.roll(self.codes, 1) * len(self.word_ids) + self.codes
        keys, token_to_bigram = np.unique(keys, return_inverse=True)
        context, target = np.divmod(keys, len(self.word_ids))
        hashes = hash_combine(self.word_ids[context], self.word_ids[target])
        shards = _shard_index(hashes, layout.n_shards)
        order = np.argsort(shards, kind="stable")
        self.context = context[order]
        self.dish = target[order]
        self.shards = shards[order].astype(np.int64)
        self.pair_of_token = _invert_permutation(order)[token_to_bigram]


def send_table_deficits(
    layout: VocabularyLayout,
    shard: int,
    cell_words: np.ndarray,
    context: np.ndarray,
    target: np.ndarray,
    deficits: np.ndarray,
) -> pa.RecordBatch:
    """Build messages for the word shards with each word's table deficits (count minus tables)."""
    word_shards, ranks = np.divmod(cell_words, layout.stride)
    totals = (
        np.bincount(indices, deficits, len(cell_words)) for indices in (context, target)
    )
    return pack_messages("sharers", shard, word_shards, ranks, *totals)


def _shard_index(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], n_shards: int, block_bytes: int
) -> MessageBatches:
    first_block = TaskContext.get().partitionId() << 32
    for block, batch in enumerate(iter_text_slices(batches, block_bytes), first_block):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = np.append(words.hashes(), _BOUNDARY_HASH)
        codes = np.insert(
            words.codes, lengths_to_offsets(words.lengths)[1:], len(hashes) - 1
        )
        is_train = batch["trains"].to_numpy(False)
        n_tokens = words.lengths + 1
        counts = np.bincount(
            codes[np.repeat(is_train, n_tokens)], minlength=len(hashes)
        )
        shards = _shard_index(hashes, n_shards)
        order = np.argsort(shards, kind="stable")
        ids = batch["doc_id"].fill_null(0).to_numpy()
        has_id = batch["doc_id"].is_valid()
        yield pack_messages(
            "documents", block, block, ids, has_id.to_numpy(False), is_train, n_tokens
        )
        yield pack_messages("codes", block, block, _invert_permutation(order)[codes])
        yield pack_messages(
            "words", block, shards[order].astype(np.int64), hashes[order], counts[order]
        )


def _count_words(inbox: Inbox) -> MessageBatches:
    hashes, block_counts = inbox.read("words", 2)
    _, ranks = np.unique(hashes, return_inverse=True)
    counts = np.bincount(ranks, block_counts)
    yield pack_messages("vocabulary", inbox.address, inbox.address, counts)
    yield pack_messages("ranks", inbox.address, inbox.senders("words"), ranks)
    yield report_metrics(len(counts), counts.sum(), np.count_nonzero(counts))


def _emit_bigrams(layout: VocabularyLayout, inbox: Inbox) -> MessageBatches:
    block = BigramBlock(inbox, layout)
    counts = np.bincount(block.pair_of_token, np.repeat(block.trains, block.n_tokens))
    context = block.word_ids[block.context]
    target = block.word_ids[block.dish]
    yield pack_messages("pairs", inbox.address, block.shards, context, target, counts)


def _count_bigrams(layout: VocabularyLayout, inbox: Inbox) -> MessageBatches:
    shard = inbox.address
    contexts, targets, block_counts = inbox.read("pairs", 3)
    # Reverse the word order used for the shard hash, so all 64 bits help distinguish bigrams.
    keys, entry_to_bigram = np.unique(
        hash_combine(targets, contexts), return_inverse=True
    )
    bigram_to_entry = np.empty(len(keys), np.int64)
    bigram_to_entry[entry_to_bigram] = np.arange(len(entry_to_bigram))
    counts = np.bincount(entry_to_bigram, block_counts).astype(np.int64)
    is_repeated = counts > 1
    pointers = np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)
    yield pack_messages(
        "pointers", shard, inbox.senders("pairs"), pointers[entry_to_bigram]
    )

    customers = counts[is_repeated]
    entries = bigram_to_entry[is_repeated]
    cell_words, indices = np.unique(
        np.r_[contexts[entries], targets[entries]], return_inverse=True
    )
    context, target = np.split(indices, 2)
    yield pack_messages("cells", shard, shard, customers, context, target)
    yield pack_messages("cell_words", shard, shard, cell_words)
    tables = np.floor(customers**_INITIAL_EXPONENT)
    yield send_table_deficits(
        layout, shard, cell_words, context, target, customers - tables
    )
