"""Main text extraction from HTML pages by classifying text blocks.

Main content tends to appear in runs of long blocks with few links, while boilerplate is short or
link-heavy (Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features",
WSDM 2010). A decision tree classifies each block using the word count and link density of the
block and its two neighbours, plus any hints from the markup.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from logcellar.llm.decision_tree import SplitNode, predict_label, fit_tree
from logcellar.llm.html_blocks import TextBlock, Region, extract_text_blocks
from logcellar.llm.tasks import map_slices

LabelledPage = Sequence[tuple[TextBlock, bool]]
"""A page's (block, is_main_text) pairs, in document order."""

_MISSING_NEIGHBOUR_FEATURES = (0, 0.0, False)


def read_labelled_pages(lines: Iterable[str]) -> list[LabelledPage]:
    """Parse CSV in the `labelled_blocks.csv` format, which lists each page's blocks in order."""

    def parse_row(row: dict[str, str]) -> list[tuple[TextBlock, bool]]:
        counts = int(row["n_words"]), int(row["n_link_words"])
        block = TextBlock(
            row["what"],
            *counts,
            row["is_heading"] == "1",
            Region[row["region"].upper()],
        )
        return [(block, row["is_main_text"] == "1")] * int(row["repeats"])

    pages = groupby(csv.DictReader(lines), lambda row: row["page"])
    return [[block for row in rows for block in parse_row(row)] for _, rows in pages]


def load_bundled_pages() -> list[LabelledPage]:
    """Load the bundled training set of synthetic, hand-labelled pages with common layouts."""
    csv_path = resources.files(__package__) / "labelled_blocks.csv"
    return read_labelled_pages(csv_path.read_text(encoding="utf-8").splitlines())


def extract_block_features(blocks: Sequence[TextBlock]) -> Iterator[tuple[float, ...]]:
    """Yield a feature vector for each block of a page.

    The features are, in order: whether the page has a main region, the block's region, and the
    word count, link density and heading flag of the current, previous and next blocks.
    """
    has_main = any(block.region is Region.MAIN for block in blocks)
    features = [(b.n_words, b.n_link_words / b.n_words, b.is_heading) for b in blocks]
    padded = [_MISSING_NEIGHBOUR_FEATURES, *features, _MISSING_NEIGHBOUR_FEATURES]
    for block, previous, current, following in zip(
        blocks, padded, features, padded[2:]
    ):
        is_outside_main = has_main and block.region is Region.UNMARKED
        region = Region.BESIDE_MAIN if is_outside_main else block.region
        yield (has_main, region, *current, *previous, *following)


def train_block_tree(
    pages: Iterable[LabelledPage], max_depth: int = 8, min_leaf: int = 2
) -> SplitNode:
    """Train the block classifier on labelled pages.

    For data augmentation, each page is used three times: with all region hints, with the main
    region masked, and with all regions masked.

    The root always splits on whether the page has a main region. The two cases need different
    rules, but a greedy search would not find that split because it does not reduce impurity.
    """
    rows, labels = [], []
    for page in pages:
        for masked_regions in ((), (Region.MAIN,), (Region.MAIN, Region.FURNITURE)):
            blocks = [
                (
                    block._replace(region=Region.UNMARKED)
                    if block.region in masked_regions
                    else block
                )
                for block, _ in page
            ]
            rows += extract_block_features(blocks)
            labels += [is_main_text for _, is_main_text in page]
    features, labels = np.array(rows, float), np.array(labels, bool)
    masks = features[:, 0] == 0, features[:, 0] == 1
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth, min_leaf) for mask in masks
    )
    return SplitNode(0, 0.5, left, right)


def extract_page_text(html: str, tree: SplitNode) -> str:
    blocks = extract_text_blocks(html)
    samples = zip(blocks, extract_block_features(blocks))
    return "\n\n".join(
        block.text for block, features in samples if predict_label(tree, features)
    )


def extract_main_text(pages: DataFrame, tree: SplitNode | None = None) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each row of `pages`.

    Blocks in the `html` column that are classified as main text are joined with blank lines. The
    default tree is trained on the pages from `load_bundled_pages`.

    Null or empty HTML, or a page without main text, gives an empty string. Malformed markup is
    parsed on a best-effort basis and long pages are not truncated. Rows are processed
    independently: null ids, null URLs and duplicate rows are preserved, and empty input gives
    empty output. Other columns are ignored.
    """
    tree = train_block_tree(load_bundled_pages()) if tree is None else tree
    inputs = pages.select("page_id", "url", make_valid_utf8("html").alias("text"))
    extracted = map_slices(
        inputs, partial(_extract_batch, tree=tree), inputs.schema.toDDL()
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_batch(rows: pa.RecordBatch, tree: SplitNode) -> pa.RecordBatch:
    texts = [extract_page_text(html or "", tree) for html in rows["text"].to_pylist()]
    return rows.drop_columns("text").append_column("text", pa.array(texts, pa.string()))
