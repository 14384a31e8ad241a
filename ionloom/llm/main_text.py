"""Main-text extraction from shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as content or
boilerplate using its word count and link density, those of its two neighbours, and graded markup hints.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.llm.arrays import split_batches_by_bytes
from ionloom.llm.decision_tree import Split, classify, fit_tree
from ionloom.llm.html_blocks import FEATURES, extract_blocks
from ionloom.llm.labelled_pages import generate_labelled_pages


def fit_block_tree(
    labelled: DataFrame | None = None,
    max_pages: int = 500,
    max_depth: int = 12,
    min_leaf: int = 8,
) -> Split | bool:
    """Train the block classifier on up to `max_pages` (`html`, `main_text`) rows, or by default on the built-in pages.

    A block is labelled as content if it matches a line of its page's main text. If there are no training
    blocks, the tree keeps everything.
    """
    if labelled is None:
        pages: Iterable[tuple[str | None, str | None]] = generate_labelled_pages()
    else:
        pages = (
            labelled.select("html", "main_text")
            .orderBy(F.xxhash64("html", "main_text"))
            .limit(max_pages)
            .collect()
        )
    feature_matrices = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, expected_text in pages:
        (texts, features), content_lines = extract_blocks(html), set(
            (expected_text or "").split("\n")
        )
        feature_matrices.append(features)
        labels += [text in content_lines for text in texts]
    return fit_tree(
        np.concatenate(feature_matrices), np.array(labels, bool), max_depth, min_leaf
    )


def main_text(html: Column, tree: Split | bool) -> Column:
    """Return the blocks `tree` classifies as content, one per line in page order, with character references decoded."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        main_texts = []
        for batch in split_batches_by_bytes([pa.record_batch({"html": pages})], "html"):
            page_blocks = [
                extract_blocks((page or b"").decode(errors="replace"))
                for page in batch["html"].to_pylist()
            ]
            predictions = iter(
                classify(
                    tree, np.concatenate([features for _, features in page_blocks])
                ).tolist()
            )
            main_texts += [
                "\n".join([text for text in texts if next(predictions)])
                for texts, _ in page_blocks
            ]
        return pa.array(main_texts, pa.string())

    return extract(html.cast("string").cast("binary"))


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Replace the `html` column with `text` and `n_chars` (its length in code points), without a shuffle.

    Pages are parsed in full, however long or malformed. Null or empty pages and pages without main text yield an
    empty string. All rows, including duplicates, are preserved with their other columns and nulls; only existing
    `text` or `n_chars` columns are overwritten. Empty input produces empty output.
    """
    text = main_text(F.col("html"), fit_block_tree() if tree is None else tree)
    return (
        pages.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )
