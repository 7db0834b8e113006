"""Exact histogram of document token lengths, for computing totals, quantiles and truncation loss.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram stays small,
and context-limit queries never need to rescan the documents.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.llm.bpe import Tokenizer
from ridestitch.llm.execution import lasting

_LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct token length `n_tokens`, with `n_docs` and these columns:

    - `docs_at_least`, `tokens_at_least`: document and token counts at this length or longer;
    - `total_docs`, `total_tokens`: document and token counts for the whole corpus;
    - `quantile`: the fraction of documents of this length or shorter;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length;
    - `limit_from`: the smallest context limit reached by the same documents as `n_tokens`.

    All rows are counted, including duplicates. Null or empty text has length 0. Only the `text`
    column is read.
    """
    lengths = docs.select(tokenizer.count("text").alias("n_tokens"))
    counts = lasting(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("block", F.expr(f"n_tokens DIV {_LENGTHS_PER_BLOCK}"))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))

    # Compute suffix sums per block of lengths, so the unpartitioned window sees one row per block.
    blocks = counts.groupBy("block").agg(
        doc_sum.alias("docs"),
        token_sum.alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    global_window = Window.orderBy(F.desc("block"))
    running_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = blocks.select(
        "block",
        (F.sum("docs").over(running_window) - F.col("docs")).alias("docs_beyond"),
        (F.sum("tokens").over(running_window) - F.col("tokens")).alias("tokens_beyond"),
        F.sum("docs").over(total_window).alias("total_docs"),
        F.sum("tokens").over(total_window).alias("total_tokens"),
        F.lead("longest", default=-1).over(global_window).alias("longest_before"),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    cumulative = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (doc_sum.over(block_window) + F.col("docs_beyond")).alias("docs_at_least"),
        (token_sum.over(block_window) + F.col("tokens_beyond")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
        (F.coalesce(F.lead("n_tokens").over(block_window), "longest_before") + 1).alias(
            "limit_from"
        ),
    )
    return cumulative.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantiles of document length as (probability, n_tokens) rows."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("a probability is from 0 to 1")
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0
    ranks = [max(math.ceil(Fraction(str(p)) * total_docs), 1) for p in probabilities]
    target_ranks = F.arrays_zip(
        F.lit(list(probabilities)).cast("array<double>").alias("probability"),
        F.lit(ranks).cast("array<long>").alias("rank"),
    )
    return (
        histogram.select("*", F.inline(target_ranks))
        .filter("rank - (total_docs - docs_at_least) BETWEEN 1 AND n_docs")
        .select("probability", "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return (context_limit, docs_cut, kept_tokens, lost_tokens) for truncation at each limit."""
    if min(limits, default=0) < 0:
        raise ValueError("a context limit is not negative")
    context_limit = F.explode(F.lit(list(limits)).cast("array<long>")).alias(
        "context_limit"
    )
    return (
        histogram.select("*", context_limit)
        .filter("context_limit >= limit_from")
        .filter("context_limit <= n_tokens OR docs_at_least = n_docs")
        .selectExpr(
            "*",
            "tokens_at_least - least(context_limit, n_tokens) * docs_at_least AS lost",
        )
        .selectExpr(
            "context_limit",
            "docs_at_least - IF(context_limit < n_tokens, 0, n_docs) AS docs_cut",
            "total_tokens - lost AS kept_tokens",
            "lost AS lost_tokens",
        )
    )
