"""An n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

An n-gram is encoded as a long, `gram`, whose digits in base `Lexicon.size` are its word ids, plus
one hash per word: `hash0` for the last word, `hash1` for the one before it, and so on. A common word
has a unique id and the hash 0, which takes little space. Any other word has the id HASHED and its
64-bit hash. Only the common words are sent to every task. The remaining words and the n-grams stay
in a Spark table that grows with the training corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.llm import arrays
from ridestitch.llm.execution import Store, lasting, map_each_batch, working_tables
from ridestitch.llm.words import dictionary_encode, split_words
from ridestitch.operators.groups import map_batches

START, END, HASHED, _FIRST_WORD = range(4)

_SENTENCE_MARKS = ",.;:"
# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# N-grams are counted in parts, so that only one part's raw counts are on disk at a time.
_NUM_PARTS = 2
# Each part is split into buckets, and a task holds one bucket in memory at a time.
_NGRAMS_PER_BUCKET = 1 << 19
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary of common words, which have ids, and the number of other (hashed) words."""

    words: pa.Array
    other_words: int

    @property
    def size(self) -> int:
        """The number of ids, including the reserved ones."""
        return _FIRST_WORD + len(self.words)

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and END token, their hashes and text indices.

        The hash array has one row per position in the n-gram, last word first.
        """
        word_indices, vocab, bounds = _normalize_words(texts)
        ids, word_hashes = self._identify(vocab)
        sizes = np.diff(bounds)
        padded_bounds = arrays.sizes_to_bounds(sizes + order)
        positions = arrays.concat_ranges(padded_bounds[:-1] + order - 1, sizes)
        tokens, hashes = np.full(padded_bounds[-1], START, np.int64), np.zeros(
            padded_bounds[-1], np.int64
        )
        tokens[positions], hashes[positions] = (
            ids[word_indices],
            word_hashes[word_indices],
        )
        tokens[padded_bounds[1:] - 1] = END
        grams = tokens
        for shift in range(1, order):
            grams = grams[:-1] * self.size + tokens[shift:]
        starts, text_indices = arrays.window_starts(padded_bounds, order)
        hashes = np.stack([hashes[shift:][starts] for shift in reversed(range(order))])
        return grams[starts], hashes, text_indices

    def _identify(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        indices = pc.index_in(vocab, self.words)
        ids = indices.fill_null(HASHED - _FIRST_WORD).to_numpy() + _FIRST_WORD
        rare_words = (
            vocab.filter(indices.is_null())
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.zeros(len(ids), np.uint64)
        hashes[ids == HASHED] = np.fromiter(
            map(xxhash.xxh64_intdigest, rare_words), np.uint64
        )
        return ids, hashes.view(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """A model in which a text's log-probability is the sum of its n-gram weights, up to END.

    `word_weights` holds the unigram weights by id, with the unknown-word weight at HASHED.
    `weights` holds hashed unigrams and all longer n-grams as (n, gram, hashes..., weight); a missing
    n-gram has weight 0. A weight is the n-gram's contribution to the log-probability of its last
    word, plus its log backoff weight as a context.
    """

    lexicon: Lexicon
    order: int
    word_weights: np.ndarray
    weights: DataFrame


def train_kneser_ney(
    trusted: DataFrame,
    order: int = 3,
    common_words: int = 32_000,
    min_count: int = 2,
    keep: Store = lasting,
) -> NgramModel:
    """Train the model on the entire `text` column. `keep` materializes the weights table.

    Words are lowercased and stripped of trailing commas, periods, colons and semicolons. Every word
    is counted separately, so `common_words`, the number that get a compact id, does not affect
    scores. Words and n-grams seen fewer than `min_count` times contribute to all statistics, but are
    pruned and pass their probability mass to the next lower order. The lowest order is uniform over
    the observed words, END and one unknown word. Every row is counted, and null text is treated as
    empty. With no training text, all words are equally likely.
    """
    if order < 2 or 2 * (common_words + _FIRST_WORD) ** order >= 1 << 63:
        raise ValueError(
            "the order is at least 2, and common_words ** order must be below 2 ** 62"
        )
    with working_tables(trusted.sparkSession, "kneser-ney") as store:
        with working_tables(trusted.sparkSession, "trusted-text") as store_temp:
            texts = store_temp(trusted.select("text"))
            lexicon, length = _build_lexicon(texts, common_words, min_count, store_temp)
            count_part = partial(
                _count_ngrams, texts, length, lexicon, order, min_count
            )
            counts = reduce(
                DataFrame.union, [store_temp(count_part(n)) for n in range(_NUM_PARTS)]
            )
            levels = _levels(texts, counts, lexicon.size, order, min_count, store_temp)
            levels = {n: store(level) for n, level in levels.items()}
        word_weights, lower = _build_unigram_level(levels[0], levels[1], lexicon)
        weights = [_weight_rows(lower.filter(F.col("gram") == HASHED), 1, order)]
        for n in range(2, order + 1):
            lower = _interpolate_level(levels[n], lower, n, lexicon.size)
            lower = store(lower) if n < order else lower
            weights.append(_weight_rows(lower, n, order))
        return NgramModel(
            lexicon, order, word_weights, keep(reduce(DataFrame.union, weights))
        )


def hash_columns(n: int) -> list[str]:
    """Return the names of an n-gram's word hash columns, last word first."""
    return [f"hash{i}" for i in range(n)]


def combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes into one hash per n-gram. Leading common words do not affect it."""
    return reduce(
        lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash, hashes[::-1]
    )


def assign_buckets(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Hash 64-bit codes uniformly to bucket ids in the range [0, `buckets`)."""
    mixed = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((mixed * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    histogram = [n1, n2, n3, n4]
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = [
        k - (k + 1) * scale * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    words, bounds = split_words(texts)
    word_indices, vocab = dictionary_encode(words.cast(pa.string()))
    return word_indices, pc.utf8_lower(pc.ascii_rtrim(vocab, _SENTENCE_MARKS)), bounds


def _build_lexicon(
    texts: DataFrame, common_words: int, min_count: int, store: Store
) -> tuple[Lexicon, int]:
    """Return the lexicon of the texts and their total word count."""

    def count_words(batch: pa.RecordBatch) -> dict:
        word_indices, vocab, _ = _normalize_words(batch["text"])
        vocab_ids, words = dictionary_encode(vocab)
        return {
            "word": words,
            "seen": np.bincount(vocab_ids[word_indices], minlength=len(words)),
        }

    counts = map_each_batch(texts, count_words, "word string, seen long")
    counts = store(counts.groupBy("word").agg(F.sum("seen").alias("seen")))
    frequent = counts.filter(F.col("seen") >= min_count).orderBy(F.desc("seen"), "word")
    words = (
        frequent.limit(common_words)
        .toArrow()["word"]
        .combine_chunks()
        .cast(pa.string())
    )
    n_distinct, length = counts.agg(F.count("*"), F.zeroifnull(F.sum("seen"))).first()
    return Lexicon(words, n_distinct - len(words)), length


def _count_ngrams(
    texts: DataFrame,
    length: int,
    lexicon: Lexicon,
    order: int,
    min_count: int,
    part: int,
) -> DataFrame:
    """Count one part of the highest-order n-grams, returning (n, keys..., seen, count).

    Rows with n = `order` are n-grams retained after pruning, and rows with n = `order` - 1 are the
    suffixes of all n-grams. Rows with n = 0 are partial counts of counts: `seen` n-grams occur
    `count` times. N-grams are serialized into blocks and bucketed by suffix, so one shuffle yields
    all three row types, and the many pruned n-grams are never materialized as rows.
    """
    buckets = _NUM_PARTS * max(
        1, math.ceil((length + texts.count()) / _NUM_PARTS / _NGRAMS_PER_BUCKET)
    )
    partition_fn = partial(_partition_ngrams, lexicon, order, buckets, part)
    blocks = map_each_batch(
        texts, partition_fn, "bucket long, size long, ngrams binary"
    )
    schema = ", ".join(f"{name} long" for name in _count_columns(order))
    count_fn = partial(_count_buckets, lexicon.size, order, min_count)
    return map_batches(
        blocks.repartition("bucket").sortWithinPartitions("bucket"), count_fn, schema
    )


def _partition_ngrams(
    lexicon: Lexicon, order: int, buckets: int, part: int, batch: pa.RecordBatch
) -> dict:
    def get_bucket_ids(ngrams: np.ndarray) -> np.ndarray:
        return assign_buckets(
            _codes(_suffixes(ngrams, order, lexicon.size), order - 1), buckets
        )

    grams, hashes, _ = lexicon.ngrams(batch["text"], order)
    ngrams = np.vstack([grams, hashes, np.ones_like(grams)])
    ngrams = _sum_by_ngram(
        ngrams.compress(get_bucket_ids(ngrams) % _NUM_PARTS == part, axis=1), order
    )
    bucket_ids = get_bucket_ids(ngrams)
    codec = pa.Codec("zstd")
    sort_indices = np.argsort(bucket_ids, kind="stable")
    bounds = arrays.run_bounds(bucket_ids[sort_indices])
    blocks = [
        ngrams.take(sort_indices[start:end], axis=1).tobytes()
        for start, end in pairwise(bounds)
    ]
    return {
        "bucket": bucket_ids[sort_indices[bounds[:-1]]].astype(np.int64),
        "size": pa.array(map(len, blocks), pa.int64()),
        "ngrams": pa.array(
            [codec.compress(block, asbytes=True) for block in blocks], pa.binary()
        ),
    }


def _count_buckets(
    base: int, order: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        n: int, keys: Iterable, seen: np.ndarray, count: np.ndarray
    ) -> pa.RecordBatch:
        padding = [np.zeros_like(seen)] * (order - n)
        columns = [np.full_like(seen, n), *keys, *padding, seen, count]
        return pa.record_batch(columns, _count_columns(order))

    blocks = (row for batch in batches for row in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        ngrams = _merge_bucket_ngrams(bucket_blocks, order)
        seen, count_bins = ngrams[-1], np.arange(1, 5)
        frequent = ngrams.compress(seen >= min_count, axis=1)
        suffixes = np.vstack([_suffixes(ngrams, order, base), seen, np.ones_like(seen)])
        suffixes = _sum_by_ngram(suffixes, order - 1)
        yield build_batch(order, frequent[:-1], frequent[-1], frequent[-1])
        yield build_batch(order - 1, suffixes[:-2], *suffixes[-2:])
        yield build_batch(
            0,
            [np.zeros_like(count_bins)],
            (seen == count_bins[:, None]).sum(axis=1),
            count_bins,
        )


def _merge_bucket_ngrams(blocks: Iterable[dict], order: int) -> np.ndarray:
    """Merge a bucket's n-gram counts incrementally, so frequent n-grams use no extra memory."""
    codec = pa.Codec("zstd")
    buffered = []
    n_pending = 0
    for block in blocks:
        data = np.frombuffer(codec.decompress(block["ngrams"], block["size"]), np.int64)
        buffered.append(data.reshape(order + 2, -1))
        n_pending += buffered[-1].shape[1]
        if n_pending > _NGRAMS_PER_BUCKET:
            buffered = [_sum_by_ngram(np.hstack(buffered), order)]
            n_pending = 0
    return _sum_by_ngram(np.hstack(buffered), order)


def _sum_by_ngram(ngrams: np.ndarray, n: int) -> np.ndarray:
    """Group by n-gram and sum. Each array column holds an n-gram's keys, then its values."""
    codes = _codes(ngrams, n)
    sort_indices = np.argsort(codes)
    group_starts = arrays.run_bounds(codes[sort_indices])[:-1]
    sums = np.add.reduceat(
        ngrams[n + 1 :].take(sort_indices, axis=1), group_starts, axis=1
    )
    return np.vstack([ngrams[: n + 1].take(sort_indices[group_starts], axis=1), sums])


def _codes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams[0] ^ combine_hashes(ngrams[1 : n + 1])


def _suffixes(ngrams: np.ndarray, n: int, base: int) -> np.ndarray:
    return np.vstack([ngrams[0] % base ** (n - 1), ngrams[1:n]])


def _count_columns(order: int) -> list[str]:
    return ["n", *_keys(order), "seen", "count"]


def _longest_ngrams(
    counts: DataFrame, order: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return retained n-grams as (keys..., mass) and all suffixes as (keys..., seen, count)."""
    histogram = dict(counts.filter("n = 0").groupBy("count").sum("seen").collect())
    mass = _mass(
        modified_discounts(*(histogram.get(k, 0) for k in (1, 2, 3, 4))), min_count
    )
    longest = counts.filter(F.col("n") == order).select(
        *_keys(order), mass.alias("mass")
    )
    return longest, counts.filter(F.col("n") == order - 1).select(
        *_keys(order - 1), "seen", "count"
    )


def _counts_of_counts(level: DataFrame) -> tuple[int, ...]:
    return level.agg(*(F.count_if(F.col("count") == k) for k in (1, 2, 3, 4))).first()


def _keys(n: int) -> list[str]:
    return ["gram", *hash_columns(n)]


def _context_keys(n: int, base: int) -> list[str]:
    """Return SQL expressions for the keys of an n-gram without its last word."""
    return [f"gram DIV {base}", *hash_columns(n)[1:]]


def _suffix_keys(n: int, base: int) -> list[str]:
    """Return SQL expressions for the keys of an n-gram without its first word."""
    return [f"gram % {base ** (n - 1)}", *hash_columns(n - 1)]


def _sum_by_keys(keys: list[str], rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(keys).agg(*sums)


def _levels(
    texts: DataFrame,
    counts: DataFrame,
    base: int,
    order: int,
    min_count: int,
    store: Store,
) -> dict[int, DataFrame]:
    """Return the retained n-grams of each order down to 0, as (keys..., mass, total, freed).

    The highest order uses raw counts, and lower orders use continuation counts (the number of
    distinct preceding words). `mass` is the discounted count. For an n-gram used as a context,
    `total` is the summed count of its extensions, and `freed` is the part removed by discounting.
    """
    longest, level = _longest_ngrams(counts, order, min_count)
    # Each occurrence of a suffix is also a context, unless it ends a text. The START context
    # occurs once per text.
    level = level.selectExpr("*", f"IF(gram % {base} = {END}, 0L, seen) AS total")
    start_context = texts.selectExpr(
        f"{START}L", *["0L"] * (order + 1), "count(*) AS total"
    )
    level = level.union(start_context.toDF(*level.columns).filter("total > 0"))
    level = level.withColumn("freed", F.col("total").cast("double"))
    levels = {order: longest.selectExpr("*", "0L AS total", "0D AS freed")}
    for n in range(order - 1, 0, -1):
        level = level.withColumn(
            "mass", _mass(modified_discounts(*_counts_of_counts(level)), min_count)
        )
        levels[n] = level.filter((F.col("mass") > 0) | (F.col("gram") == START))
        context_sql = ", ".join(
            [*_context_keys(n, base), "0L, 0L, count, count - mass"]
        )
        suffix_sql = ", ".join(
            [*_suffix_keys(n, base), "seen, least(seen, 1L), 0L, 0D"]
        )
        keys = _keys(n - 1)
        sum_columns = ["seen", "count", "total", "freed"]
        lower = level.selectExpr(f"stack(2, {context_sql}, {suffix_sql})").toDF(
            *keys, *sum_columns
        )
        level = store(_sum_by_keys(keys, lower))
    # For the longest contexts, `freed` is the total minus the mass of their retained extensions.
    retained_mass = longest.selectExpr(
        *_context_keys(order, base), "0L", "0L", "0L", "-mass", "0D"
    )
    levels[order - 1] = _sum_by_keys(
        _keys(order - 1), levels[order - 1].union(retained_mass)
    )
    return levels | {0: level}


def _mass(discounts: list[float], min_count: int) -> Column:
    count = F.col("count")
    discount = (
        F.when(count == 1, discounts[0])
        .when(count == 2, discounts[1])
        .otherwise(discounts[2])
    )
    return F.when(F.col("seen") >= max(min_count, 1), count - discount).otherwise(0.0)


def _build_unigram_level(
    root: DataFrame, words: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, DataFrame]:
    """Return the unigram weights by id, and the table of all words with `p` and `weight` added."""
    total_count, backoff_mass = root.select("total", "freed").first() or (1, 1.0)
    uniform_mass = backoff_mass / (lexicon.size - 1 + lexicon.other_words)
    weight = F.log1p(F.col("mass") / uniform_mass) + F.expr(
        "IF(total > 0, ln(freed / total), 0)"
    )
    words = words.withColumns(
        {"p": (F.col("mass") + uniform_mass) / total_count, "weight": weight}
    )
    common = words.filter(F.col("gram") != HASHED).select("gram", "weight").toArrow()
    weights = np.full(lexicon.size, math.log(uniform_mass / total_count))
    weights[START] = 0
    weights[common["gram"].to_numpy()] += common["weight"].to_numpy()
    return weights, words


def _interpolate_level(
    level: DataFrame, lower: DataFrame, n: int, base: int
) -> DataFrame:
    """Compute `p` and `weight` by joining each n-gram to its context and suffix one level down."""

    def alias_exprs(exprs: list[str], names: list[str]) -> list[str]:
        return [f"{expr} AS {name}" for expr, name in zip(exprs, names)]

    keys = _keys(n - 1)
    context, suffix = (
        [f"{prefix}_{key}" for key in keys] for prefix in ("context", "suffix")
    )
    contexts = lower.selectExpr(
        *alias_exprs(keys, context), "total AS among", "freed AS passed_down"
    )
    suffixes = lower.selectExpr(*alias_exprs(keys, suffix), "p AS lower_p")
    joined = (
        level.selectExpr(
            "*",
            *alias_exprs(_context_keys(n, base), context),
            *alias_exprs(_suffix_keys(n, base), suffix),
        )
        .join(contexts, context)
        .join(suffixes, suffix)
    )
    return joined.selectExpr(
        *_keys(n),
        "(mass + passed_down * lower_p) / among AS p",
        "total",
        "freed",
        "log1p(mass / (passed_down * lower_p)) + IF(total > 0, ln(freed / total), 0) AS weight",
    )


def _weight_rows(level: DataFrame, n: int, order: int) -> DataFrame:
    padding = [f"0L AS {name}" for name in hash_columns(order)[n:]]
    return level.selectExpr(
        f"{n} AS n", *_keys(n), *padding, "CAST(weight AS float) AS weight"
    )
