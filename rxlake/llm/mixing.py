"""Temperature-based source mixing within a token budget. All per-row processing uses built-in Spark functions."""

from collections.abc import Callable, Mapping
from math import ceil, fsum, log, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rxlake.llm.batches import join_lookup, flatten_struct, temp_column_name
from rxlake.llm.words import WORD_PATTERN
from rxlake.operators.lookup import Lookup
from rxlake.sources.scratch import materialize, releases_scratch

# Each pass of the quota cutoff search covers up to 2**_BITS_PER_SEARCH block ranges per source.
_BITS_PER_SEARCH = 16
# The product of two block indices must fit in a 64-bit integer.
_MAX_BLOCK_BITS = 31


@releases_scratch
def mix_sources(
    docs: DataFrame,
    *,
    passes: float = 1.25,
    budget_tokens: int | None = None,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    block_tokens: int = 2**14,
    seed: int = 0,
    tokens: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample a training mix in which each document appears zero or more times, according to its source's weight.

    The budget is `budget_tokens` if set, otherwise `passes` times the corpus size. `tokens` gives each row's token
    count and defaults to its word count. A source's weight is its share of tokens raised to an exponent between 0
    and 1, then normalised; see `choose_exponent`.

    Each source is hashed into up to two billion blocks of about `block_tokens` tokens. The blocks are permuted for
    each epoch and consumed in that order until the source's quota is reached. The last block is split at a document
    boundary, so the quota is met to within half a document, and the sample counts of a source's documents differ by
    at most one. Each row computes its own block positions and only needs to look up its source's cutoff. The lookup
    therefore has one row per source regardless of corpus size, and only counts are shuffled unless there are very
    many sources.

    Adds `n_tokens`, `epoch` (zero-based), `position` (0 to 1; sorting by it interleaves the sources by weight),
    `source_weight` and `exponent`. The result depends only on the rows and the `seed`, not on partitioning.

    Null is treated as a separate source. Null and empty texts have zero tokens and are sampled with their block;
    sources with zero tokens are excluded. Rows with the same id and text, including nulls, are sampled together.
    Long texts are never truncated. Empty input gives empty output.
    """
    source = coalesce(concat(lit("="), col(source_column).cast("string")), lit("null"))
    doc_hash = xxhash64(lit(seed), id_column, text_column)
    tokens = regexp_count(text_column, lit(WORD_PATTERN)) if tokens is None else tokens
    tokens = greatest(tokens.cast("long"), lit(0))
    token_counts = materialize(
        docs.select(
            source.alias("source"), doc_hash.alias("draw"), tokens.alias("tokens")
        )
    )
    sources = materialize(
        token_counts.groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .filter(col("size") > 0)
    )

    # Safe to collect: n tokens in total allow fewer than sqrt(2n) distinct sizes, however many sources there are.
    size_counts = dict(sources.groupBy("size").count().collect())
    budget = (
        passes * sum(size * n for size, n in size_counts.items())
        if budget_tokens is None
        else budget_tokens
    )
    exponent = choose_exponent(size_counts, budget, target_entropy, max_epochs)
    weight = F.pow("size", exponent) / fsum(
        n * size**exponent for size, n in size_counts.items()
    )
    required_bits = max(ceil(log2(max(size_counts, default=1) / block_tokens)), 1)
    if required_bits > _MAX_BLOCK_BITS:
        raise ValueError(
            f"a source of {max(size_counts)} tokens needs larger blocks than {block_tokens} tokens"
        )
    block_bits = greatest(F.round(F.log2(col("size") / block_tokens)), lit(0))
    sources = sources.withColumns(
        {
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
            "blocks": F.pow(2, block_bits).cast("long"),
        }
    )

    doc_col, cutoff_col, epoch_col = (temp_column_name() for _ in range(3))
    doc, cutoff = col(doc_col), col(cutoff_col)
    df = docs.withColumn(
        doc_col,
        struct(source.alias("source"), doc_hash.alias("draw"), tokens.alias("tokens")),
    )
    df = join_lookup(
        df,
        _find_quota_cutoffs(token_counts, sources, required_bits, seed),
        cutoff_col,
        common_keys=True,
        source=source,
    )
    df = df.withColumn(epoch_col, explode(sequence(lit(0), cutoff.last_epoch)))
    block_pos = _block_position(
        doc.source, doc.draw, col(epoch_col), cutoff.blocks, seed
    )
    sampled = df.filter(
        (block_pos < cutoff.last_turn)
        | ((block_pos == cutoff.last_turn) & (doc.draw <= cutoff.last_draw))
    )
    result = struct(
        doc.tokens.alias("n_tokens"),
        col(epoch_col).alias("epoch"),
        ((block_pos + least(block_pos + 1, cutoff.turns)) / 2 / cutoff.turns).alias(
            "position"
        ),
        cutoff.weight.alias("source_weight"),
        lit(exponent).alias("exponent"),
    )
    return flatten_struct(
        sampled.withColumn(doc_col, result).drop(cutoff_col, epoch_col), doc_col
    )


def choose_exponent(
    size_counts: Mapping[int, int],
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Find the sampling exponent by bisection. `size_counts` maps a token count to the number of sources of that size.

    Picks the largest exponent (the closest to proportional sampling) whose weights have at least `target_entropy`
    times the entropy of uniform weights. If that would repeat the smallest source more than `max_epochs` times, the
    exponent is increased until it does not. Raises ValueError if even proportional sampling cannot meet the budget
    within `max_epochs`.
    """
    if not size_counts:
        return 1.0
    if not 0 <= budget <= max_epochs * sum(size * n for size, n in size_counts.items()):
        raise ValueError(
            f"a budget of {budget:.0f} tokens cannot be met in {max_epochs:g} epochs"
        )

    def compute_weights(exponent: float) -> dict[int, float]:
        total = fsum(n * size**exponent for size, n in size_counts.items())
        return {size: size**exponent / total for size in size_counts}

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -fsum(
            size_counts[size] * weight * log(weight)
            for size, weight in compute_weights(exponent).items()
        )
        return entropy >= target_entropy * log(sum(size_counts.values()))

    def within_epoch_limit(exponent: float) -> bool:
        return compute_weights(exponent)[min(size_counts)] * budget <= max_epochs * min(
            size_counts
        )

    return max(
        _bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        _bisect(within_epoch_limit, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to `wanted` that satisfies `predicate`, which is assumed to be true at `safe`."""
    if predicate(wanted):
        return wanted
    while abs(wanted - safe) > 1e-12:
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _block_position(
    source: Column, doc_hash: Column, epoch: Column, blocks: Column, seed: int
) -> Column:
    """Return the position of a document's block in `epoch`, in blocks from the start of the source's first epoch.

    The block count is a power of two, so any odd stride with any offset gives a permutation.
    """
    stride, offset = (
        pmod(xxhash64(lit(seed), source, epoch, lit(salt)), blocks) for salt in range(2)
    )
    return (
        epoch * blocks
        + (pmod(doc_hash, blocks) * stride.bitwiseOR(1) + offset) % blocks
    )


def _find_quota_cutoffs(
    token_counts: DataFrame, sources: DataFrame, block_bits: int, seed: int
) -> DataFrame:
    """Find the epoch, block position and document hash at which each source reaches its quota.

    These are returned as `last_epoch`, `last_turn` and `last_draw` (null if no document in the last block fits).
    `turns` is the number of blocks consumed, counting the last one as a fraction. The search narrows from block ranges
    to single blocks and then to documents, so that no task has to sort all the blocks of a source.
    """
    last_epoch = floor((col("quota") - 1) / col("size")).cast("int")
    sources = sources.filter(col("quota") > 0).withColumn("last_epoch", last_epoch)
    joined = Lookup.measure(sources, ["source"]).attach(token_counts, "inner")
    joined = joined.withColumn(
        "last_turn",
        _block_position(*map(col, ("source", "draw", "last_epoch", "blocks")), seed),
    )
    candidates = joined.withColumn(
        "room", col("quota") - col("last_epoch") * col("size")
    )
    for shift in reversed(range(0, block_bits, _BITS_PER_SEARCH)):
        candidates = candidates.withColumn("run", shiftright("last_turn", shift))
        block_ranges = candidates.groupBy("source", "run", "room").agg(
            F.sum("tokens").alias("length")
        )
        tokens_before = F.sum("length").over(
            Window.partitionBy("source").orderBy("run")
        ) - col("length")
        within_quota = block_ranges.withColumn(
            "room", col("room") - tokens_before
        ).filter(col("room") >= 0)
        cutoffs = within_quota.groupBy("source").agg(
            F.max(struct("run", "room", "length")).alias("cut")
        )
        cutoff_lookup = Lookup.measure(
            cutoffs.select("source", "cut.*"), ["source", "run"]
        )
        candidates = cutoff_lookup.attach(candidates.drop("room", "length"), "inner")

    last_block_fraction = when(
        col("room") < col("length"), col("room") / col("length")
    ).otherwise(1)
    candidates = candidates.withColumn("turns", col("last_turn") + last_block_fraction)
    cutoff_cols = ("source", "weight", "blocks", "last_epoch", "last_turn", "turns")
    documents = candidates.groupBy(*cutoff_cols, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    midpoint = (
        F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
        - col("tokens") / 2
    )
    flagged = documents.withColumn("fits", midpoint <= col("room"))
    return flagged.groupBy(*cutoff_cols).agg(
        F.max(when(col("fits"), col("draw"))).alias("last_draw")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row for each time a document is sampled."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(docs)
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "source_weight", "exponent"
    )
