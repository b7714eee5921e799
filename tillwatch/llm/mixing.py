"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into a stream, which is repeated until it reaches its target
and split into fixed-size blocks. Slot ``i`` of the mix maps to ``i`` times the golden ratio,
modulo 1, and is assigned to the source whose segment of the unit interval contains that point. A
source's ``r``-th slot gets its ``r``-th block. Any contiguous range of slots therefore matches the
target proportions to within a few blocks.

The mix is deterministic, uses only DataFrame functions, and never needs a whole source in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.relational import rows_per_range, add_exclusive_prefix_sum, uniform
from tillwatch.workspace import materialize_to_parquet

# The sources table is ranked in a single task and broadcast, so its size is capped.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Fractional part of the golden ratio, precise enough to keep a trillion points evenly spread.
_GOLDEN_RATIO_STEP = Decimal("0.618033988749894848204587")
_SLOT_TYPE = "decimal(13, 0)"

# Every gap between golden-ratio points is less than twice the mean gap, so this many slots per
# block guarantees each source enough slots for all its blocks.
_SLOTS_PER_BLOCK = 2

# Maps a source's name and its zero-based index in name order to its weight.
Weights = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus size, up to ``max_epochs`` per source."""

    total_share: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2_048
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.total_share, self.max_epochs, self.block_words) <= 0:
            raise ValueError("total_share, max_epochs and block_words must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The per-source targets and block assignments of a mix.

    ``documents``  ``(row, doc_id, size, stream)``, where ``row`` is unique even for duplicate rows
    ``sources``    ``(source, stream, source_size, target, ...)``
    ``pieces``     ``(slot, position, stream, row, doc_id, epoch, first_word, words)``: a block is
                   one slot's pieces ordered by ``position``. Only a source's last block may be
                   partial.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and its words used (``taken``)."""
        usage_by_row = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(usage_by_row, "row", "left")
            .join(F.broadcast(self.sources), "stream")
            .withColumn("taken", F.zeroifnull("taken"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return ``(slot, position, doc_id, source, epoch, taken, text)`` per document occurrence.

        Sort by ``slot`` and ``position`` to read them in mix order. If a source reaches its target
        mid-document, the text is truncated after the last word used, with whitespace preserved.
        """
        occurrences = self.pieces.groupBy("row", "epoch").agg(
            F.min_by("slot", "first_word").alias("slot"),
            F.min_by("position", "first_word").alias("position"),
            F.sum("words").alias("taken"),
        )
        texts = docs.select(_row_key().alias("identity"), "source", "text")
        words = F.split("text", _WORD_END_PATTERN)
        truncated_text = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
        return (
            occurrences.join(self.documents, "row")
            .join(texts.dropDuplicates(["identity"]), "identity")
            .withColumn(
                "text",
                F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
                    F.col("text")
                ),
            )
            .select("slot", "position", "doc_id", "source", "epoch", "taken", "text")
        )


def repeating_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    float_weights = [float(weight) for weight in weights]
    return lambda source, index: F.lit(float_weights)[index % len(float_weights)]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    map_args = [
        item for name, weight in weights.items() for item in (name, float(weight))
    ]
    return lambda source, index: F.coalesce(
        F.create_map(*map(F.lit, map_args))[source], F.lit(default_weight)
    )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("long")


def mix_sources(
    docs: DataFrame, weight_fn: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` that meets each source's target, rounded to a word.

    Null is treated as its own source. Null and empty texts have size 0 and are never used, nor are
    sources with weight 0. A long text spans several blocks. Rows with null or duplicate ids count as
    separate documents, and other columns are ignored. Empty input produces an empty mix.
    """
    doc_sizes = materialize_to_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _row_key().alias("identity"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
        )
    )
    sources = materialize_to_parquet(
        _allocate_source_targets(doc_sizes, weight_fn, settings)
    )
    totals = sources.agg(
        F.count("*"), F.sum("blocks"), F.sum(F.expr("documents * epochs"))
    )
    num_sources, num_blocks, num_occurrences = (total or 0 for total in totals.first())
    stream_lookup = F.broadcast(sources.select(F.col("source").alias("name"), "stream"))
    documents = doc_sizes.join(stream_lookup, F.expr("source <=> name")).drop(
        "source", "name"
    )
    pieces = _split_into_blocks(documents, sources, num_occurrences, settings).join(
        _schedule_blocks(sources, num_sources, num_blocks), ["stream", "block"]
    )
    return MixPlan(documents, sources, pieces.drop("block"))


def _row_key() -> Column:
    """Build a deterministic key from the source, text and id, shared only by duplicate rows."""
    content_hash = F.hex(F.xxhash64("source", F.isnull("source"), "text"))
    return F.concat_ws(":", content_hash, F.col("doc_id").cast("string"))


def _allocate_source_targets(
    doc_sizes: DataFrame, weight_fn: Weights, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"Cannot mix more than {MAX_SOURCES} sources")
    size = F.col("source_size")
    weight = F.col("weight")
    words = F.col("words")
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    capacity = F.when(weight > 0, size * settings.max_epochs).otherwise(0.0)
    # Water-filling: sources saturate in order of capacity per unit weight. Each row assumes earlier
    # sources are saturated and the rest share the remaining budget. The highest resulting level
    # (words per unit weight) is the solution.
    saturation_level = F.try_divide(capacity, weight)
    allocated = (
        F.sum(capacity).over(Window.orderBy(saturation_level, "stream")) - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(saturation_level.desc(), F.desc("stream"))
    )
    budget = F.sum(size).over(Window.partitionBy()) * settings.total_share
    return (
        sources.withColumn("stream", F.row_number().over(name_window) - 1)
        .withColumn(
            "weight",
            F.greatest(weight_fn(F.col("source"), F.col("stream")), F.lit(0.0)),
        )
        .withColumn(
            "level", F.zeroifnull(F.try_divide(budget - allocated, remaining_weight))
        )
        .withColumn(
            "target",
            F.least(capacity, weight * F.max("level").over(Window.partitionBy())),
        )
        .withColumn("words", F.least(F.round("target"), F.floor(capacity)).cast("long"))
        .withColumn(
            "epochs", F.zeroifnull(F.ceil(F.try_divide(words, size))).cast("int")
        )
        .withColumn("blocks", F.ceil(words / settings.block_words))
        .withColumn(
            "blocks_before", F.sum("blocks").over(name_window) - F.col("blocks")
        )
        .drop("level")
    )


def _schedule_blocks(
    sources: DataFrame, num_sources: int, num_blocks: int
) -> DataFrame:
    """Return ``(slot, stream, block)`` assignments, omitting slots whose source has no blocks left."""
    spark = sources.sparkSession
    num_slots = _SLOTS_PER_BLOCK * num_blocks
    point = F.col("slot").cast(_SLOT_TYPE) * F.lit(_GOLDEN_RATIO_STEP) % 1
    scaled_point = F.floor(
        point.cast("decimal(24, 24)") * F.lit(num_blocks).cast(_SLOT_TYPE)
    ).cast("long")
    points = spark.range(num_slots).toDF("slot").withColumn("ticket", scaled_point)

    # Binning, with about one bin per source, turns the point-in-interval join into an equi-join.
    bin_width = num_blocks // max(num_sources, 1) + 1
    first_block = F.col("blocks_before")
    last_block = F.expr("blocks_before + blocks - 1")
    bins = F.sequence(
        _integer_divide(first_block, bin_width), _integer_divide(last_block, bin_width)
    )
    source_bins = sources.filter(F.col("blocks") > 0).withColumn(
        "cell", F.explode(bins)
    )
    num_ranges = F.ceil(
        _SLOTS_PER_BLOCK * F.col("blocks") / rows_per_range(spark, num_slots)
    )
    assigned_slots = (
        points.withColumn("cell", _integer_divide(F.col("ticket"), bin_width))
        .join(F.broadcast(source_bins), "cell")
        .filter(F.col("ticket").between(first_block, last_block))
        .select(
            "slot",
            "stream",
            "blocks",
            F.floor(F.col("slot") / num_slots * num_ranges).alias("range"),
        )
    )
    ranked_slots = add_exclusive_prefix_sum(
        assigned_slots, "stream", ["slot"], F.lit(1), "block"
    )
    return ranked_slots.filter(F.col("block") < F.col("blocks")).drop("blocks")


def _split_into_blocks(
    documents: DataFrame,
    sources: DataFrame,
    num_occurrences: int,
    settings: MixSettings,
) -> DataFrame:
    """Reshuffle each source's documents for every epoch and split its stream at block boundaries."""
    num_ranges = F.ceil(
        F.col("documents") / rows_per_range(documents.sparkSession, num_occurrences)
    )
    shuffled = (
        documents.filter(F.col("size") > 0)
        .join(F.broadcast(sources.filter(F.col("epochs") > 0)), "stream")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs")))
        .withColumn("draw", uniform(F.lit(settings.seed), "epoch", "identity"))
        .withColumn(
            "range", F.col("epoch") * num_ranges + F.floor(F.col("draw") * num_ranges)
        )
        .select("stream", "range", "draw", "row", "doc_id", "size", "epoch", "words")
    )
    with_offsets = add_exclusive_prefix_sum(
        shuffled, "stream", ["draw", "doc_id", "row"], F.col("size"), "start"
    )
    start = F.col("start")
    stop = F.least(F.col("start") + F.col("size"), F.col("words"))
    block_size = settings.block_words
    block_start = F.col("block") * block_size
    piece_start = F.greatest(start, block_start)
    return (
        with_offsets.filter(start < stop)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _integer_divide(start, block_size),
                    _integer_divide(stop - 1, block_size),
                )
            ),
        )
        .select(
            *["stream", "block", "row", "doc_id", "epoch"],
            (piece_start - block_start).alias("position"),
            (piece_start - start).alias("first_word"),
            (F.least(stop, block_start + block_size) - piece_start).alias("words"),
        )
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
