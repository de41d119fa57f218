"""Bin packing of document pieces into as few training sequences as possible."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.batches import create_small_dataframe
from stockloom.llm.configurations import PackingPattern, plan_sequences
from stockloom.llm.keys import rank_by_random_value, uniform
from stockloom.sources.scratch import materialize_as_parquet

_PLACEMENTS_SCHEMA = (
    "held long, first_rank long, end_rank long, each long, first_sequence long, at long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Each piece must have a ``length`` from 1 to ``capacity``. Only the length histogram is collected
    to the driver for planning. The plan allocates slots to each length, and pieces fill them in a
    pseudorandom order derived from ``keys`` and ``seed``. The sizes of the histogram and the plan
    are bounded by the capacity, not by the corpus size.

    Pieces with duplicate or null keys each get their own slot. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Empty input produces no sequences.
    """
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    histogram = dict(pieces.groupBy(length).count().take(capacity + 1))
    placements = _iter_placements(plan_sequences(histogram, capacity))
    placements = F.broadcast(
        create_small_dataframe(pieces.sparkSession, placements, _PLACEMENTS_SCHEMA)
    )

    ranked = rank_by_random_value(
        pieces.select(
            length.alias("group"),
            uniform(seed, *keys).alias("draw"),
            F.struct("*").alias("row"),
        ),
        F.xxhash64("row"),
    )
    assigned = ranked.join(
        placements, F.expr("group = held AND rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "at + (rank - first_rank) % each * held AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and the piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_placements(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each run of equal lengths in a pattern, yield its range of piece ranks and position."""
    next_rank, sequence_id = Counter(), 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, run in groupby(lengths):
            n_slots = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + n_slots * n_sequences, n_slots, sequence_id, offset
            next_rank[length] += n_slots * n_sequences
            offset += n_slots * length
        sequence_id += n_sequences
