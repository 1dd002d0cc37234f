"""Pack pieces into as few fixed-length sequences as possible with a grouping genetic algorithm.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Genes are whole
bins: crossover injects well-filled bins from one packing into another, removes the bins that now
contain a duplicate piece, and reinserts the displaced pieces using best fit.

Pieces are hash-partitioned into shards of bounded size. Each shard is optimized with an island
model, where every island is a Spark group with its own population. Each epoch runs as one stage,
and the shuffle between epochs migrates each island's best packing to the next island in the ring.
The search uses only piece lengths and bin ids.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import deal
from stockflow.session import materialize, register_module_by_value

register_module_by_value(__name__)

_UNASSIGNED = -1
_POPULATION_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, used long, looseness double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters. Each shard wastes about half a sequence, so larger shards pack more tightly."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children_per_epoch: int = 12
    injected_bins: int = 4
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Pieces in a sequence are contiguous from offset 0, and their total length is at most ``capacity``.
    Every row, including duplicates, is assigned exactly once, and no shard uses more sequences than
    best-fit decreasing would. Pieces with null or zero length use no capacity, and a piece longer than
    ``capacity`` raises ``ValueError``. Empty input returns no rows. Other columns pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = F.greatest("length", F.lit(0)).alias("size")
    indexed_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            size,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    below_capacity = F.col("size") < capacity
    n_partial, max_length = indexed_df.agg(
        F.count_if(below_capacity), F.max("size")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of length {max_length} does not fit a sequence of {capacity}."
        )

    shard = F.pmod(
        F.xxhash64("row"), F.lit(max(1, math.ceil(n_partial / evolution.shard_pieces)))
    ).alias("shard")
    members = F.sort_array(
        F.collect_list(F.struct(F.col("size").cast("int").alias("size"), "row"))
    ).alias("members")
    shards_df = materialize(
        indexed_df.filter(below_capacity).groupBy(shard).agg(members)
    )

    best_packings_df = shards_df.join(
        _search_packings(shards_df, capacity, evolution), "shard"
    ).withColumn("rows", F.col("members.row"))
    sequence_ids = F.transform("bins", lambda first_piece: F.col("rows")[first_piece])
    assignments_df = best_packings_df.select(
        F.inline(F.arrays_zip("rows", sequence_ids)).alias("row", "sequence_id")
    )

    packed_df = indexed_df.join(assignments_df, "row", "left").withColumn(
        "sequence_id", F.coalesce("sequence_id", "row")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy("row")
    )
    return packed_df.select(
        "piece.*", "sequence_id", (cumulative_size - F.col("size")).alias("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into training sequences: ``sequence_id, length, offsets, doc_ids, ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
            token_ids.alias("ids"),
        )
    )


def _search_packings(
    shards_df: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the best packing found for each shard. Islands use seeded RNGs, so task retries are deterministic."""
    population_df = shards_df.select(
        "shard",
        F.explode(F.lit(list(range(evolution.islands)))).alias("island"),
        F.col("members.size").alias("lengths"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(evolution.epochs):
        population_df = _run_epoch(population_df, capacity, evolution, epoch)
    return population_df.groupBy("shard").agg(
        F.min(F.struct("used", "looseness", "bins"))["bins"].alias("bins")
    )


def _run_epoch(
    population_df: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            evolution,
            np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
        )
        population = [bins.values.to_numpy() for bins in group["bins"].drop_null()]
        survivors = island.evolve(population or island.founders())

        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % evolution.islands
        ]
        bin_counts, load_costs = zip(*map(island.cost, packings))
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array([lengths] * len(packings), pa.list_(pa.int32())),
                "bins": pa.array(packings, pa.list_(pa.int32())),
                "used": bin_counts,
                "looseness": load_costs,
            }
        )

    return (
        deal(population_df, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, _POPULATION_SCHEMA)
    )


@dataclass
class Island:
    """Genetic search over one population. A packing maps each piece to a bin id, the index of that bin's first piece."""

    lengths: np.ndarray
    capacity: int
    evolution: EvolutionConfig
    random: np.random.Generator

    def founders(self) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and variants with slightly perturbed orderings."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        noise = [
            1,
            *self.random.uniform(
                0.8, 1.2, (self.evolution.population - 1, len(empty_packing))
            ),
        ]
        return [
            self._best_fit(
                empty_packing.copy(), np.argsort(-self.lengths * factor, kind="stable")
            )
            for factor in noise
        ]

    def evolve(self, population: list[np.ndarray]) -> list[np.ndarray]:
        """Run one epoch and return the fittest packings, best first. Stop early at the bin count's lower bound."""
        min_bins = math.ceil(self.lengths.sum() / self.capacity)
        costs = {packing.tobytes(): self.cost(packing) for packing in population}
        for _ in range(self.evolution.children_per_epoch):
            ranked = self._fittest(costs)
            receiver = ranked[self.random.integers(len(ranked), size=2).min()]
            child = self.mutate(
                self.crossover(receiver, ranked[self.random.integers(len(ranked))])
            )
            costs[child.tobytes()] = self.cost(child)
            if min(costs.values())[0] <= min_bins:
                break
        return self._fittest(costs)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and a tie-breaker favouring uneven loads, as nearly empty bins are easier to eliminate."""
        loads = self._fills(packing)
        return int(np.count_nonzero(loads)), -float(np.square(loads).sum())

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject donor bins into a copy of the receiver, favouring those fuller than their pieces' current bins."""
        gains = self._fills(donor)[donor] - self._fills(receiver)[receiver]
        bin_scores = np.bincount(
            donor, gains + self.random.random(len(donor))
        ) * self.random.random(donor.max() + 1)
        injected_mask = np.isin(
            donor, np.argsort(-bin_scores)[: self.evolution.injected_bins]
        )
        child = np.where(
            np.isin(receiver, receiver[injected_mask]), _UNASSIGNED, receiver
        )
        child[injected_mask] = donor[injected_mask]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy with a few random bins removed and their pieces repacked, favouring emptier bins."""
        bins = np.flatnonzero(packing == np.arange(len(packing)))
        removal_scores = (
            self.capacity + 1 - self._fills(packing)[bins]
        ) / self.random.exponential(size=len(bins))
        removed_bins = bins[np.argsort(-removal_scores)[: self.evolution.injected_bins]]
        return self._repair(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing)
        )

    def _fittest(self, costs: dict[bytes, tuple[int, float]]) -> list[np.ndarray]:
        ranked = sorted(costs, key=lambda genome: (costs[genome], genome))
        return [
            np.frombuffer(genome, np.int32)
            for genome in ranked[: self.evolution.population]
        ]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths, len(packing) + 1)[1:].astype(
            np.int64
        )

    def _longest_loose_first(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned pieces with shorter packed ones where they fit, then assign the rest using best fit."""
        free_space = self.capacity - self._fills(packing)
        slot_pieces = np.flatnonzero(
            (packing != _UNASSIGNED) & (free_space[packing] > 0)
        )
        slot_bins = packing[slot_pieces]
        slot_lengths = self.lengths[slot_pieces]
        for piece in self._longest_loose_first(packing) if len(slot_pieces) else ():
            gains = self.lengths[piece] - slot_lengths
            gains[gains > free_space[slot_bins]] = 0
            if gains[slot := gains.argmax()] > 0:
                free_space[slot_bins[slot]] -= gains[slot]
                packing[slot_pieces[slot]], packing[piece] = (
                    _UNASSIGNED,
                    slot_bins[slot],
                )
                slot_pieces[slot], slot_lengths[slot] = piece, self.lengths[piece]
        return self._best_fit(packing, self._longest_loose_first(packing))

    def _best_fit(self, packing: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Assign each piece in ``order`` to the fullest bin it fits in, opening a new bin if needed."""
        loads = self._fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        for piece, length in zip(order.tolist(), self.lengths[order].tolist()):
            index = bisect_left(free_list, (length, 0))
            free_space, bin_id = (
                free_list.pop(index)
                if index < len(free_list)
                else (self.capacity, len(packing) + piece)
            )
            packing[piece] = bin_id
            insort(free_list, (free_space - length, bin_id))
        _, first_pieces, bins = np.unique(
            packing, return_index=True, return_inverse=True
        )
        return first_pieces[bins].astype(np.int32)
