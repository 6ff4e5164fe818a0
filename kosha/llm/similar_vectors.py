"""All pairs of embeddings within a cosine, as an exact range join over pivots.

Vectors are scaled to length one, where a cosine is a distance. Each belongs to the
cell of its nearest pivot. By the triangle inequality a vector can only be near a
member of another cell if it is not much farther from that cell's pivot than
from its own, nor farther than the cell's radius and the range together; only with
such cells it is compared.

Vectors within half the range of their pivot are all within the range of each
other. They form a cell of their own, the core, whose members need no comparison
among themselves, so a huge group of near copies costs no more than its size.
Cells are stored as blocks of a bounded number of vectors. Tasks read the pairs of
blocks they compare from there, so no vector is copied or shuffled once per cell. No pair
leaves a task: it returns how many links each vector has, and enough links to connect what
it found connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.operators.graphs import connected_components
from kosha.sources.sinks import materialize

MEMBERS = 4096
MOST_PIVOTS = 256
_SLACK = 1e-7


@dataclass(frozen=True)
class Cell:
    size: int
    radius: float
    first: object


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)


def _unit_vectors(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors of length one, shorter ones filled up with zeros; those without a direction are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, values in enumerate(batch.column(1).to_pylist()):
                v = np.zeros(width)
                v[:len(values or ())] = np.array(values or (), dtype=float)
                top = np.abs(v).max(initial=0.0)
                if 0 < top < np.inf:
                    v /= top
                    rows.append(row)
                    out.append((v / np.sqrt(v @ v)).astype("<f8").tobytes())
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(out, pa.binary())],
                                  names=["id", "unit"])
    return run


def _distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (units @ pivots.T)))


def _settle(pivots: np.ndarray, reach: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's cell, twice its pivot's number or one more outside the core, and its distance from the pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column(1)), pivots)
                near = away.argmin(axis=1)
                low = away[np.arange(len(near)), near]
                cell = 2 * near + (low > reach / 2 - _SLACK)
                yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(low)],
                                      names=["id", "unit", "cell", "away"])
    return run


def _may_link(units: np.ndarray, away: np.ndarray, pivots: np.ndarray, radius: np.ndarray, reach: float) -> np.ndarray:
    """For each vector and each cell, given by pivot and radius, whether the vector may have links in it."""
    to = _distances(units, pivots)
    return (to <= radius + reach + _SLACK) & (to <= away[:, None] + 2 * reach + _SLACK)


def _pack(pivots: np.ndarray, cells: dict[int, Cell], reach: float, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of up to ``most`` vectors of one cell, with the cells they may have links in. Rows arrive ordered by cell."""
    numbers = np.array(sorted(cells))
    radius = np.array([cells[c].radius for c in numbers])

    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        units, away = _matrix(table.column(1)), table.column(3).to_numpy()
        reached = np.zeros(len(numbers), bool)
        for at in range(0, len(units), 1000):
            reached |= _may_link(units[at:at + 1000], away[at:at + 1000], pivots[numbers // 2], radius, reach).any(axis=0)
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        return pa.record_batch([pa.array([table.column(2)[0].as_py()], pa.int32()), whole(table.column(0)), whole(table.column(3)),
                                pa.array([units.tobytes()], pa.binary()), whole(pa.array(numbers[reached], pa.int32()))],
                               names=["cell", "ids", "away", "units", "reached"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, cell = [], 0, None
        for batch in batches:
            own = batch.column(2).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for start, stop in zip(cuts, cuts[1:]):
                while start < stop:
                    if held and (size == most or own[start] != cell):
                        yield block(held)
                        held, size = [], 0
                    taken = min(stop - start, most - size)
                    held.append(batch.slice(start, taken))
                    cell, size, start = own[start], size + taken, start + taken
        if held:
            yield block(held)
    return run


class _Block:
    """The vectors of one block, and what is known of their links so far."""

    def __init__(self, number: int, cell: int, ids: pa.Array, units: np.ndarray, least: float):
        self.number, self.cell, self.ids, self.units, self.least = number, cell, ids, units, least
        self.narrow = units.astype(np.float32)
        self.links = np.zeros(len(ids), dtype=np.int64)
        self.group = np.arange(len(ids))

    def meet(self, units: np.ndarray, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``units`` its number of links in the block and the place of its first; ``own`` is where they stand in it."""
        near = self.narrow @ units.astype(np.float32).T
        linked = near >= self.least - 1e-5
        first = np.full(len(units), -1)
        if linked.any():
            # Single precision decides all but the closest calls.
            for i, j in np.argwhere(linked & (near < self.least + 1e-5)):
                linked[i, j] = self.units[i] @ units[j] >= self.least
            if own is not None:
                linked[own + np.arange(len(units)), np.arange(len(units))] = False
            self.links += linked.sum(axis=1)
            for j in np.flatnonzero(linked.any(axis=0)).tolist():
                met = np.flatnonzero(linked[:, j])
                groups = np.unique(self.group[met])
                if len(groups) > 1:
                    self.group[np.isin(self.group, groups)] = groups[0]
                first[j] = met[0]
        return linked.sum(axis=0), first

    def found(self) -> pa.RecordBatch:
        chained = self.group != np.arange(len(self.group))
        return _found(self.number, self.ids, self.links, self.ids.take(pa.array(self.group)), chained)


def _found(number: int, ids: pa.Array, links: np.ndarray, other: pa.Array, joined: np.ndarray, all_rows: bool = False) -> pa.RecordBatch:
    """Vectors of a block with links among those compared, and one vector each is connected with."""
    rows = np.arange(len(ids)) if all_rows else np.flatnonzero((links > 0) | joined)
    at = pa.array(rows)
    return pa.record_batch([pa.array(np.full(len(rows), number), pa.int64()), at.cast(pa.int32()), ids.take(at), pa.array(links[rows], pa.int64()),
                            pc.if_else(pa.array(joined[rows]), other.take(at), pa.scalar(None, ids.type))],
                           names=["block", "place", "id", "links", "other"])


def _compare(pivots: np.ndarray, cells: dict[int, Cell], reach: float, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each pair of blocks. A block paired with itself reports all its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = None
        for batch in batches:
            block, cell, ids, units, other, other_ids, away, other_units = batch.columns
            for row in range(batch.num_rows):
                number, visitor = block[row].as_py(), other[row].as_py()
                if here is None or here.number != number:
                    if here:
                        yield here.found()
                    members = ids[row].values
                    here = _Block(number, cell[row].as_py(), members, np.frombuffer(units[row].as_buffer(), "<f8").reshape(len(members), -1), least)
                own = cells[here.cell]
                if number == visitor and here.cell % 2 == 0:
                    # All of a core are linked with each other.
                    first = pa.array([own.first], here.ids.type).take(pa.array(np.zeros(len(here.ids), int)))
                    yield _found(number, here.ids, np.full(len(here.ids), own.size - 1), first, np.ones(len(here.ids), bool), True)
                    continue
                guests = other_ids[row].values
                vectors = np.frombuffer(other_units[row].as_buffer(), "<f8").reshape(len(guests), -1)
                sent = np.flatnonzero(_may_link(vectors, away[row].values.to_numpy(), pivots[[here.cell // 2]], np.array([own.radius]), reach)[:, 0])
                if number == visitor:
                    sent = np.arange(len(guests))
                links, first = np.zeros(len(guests), np.int64), np.full(len(guests), -1)
                for at in range(0, len(sent), 2048):
                    some = sent[at:at + 2048]
                    links[some], first[some] = here.meet(vectors[some], at if number == visitor else None)
                if number == visitor:
                    links[:] = 0  # counted as members
                yield _found(visitor, guests, links, here.ids.take(pa.array(np.maximum(first, 0))), first >= 0, number == visitor)
        if here:
            yield here.found()
    return run


def similar_vector_components(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                              vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Rows link when their cosine, in double precision, is at least ``cosine`` (over 0). ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable by links and ``kept`` marks the row that has it. Vectors that are
    null, zero or hold null or non-finite numbers link with nothing. Shorter vectors count as filled up with zeros. Rows that
    repeat an id come back once each and share the most links of any; rows with a null id come back without links. Other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    kind = rows.schema["id"].dataType.simpleString()
    sound = rows.filter("id is not null and v is not null and not exists(v, x -> x is null or isnan(x))")
    width = sound.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    units = materialize(sound.mapInArrow(_unit_vectors(width), f"id {kind}, unit binary"), "unit-vectors")
    everyone = rows.select("id")
    n = units.count()
    if not n:
        return everyone.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    reach = float(np.sqrt(2 - 2 * cosine))
    chosen = units.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, 1 + n // MEMBERS)).collect()
    pivots = np.array([np.frombuffer(r.unit, dtype="<f8") for r in chosen])
    settled = materialize(units.mapInArrow(_settle(pivots, reach), f"id {kind}, unit binary, cell int, away double"), "vector-cells")
    sizes = settled.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius"), F.min("id").alias("first"))
    cells = {r.cell: Cell(r.size, r.radius, r.first) for r in sizes.collect()}  # two for each pivot at most

    packed = settled.repartitionByRange(1 + n // MEMBERS, "cell", "id").sortWithinPartitions("cell").mapInArrow(
        _pack(pivots, cells, reach, MEMBERS), f"cell int, ids array<{kind}>, away array<double>, units binary, reached array<int>")
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    left, right = blocks.drop("away"), blocks.withColumnsRenamed({c: f"other_{c}" for c in blocks.columns})
    # Each pair of blocks meets once; a hash says which of the two stays, so that tasks get alike shares.
    turn = F.xxhash64(F.least("block", "other_block"), F.greatest("block", "other_block")) % 2 == 0
    apart = ((F.col("cell") != F.col("other_cell")) | (F.col("cell") % 2 == 1)) & F.array_contains("reached", F.col("other_cell")) & \
        F.array_contains("other_reached", F.col("cell"))
    pairs = left.hint("shuffle_replicate_nl").join(right, (F.col("block") == F.col("other_block")) | (
        (F.col("block") != F.col("other_block")) & ((F.col("block") < F.col("other_block")) == turn) & apart))
    found = materialize(pairs.select("block", "cell", "ids", "units", "other_block", "other_ids", "other_away", "other_units").mapInArrow(
        _compare(pivots, cells, reach, cosine), f"block long, place int, id {kind}, links long, other {kind}"), "vector-links")

    links = found.groupBy("block", "place", "id").agg(F.sum("links").alias("links")).groupBy("id").agg(F.max("links").alias("links"))
    groups = connected_components(found.filter("other is not null"), "id", "other")
    return everyone.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
