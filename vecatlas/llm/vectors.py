"""Near-duplicate vectors: spherical k-means cells, exact cosines within them.

Cells are split level by level, so a vector meets only the centroids of the cell
it is in. At each split it moves to the nearest centroid and, as a guest, to
every other cell that a similar vector may be in: two unit vectors at most a
distance ``d`` apart, but in different cells, lie on two sides of the plane between
the centroids, and one of them is within ``d / 2`` of it. A guest goes on to all
cells whose plane is within ``d``. So no similar pair is missed.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, roots
from .tables import id_or_min, null_if_min, stored

# Vectors of a cell that is not split further, about; most cells that one is split into.
CELL_ROWS, FANOUT = 1024, 256
# Vectors that centroids are fitted on, for each centroid.
FIT_VECTORS = 20
# Numbers that a task holds of the vectors it moves to their cells.
PART_VALUES = 1 << 20
# Residents of a cell that one block compares with the cell's guests.
BLOCK = 2048
# A cell is one of a kind and vector length.
CELL = ["kind", "n", "cell"]


def centroids(vectors: np.ndarray, cells: int, steps: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means."""
    found = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(steps):
        near = (vectors @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), found)
    return np.unique(found, axis=0)


def cells_to_visit(vectors: np.ndarray, found: np.ndarray, guest: np.ndarray,
                   similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(own cell, vectors x cells: whether it goes there) for unit vectors, some of them guests already."""
    cosine = vectors @ found.T
    home = cosine.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * (found @ found.T), 0)) + 1e-7
    reach = math.sqrt(2 - 2 * similarity) * np.where(guest, 1, 0.5)
    visits = cosine.max(1)[:, None] - cosine <= reach[:, None] * apart[home] + 1e-9
    visits[np.arange(len(home)), home] = True
    return home, visits


def _units(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very large or small components
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit(sample: pa.Table) -> pa.Table:
    """The centroids of one cell's children from a sample of its vectors."""
    sample = sample.combine_chunks()
    found = centroids(_units(sample.column("vector").chunk(0)), sample.column("children")[0].as_py())
    keys = {c: pa.repeat(sample.column(c)[0], len(found)) for c in CELL}
    return pa.table({**keys, "centroid": pa.array(list(found), pa.list_(pa.float64()))})


def _move(similarity: float):
    """Rows of a cell and its children's centroids to the rows of the children."""
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        names = ["kind", "n", "cell", "item", "copies", "vector", "guest", "source", "into", "visits"]
        if not rows.num_rows or not found.num_rows:
            return rows.select(names)
        rows = rows.combine_chunks()
        guest = rows.column("guest").to_numpy()
        centres = np.stack(found.column("centroid").to_numpy())
        centres = centres[np.lexsort(centres.T)]
        home, goes = cells_to_visit(_units(rows.column("vector").chunk(0)), centres, guest, similarity)
        first = rows.column("cell")[0].as_py() * FANOUT
        at, child = np.nonzero(goes)
        away = child != home[at]
        # Where a resident becomes a guest, it notes the cell it comes from and the one it goes to.
        leaves = away & ~guest[at]
        source, into = rows.column("source").to_numpy()[at], rows.column("into").to_numpy()[at]
        source, into = np.where(leaves, first + home[at], source), np.where(leaves, first + child, into)
        known = rows.column("visits").to_pylist()
        new = np.split(first + child[leaves], np.searchsorted(at[leaves], np.arange(1, len(home))))
        visits = [[] if g or a else known[i] + new[i].tolist() for i, g, a in zip(at, guest[at], away, strict=True)]
        moved = rows.take(pa.array(at))
        return pa.table([moved.column("kind"), moved.column("n"), pa.array(first + child), moved.column("item"),
                         moved.column("copies"), moved.column("vector"), pa.array(guest[at] | away), pa.array(source),
                         pa.array(into), pa.array(visits, pa.list_(pa.int64()))], names=names)

    return run


def _split(rows: DataFrame, left: int, similarity: float) -> DataFrame:
    """Replace each cell by its children; ``left`` levels remain, this one included."""
    own = F.count_if(~F.col("guest"))
    sizes = stored(rows.groupBy(*CELL).agg(own.alias("own"), F.count("*").alias("all")).where("own > 0").select(
        *CELL, "own", F.least(F.lit(FANOUT), F.ceil(F.pow(F.col("own") / CELL_ROWS, F.lit(1 / left)))).cast("int").alias("children"),
        F.ceil(F.col("all") * F.col("n") / PART_VALUES).cast("int").alias("parts")), "cell-sizes")
    known = rows.join(sizes, CELL)  # a cell with guests only has no pairs to find
    draw = F.pmod(F.xxhash64("item", F.lit(left)), F.lit(1 << 30)) / (1 << 30)
    sample = known.where((F.col("children") > 1) & ~F.col("guest") & (draw * F.col("own") < FIT_VECTORS * F.col("children")))
    found = stored(sample.select(*CELL, "children", "vector").groupBy(*CELL).applyInArrow(
        _fit, "kind string, n int, cell bigint, centroid array<double>"), "centroids")
    copies = found.join(sizes, CELL).select(*CELL, "centroid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    parts = known.withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")).drop("own", "children", "parts")
    return stored(parts.groupBy(*CELL, "part").cogroup(copies.groupBy(*CELL, "part")).applyInArrow(
        _move(similarity), rows.schema), "cells")


def _runs(batches):
    """(block, whether they are guests, rows) for rows sorted so."""
    for batch in batches:
        if batch.num_rows:
            block, guest = batch.column("block").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.nonzero((np.diff(block) != 0) | (np.diff(guest) != 0))[0] + 1, batch.num_rows].tolist()
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                yield block[start], guest[start], batch.slice(start, end - start)


def _read(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    visits = rows.column("visits")
    cells, code = np.unique(visits.flatten().to_numpy(), return_inverse=True)
    return {"item": rows.column("item").to_numpy(), "copies": rows.column("copies").to_numpy(),
            "source": rows.column("source").to_numpy(), "into": rows.column("into").to_numpy(),
            "vector": _units(rows.column("vector")), "cells": cells,
            "visits": pc.list_parent_indices(visits).to_numpy() * cells.size + code}


def _visits(rows: dict[str, np.ndarray], at: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether the residents ``at`` are guests in the cells, one each."""
    cells = rows["cells"]
    if not cells.size:
        return np.zeros(at.size, bool)
    code = np.minimum(np.searchsorted(cells, cell), cells.size - 1)
    return (cells[code] == cell) & np.isin(at * cells.size + code, rows["visits"])


def _links(left: dict[str, np.ndarray], right: dict[str, np.ndarray], same: bool, similarity: float):
    """Links between two lists of rows; within one list each pair counts once."""
    for i in range(0, len(left["item"]), 1024):
        item, copies = left["item"][i:i + 1024], left["copies"][i:i + 1024]
        a, b = np.nonzero(left["vector"][i:i + 1024] @ right["vector"].T >= similarity)
        if same:
            kept = a + i < b
        else:
            # A pair from two cells may meet in both; then it counts where the guest comes from the smaller number.
            source, into = left["source"][i:i + 1024][a], left["into"][i:i + 1024][a]
            kept = (source < into) | ~_visits(right, b, source)
        a, b = a[kept], b[kept]
        if not a.size:
            continue
        items = np.concatenate([item, right["item"]])
        n = len(item)
        root = roots(items.size, a, b + n)
        links = np.bincount(a, right["copies"][b], items.size) + np.bincount(b + n, copies[a], items.size)
        linked = np.nonzero(links)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items[linked]), pa.array(items[root[linked]]), pa.array(links[linked].astype(np.int64))],
            names=["item", "other", "links"])


def _compare(similarity: float):
    """Rows sorted by block, residents first, to (item, other, links)."""
    def run(batches):
        for _, parts in groupby(_runs(batches), key=lambda part: part[0]):
            own, residents = [], None
            for _, guest, rows in parts:
                if not guest:
                    own.append(rows)
                elif own:
                    if residents is None:
                        residents = _read(pa.concat_batches(own))
                        yield from _links(residents, residents, True, similarity)
                    yield from _links(_read(rows), residents, False, similarity)
            if own and residents is None:
                residents = _read(pa.concat_batches(own))
                yield from _links(residents, residents, True, similarity)

    return run


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                    similarity: float = 0.98) -> DataFrame:
    """``key, n_links, component, kept`` for every vector.

    Vectors of one group and length whose cosine, in double precision, is at
    least ``similarity`` are linked. ``n_links`` counts a vector's links,
    ``component`` is the smallest key it reaches over them, itself included, and
    ``kept`` marks that vector. Null groups and vectors that are null, empty, zero
    or hold null, NaN or infinite components link with nothing. A null key
    counts as the smallest; rows that repeat are vectors of their own.

    Equal vectors are compared once, with their number. A crowded cell is cut
    into blocks of about 2048 residents; its guests pass each of them in
    batches, and only sums and one link per vector leave a block.
    """
    values = F.col("vector")
    sound = (F.col("kind").isNotNull() & values.isNotNull() & (F.size(values) > 0)
             & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(values, lambda x: x != 0))
    items = stored(
        rows.select(id_or_min(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                    F.col(group).cast("string").alias("kind"))
        .withColumn("sound", F.coalesce(sound, F.lit(False)))
        .withColumn("code", F.when(F.col("sound"), F.struct(F.xxhash64("kind", "vector").alias("a"),
                                                            F.hash("vector", "kind").alias("b")))), "vectors")
    distinct = stored(items.where("sound").groupBy("code", "kind").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), F.any_value("vector").alias("vector"))
        .withColumn("item", F.monotonically_increasing_id()), "distinct-vectors")

    none = F.array().cast("array<bigint>")
    placed = distinct.select(
        "kind", F.size("vector").alias("n"), F.lit(1).cast("bigint").alias("cell"), "item", "copies", "vector",
        F.lit(False).alias("guest"), F.lit(0).cast("bigint").alias("source"), F.lit(0).cast("bigint").alias("into"), none.alias("visits"))
    levels = math.ceil(math.log(max(1, distinct.count() / CELL_ROWS), FANOUT))
    for left in range(levels, 0, -1):
        placed = _split(placed, left, similarity)
    sizes = placed.where("not guest").groupBy(*CELL).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("bigint").alias("blocks"))
    # A guest passes all blocks of the cell, a resident those after its own.
    own_block = F.pmod(F.xxhash64("item"), F.col("blocks"))
    dealt = (placed.join(sizes, CELL)
             .withColumn("part", F.explode(F.sequence(F.when(F.col("guest"), 0).otherwise(own_block), F.col("blocks") - 1)))
             .withColumn("guest", F.col("guest") | (F.col("part") != own_block))
             .withColumn("block", F.xxhash64(*CELL, "part")))
    linked = stored(
        dealt.select("block", "guest", "item", "copies", "source", "into", "vector", "visits")
        .repartition("block").sortWithinPartitions("block", "guest")
        .mapInArrow(_compare(similarity), "item bigint, other bigint, links bigint"), "vector-links")
    groups = components(linked, "item", "other")
    known = (distinct.select("item", "code", "copies", "first")
             .join(linked.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
             .join(groups, F.col("item") == F.col("node"), "left")
             .withColumn("root", F.coalesce("component", "item")).drop("component"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(smallest, "root").select(
        "code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    return (items.join(known, "code", "left")
            .select(null_if_min("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("smallest"), "id")
            .select(key, "n_links", null_if_min("smallest").alias("component"),
                    (F.col("id") == F.col("smallest")).alias("kept")))
