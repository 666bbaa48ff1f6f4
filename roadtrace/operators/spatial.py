"""Road network decoding and exact nearest-road matching as grid-cell equi-joins.

Spark has no spatial index, and a distance join would be a nested loop. Instead every road
segment is listed in the grid cells that lie within a reach of it, with one row per cell, and each
point is equi-joined to the list of its own cell. Any segment closer to a point than the reach is
in that list, so a best candidate closer than the reach is the true nearest road. A task compares a
point with its list as they come out of the join, so pairs of points and segments are never rows:
nothing but the points and the lists is sorted, shuffled or written.

For points whose best candidate is farther (GPS spikes, points outside the network), the segments
are grouped into a tree of tiles with bounding boxes. Each distinct position goes down the tree and
opens only tiles that can still hold its nearest segment, so even a fix on another continent meets
a small part of the network, and a hot spot of identical fixes is searched once.

The lists are broadcast if they hold few shapes, which is measured before the join; above
``broadcast_rows`` both sides are shuffled on the cell instead, and adaptive execution splits
crowded cells. A task then holds its lists in a hash table and lets its points pass by, so neither side
is sorted, which would spill both to disk once they outgrow the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtrace.functions.geometry import box_distance2, nearest_on_shapes, wkt_vertices
from roadtrace.session import materialize

DEFAULT_CELL_DEG = 0.001  # the reach of the lists
CELL_REACHES = 2.5  # width of the finest cells: wider ones list a shape less often, but more of them
# Share of the reach below which a best candidate is certain; leaves room for rounding.
CERTAIN_SHARE = 0.99
GROWTH = 4.0  # ratio of neighbouring grids for boxes
TILE_CELLS = 4  # reaches along the side of the finest tile
TILE_GROWTH = 8
ROUNDING = 1 + 1e-9  # slack of distance bounds
DEFAULT_BROADCAST_ROWS = 500_000
PAIRS_AT_ONCE = 500_000  # compared in one step of a task
SHAPES_A_TASK = 100_000  # in the lists that one task of a shuffled join holds in memory

SHAPE = ("road_id", "part", "ax", "ay", "bx", "by")
BEST = T.StructType([T.StructField("d2", T.DoubleType()), T.StructField("road_id", T.LongType()),
                     T.StructField("part", T.IntegerType()), T.StructField("qx", T.DoubleType()),
                     T.StructField("qy", T.DoubleType())])
BEST_TWO = T.StructType([*BEST.fields, T.StructField("other_d2", T.DoubleType())])

ROAD_ATTRIBUTES = ["highway", "lanes", "maxspeed", "tunnel", "bridge", "roundabout", "oneway"]


def decode_roads(roads: DataFrame, strict: bool = True) -> DataFrame:
    """Roads with ``vertices`` (ordered ``(lon, lat)`` structs), ``n_vertices`` and bounding box.

    Every other column is carried unchanged. With ``strict`` an undecodable geometry fails the
    job.
    """
    if "geometry" not in roads.columns:
        raise ValueError("road table lacks column 'geometry'")
    v = wkt_vertices(F.col("geometry"), strict=strict)
    decoded = roads.withColumn("vertices", v)
    return decoded.withColumns({
        "n_vertices": F.size("vertices").cast("int"),
        "min_lon": F.array_min(F.transform("vertices", lambda p: p["lon"])),
        "min_lat": F.array_min(F.transform("vertices", lambda p: p["lat"])),
        "max_lon": F.array_max(F.transform("vertices", lambda p: p["lon"])),
        "max_lat": F.array_max(F.transform("vertices", lambda p: p["lat"])),
    })


def road_segments(decoded: DataFrame) -> DataFrame:
    """One row per segment: ``road_id, part, ax, ay, bx, by`` (``part`` counts from 0).

    A single-vertex line gives one zero-length segment.
    """
    ends = F.when(F.col("n_vertices") > 1, F.col("n_vertices") - 1).otherwise(F.lit(1))
    seg = decoded.select(F.col("id").alias("road_id"), "vertices", "n_vertices",
                         F.posexplode(F.sequence(F.lit(0), ends - 1)).alias("part", "_i"))
    a = F.element_at("vertices", F.col("part") + 1)
    b = F.element_at("vertices", F.least(F.col("part") + 2, F.col("n_vertices")))
    return seg.select("road_id", F.col("part").cast("int").alias("part"),
                      a["lon"].alias("ax"), a["lat"].alias("ay"),
                      b["lon"].alias("bx"), b["lat"].alias("by"))


def road_boxes(decoded: DataFrame) -> DataFrame:
    """Each road's bounding box as one shape row, in the same layout as segments."""
    return decoded.select(F.col("id").alias("road_id"), F.lit(0).alias("part"),
                          F.col("min_lon").alias("ax"), F.col("min_lat").alias("ay"),
                          F.col("max_lon").alias("bx"), F.col("max_lat").alias("by"))


def _cell_size(level: F.Column | int, reach: float) -> F.Column:
    return F.lit(CELL_REACHES * reach) * F.pow(F.lit(GROWTH), level)


def _shape_list() -> F.Column:
    """The distinct shapes of a group in order of road and part."""
    return F.sort_array(F.collect_set(F.struct(*SHAPE))).alias("shapes")


def cell_lists(shapes: DataFrame, reach: float, kind: str) -> DataFrame:
    """For each grid cell the ``shapes`` that may lie within ``reach`` of a position in it.

    Segments use the finest grid and are cut into pieces no longer than a cell before their cells
    are found, so a long diagonal is listed along its path rather than over its whole box. A box
    uses the first ``level`` whose cells are as large as the box, so it takes a few cells whatever
    its size.
    """
    if kind == "segment":
        s = shapes.withColumns({"level": F.lit(0), "_g": _cell_size(0, reach)})
        length = F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
        s = s.withColumn("_k", F.greatest(F.lit(1), F.ceil(length / F.col("_g")).cast("int")))
        s = s.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        t0 = F.col("_i") / F.col("_k")
        t1 = (F.col("_i") + 1) / F.col("_k")
        x0 = F.col("ax") + (F.col("bx") - F.col("ax")) * t0
        x1 = F.col("ax") + (F.col("bx") - F.col("ax")) * t1
        y0 = F.col("ay") + (F.col("by") - F.col("ay")) * t0
        y1 = F.col("ay") + (F.col("by") - F.col("ay")) * t1
        s = s.withColumns({"_x0": F.least(x0, x1), "_x1": F.greatest(x0, x1),
                           "_y0": F.least(y0, y1), "_y1": F.greatest(y0, y1)})
    else:
        finest = CELL_REACHES * reach
        extent = F.greatest(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"), F.lit(finest))
        s = shapes.withColumn("level", F.ceil(F.log(GROWTH, extent / finest)).cast("int"))
        s = s.withColumns({"_g": _cell_size(F.col("level"), reach),
                           "_x0": F.col("ax"), "_x1": F.col("bx"),
                           "_y0": F.col("ay"), "_y1": F.col("by")})
    for cell, low, high in (("cx", "_x0", "_x1"), ("cy", "_y0", "_y1")):
        s = s.withColumn(cell, F.explode(F.sequence(F.floor((F.col(low) - reach) / F.col("_g")),
                                                    F.floor((F.col(high) + reach) / F.col("_g")))))
    return s.groupBy("level", "cx", "cy").agg(_shape_list())


def _compare_lists(rows: DataFrame, out: str, kind: T.DataType, compare: Callable) -> DataFrame:
    """Replaces the list ``shapes`` of each row by a column ``out``, made by ``compare``.

    ``compare`` gets the column values of some rows, the length of each row's list (none is empty),
    and the values of all their shapes one after another; it returns an Arrow array with one value
    for each row. Rows without shapes get null.
    """
    kept = [c for c in rows.columns if c != "shapes"]
    schema = T.StructType([*rows.select(*kept).schema.fields, T.StructField(out, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shapes")
            ends = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))
            at = 0
            while at < len(batch):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right")))
                some = batch.slice(at, to - at)
                sizes = np.diff(np.r_[before, ends[at:to]])
                flat = some.column("shapes").flatten()
                shapes = dict(zip(SHAPE, (np.asarray(c) for c in flat.flatten())))
                full = np.flatnonzero(sizes)
                values = {c: some.column(c).take(pa.array(full)) for c in kept if c.startswith("_")}
                found = compare(values, sizes[full], shapes) if len(full) else None
                place = np.full(len(some), -1)
                place[full] = np.arange(len(full))
                column = pa.nulls(len(some)) if found is None \
                    else found.take(pa.array(place, mask=place < 0))
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in kept), column],
                                                 [*kept, out])
                at = to

    return rows.select(*kept, "shapes").mapInArrow(run, schema)


def _nearest_listed(rows: DataFrame, kind: str, out: str = "_best",
                    second: bool = False) -> DataFrame:
    """The nearest of each row's ``shapes`` to ``_px``, ``_py`` as ``out``, null without a shape.
    Ties go to the lowest road and its first segment. Shapes of the road in column ``_not``, if
    there is one, don't count. With ``second``, ``out`` also has ``other_d2``, the squared distance to
    the nearest listed shape of any other road, infinite if there is none."""
    def compare(values: dict, sizes: np.ndarray, shapes: dict) -> pa.Array:
        px, py = (np.repeat(np.asarray(values[c]), sizes) for c in ("_px", "_py"))
        qx, qy, d2 = nearest_on_shapes(px, py, *(shapes[c] for c in SHAPE[2:]), kind)
        if "_not" in values:
            other = values["_not"]
            same = np.repeat(np.asarray(other.fill_null(0)), sizes) == shapes["road_id"]
            # Without a nearest road there is no second one either.
            d2[same | np.repeat(np.asarray(other.is_null()), sizes)] = np.inf
        starts = np.cumsum(sizes) - sizes
        least = np.minimum.reduceat(d2, starts)
        hits = np.flatnonzero(d2 == np.repeat(least, sizes))
        first = hits[np.searchsorted(hits, starts)]
        none = np.isinf(least)
        columns = [pa.array(least), pa.array(shapes["road_id"][first]), pa.array(shapes["part"][first]),
                   *(pa.nulls(len(first), pa.float64()) if q is None else pa.array(q[first])
                     for q in (qx, qy))]
        if second:
            d2[shapes["road_id"] == np.repeat(shapes["road_id"][first], sizes)] = np.inf
            columns.append(pa.array(np.minimum.reduceat(d2, starts)))
        return pa.StructArray.from_arrays(columns, best.names, mask=pa.array(none))

    best = BEST_TWO if second else BEST
    return _compare_lists(rows, out, best, compare)


def _with_tile(shapes: DataFrame, size: float) -> DataFrame:
    """Adds ``tx``, ``ty``: the tile that holds the middle of each shape."""
    return shapes.withColumns({"tx": F.floor((F.col("ax") + F.col("bx")) / 2 / size),
                               "ty": F.floor((F.col("ay") + F.col("by")) / 2 / size)})


def tile_tree(shapes: DataFrame, size: float) -> list[DataFrame]:
    """Tiles that hold shapes, with the box around their shapes and their lowest and highest road id,
    from coarse to fine.

    Each shape belongs to one tile of ``size`` degrees, and each tile to one that is
    ``TILE_GROWTH`` times as wide. The coarsest level has at most four tiles.
    """
    def boxes(rows: DataFrame, x0, y0, x1, y1, low="road_id", high="road_id") -> DataFrame:
        return rows.groupBy("tx", "ty").agg(
            F.min(x0).alias("x0"), F.min(y0).alias("y0"), F.max(x1).alias("x1"),
            F.max(y1).alias("y1"), F.min(low).alias("low_road"), F.max(high).alias("high_road"))

    tiles = materialize(boxes(_with_tile(shapes, size), F.least("ax", "bx"), F.least("ay", "by"),
                              F.greatest("ax", "bx"), F.greatest("ay", "by")), "road-tiles")
    levels = [tiles]
    low_x, high_x, low_y, high_y = tiles.agg(F.min("tx"), F.max("tx"), F.min("ty"),
                                             F.max("ty")).first()
    while max(high_x - low_x, high_y - low_y) > 1:
        low_x, high_x, low_y, high_y = (v // TILE_GROWTH for v in (low_x, high_x, low_y, high_y))
        tiles = materialize(boxes(
            tiles.withColumns({"tx": F.floor(F.col("tx") / TILE_GROWTH),
                               "ty": F.floor(F.col("ty") / TILE_GROWTH)}),
            "x0", "y0", "x1", "y1", "low_road", "high_road"), "road-tiles")
        levels.insert(0, tiles)
    return levels


def nearest_tiles(positions: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The finest tiles that can hold what is sought for each distinct row of ``positions``.

    Around ``_px``, ``_py`` that is the nearest shape, or the nearest one of a road other than
    ``_not``, or all shapes within the squared distance ``_reach2``, if these columns are there.
    From coarse to fine, a tile is opened only if the box around its shapes is no farther away
    than ``_reach2``, or than the far corner of some box with a shape that counts.
    """
    keys = positions.columns
    top = [F.struct(F.lit(r["tx"]).alias("tx"), F.lit(r["ty"]).alias("ty"))
           for r in levels[0].select("tx", "ty").collect()]  # four at most
    open_tiles = positions.select(*keys, F.inline(F.array(*top)))
    px, py = F.col("_px"), F.col("_py")
    for depth, tiles in enumerate(levels):
        if depth:
            tiles = tiles.withColumns({"_tx": F.floor(F.col("tx") / TILE_GROWTH),
                                       "_ty": F.floor(F.col("ty") / TILE_GROWTH)})
            open_tiles = open_tiles.withColumnsRenamed({"tx": "_tx", "ty": "_ty"}) \
                .join(tiles, ["_tx", "_ty"])
        else:
            open_tiles = open_tiles.join(tiles, ["tx", "ty"])
        wide = F.greatest(F.abs(px - F.col("x0")), F.abs(px - F.col("x1")))
        high = F.greatest(F.abs(py - F.col("y0")), F.abs(py - F.col("y1")))
        least = box_distance2(px, py, F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))
        most = wide * wide + high * high
        if "_not" in keys:
            most = F.when((F.col("low_road") != F.col("_not"))
                          | (F.col("high_road") != F.col("_not")), most)
        bound = F.col("_reach2") if "_reach2" in keys \
            else F.min("_most").over(Window.partitionBy(*keys))
        open_tiles = open_tiles.withColumns({"_least": least, "_most": most}) \
            .withColumn("_bound", F.coalesce(bound, "_least")) \
            .where(F.col("_least") <= F.col("_bound") * ROUNDING).select(*keys, "tx", "ty")
    return open_tiles


class RoadIndex:
    """Road shapes prepared once for matching: decoded, cut into segments (or whole-road boxes) and
    written to the shared folder, with their cell lists and, once a point needs them, their tiles.
    A job that matches several point tables against the same roads builds one index and passes it
    to each call."""

    def __init__(self, roads: DataFrame, by: str = "geometry",
                 cell_deg: float = DEFAULT_CELL_DEG):
        decoded = roads if "vertices" in roads.columns else decode_roads(roads)
        self.by = by
        self.kind = "segment" if by == "geometry" else "box"
        self.cell_deg = cell_deg
        shapes = road_segments(decoded) if self.kind == "segment" else road_boxes(decoded)
        self.shapes = materialize(shapes, "road-shapes")
        if self.shapes.isEmpty():
            raise ValueError("cannot match points against an empty road table")
        self.cells = materialize(cell_lists(self.shapes, cell_deg, self.kind), "match-index")
        # Shapes in the lists of each level, finest first.
        self.levels = {r["level"]: r["n"] for r in self.cells.groupBy("level").agg(
            F.sum(F.size("shapes")).alias("n")).orderBy("level").collect()}
        self.n_cells = sum(self.levels.values())
        self._tiles: list[DataFrame] = []
        self._tile_lists: DataFrame | None = None

    def with_cell_lists(self, points: DataFrame, position: dict[str, F.Column], level: int,
                        broadcast_rows: int, once: tuple[str, ...] = ()) -> DataFrame:
        """Adds the columns ``position`` and ``shapes``, the list of the cell that holds their
        ``_px``, ``_py``, null if it has none. Positions are computed again after the join rather than
        shuffled.

        Points that are equal in the columns ``once`` are copies, of which one is kept. Copies lie in
        one cell, so a shuffle to the lists brings them together too."""
        size = _cell_size(level, self.cell_deg)
        lists = self.cells.where(F.col("level") == level).select("cx", "cy", "shapes")
        few = self.levels[level] <= broadcast_rows
        lists = F.broadcast(lists) if few else lists.hint("shuffle_hash")
        if few and once:
            points = points.dropDuplicates(list(once))
        placed = points.withColumns({"cx": F.floor(position["_px"] / size),
                                     "cy": F.floor(position["_py"] / size)})
        if once and not few:
            tasks = self.levels[level] // SHAPES_A_TASK
            usual = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            placed = placed.repartition(*[tasks] * (tasks > usual), "cx", "cy") \
                .dropDuplicates(["cx", "cy", *once])
        return placed.join(lists, ["cx", "cy"], "left").drop("cx", "cy").withColumns(position)

    def tile_lists_anywhere(self, positions: DataFrame) -> DataFrame:
        """Distinct positions with the ``shapes`` of each tile that :func:`nearest_tiles` opens."""
        size = TILE_CELLS * self.cell_deg
        if self._tile_lists is None:
            self._tiles = tile_tree(self.shapes, size)
            self._tile_lists = materialize(_with_tile(self.shapes, size).groupBy("tx", "ty")
                                           .agg(_shape_list()), "tile-lists")
        return nearest_tiles(positions, self._tiles).join(self._tile_lists, ["tx", "ty"]) \
            .drop("tx", "ty")

    def nearest_anywhere(self, positions: DataFrame) -> DataFrame:
        """``_best`` of distinct positions at any distance from the roads."""
        return _nearest_listed(self.tile_lists_anywhere(positions), self.kind) \
            .groupBy(*positions.columns).agg(F.min("_best").alias("_best"))


MEASURES = {"segment": {"snap_lon": "_best.qx", "snap_lat": "_best.qy",
                        "snap_distance": "sqrt(_best.d2)"},
            "box": {"box_distance": "sqrt(_best.d2)"}}


def nearest_road(points: DataFrame, roads, x: str | F.Column = "lon", y: str | F.Column = "lat",
                 by: str = "geometry", cell_deg: float = DEFAULT_CELL_DEG,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 key: str | tuple[str, ...] = "point_id",
                 other_than: str | None = None,
                 measures: tuple[str, ...] | None = None,
                 carry: tuple[str, ...] | None = None, copies: bool = False,
                 beyond_reach: bool = False) -> DataFrame:
    """Exact nearest road for every point; every point gets one, however far.

    With ``second_distance`` in ``measures``, the same search gives the distance to the second-nearest
    road where the lists settle it, and null elsewhere (``by="geometry"`` only). ``other_than`` names a
    column with a road id that doesn't count for its point, so that a second call finds the
    second-nearest road at any distance; it is null where there is no other road. ``beyond_reach`` says
    that the lists are known not to settle any of the points, so they aren't read.

    ``points`` needs finite ``x``/``y`` (WGS-84 degrees, columns or expressions over them) and
    ``key``, one column or several, unique per row; with ``copies``, rows that share it are copies and
    one of them is matched. All columns are shuffled if the road table is large, so leave out those that
    aren't needed. Those in ``carry`` (default: all) are written too and are in the result; name in
    ``measures`` those of the columns below that are needed, if not all. ``roads`` is the raw or decoded
    road table, or a :class:`RoadIndex` built for the same ``by`` (its cell size then applies).
    With ``by="geometry"`` distance is planar to the road polyline, and the result adds
    ``matched_road_id``, ``snap_lon``, ``snap_lat`` (closest position, first segment on ties)
    and ``snap_distance``. With ``by="bbox"`` it is to the road's bounding box and the result
    adds ``matched_road_id`` and ``box_distance``. Ties go to the lowest road id.

    The cell lists are broadcast only when the measured number of shapes in them is at most
    ``broadcast_rows``.
    """
    if isinstance(roads, RoadIndex):
        if roads.by != by:
            raise ValueError(f"road index was built for by={roads.by!r}, not {by!r}")
        index = roads
    else:
        index = RoadIndex(roads, by, cell_deg)
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in points.columns]
    if missing:
        raise ValueError(f"points lack key column(s) {missing}")

    position = {"_px": F.col(x) if isinstance(x, str) else x,
                "_py": F.col(y) if isinstance(y, str) else y}
    if other_than:
        position["_not"] = F.col(other_than)
    added = {"matched_road_id": F.col("_best.road_id")} | {
        name: F.expr(c) for name, c in MEASURES[index.kind].items()
        if measures is None or name in measures}
    second = "second_distance" in (measures or ())
    if second and index.kind != "segment":
        raise ValueError("second_distance needs by='geometry'")
    first, once = points, tuple(keys) if copies else ()
    if beyond_reach:
        first = points.withColumns(position | {"_best": F.lit(None).cast(BEST)})
    for level in [] if beyond_reach else index.levels:
        first = _nearest_listed(index.with_cell_lists(first.drop(*position), position, level, broadcast_rows,
                                                      once), index.kind, "_found", second)
        best = F.least("_best", "_found") if "_best" in first.columns else F.col("_found")
        first, once = first.withColumn("_best", best).drop("_found"), ()
    reach = CERTAIN_SHARE * index.cell_deg
    certain = F.when(F.col("_best.d2") < reach * reach, F.col("_best"))
    other = F.col("_best.other_d2")
    listed = {"second_distance": F.when(other < reach * reach, F.sqrt(other))} if second else {}
    # Only points that are still to be matched keep their position.
    first = materialize(first.withColumn("_best", certain).select(
        *(points.columns if carry is None else carry), *(c.alias(n) for n, c in (added | listed).items()),
        *(F.when(F.col("_best").isNull(), F.col(c)).alias(c) for c in position)), "match-round")

    far = materialize(first.where("matched_road_id is null").drop(*added), "far-points")
    matched = first.where("matched_road_id is not null").drop(*position)
    positions = materialize(far.select(*position).distinct(), "match-positions")
    n_positions = positions.count()
    if n_positions:
        best = materialize(index.nearest_anywhere(positions), "match-far")
        matched = matched.unionByName(far.join(
            F.broadcast(best) if n_positions <= broadcast_rows else best, list(position))
            .withColumns(added).drop("_best", *position))
    return matched


NEAR_ROADS = T.ArrayType(T.StructType([
    T.StructField("road_id", T.LongType()), T.StructField("distance", T.DoubleType()),
    T.StructField("snap_lon", T.DoubleType()), T.StructField("snap_lat", T.DoubleType())]))


def _listed_within_reach(rows: DataFrame) -> DataFrame:
    """``near_roads``: those of each row's ``shapes`` within the squared distance ``_reach2``."""
    def compare(values: dict, sizes: np.ndarray, shapes: dict) -> pa.Array:
        px, py, reach2 = (np.repeat(np.asarray(values[c]), sizes) for c in ("_px", "_py", "_reach2"))
        qx, qy, d2 = nearest_on_shapes(px, py, *(shapes[c] for c in SHAPE[2:]), "segment")
        near = d2 <= reach2
        ends = np.cumsum(near)[np.cumsum(sizes) - 1]
        columns = [shapes["road_id"][near], np.sqrt(d2[near]), qx[near], qy[near]]
        return pa.ListArray.from_arrays(
            pa.array(np.r_[0, ends], pa.int32()),
            pa.StructArray.from_arrays(list(map(pa.array, columns)), NEAR_ROADS.elementType.names))

    return _compare_lists(rows, "near_roads", NEAR_ROADS, compare)


def roads_near(matched: DataFrame, index: RoadIndex, slack: float, x: str = "lon", y: str = "lat",
               key: str = "point_id", carry: tuple[str, ...] = (),
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All roads that are at most ``slack`` degrees farther from a point than its nearest road.

    ``matched`` is a result of :func:`nearest_road`. Returns ``key``, the columns ``carry`` and
    ``near_roads``, an array of ``road_id``, ``distance``, ``snap_lon`` and ``snap_lat``, one entry
    for each segment so near.
    """
    reach = F.col("snap_distance") + slack
    points = matched.select(key, *carry, F.col(x).alias("_px"), F.col(y).alias("_py"),
                            (reach * reach * ROUNDING).alias("_reach2"))
    position = {c: F.col(c) for c in ("_px", "_py", "_reach2")}
    limit = CERTAIN_SHARE * index.cell_deg
    out = [key, *carry, "near_roads"]
    near = _listed_within_reach(index.with_cell_lists(
        points.where(F.col("_reach2") < limit * limit), position, 0, broadcast_rows)).select(*out)
    far = materialize(points.where(F.col("_reach2") >= limit * limit), "far-points")
    if far.isEmpty():
        return near
    found = _listed_within_reach(index.tile_lists_anywhere(far.select(*position).distinct())) \
        .groupBy(*position).agg(F.flatten(F.collect_list("near_roads")).alias("near_roads"))
    return near.unionByName(far.join(found, list(position)).select(*out))


def attach_road_attributes(matches: DataFrame, roads: DataFrame,
                           attributes=ROAD_ATTRIBUTES, broadcast_rows: int = 2_000_000,
                           road_key: str = "matched_road_id") -> DataFrame:
    """Left join of each match to its road's attributes.

    The attribute table is one narrow row per road; it is broadcast when its measured row
    count is at most ``broadcast_rows`` and shuffle-joined otherwise.
    """
    attrs = roads.select(F.col("id").alias(road_key), *attributes)
    if attrs.count() <= broadcast_rows:
        attrs = F.broadcast(attrs)
    return matches.join(attrs, road_key, "left")

