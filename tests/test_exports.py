"""Test GeoJSON, Parquet and vector tile exports using readers independent of the library."""

import json
import math
from collections import Counter
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from mapstead.functions import mvt
from mapstead.functions.geometry import tiling
from mapstead.model.layers import BUILDINGS, PLACES
from mapstead.plans import exports, vector_tiles
from mapstead.settings import configured
from tests.support import plain
from tests.support.tables import group_by_key
from tests.support.world import write_tables


def to_geojson_geometry(shape):
    def orient_ring(ring, sign):
        return (
            ring[::-1]
            if shape.dimension == 2 and sign * plain.shoelace(ring) < 0
            else ring
        )

    def to_coordinates(member):
        paths = [
            list(map(list, orient_ring(path, -1 if n else 1)))
            for n, path in enumerate(member)
        ]
        return (
            paths
            if shape.dimension == 2
            else paths[0] if shape.dimension else paths[0][0]
        )

    members = list(map(to_coordinates, shape.members))
    return {
        "type": plain.GEOMETRY_TYPES[shape.code],
        "coordinates": members if shape.code > 3 else members[0],
    }


def test_export_geojson(spark, tables, tmp_path):
    result = exports.export_geojson(spark, tables.folder, str(tmp_path)).collect()
    lines = [
        x
        for path in tmp_path.glob("*.txt")
        for x in path.read_text("utf-8").splitlines()
    ]
    water_by_id = {row["id"]: row for row in tables.rows("water")}
    assert sorted(row.feature for row in result) == sorted(lines)
    assert sorted(row.id for row in result) == sorted(water_by_id)
    for feature_id, *parsed, feature_json in result:
        row, shape = water_by_id[feature_id], water_by_id[feature_id].shape
        name = row["names.primary"]
        assert parsed == [
            name,
            shape and plain.GEOMETRY_TYPES[shape.code],
            shape and len(shape.vertices),
        ]
        assert json.loads(feature_json) == {
            "type": "Feature",
            "id": feature_id,
            "properties": {
                "name": name,
                "subtype": row["subtype"],
                "class": row["class"],
            },
            "geometry": shape and to_geojson_geometry(shape),
        }


def test_rerun_overwrites_extracts(spark, world, sample, tmp_path):
    for tables in sample, world:
        counts = exports.land_custom_regions(
            spark, tables.folder, str(tmp_path)
        ).collect()
    written_counts = Counter()
    for path in tmp_path.rglob("*.parquet"):
        assert pq.read_schema(path).names == PLACES.table_schema.names
        written_counts[path.parent.name] += pq.read_metadata(path).num_rows
    assert written_counts == Counter(
        {f"area_id={row.area_id}": row.place_count for row in counts}
    )
    assert spark.read.parquet(str(tmp_path)).count() == written_counts.total()


def test_export_does_not_overwrite_unrelated_files(spark, world, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        exports.export_geojson(spark, world.folder, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def read_varint(stream):
    value = 0
    for index, byte in enumerate(stream):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value
    return None


def iter_varints(packed):
    stream = iter(packed)
    return iter(lambda: read_varint(stream), None)


def read_message(message):
    """Decode a protobuf message and return its values grouped by field number."""
    stream, fields = iter(message), []
    while (key := read_varint(stream)) is not None:
        value = read_varint(stream)
        fields.append(
            (key >> 3, bytes(next(stream) for _ in range(value)) if key & 7 else value)
        )
    return group_by_key(fields)


def read_paths(packed):
    varints, paths, cursor = iter_varints(packed), [], (0, 0)
    for command in varints:
        for _ in range(command >> 3):
            if command & 7 == 7:
                paths[-1].append(paths[-1][0])
                continue
            paths += [[]] if command & 7 == 1 else []
            cursor = tuple(
                coord + (n >> 1 ^ -(n & 1)) for coord, n in zip(cursor, varints)
            )
            paths[-1].append(cursor)
    return paths


def read_tile(tile):
    """Yield (layer, properties, shape in tile units) for each feature in a tile."""
    for layer in map(read_message, read_message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = [read_message(value)[1][0].decode() for value in layer[4]]
        for feature in map(read_message, layer[2]):
            tags = {
                layer[3][k].decode(): values[v]
                for k, v in batched(iter_varints(feature[2][0]), 2)
            }
            shape = plain.Shape(feature[3][0], [read_paths(feature[4][0])])
            yield layer[1][0].decode(), tags, shape


def project_to_tile_units(shape, zoom):
    def project(lon, lat):
        northing = math.asinh(math.tan(math.radians(lat)))
        return (lon + 180) / 360 * 2**zoom * 4096, (
            1 - northing / math.pi
        ) / 2 * 2**zoom * 4096

    return plain.Shape(
        shape.code, [[[project(*v) for v in path] for path in shape.paths]]
    )


def test_vector_tiles_decode_and_include_all_layers(spark, sample):
    buildings = {row["id"]: row for row in sample.rows("buildings") if row.shape}
    tags_by_layer_zoom = group_by_key(())
    for row in vector_tiles.vector_tiles(spark, sample.folder).collect():
        features = list(read_tile(row.tile))
        assert (
            len(features) == row.feature_count
            and 0 <= max(row.tile_x, row.tile_y) < 2**row.zoom
        )
        for layer, tags, shape in features:
            assert -64 <= min(shape.envelope) and max(shape.envelope) <= 4096 + 64
            tags_by_layer_zoom[layer, row.zoom].append(tags)
    assert {layer for layer, _ in tags_by_layer_zoom} == {
        tileset.name for tileset in vector_tiles.TILESETS
    }
    valid_ids = {
        key
        for key, row in buildings.items()
        if not any(plain.find_crossing_pairs(row.shape.edges))
    }
    assert valid_ids <= {tags["id"] for tags in tags_by_layer_zoom["buildings", 14]}
    for tags in tags_by_layer_zoom["buildings", 14]:
        row = buildings[tags["id"]]
        assert (tags.get("kind"), tags.get("name")) == (
            row["class"],
            row["names.primary"],
        )


def test_tile_clipping_preserves_total_geometry_size(spark, tmp_path):
    shapes = {
        "concave": plain.polygon(
            [(1, 1), (60, 3), (30, 20), (50, 50), (-9, 40)], [(5, 9), (25, 9), (9, 30)]
        ),
        "zigzag": plain.line((1, 1), (40, 2), (1.5, 3), (41, 30), (-20, -20)),
        "dots": plain.multi(
            plain.point(1, 1), plain.point(1.1, 1.1), plain.point(100, -60)
        ),
    }
    rows = [{"id": name, "geometry": shape.wkb()} for name, shape in shapes.items()]
    tilesets = [vector_tiles.TilesetSpec("all", BUILDINGS, "class", 0, 7)]
    tiles_df = vector_tiles.vector_tiles(
        spark, write_tables(tmp_path, raw_buildings=rows), tilesets
    )
    tile_bounds = plain.rectangle(0, 0, 4096, 4096)
    totals = Counter()
    for row in tiles_df.collect():
        for _, tags, shape in read_tile(row.tile):
            assert shape.dimension < 2 or plain.shoelace(shape.paths[0]) > 0
            point_count = sum(
                plain.covers_position(tile_bounds, vertex) for vertex in shape.vertices
            )
            totals[tags["id"], row.zoom] += (
                plain.size(shape, tile_bounds) if shape.dimension else point_count
            )
    expected = {
        (name, zoom): (
            plain.size(project_to_tile_units(shape, zoom)) if shape.dimension else 3
        )
        for name, shape in shapes.items()
        for zoom in range(8)
    }
    assert totals == pytest.approx(expected, rel=5e-3)


def test_dense_tile_keeps_all_features_in_one_layer(spark, tmp_path):
    categories = {f"p{n}": f"kind{n % 7}" for n in range(600)}
    point_wkb = plain.point(1, 1).wkb()
    rows = [
        {"id": key, "basic_category": category, "geometry": point_wkb}
        for key, category in categories.items()
    ]
    input_dir = write_tables(tmp_path, raw_places=rows)
    tilesets = [vector_tiles.TilesetSpec("places", PLACES, "basic_category", 9, 9)]
    (row,) = vector_tiles.vector_tiles(
        spark, input_dir, tilesets, features_per_part=200
    ).collect()
    assert len(read_message(row.tile)[3]) == 1
    decoded = [(tags["id"], tags["kind"]) for _, tags, _ in read_tile(row.tile)]
    assert sorted(decoded) == sorted(categories.items())


@pytest.fixture
def sizes_of_calls(spark, monkeypatch):
    """Return a helper that patches a function to record each call's input size in Spark tasks."""

    def track_sizes(module, name, size_fn):
        sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
        original_fn = getattr(module, name)

        def wrapper(*args):
            sizes.add((size_fn(*args),))
            return original_fn(*args)

        monkeypatch.setattr(module, name, wrapper)
        return sizes

    return track_sizes


def test_dense_tiles_are_encoded_in_bounded_batches(spark, sizes_of_calls):
    batch_sizes = sizes_of_calls(mvt, "_tags_and_values", lambda layer, *_: len(layer))
    features_df = spark.range(60_000).selectExpr(
        *("'places' AS layer", "9 AS zoom", "int(id % 40) AS tile_x", "0 AS tile_y"),
        *("string(id) AS id", "'shop' AS kind", "string(NULL) AS name"),
        *("0 AS dimension", "1 AS vertex_count", "X'090202' AS commands"),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        tiles = vector_tiles.encode_tiles(
            features_df, vector_tiles.FEATURES_PER_PART
        ).collect()
    decoded = [
        (int(tags["id"]), row.tile_x)
        for row in tiles
        for _, tags, _ in read_tile(row.tile)
    ]
    assert sorted(decoded) == [(n, n % 40) for n in range(60_000)]
    assert sum(batch_sizes.value) == 60_000 and max(batch_sizes.value) <= 12_000


def test_large_polygon_is_rendered_in_bounded_batches(spark, sizes_of_calls):
    batch_sizes = sizes_of_calls(tiling, "_commands", len)
    ocean = "ocean", "sea", None, None, 8, 8, plain.rectangle(-180, -85, 180, 85).wkb()
    attributes_ddl = "layer string, id string, kind string, name string"
    df = spark.createDataFrame(
        [ocean], f"{attributes_ddl}, min_zoom int, max_zoom int, geometry binary"
    )
    tiles = (
        vector_tiles.render_tile_features(vector_tiles.explode_to_blocks(df))
        .select("tile_x", "tile_y")
        .collect()
    )
    assert sorted(tiles) == [(x, y) for x in range(256) for y in range(256)]
    assert sum(batch_sizes.value) == 256 * 256 and max(batch_sizes.value) <= 15_000


def test_tiles_are_independent_of_arrow_batch_size(spark, tmp_path, both_routes):
    def make_place(n):
        geometry = plain.point(1 + n % 3, 1 + n / 1e4).wkb()
        return {"id": f"p{n}", "basic_category": f"kind{n % 7}", "geometry": geometry}

    input_dir = write_tables(tmp_path, raw_places=[make_place(n) for n in range(200)])
    tilesets = [vector_tiles.TilesetSpec("places", PLACES, "basic_category", 8, 9)]
    expected = vector_tiles.vector_tiles(
        spark, input_dir, tilesets, features_per_part=20
    ).collect()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = vector_tiles.vector_tiles(
            spark, input_dir, tilesets, features_per_part=20
        ).collect()
    assert sum(row.feature_count for row in expected) == 2 * 200
    assert sorted(actual) == sorted(expected)


def test_subpixel_geometries_produce_no_tiles(spark, tmp_path):
    rows = [{"id": "speck", "geometry": plain.rectangle(1, 1, 1.0001, 1.0001).wkb()}]
    tilesets = [vector_tiles.TilesetSpec("all", BUILDINGS, "class", 0, 0)]
    tiles_df = vector_tiles.vector_tiles(
        spark, write_tables(tmp_path, raw_buildings=rows), tilesets
    )
    assert tiles_df.collect() == []


def test_tile_length_prefixes_count_bytes_across_varint_boundaries(spark):
    sizes = [*range(95, 130), *range(16_350, 16_390), 1 << 21]
    names = ["", *("é" + "x" * size for size in sizes)]
    df = spark.createDataFrame(
        [(name, b"\x12\x00") for name in names], ["name", "features"]
    )
    tiles = df.select(mvt.encode_tile("name", "features")).collect()
    for name, (tile,) in zip(names, tiles, strict=True):
        (layer,) = map(read_message, read_message(tile)[3])
        assert (layer[1], layer[2], layer[5]) == ([name.encode()], [b""], [4096])


def test_coastal_viewport_has_max_zoom_tile_in_every_tileset(spark, tmp_path):
    def make_feature(size, **values):
        return {
            "id": f"{size}",
            "geometry": plain.rectangle(1, 1, 1 + size, 1 + size).wkb(),
            **values,
        }

    input_dir = write_tables(
        tmp_path,
        raw_places=[{"id": "p", "geometry": plain.point(1, 1).wkb()}],
        raw_buildings=[make_feature(0.001)],
        raw_water=[make_feature(0.002), make_feature(2, subtype="ocean")],
        raw_division_areas=[make_feature(2)],
    )
    x, y = (
        int(coord // 4096)
        for coord in project_to_tile_units(plain.point(1, 1), 14).vertices[0]
    )
    visible_layers = [
        row.layer
        for row in vector_tiles.vector_tiles(spark, input_dir).collect()
        if (row.zoom, row.tile_x, row.tile_y)
        == (row.max_zoom, x >> 14 - row.zoom, y >> 14 - row.zoom)
    ]
    assert sorted(visible_layers) == [
        "buildings",
        "division_areas",
        "ocean",
        "places",
        "water",
    ]
