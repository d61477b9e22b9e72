"""Find adjacent boundaries by grouping on their shared points.

Shapes are deduplicated first: features with byte-identical geometry share a ``shape_id`` and count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ninefold.functions.geometry import decode_shape, if_usable, latitudes, longitudes
from ninefold.operators.skew import broadcast_if_small, with_group_totals
from ninefold.runtime import checkpoint, row_count

_POINT_KEY = ["lon", "lat"]

# Approximate block size for the self-join, which spreads the shapes at a high-degree point across many tasks.
_SHAPES_PER_BLOCK = 500

# When only sums over neighbours are needed, pairs are materialized only at points with at most this many shapes.
_MAX_PAIRED_SHAPES = 16


def shape_id(geometry_col: str) -> Column:
    """Return a 128-bit hash of the geometry's bytes, or null if the geometry is null."""
    return F.unhex(F.substring(F.sha2(geometry_col, 256), 1, 32)).alias("shape_id")


def find_shape_contacts(boundaries: DataFrame) -> DataFrame:
    """Return a few ``shape_id, contact, points, shapes`` rows per usable shape. Adjacent shapes share a contact.

    One contact represents all ``points`` that belong to the same one or two shapes, such as a whole
    border. A point where more ``shapes`` meet gets its own contact. The output therefore scales with the
    number of shapes rather than with their vertex count or the number of pairs.
    """
    points = checkpoint(_explode_shape_points(boundaries))
    point_stats = points.groupBy(*_POINT_KEY).agg(
        F.min("shape_id").alias("first"),
        F.max("shape_id").alias("last"),
        F.count("*").alias("shapes"),
    )
    is_junction = F.col("shapes") > 2
    junction_key = [F.when(is_junction, F.col(axis)).alias(axis) for axis in _POINT_KEY]
    contacts = checkpoint(
        point_stats.groupBy("first", "last", "shapes", *junction_key).agg(
            F.count("*").alias("points")
        )
    )

    borders = contacts.filter(~is_junction).selectExpr(
        "explode(array_distinct(array(first, last))) AS shape_id",
        "concat(first, last) AS contact",
        "points",
        "shapes",
    )
    junctions = points.join(
        broadcast_if_small(contacts.filter(is_junction), row_count(contacts)),
        _POINT_KEY,
    ).selectExpr(
        "shape_id", "binary(concat_ws(' ', lon, lat)) AS contact", "points", "shapes"
    )
    return borders.unionByName(junctions)


def find_touching_shapes(
    contacts: DataFrame, block_shapes: int = _SHAPES_PER_BLOCK
) -> DataFrame:
    """Return ``shape_a, shape_b, shared_points`` once per pair that shares a contact, including self-pairs."""
    blocked_contacts = checkpoint(contacts).withColumn(
        "blocks", F.ceil(F.col("shapes") / block_shapes)
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return blocked_contacts.selectExpr(
            "contact",
            "points",
            f"shape_id AS shape_{side}",
            f"pmod(xxhash64(shape_id), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["contact", "points", "block_a", "block_b"])
        .filter(F.col("shape_a") <= F.col("shape_b"))
        .groupBy("shape_a", "shape_b")
        .agg(F.sum("points").alias("shared_points"))
    )


def touching_units(
    contacts: DataFrame, max_paired: int = _MAX_PAIRED_SHAPES
) -> tuple[DataFrame, DataFrame]:
    """Return adjacent pairs (``shape_a, shape_b``) and shape group membership (``shape_id, crowd_id``).

    Pairs are not materialized at high-degree points, where more than ``max_paired`` shapes meet. Instead, shapes
    with the same set of high-degree points form a group, represented by its ``crowd_id``. Every pair of
    adjacent shapes, including self-pairs, is covered by exactly one pair of shapes or of groups.
    """
    contacts = checkpoint(contacts)
    is_high_degree = F.col("shapes") > max_paired
    shape_groups = checkpoint(
        contacts.filter(is_high_degree)
        .groupBy("shape_id")
        .agg(F.sort_array(F.collect_list(F.hex("contact"))).alias("crowded"))
        .withColumn("crowd_id", F.unhex(F.sha2(F.array_join("crowded", " "), 256)))
    )
    pairs = find_touching_shapes(contacts.filter(~is_high_degree))
    if row_count(shape_groups):
        for side in ("a", "b"):
            high_degree_points = shape_groups.selectExpr(
                f"shape_id AS shape_{side}", f"crowded AS {side}"
            )
            pairs = pairs.join(high_degree_points, f"shape_{side}", "left")
        group_contacts = shape_groups.selectExpr(
            "crowd_id AS shape_id", "explode(crowded) AS contact", "1L AS points"
        ).distinct()
        group_pairs = find_touching_shapes(
            with_group_totals(group_contacts, ["contact"], {"shapes": F.count("*")})
        )
        pairs = (
            pairs.filter("arrays_overlap(a, b) IS NOT TRUE")
            .drop("a", "b")
            .unionByName(group_pairs)
        )
    return checkpoint(pairs.select("shape_a", "shape_b")), shape_groups.select(
        "shape_id", "crowd_id"
    )


def _explode_shape_points(boundaries: DataFrame) -> DataFrame:
    """Return ``shape_id, lon, lat`` for every distinct point of every usable shape."""
    points = F.arrays_zip(
        longitudes("shape").alias("lon"), latitudes("shape").alias("lat")
    )
    # Shuffle each shape while it is still one row. Its points are then co-located, so distinct() needs no shuffle.
    return (
        boundaries.select(shape_id("geom"), "geom")
        .dropDuplicates(["shape_id"])
        .select("shape_id", decode_shape("geom").alias("shape"))
        .select("shape_id", F.inline(if_usable("shape", points)))
        .distinct()
    )
