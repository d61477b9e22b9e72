"""Rasterize pixel runs onto square canvases and encode them as PNG. Runs on executors.

A pixel holds 0 for no data or a 1-based palette index. Overlapping features resolve to the highest
index, so canvases can be painted and merged in any order. Canvases are passed between stages
as compressed pixel buffers.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

TILE_PIXELS = 256
TILE_KEY = ["tile_x", "tile_y", "zoom"]

_TILES_PER_BATCH = 256
_ROWS_PER_SLICE = 256


def paint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rasterize boundaries into one canvas per tile and layer. The input must be sorted by tile.

    Each row holds a boundary's pixel ``runs`` and its ``fills``: a colour for each layer that shows it.
    """

    def paint_tiles() -> Iterator[dict]:
        for key, batch_slices in _group_sorted_batches(batches, TILE_KEY):
            canvases = defaultdict(_blank_tile)
            feature_counts = Counter()
            for batch_slice in batch_slices:
                pixel_indices, row_indices = _expand_pixel_runs(batch_slice["runs"])
                for layer, colors in _colors_by_layer(batch_slice["fills"]):
                    np.maximum.at(canvases[layer], pixel_indices, colors[row_indices])
                    feature_counts[layer] += np.count_nonzero(colors)
            for layer, pixels in canvases.items():
                yield {
                    **key,
                    "layer": layer,
                    "feature_count": feature_counts[layer],
                    "image": zlib.compress(pixels, 1),
                }

    return _to_record_batches(paint_tiles())


def merge(
    batches: Iterable[pa.RecordBatch], palette: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge canvases into one PNG image per tile and layer. The input must be sorted by tile and layer."""

    def merge_tiles() -> Iterator[dict]:
        for key, batch_slices in _group_sorted_batches(batches, [*TILE_KEY, "layer"]):
            pixels, feature_count = _blank_tile(), 0
            for batch_slice in batch_slices:
                feature_count += int(batch_slice["feature_count"].to_numpy().sum())
                for image in batch_slice["image"].to_pylist():
                    np.maximum(
                        pixels,
                        np.frombuffer(zlib.decompress(image), np.uint8),
                        out=pixels,
                    )
            yield {
                **key,
                "feature_count": feature_count,
                "image": encode_png(pixels, palette),
            }

    return _to_record_batches(merge_tiles())


def encode_png(pixels: np.ndarray, palette: Sequence[str]) -> bytes:
    """Encode pixels as an indexed-colour PNG in which index 0 is transparent."""
    unfiltered_scanlines = np.pad(
        pixels.reshape(TILE_PIXELS, TILE_PIXELS), ((0, 0), (1, 0))
    )
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", TILE_PIXELS, TILE_PIXELS, 8, 3, 0, 0, 0),
        b"PLTE"
        + bytes.fromhex(
            "".join(color.removeprefix("#") for color in ("#000000", *palette))
        ),
        b"tRNS\0",
        b"IDAT" + zlib.compress(unfiltered_scanlines, 3),
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _blank_tile() -> np.ndarray:
    return np.zeros(TILE_PIXELS**2, np.uint8)


def _expand_pixel_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Expand runs into pixel indices and the index of each pixel's source row."""
    starts, lengths = (
        runs.flatten().field(name).to_numpy() for name in ("start", "length")
    )
    pixel_indices = np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    ) + np.arange(lengths.sum())
    return pixel_indices, np.repeat(runs.value_parent_indices().to_numpy(), lengths)


def _colors_by_layer(fills: pa.ListArray) -> Iterator[tuple[str, np.ndarray]]:
    """Return each layer with its colour index per row, using 0 for rows that are not in the layer."""
    layers = fills.flatten().field("layer").dictionary_encode()
    colors = np.zeros((len(layers.dictionary), len(fills)), np.uint8)
    colors[layers.indices.to_numpy(), fills.value_parent_indices().to_numpy()] = (
        fills.flatten().field("color")
    )
    return zip(layers.dictionary.to_pylist(), colors)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group sorted rows by key, streaming each group in small slices to bound memory use."""

    def iter_slices() -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            is_start = np.arange(batch.num_rows) % _ROWS_PER_SLICE == 0
            for column in by:
                values = batch[column].to_numpy(zero_copy_only=False)
                is_start[1:] |= values[1:] != values[:-1]
            starts = np.flatnonzero(is_start)
            for key, start, end in zip(
                batch.select(by).take(starts).to_pylist(), starts, [*starts[1:], None]
            ):
                yield key, batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_slices(), itemgetter(0))
    )


def _to_record_batches(tiles: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for _, indexed_tiles in groupby(
        enumerate(tiles), lambda item: item[0] // _TILES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist([tile for _, tile in indexed_tiles])
