"""Serialize numeric arrays into one compressed blob, to avoid shuffling billions of tiny rows."""

import numpy as np
import zstandard

_COMPRESSION_LEVEL = 1


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 1-D int64 arrays, one byte plane at a time. Small non-negative values compress best."""
    shapes = [(_width(array), len(array)) for array in arrays]
    compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compressobj()
    chunks = [
        compressor.compress(
            np.array(
                [len(shapes), *(n for shape in shapes for n in shape)], "<i8"
            ).tobytes()
        )
    ]
    for array, (width, _) in zip(arrays, shapes, strict=True):
        for plane in (
            (array >> 8 * byte_index).astype(np.uint8) for byte_index in range(width)
        ):
            chunks += [
                compressor.compress(plane),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(blob: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a blob produced by ``pack``."""
    buffer = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(blob), np.uint8
    )
    offset = 8 + 16 * int(buffer[:8].view("<i8")[0])
    arrays = []
    for width, length in buffer[8:offset].view("<i8").reshape(-1, 2).tolist():
        padded = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            padded[:, byte_index], offset = (
                buffer[offset : offset + length],
                offset + length,
            )
        arrays.append(padded.view("<i8").ravel())
    return arrays


def _width(array: np.ndarray) -> int:
    return (
        8
        if array.min(initial=0) < 0
        else (int(array.max(initial=0)).bit_length() + 7) // 8
    )
