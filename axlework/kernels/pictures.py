"""Image decoding, resizing and annotation, plus affine transforms and feature extraction for image tensors."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
from numpy.typing import ArrayLike

IMAGE_SIZE = 32

_PPM_SEPARATOR = rb"(?:\s|#[^\r\n]*[\r\n])+"
_PPM_DIMENSION = rb"0*([1-9][0-9]{0,8})"
_PPM_HEADER = re.compile(
    _PPM_SEPARATOR.join([rb"P6", _PPM_DIMENSION, _PPM_DIMENSION, rb"0*255\s"])
)

_ORIENTATION_BINS = 8


def decode_ppm(content: bytes) -> np.ndarray | None:
    """Decode a binary PPM file to a (height, width, 3) array, or return None if it is invalid or truncated."""
    header = _PPM_HEADER.match(content)
    if not header:
        return None
    width, height = map(int, header.groups())
    if len(content) - header.end() < 3 * width * height:
        return None
    return np.frombuffer(content, np.uint8, 3 * width * height, header.end()).reshape(
        height, width, 3
    )


def encode_ppm(picture: np.ndarray) -> bytes:
    return (
        b"P6\n%d %d\n255\n" % (picture.shape[1], picture.shape[0]) + picture.tobytes()
    )


def draw_boxes(
    picture: np.ndarray, boxes: Iterable[Mapping[str, int]], colour: Sequence[int]
) -> np.ndarray:
    """Return a copy of the image with a two-pixel border drawn inside each box, clipped to the image bounds."""
    annotated = picture.copy()
    for box in boxes:
        left = box["x"]
        top = box["y"]
        right = box["x"] + box["w"]
        bottom = box["y"] + box["h"]
        horizontal_edges = [
            (top, top + 2, left, right),
            (bottom - 2, bottom, left, right),
        ]
        vertical_edges = [
            (top, bottom, left, left + 2),
            (top, bottom, right - 2, right),
        ]
        for row_start, row_end, col_start, col_end in np.maximum(
            horizontal_edges + vertical_edges, 0
        ):
            annotated[row_start:row_end, col_start:col_end] = colour
    return annotated


def _sample_bilinear(
    picture: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sample fractional coordinates with bilinear interpolation, clamping them to the image bounds."""
    height, width = picture.shape[:2]
    rows = np.clip(rows, 0, height - 1)
    columns = np.clip(columns, 0, width - 1)
    top, left = rows.astype(int), columns.astype(int)
    bottom = np.minimum(top + 1, height - 1)
    right = np.minimum(left + 1, width - 1)
    frac_y = (rows - top)[..., None]
    frac_x = (columns - left)[..., None]
    upper = picture[top, left] * (1 - frac_x) + picture[top, right] * frac_x
    lower = picture[bottom, left] * (1 - frac_x) + picture[bottom, right] * frac_x
    return upper * (1 - frac_y) + lower * frac_y


def resized(picture: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation at the output pixel centres, rounding values to the nearest integer."""
    rows, columns = (
        (np.arange(size) + 0.5) * side / size - 0.5
        for side, size in zip(picture.shape, (height, width))
    )
    return np.rint(_sample_bilinear(picture, rows[:, None], columns[None, :]))


def to_tensor(picture: np.ndarray) -> np.ndarray:
    """Letterbox an image onto a black square, preserving its aspect ratio, and scale values to [0, 1]."""
    sides = picture.shape[:2]
    max_side = max(picture.shape[:2])
    if sides == (IMAGE_SIZE, IMAGE_SIZE):
        return picture.astype(np.float32) / 255
    height, width = (max(1, IMAGE_SIZE * side // max_side) for side in sides)
    top, left = (IMAGE_SIZE * (max_side - side) // (2 * max_side) for side in sides)
    tensor = np.zeros((IMAGE_SIZE, IMAGE_SIZE, 3), np.float32)
    tensor[top : top + height, left : left + width] = (
        resized(picture, height, width) / 255
    )
    return tensor


def affine_transform(
    tensors: np.ndarray,
    rotation: ArrayLike,
    shift_x: ArrayLike,
    shift_y: ArrayLike,
    zoom: ArrayLike,
) -> np.ndarray:
    """Rotate anticlockwise by ``rotation`` turns, translate by fractions of the image size, then zoom about the centre.

    For a batch of tensors, each parameter takes one value per tensor.
    """
    rotation, shift_x, shift_y, zoom = (
        np.reshape(param, (-1, 1, 1)) for param in (rotation, shift_x, shift_y, zoom)
    )
    centre = (IMAGE_SIZE - 1) / 2
    offsets = np.arange(IMAGE_SIZE) - centre
    y = offsets[:, None] / zoom - shift_y * IMAGE_SIZE
    x = offsets / zoom - shift_x * IMAGE_SIZE
    sin = np.sin(2 * np.pi * rotation)
    cos = np.cos(2 * np.pi * rotation)
    rows = np.clip(centre + cos * y + sin * x, 0, IMAGE_SIZE - 1)
    columns = np.clip(centre + cos * x - sin * y, 0, IMAGE_SIZE - 1)
    top = np.minimum(np.floor(rows), IMAGE_SIZE - 2)
    left = np.minimum(np.floor(columns), IMAGE_SIZE - 2)
    top_left_idx = (top * IMAGE_SIZE + left).astype(
        int
    ) + IMAGE_SIZE * IMAGE_SIZE * np.arange(len(rows))[:, None, None]
    bottom_weight = rows - top
    right_weight = columns - left
    top_weight = 1 - bottom_weight
    left_weight = 1 - right_weight

    def interpolate_row(channel: np.ndarray) -> np.ndarray:
        return (
            channel.take(top_left_idx) * left_weight
            + channel[1:].take(top_left_idx) * right_weight
        )

    channels = np.ascontiguousarray(tensors.reshape(-1, 3).T, float)
    warped = np.array(
        [
            interpolate_row(channel) * top_weight
            + interpolate_row(channel[IMAGE_SIZE:]) * bottom_weight
            for channel in channels
        ],
        np.float32,
    )
    return np.moveaxis(warped, 0, -1).reshape(tensors.shape)


def _sum_pool(values: np.ndarray, height: int, width: int) -> np.ndarray:
    return reduce(
        np.add,
        (
            values[..., row::height, column::width]
            for row, column in np.ndindex(height, width)
        ),
    )


def extract_features(tensors: np.ndarray) -> np.ndarray:
    """Extract illumination-robust features per tensor: local contrast, opponent colours and edge orientations."""
    batch_shape = tensors.shape[:-3]
    channels = np.ascontiguousarray(np.moveaxis(tensors, -1, 0))
    intensity = channels.sum(axis=0) / 3
    centre_crop = intensity[
        ..., IMAGE_SIZE // 4 : -IMAGE_SIZE // 4, IMAGE_SIZE // 4 : -IMAGE_SIZE // 4
    ].reshape(*batch_shape, 1, 1, -1)
    contrast = (intensity - centre_crop.mean(axis=-1)) / (
        centre_crop.std(axis=-1) + 0.02
    )
    red, green, blue = channels / (intensity + 0.1)
    colours = [
        _sum_pool(colour, 4, 4) / 16
        for colour in (red - green, (red + green) / 2 - blue)
    ]
    grad_y, grad_x = (
        grad.astype(float) for grad in np.gradient(contrast, axis=(-2, -1))
    )
    angles = np.arange(_ORIENTATION_BINS) * 2 * np.pi / _ORIENTATION_BINS
    responses = (
        np.maximum(grad_x * cos + grad_y * sin, 0)
        for cos, sin in zip(np.cos(angles), np.sin(angles))
    )
    edges = [
        2 * np.sqrt(_sum_pool(_sum_pool(response, 4, 1), 1, 4) / 16)
        for response in responses
    ]
    feature_maps = (
        _sum_pool(_sum_pool(contrast, 1, 2), 2, 1) / 4,
        np.stack(colours, axis=-1),
        np.stack(edges, axis=-1),
    )
    return np.concatenate(
        [feature_map.reshape(*batch_shape, -1) for feature_map in feature_maps],
        axis=-1,
        dtype=np.float32,
    )
