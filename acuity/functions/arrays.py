"""Array column expressions for small grey images stored as raw bytes.

Everything is a built-in higher-order function (transform, slice, concat,
reverse), so images are reshaped and augmented inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_to_ints(content: Column, n: int) -> Column:
    """The first ``n`` bytes of a binary column as unsigned integers 0-255 (fewer when shorter).

    ISO-8859-1 maps every byte to the character with the same code point, so
    decoding, splitting into characters and taking each code point reads the
    bytes in one linear pass.
    """
    chars = F.split(F.decode(F.substring(content, 1, n), "ISO-8859-1"), "")
    # Splitting an empty text gives one empty element; drop it.
    return F.transform(F.filter(chars, lambda c: c != ""), lambda c: F.ascii(c))


def scale(arr: Column, divisor: float = 255.0) -> Column:
    """Every element divided by ``divisor`` (pixels to the unit range)."""
    return F.transform(arr, lambda x: x / F.lit(divisor))


def array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def reshape(flat: Column, width: int) -> Column:
    """Flat row-major array to an array of rows of ``width`` elements."""
    rows = F.floor(F.size(flat) / width).cast("int")
    return F.transform(F.sequence(F.lit(0), rows - 1),
                       lambda r: F.slice(flat, r * width + 1, width))


def mirror(grid: Column) -> Column:
    """Each row reversed (horizontal flip)."""
    return F.transform(grid, lambda row: F.reverse(row))


def shift_right(grid: Column, k: int, width: int) -> Column:
    """Columns moved right by ``k``; the new left columns repeat column 0."""
    return F.transform(grid, lambda row: F.concat(
        F.array_repeat(F.element_at(row, 1), k), F.slice(row, 1, width - k)))


def shift_down(grid: Column, k: int, height: int) -> Column:
    """Rows moved down by ``k``; the new top rows repeat row 0."""
    return F.concat(F.array_repeat(F.element_at(grid, 1), k), F.slice(grid, 1, height - k))


def label_index(label: Column, labels: list[str]) -> Column:
    """0-based position of ``label`` in ``labels``; NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), label)
    return F.when(pos > 0, (pos - 1).cast("int"))


def label_name(index: Column, labels: list[str]) -> Column:
    """Inverse of :func:`label_index`."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1)
