"""A global grid of map cells with integer IDs that wraps at the antimeridian."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, floor, pmod

from tremorline.functions.numbers import to_column, floor_divide


@dataclass(frozen=True)
class CellGrid:
    """A grid of square cells, `per_degree` per degree, with row-major IDs from the south-west.

    Grid columns wrap at the antimeridian, so longitude 180 falls in the first column.
    """

    per_degree: int

    @property
    def columns(self) -> int:
        return 360 * self.per_degree

    def cell(self) -> Column:
        """Return the ID of the cell containing the row's coordinates, which must be valid."""
        x, y = (
            floor(col(name) * self.per_degree) for name in ("longitude", "latitude")
        )
        return self._number(x, y)

    def corner(self) -> Column:
        """Return the corner nearest to the row's coordinates, as the ID of the cell north-east of it."""
        x, y = (
            floor(col(name) * self.per_degree + 0.5)
            for name in ("longitude", "latitude")
        )
        return self._number(x, y)

    def x(self, cell_id: Column | str) -> Column:
        """Return the cell's western edge, in cells from the prime meridian."""
        return (pmod(to_column(cell_id), self.columns) - self.columns // 2).cast("int")

    def y(self, cell_id: Column | str) -> Column:
        """Return the cell's southern edge, in cells from the equator."""
        return floor_divide(cell_id, self.columns).cast("int")

    def around(self, cell_id: Column | str) -> Column:
        """Return an array with the IDs of the cell and its eight neighbors."""
        return self._block(cell_id, steps=(-1, 0, 1))

    def at_corner(self, corner_id: Column | str) -> Column:
        """Return an array with the IDs of the four cells that share a corner."""
        return self._block(corner_id, steps=(-1, 0))

    def _block(self, cell_id: Column | str, steps: tuple[int, ...]) -> Column:
        x, y = self.x(cell_id), self.y(cell_id)
        return array(*(self._number(x + dx, y + dy) for dy in steps for dx in steps))

    def _number(self, x: Column, y: Column) -> Column:
        return y.cast("long") * self.columns + pmod(x + self.columns // 2, self.columns)
