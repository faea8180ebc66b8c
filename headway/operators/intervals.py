"""Intervals filed by time, so that a look at one instant reads few of them.

Time is cut into cells of a fixed width, and pairs of neighbouring cells form
the cells of the next level, up to one that holds all time.  An interval is
filed once: in the smallest cell that holds it whole.  Whatever covers an
instant then lies in the one cell of each level that the instant falls into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import history as hist

#: The level whose only cell is all time; it holds what is still open.
TOP_LEVEL = 16
CELL = ["time_level", "time_cell"]


def _base_cell(micros: Column, cell_s: int) -> Column:
    return F.floor(micros / F.lit(cell_s * 1_000_000)).cast("bigint")


def filed_in(start: Column, end: Column, cell_s: int) -> list[Column]:
    """Level and cell of the interval ``[start, end)``; a null end is open."""
    first = _base_cell(F.unix_micros(start), cell_s)
    last = F.greatest(first, _base_cell(F.unix_micros(end) - 1, cell_s))
    differ = first.bitwiseXOR(last)  # its highest bit tells from which level on both ends share a cell
    level = F.when(end.isNull(), TOP_LEVEL).when(differ == 0, 0).otherwise(F.least(F.length(F.bin(differ)), F.lit(TOP_LEVEL)))
    cell = F.when(level == TOP_LEVEL, 0).otherwise(F.floor(first / F.pow(F.lit(2.0), level)))
    return [level.cast("int").alias(CELL[0]), cell.cast("bigint").alias(CELL[1])]


def cells_at(instant: Column, cell_s: int) -> Column:
    """The cells that may hold intervals covering ``instant``, as an array with one struct for each level."""
    base = _base_cell(F.unix_micros(instant), cell_s)
    cells = [F.shiftright(base, level) for level in range(TOP_LEVEL)] + [F.lit(0).cast("bigint")]
    return F.array(*[F.struct(F.lit(level).alias(CELL[0]), cell.alias(CELL[1])) for level, cell in enumerate(cells)])


class FiledHistory:
    """A type-2 history stored below ``path``, in one folder for each time cell.

    ``cell_s`` is the width of the smallest cells in seconds; a stored history
    must be read with the width that it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, cell_s: int = 6 * 3600):
        self.spark, self.path, self.cell_s = spark, path, cell_s

    def write(self, history: DataFrame) -> None:
        """Store ``history``; fails if there is one already."""
        filed = history.select("*", *filed_in(F.col(hist.START), F.col(hist.END), self.cell_s))
        filed.hint("rebalance", *CELL).write.partitionBy(*CELL).parquet(self.path)

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def as_of(self, instant: str) -> DataFrame:
        """The rows that hold at ``instant``; only the folders that may have some are read."""
        (cells,) = self.spark.range(1).select(cells_at(F.lit(instant).cast("timestamp"), self.cell_s)).first()
        wanted = F.lit(False)
        for level, cell in cells:
            wanted = wanted | ((F.col(CELL[0]) == level) & (F.col(CELL[1]) == cell))
        return hist.as_of(self._read().where(wanted), F.lit(instant).cast("timestamp")).drop(*CELL)

    def at_each(self, instants: DataFrame, instant_col: str, on: list[str]) -> DataFrame:
        """For each row of ``instants``, the history rows equal in ``on`` that hold at its ``instant_col``.

        An equi-join by cell: an instant meets only what is filed in its own cells.
        """
        asked = instants.select("*", F.explode(cells_at(F.col(instant_col), self.cell_s)).alias("_cell")).select(
            *instants.columns, "_cell.*")
        return hist.as_of(asked.join(self._read(), [*on, *CELL]), F.col(instant_col)).drop(*CELL)
