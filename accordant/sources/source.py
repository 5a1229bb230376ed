"""A raw input table for a pipeline run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from accordant.dataflow.storage import spool
from accordant.functions.columns import quoted

POSITION = "_position"
RAW_CELLS = "_raw_cells"


@dataclass(frozen=True)
class Source:
    """A raw DataFrame and the name that identifies it in lineage and reports.

    Attributes:
        order_column: a unique integer column that defines row order. "First" always means its lowest value.
        carried: passthrough metadata columns that are not cleaned, compared or scored.
        details: metadata detected by the loader, such as the encoding; copied into the run summary.
    """

    name: str
    rows: DataFrame
    order_column: str = "row_id"
    carried: tuple[str, ...] = ()
    details: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def in_current_order(cls, name: str, df: DataFrame) -> "Source":
        """Create a source with a generated order column, materialized so that retries cannot change the order."""
        return cls(
            name,
            spool(df.withColumn(POSITION, F.monotonically_increasing_id())),
            POSITION,
        )

    def with_raw_cells(self) -> "Source":
        """Return a copy with a passthrough ``RAW_CELLS`` struct of the original data values, including missing markers."""
        raw_cells = F.struct(*map(quoted, self.data_columns))
        return replace(
            self,
            rows=self.rows.withColumn(RAW_CELLS, raw_cells),
            carried=(*self.carried, RAW_CELLS),
        )

    @property
    def data_fields(self) -> list[StructField]:
        return [
            column
            for column in self.rows.schema
            if column.name not in (self.order_column, *self.carried)
        ]

    @property
    def data_columns(self) -> list[str]:
        return [column.name for column in self.data_fields]
