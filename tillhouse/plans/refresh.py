"""Run the bronze, silver and gold stages as one pipeline.

Stages are idempotent and share state only through stored tables, so an interrupted or failed run
can be resumed by running the remaining stages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_small_df
from tillhouse.plans.stages import StageResult, build_bronze, build_gold, build_silver
from tillhouse.quality.gates import SILVER_THRESHOLDS, Limits
from tillhouse.reports.gold import GOLD_TABLES
from tillhouse.rfm.scoring import DEFAULT_CUT_POINTS, CutPoints
from tillhouse.sources.catalog import LAYERS, Catalog
from tillhouse.sources.schemas import STAR_TABLES
from tillhouse.sources.tables import Tables
from tillhouse.streaming.ingest import BRONZE_ORDERS, OrderIngest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """A configured pipeline refresh. Only bronze requires ``source``; without ``landing`` no orders are ingested."""

    catalog: Catalog
    source: Tables | None = None
    landing: str | OrderIngest | None = None
    as_of: date | None = None
    limits: Limits = SILVER_THRESHOLDS
    cut_points: CutPoints = DEFAULT_CUT_POINTS
    source_tables: Sequence[str] = STAR_TABLES
    sales_by_month: bool = False

    def run(self, first: str = "bronze", last: str = "gold") -> list[StageResult]:
        """Run the stages from ``first`` to ``last``, raising ``QualityGateError`` if a quality gate fails."""
        results = list(self.stages(first, last))
        for result in results:
            result.enforce()
        return results

    def stages(
        self, first: str = "bronze", last: str = "gold"
    ) -> Iterator[StageResult]:
        """Like ``run``, but yield each stage's result and stop without raising after a failed quality gate."""
        builders = {"bronze": self._bronze, "silver": self._silver, "gold": self._gold}
        for layer in LAYERS[LAYERS.index(first) : LAYERS.index(last) + 1]:
            result = builders[layer]()
            counts = ", ".join(
                f"{table} {row_count:,}"
                for table, row_count in result.row_counts.items()
            )
            log.info(
                "%s %s; rows built: %s",
                layer,
                "is done" if result.passed else "failed its gate",
                counts,
            )
            yield result
            if not result.passed:
                return

    def _bronze(self) -> StageResult:
        if self.source is None:
            raise ValueError("the bronze stage needs a source")
        return build_bronze(self.catalog, self.source, self.landing, self.source_tables)

    def _silver(self) -> StageResult:
        bronze = self.catalog.bronze
        order_records = (
            BRONZE_ORDERS.read(self.catalog) if BRONZE_ORDERS.name in bronze else None
        )
        return build_silver(
            self.catalog, bronze, order_records, self.limits, self.sales_by_month
        )

    def _gold(self) -> StageResult:
        return build_gold(self.catalog, self.as_of, self.cut_points)


def build_run_report(spark: SparkSession, results: Iterable[StageResult]) -> DataFrame:
    """Return one row per table in a full refresh, with its layer's ``status``: ok, failed or skipped."""
    rows = [
        (result.layer, table, row_count, "ok" if result.passed else "failed")
        for result in results
        for table, row_count in result.row_counts.items()
    ]
    if all(layer != "gold" for layer, *_ in rows):
        rows += [("gold", table, None, "skipped") for table in GOLD_TABLES]
    return create_small_df(
        spark, rows, "layer string, table_name string, row_count bigint, status string"
    )
