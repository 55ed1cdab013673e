"""Semantic model defining the measures and dimensions of each Gold view."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import explode_periods
from cupel.layers import gold
from cupel.storage.store import TableStore


class View(NamedTuple):
    """A view's dimensions (key first) and its measures as SQL aggregate expressions."""

    dimensions: Sequence[str]
    measures: Mapping[str, str]


VIEWS = {
    gold.FACTS: View(
        dimensions=("transaction_id", "entity_id", "transaction_date"),
        measures={
            "transaction_amount_sum": "sum(transaction_amount)",
            "transaction_count": "count(*)",
            "average_transaction_amount": "avg(transaction_amount)",
        },
    ),
    gold.DIMENSION: View(
        dimensions=("entity_id", "entity_acquisition_date"),
        measures={"entity_count": "count(*)"},
    ),
    gold.DAILY_METRICS: View(
        dimensions=("metric_date",),
        measures={
            "daily_revenue": "sum(daily_revenue)",
            "daily_active_entities": "sum(daily_active_entities)",
        },
    ),
}


class SemanticModel:
    """Computes the measures declared in ``VIEWS`` from tables keyed by view name."""

    def __init__(
        self, tables: Mapping[str, DataFrame], entities_df: DataFrame | None = None
    ) -> None:
        self._tables = tables
        self._entities = entities_df

    @classmethod
    def from_facts(cls, facts_df: DataFrame) -> "SemanticModel":
        """Build a model whose views are computed lazily from the fact table."""
        entities_df = gold.aggregate_by_entity(facts_df)
        tables = {
            gold.FACTS: facts_df,
            gold.DIMENSION: gold.build_entity_dimension(entities_df),
            gold.DAILY_METRICS: gold.compute_daily_metrics(facts_df),
        }
        return cls(tables, entities_df)

    @classmethod
    def from_store(cls, store: TableStore) -> "SemanticModel":
        """Build a model from the tables written by the Gold job."""
        return cls({name: store.read(name) for name in VIEWS})

    def register_views(self) -> None:
        """Register each table as a temporary SQL view under its view name."""
        for name, df in self._tables.items():
            df.createOrReplaceTempView(name)

    def measure(
        self, view: str, measures: Sequence[str] = (), by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``measures`` (all by default) by the dimensions in ``by``.

        Raises ``ValueError`` for an undeclared view, measure or dimension.
        """
        aggregates = _build_aggregates(view, measures, by)
        return self._tables[view].groupBy(*by).agg(*aggregates)

    def cube(
        self, view: str, by: Mapping[str, str], measures: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate measures by every combination of the dimensions in ``by``, in one pass.

        ``by`` maps each dimension to a short label. ``grouped_by`` concatenates the labels of the
        grouping set, or is ``none`` for the grand total. It distinguishes a rolled-up dimension
        from one whose value is null.
        """
        aggregates = _build_aggregates(view, measures, by)
        grouping_labels = [
            F.when(F.grouping(name) == 0, label) for name, label in by.items()
        ]
        grouped_by = F.coalesce(
            F.nullif(F.concat_ws("_", *grouping_labels), F.lit("")), F.lit("none")
        )
        cube_df = (
            self._tables[view]
            .cube(*by)
            .agg(*aggregates, grouped_by.alias("grouped_by"))
        )
        return cube_df.select("grouped_by", *cube_df.columns[:-1])

    def facts_by_entity(self, by: Sequence[str]) -> DataFrame:
        """Return entity counts and transaction totals grouped by dimensions of the entity view.

        Facts are aggregated per entity before the join, which counts each entity once and avoids
        skew. A model built from facts already has these aggregates and skips the join.
        """
        if self._entities is None:
            totals_df = (
                self._tables[gold.FACTS]
                .groupBy("entity_id")
                .agg(*gold.total_aggregates())
            )
            entities_df = self._tables[gold.DIMENSION].join(totals_df, "entity_id")
        else:
            entities_df = gold.build_entity_dimension(
                self._entities, keep=["transactions", "revenue"]
            )
        return entities_df.groupBy(*by).agg(
            *_build_aggregates(gold.DIMENSION, (), by),
            F.sum("transactions").alias("transaction_count"),
            F.sum("revenue").alias("transaction_amount_sum"),
        )

    def days_by_period(self) -> DataFrame:
        """Roll up the daily measures by month, quarter and year.

        Summed active entities are entity-days, not a distinct count.
        """
        return (
            self._tables[gold.DAILY_METRICS]
            .select("*", explode_periods(F.col("metric_date")))
            .groupBy("grain", "period")
            .agg(
                *_build_aggregates(gold.DAILY_METRICS, (), ()),
                F.count("*").alias("observed_days"),
            )
        )


def _build_aggregates(
    view: str, measures: Sequence[str], by: Collection[str]
) -> list[Column]:
    _require_declared("view", [view], VIEWS)
    view_def = VIEWS[view]
    _require_declared("measure", measures, view_def.measures)
    _require_declared("dimension", by, view_def.dimensions)
    return [
        F.expr(view_def.measures[name]).alias(name)
        for name in measures or view_def.measures
    ]


def _require_declared(
    kind: str, names: Collection[str], declared: Collection[str]
) -> None:
    for name in names:
        if name not in declared:
            raise ValueError(f"unknown {kind} {name!r}; choose from {list(declared)}")
