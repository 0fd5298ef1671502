"""The star schema interface used by the analyses, read from the stored marts or derived from raw rows."""

from abc import ABC, abstractmethod
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.sql import key_hash
from shelfline.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    broadcast_materialised_if_small,
)
from shelfline.plans.cleaning.repairs import SIZE_REPAIR, VISIBILITY_REPAIR, clean
from shelfline.plans.marts import models
from shelfline.plans.marts.build import get_marts_snapshot
from shelfline.session import run_parallel_or_raise
from shelfline.sources.store import Snapshot
from shelfline.sources.tables import read_table

PRODUCT_ATTRIBUTES = ("item_category", "price_tier")


class StarSchema(ABC):
    """A fact table with its product and outlet dimensions."""

    spark: SparkSession

    @property
    @abstractmethod
    def facts(self) -> DataFrame:
        """One row per listing: item_id, outlet_id, price, shelf fraction and potential."""

    @property
    @abstractmethod
    def pairs(self) -> DataFrame:
        """The item_id and outlet_id of every fact. May contain duplicates."""

    @abstractmethod
    def products(self, *attributes: str) -> DataFrame:
        """Return one row per item_id, with the given product dimension columns."""

    @abstractmethod
    def outlets(self, *attributes: str) -> DataFrame:
        """Return one row per outlet_id, with the given outlet dimension columns."""

    def facts_with(self, *attributes: str) -> DataFrame:
        """Return the facts enriched with the given dimension attributes."""
        return self.label(self.facts, *attributes)

    def facts_of(self, items: DataFrame) -> DataFrame:
        """Return the facts whose item_id appears in `items`."""
        return null_safe_join(self.facts, items, ["item_id"], "left_semi")

    def some_facts(self, sampling_factor: int) -> DataFrame:
        """Sample about one in `sampling_factor` of each outlet's facts."""
        return _sample_by_hash(self.facts, sampling_factor)

    def label(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add dimension attributes to `df` by item_id or outlet_id, joining only the dimensions needed."""
        missing_attributes = [
            attribute for attribute in attributes if attribute not in df.columns
        ]
        if product_attributes := [
            attribute
            for attribute in missing_attributes
            if attribute in PRODUCT_ATTRIBUTES
        ]:
            df = null_safe_join(df, self.products(*product_attributes), ["item_id"])
        if outlet_attributes := [
            attribute
            for attribute in missing_attributes
            if attribute not in PRODUCT_ATTRIBUTES
        ]:
            df = null_safe_join(df, self.outlets(*outlet_attributes), ["outlet_id"])
        return df


class StoredStarSchema(StarSchema):
    """A star schema backed by a snapshot of the published marts."""

    def __init__(self, marts: Snapshot):
        self.spark = marts.store.spark
        self._marts = marts
        self._measured_outlets: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def facts(self) -> DataFrame:
        return self._marts.read("fact_sales")

    @property
    def pairs(self) -> DataFrame:
        return self.facts.select(*models.FACT_GRAIN)

    def products(self, *attributes: str) -> DataFrame:
        return self._marts.read("dim_product").select("item_id", *attributes)

    def outlets(self, *attributes: str) -> DataFrame:
        if attributes not in self._measured_outlets:
            outlets = self._marts.read("dim_outlet").select("outlet_id", *attributes)
            self._measured_outlets[attributes] = broadcast_materialised_if_small(
                outlets
            )
        return self._measured_outlets[attributes]

    def some_facts(self, sampling_factor: int) -> DataFrame:
        """Sample the facts using bucket pruning.

        An outlet's items are spread evenly over its bucket range, so only the first buckets of each range are read.
        """
        buckets = self._marts.buckets("fact_sales")
        if buckets is None:
            return super().some_facts(sampling_factor)
        sampled_per_range = ceil(buckets.stride / sampling_factor)
        bucket_ids = [
            bucket
            for bucket in range(buckets.count)
            if bucket % buckets.stride < sampled_per_range
        ]
        return _sample_by_hash(
            self._marts.read_buckets("fact_sales", bucket_ids),
            sampling_factor * sampled_per_range // buckets.stride,
        )


class DerivedStarSchema(StarSchema):
    """A star schema computed on demand from the raw catalogue, with the same rows as a full build.

    Weights and fat labels are omitted because no analysis reads them.
    """

    def __init__(self, raw: DataFrame):
        self.spark = raw.sparkSession
        self._raw = raw
        # Identifiers, categories, prices, formats and city tiers are the same before and after cleaning.
        self._unrepaired = models.stg_sales(raw)

    @cached_property
    def _with_shelves(self) -> DataFrame:
        return models.stg_sales(clean(self._raw, (VISIBILITY_REPAIR,)))

    @cached_property
    def facts(self) -> DataFrame:
        return models.listings(self._with_shelves, models.POTENTIAL_FACTORS)

    @property
    def pairs(self) -> DataFrame:
        return self._unrepaired.where(models.IS_LISTING).select(*models.FACT_GRAIN)

    def products(self, *attributes: str) -> DataFrame:
        order_by = (
            ("item_mrp", "item_category")
            if "item_category" in attributes
            else ("item_mrp",)
        )
        return models.dim_product(self._unrepaired, order_by).select(
            "item_id", *attributes
        )

    def outlets(self, *attributes: str) -> DataFrame:
        needs_size_repair = not {
            "outlet_key",
            "outlet_type",
            "outlet_type_rank",
            "outlet_tier",
        }.issuperset(attributes)
        staged = (
            models.stg_sales(clean(self._raw, (SIZE_REPAIR,)))
            if needs_size_repair
            else self._unrepaired
        )
        return models.dim_outlet(staged).select("outlet_id", *attributes)

    def facts_with(self, *attributes: str) -> DataFrame:
        """Enrich the facts, computing the outlets first and broadcasting them if small to avoid shuffling the facts."""
        outlet_attributes = [
            attribute for attribute in attributes if attribute not in PRODUCT_ATTRIBUTES
        ]
        if not outlet_attributes:
            return super().facts_with(*attributes)
        join_inputs = run_parallel_or_raise(
            self.spark,
            {
                "facts": lambda: self.facts,
                "outlets": lambda: broadcast_if_small(self.outlets(*outlet_attributes)),
            },
        )
        return self.label(
            null_safe_join(join_inputs["facts"], join_inputs["outlets"], ["outlet_id"]),
            *attributes,
        )

    def facts_of(self, items: DataFrame) -> DataFrame:
        """Return the facts for `items`, filtering before the shuffle that deduplicates listings."""
        return models.listings(
            null_safe_join(self._with_shelves, items, ["item_id"], "left_semi"),
            models.POTENTIAL_FACTORS,
        )


def read_star_schema(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> StarSchema:
    """Read the warehouse's marts, including merged changes, or derive them from the raw catalogue if it has none."""
    marts = get_marts_snapshot(spark, warehouse)
    return (
        StoredStarSchema(marts)
        if marts
        else DerivedStarSchema(read_table(spark, data_dir, "raw_sales"))
    )


def _sample_by_hash(facts: DataFrame, sampling_factor: int) -> DataFrame:
    return facts.where(f"pmod({key_hash(models.FACT_GRAIN)}, {sampling_factor}) = 0")
