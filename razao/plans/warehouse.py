"""Building the silver ledger and the gold star schema from landed tables.

The silver ledger is written once to a table and every gold table is derived
from that written table, so the expensive join and key assignment run once
per build no matter how many gold tables read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from razao.plans import star
from razao.plans.ledger import LedgerKeys, ledger_keys, silver_ledger
from razao.session import scratch_path
from razao.sources.tables import Bronze


@dataclass
class SilverBuild:
    """A written silver ledger with the key maps it was built with."""

    silver: DataFrame
    keys: LedgerKeys
    path: str


@dataclass
class StarBuild:
    """Gold tables derived from one silver build (lazy until written)."""

    silver: SilverBuild
    dims: dict[str, DataFrame] = field(default_factory=dict)
    fact: DataFrame | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dims, "fato_lancamentos": self.fact}


def build_silver(bronze: Bronze, path: str | None = None) -> SilverBuild:
    """Compute the key maps, build the ledger, write it once and read it back."""
    spark = bronze.spark
    keys = ledger_keys(bronze.entries, bronze.allocations, bronze.batches)
    ledger = silver_ledger(
        bronze.entries, bronze.allocations, bronze.batches, bronze.memos, bronze.cost_centers, bronze.accounts, keys
    )
    path = path or scratch_path(spark, "silver")
    ledger.write.mode("errorifexists").parquet(path)
    return SilverBuild(spark.read.parquet(path), keys, path)


def build_star(silver: SilverBuild, bronze: Bronze) -> StarBuild:
    """The seven dimensions and the fact, all read from the written silver table."""
    s = silver.silver
    dims = {
        "dim_calendario": star.dim_calendar(s),
        "dim_centro_custo": star.dim_cost_center(s),
        "dim_conta": star.dim_account(s),
        "dim_filial": star.dim_branch(s, bronze.branches, bronze.companies),
        "dim_lancamentos": star.dim_entry(s),
        "dim_lote": star.dim_batch(s),
        "dim_rateio": star.dim_allocation(s),
    }
    return StarBuild(silver, dims, star.fact_ledger(s))
