"""Helpers for inspecting the physical plans of a job's intermediate DataFrames."""

import re

from pyspark.sql import DataFrame

from airledger.session import cut_lineage


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    return re.findall(pattern, df._jdf.queryExecution().sparkPlan().toString())


def capture_join_strategies(monkeypatch, module: str) -> set[str]:
    """Return a set that is updated with the planned join strategies of each DataFrame that ``module`` checkpoints."""
    strategies = set()

    def cut_lineage_spy(df: DataFrame) -> DataFrame:
        strategies.update(find_plan_nodes(df, r"\w+Join\b"))
        return cut_lineage(df)

    monkeypatch.setattr(f"{module}.cut_lineage", cut_lineage_spy)
    return strategies
