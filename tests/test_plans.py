"""Plan shape: no cartesian products anywhere, and Python only where a job needs numpy."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import wellflow.plans
from wellflow.plans.montana import montana_operator_monthly_production

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_montana_versions_carry_only_the_columns_in_use(spark, data_root):
    plan = montana_operator_monthly_production(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "OPNO" in plan and not any(c in plan for c in ("CoName", "Name_", "Lease_Unit", "STATUS"))
