"""The good-decision rule as a native expression (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.schema import GOOD_DECISION


def is_good_decision(decision: Column | str, good: str = GOOD_DECISION) -> Column:
    """Boolean: the decision is the good code in either letter case.

    No trimming or Unicode folding: " A", "AA" and a full-width letter are not
    good. NULL stays NULL.
    """
    col = F.col(decision) if isinstance(decision, str) else decision
    return col.isin(good.upper(), good.lower())


def good_decision_flag(decision: Column | str, good: str = GOOD_DECISION) -> Column:
    """The stored flag: ``"true"``, ``"false"``, or NULL for a NULL decision."""
    return is_good_decision(decision, good).cast("string")
