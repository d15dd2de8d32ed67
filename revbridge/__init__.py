"""revbridge: subscription revenue reconciliation and reporting on Apache Spark.

The library reconciles CRM deals against billing subscriptions, classifies every
discrepancy by status, severity and annual cost, expands subscriptions into a
monthly MRR snapshot, reports on it, applies the billing change feed (in batch
and as a stream) and runs declarative data-quality checks.  Every operator is a
plain function from DataFrames to a DataFrame; nothing collects rows to the
driver or reads the clock, so each one runs unchanged on a large cluster.
"""

from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RUN_TS", "LOOKBACK_MONTHS"]
