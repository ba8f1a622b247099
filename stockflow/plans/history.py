"""Fulfilment runs kept in a lasting error log, run audit and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.history import History

ERRORS, AUDIT, LEDGER = "order_errors", "run_audit", "ledger"


def open_history(spark: SparkSession, folder: str, errors: DataFrame, runs: DataFrame) -> History:
    """The history in ``folder``; a new one starts with the given log and audit."""
    history = History(spark, folder)
    if not history.version:
        history.commit({ERRORS: [history.write_part(errors)], AUDIT: [history.write_part(runs)]})
    return history


def with_new_ids(errors: DataFrame, held: DataFrame) -> DataFrame:
    """``errors`` with ids above all in ``held``, in the order of their own ids."""
    last = held.agg(F.max("error_id")).first()[0]
    first = errors.agg(F.min("error_id")).first()[0]
    shift = 0 if last is None or first is None else last + 1 - first
    return errors.withColumn("error_id", F.col("error_id") + F.lit(shift).cast("long"))


def record_runs(history: History, audit: DataFrame, errors: DataFrame, accepted: DataFrame) -> None:
    """Record the runs of ``audit`` with their ``errors`` and ``accepted`` ids (run_id, order_id).

    What the tables held under these run ids is replaced, so recording a run
    twice adds nothing.  All three tables change at once; a stop on the way
    leaves the version before.
    """
    runs = audit.select("run_id").distinct()
    kept = {name: history.without(name, runs) for name in (ERRORS, AUDIT, LEDGER)}
    # Ids count up from everything logged so far, also from rows that are replaced.
    errors = with_new_ids(errors, history.table(ERRORS)).select(*history.table(ERRORS).columns)
    history.commit({ERRORS: [*kept[ERRORS], history.write_part(errors)],
                    AUDIT: [*kept[AUDIT], history.write_part(audit.select(*history.table(AUDIT).columns))],
                    LEDGER: [*kept[LEDGER], history.write_part(accepted.select("run_id", "order_id"))]})


def compare_runs(audit: DataFrame, errors: DataFrame) -> DataFrame:
    """Each run's counts beside the errors logged for it; errors without a run form one row."""
    logged = errors.groupBy("run_id").agg(F.count("*").alias("errors_logged"), F.count_if(~F.col("resolved")).alias("unresolved"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (audit.select("run_id", "status", "total_failed", "total_skipped").join(logged, "run_id", "full_outer")
            .select("run_id", "status", "total_failed", "total_skipped", zero("errors_logged"), zero("unresolved"))
            .withColumn("unlogged", (F.col("total_failed") + F.col("total_skipped") - F.col("errors_logged")).cast("int")))


COMPARE_RUNS_SQL = """
SELECT run_id, status, total_failed, total_skipped, coalesce(n, 0) AS errors_logged, coalesce(u, 0) AS unresolved,
       (total_failed + total_skipped - coalesce(n, 0))::INTEGER AS unlogged
FROM run_audit FULL JOIN (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE NOT resolved) AS u FROM order_errors GROUP BY run_id) USING (run_id)
"""
