"""Run a long audit in checkpointed batches so that it can be stopped and resumed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, zeroifnull

from ontoprobe.operators.audit import AUDIT_SCHEMA, Auditor
from ontoprobe.operators.scratch import materialize, scratch_scope
from ontoprobe.sinks.stored_table import StoredTable


def open_audit_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of completed audit rows, each tagged with the ``attempt`` that wrote it."""
    return StoredTable(spark, path, f"{AUDIT_SCHEMA}, attempt INT")


def resume_audit(
    iris: DataFrame,
    auditor: Auditor,
    path: str,
    batch_lines: int = 1_000_000,
    max_batches: int | None = None,
) -> int:
    """Audit the lines not yet in the store at ``path`` and return the number of remaining batches.

    Results are committed atomically in batches of about ``batch_lines`` lines, so a crash loses at most
    one batch. ``max_batches`` stops the attempt early, for example to fit a time slot.
    """
    store = open_audit_store(iris.sparkSession, path)
    completed = store.read()
    pending = materialize(iris.join(completed, "line_no", "left_anti"))
    num_batches = math.ceil(pending.count() / batch_lines)
    if not num_batches:
        return 0

    attempt = completed.select(zeroifnull(F.max("attempt")) + 1).first()[0]
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    upper_bounds = sorted(
        set(pending.select(percentile_approx("line_no", quantiles)).first()[0])
    )
    batch_ranges = list(zip([None, *upper_bounds], upper_bounds))[:max_batches]
    for lower, upper in batch_ranges:
        batch = pending.filter(
            col("line_no") <= upper
            if lower is None
            else col("line_no").between(lower + 1, upper)
        )
        with scratch_scope(iris.sparkSession):
            store.append(auditor(batch).withColumn("attempt", lit(attempt)))
    return len(upper_bounds) - len(batch_ranges)
