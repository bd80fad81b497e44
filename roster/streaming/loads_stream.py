"""The incremental load as a Structured Streaming job over the call log.

``load_request`` is read as a stream. Each micro-batch's calls are applied
with the set-based pass of ``IncrementalLoader`` and published atomically:

* calls already applied (a call logged twice, a replayed batch) are skipped
  by an anti-join with the applied-calls table;
* when every new call comes after the last applied one, only the new calls
  are applied, on top of the current stored tables;
* when a call arrives out of order, it and the applied calls after it are
  applied again, which gives exactly the result of applying all in order;
* the store's last commit records the micro-batch id, so a batch replayed
  after a restart (Spark re-runs the last uncommitted batch) changes nothing;
* batches log their employee writes rather than rewriting the employee
  table, which is rewritten once when the available log has been read.

After each applied batch, ``after_batch`` callbacks refresh live tables
(reports, headcounts). Each receives the store and the batch's change (the
employees before it and the new writes), or ``None`` when the batch
applied earlier calls again and the live tables must be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.plans import loads as L
from roster.sources.store import TableStore
from roster.sources.tables import Inputs
from roster.streaming.live import BatchChange
from roster.streaming.sources import table_stream

AfterBatch = Callable[[TableStore, "BatchChange | None"], dict[str, DataFrame]]


def _apply_batch(
    loader: L.IncrementalLoader, store_root: str, batch: DataFrame, batch_id: int,
    after_batch: list[AfterBatch],
) -> None:
    spark = batch.sparkSession
    store = TableStore(spark, store_root)
    behind = bool(after_batch) and "batch_id" in store.meta and store.meta.get("live") is None
    if store.meta.get("batch_id", -1) >= batch_id:
        if behind:  # stopped after the batch was published, before the live tables were
            run_hooks(store, after_batch, None, store.meta)
        return
    meta = {"step": "incremental", "chunk": "stream", "batch_id": batch_id}
    first = not store.has("applied_calls")
    applied = L.apply_new_calls(loader, store, batch, meta)
    if applied is None:
        store.publish(meta={**store.meta, **meta})
        return
    change = None
    if not applied.repaired and not behind:
        writes = store.read_staged(applied.staged["employee_writes"])
        # the employees as they were: files of the earlier version stay in place
        change = BatchChange(before=applied.before.employee, writes=writes, first=first)
    run_hooks(store, after_batch, change, meta)


def run_hooks(store: TableStore, hooks: list[AfterBatch], change: BatchChange | None, meta: dict) -> None:
    """Stage and publish each hook's live tables, in order; the last publish marks them as current."""
    for k, hook in enumerate(hooks, 1):
        live = hook(store, change)
        paths = {name: store.stage(name, df) for name, df in live.items()}
        store.publish(replace=paths, meta={**meta, "live": "current"} if k == len(hooks) else meta)


def run_load_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    work_dir: str,
    after_batch: list[AfterBatch] | None = None,
    max_files_per_batch: int | None = None,
    calls_stream: DataFrame | None = None,
) -> TableStore:
    """Apply every call in the log as a stream, until the available log is read.

    The stored tables must hold a full load. Progress lives in the stream's
    checkpoint (``<work_dir>/load-stream-checkpoint``) and in the store's
    commit records; rerunning with the same folders continues where it
    stopped. ``calls_stream`` replaces the default stream of ``load_request``
    (for a log that lands somewhere else).
    """
    inputs = Inputs.read(spark, folder)
    loader = L.IncrementalLoader(spark, inputs, store)
    hooks = list(after_batch or [])
    if calls_stream is None:
        calls_stream = table_stream(spark, folder, "load_request", max_files_per_batch)
    calls = calls_stream.select("request_id", "requested_at")
    query = (
        calls.writeStream.foreachBatch(
            lambda df, bid: _apply_batch(loader, store.root, df, bid, hooks)
        )
        .option("checkpointLocation", f"{work_dir}/load-stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = TableStore(spark, store.root)
    L.materialize_employee(done)
    if hooks and done.meta.get("live") is None:
        # the last batch brought no new call, so its commit did not refresh
        # the live tables; recompute them once from the stored tables
        run_hooks(done, hooks, None, done.meta)
    return done
