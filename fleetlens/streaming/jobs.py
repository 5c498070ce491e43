"""Streaming forms of the scoring, re-sequencing and snapshot jobs.

Each job reads its feed with ``readStream`` and a declared schema, checkpoints
its progress, and writes every micro-batch with ``foreachBatch`` into a folder
named by the batch id, overwriting only that folder: a retried batch rewrites
its own output and nothing else, so output is exactly-once across retries and
restarts.

* Scoring and re-sequencing: each record stands alone; resends (copies of a
  ``request_id``) are dropped by Structured Streaming's keyed de-duplication,
  whose state is checkpointed, so a copy arriving in a later batch, or late,
  adds nothing. Every id is remembered, so the state lies in RocksDB, on disk rather than in memory.
* Snapshots: an upsert keyed by location. Locations are dealt into buckets by a hash, and a manifest
  names the folder of each bucket. A batch merges its decoded payloads with the buckets they fall into (latest
  ``fetched_at`` wins, ties to the larger ``payload_id``), writes these anew and ends with a new manifest;
  readers take the newest one. A batch that has a manifest is done, so a re-run changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import weather as W
from fleetlens.plans import request_jobs as RQ
from fleetlens.plans import workspace
from fleetlens.sources import requests as Q
from fleetlens.sources.catalog import TABLE_ORDER
from fleetlens.sources.text_tables import table_path

WEATHER_PAYLOAD_SCHEMA = (
    "payload_id bigint, latitude double, longitude double, fetched_at timestamp_ntz, status_code int, body string"
)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:020d}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed batch outputs under ``root`` as one table (without the batch id)."""
    return spark.read.parquet(root).drop("batch_id")


def _stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """A Parquet stream over a folder of files, or over one file (watched in its folder by name)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if workspace.is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def _drain(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hands everything that the source has and the checkpoint doesn't know to ``write``, batch by batch."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def run_score_stream(
    spark: SparkSession, source: str, snapshots: DataFrame, out_root: str, predict=None,
    files_per_trigger: int | None = None,
) -> None:
    """Score a stream of delay requests until the source is drained (``availableNow``).

    Results go to ``out_root/scores`` and rejects to ``out_root/rejects``;
    progress and de-duplication state to ``out_root/_checkpoint``.
    """
    stream = _stream(spark, source, Q.DELAY_REQUEST_SCHEMA, files_per_trigger).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        scores, rejects = RQ.score_request_table(batch, snapshots, predict)
        scores.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/scores", batch_id))
        rejects.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/rejects", batch_id))

    _drain(stream, write, f"{out_root}/_checkpoint")


def run_route_stream(
    spark: SparkSession, source: str, snapshots: DataFrame, out_root: str, files_per_trigger: int | None = None,
) -> None:
    """Re-sequence a stream of route requests until drained; one result per valid request id."""
    stream = _stream(spark, source, Q.ROUTE_REQUEST_SCHEMA, files_per_trigger).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        results, rejects = RQ.optimize_request_table(batch, snapshots)
        results.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/results", batch_id))
        rejects.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/rejects", batch_id))

    _drain(stream, write, f"{out_root}/_checkpoint")


#: Buckets of the snapshot table. A batch writes those anew that its locations fall into.
SNAPSHOT_BUCKETS = 64


def _manifest(spark: SparkSession, table_root: str, before: int | None = None) -> tuple[int, dict[str, str]]:
    """Number of the last batch (-1 without one) and the folder of each bucket, from the newest complete manifest."""
    written = workspace.complete_folders(spark, f"{table_root}/manifests")
    numbers = {int(path.rpartition("/")[2].partition("-")[0]): path for path in written}
    last = max((n for n in numbers if before is None or n < before), default=-1)
    return last, json.loads(spark.read.text(numbers[last]).first()["value"]) if last >= 0 else {}


def latest_snapshot_version(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the snapshot table (optionally older than batch ``before``)."""
    last, folders = _manifest(spark, table_root, before)
    return spark.read.parquet(*sorted(folders.values())) if folders else None


def run_snapshot_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    """Upsert decoded weather responses into the per-location snapshot table until drained.

    Bucket folders that this run wrote are removed once two newer manifests do without them: readers
    of the table as it was before the last batch aren't disturbed.
    """
    stream = _stream(spark, source, WEATHER_PAYLOAD_SCHEMA, files_per_trigger)
    mine: set[str] = set()
    dropped: set[str] = set()
    bucket = F.pmod(F.xxhash64("latitude", "longitude"), F.lit(SNAPSHOT_BUCKETS)).cast("string")

    def write(batch: DataFrame, batch_id: int) -> None:
        last, folders = _manifest(spark, table_root)
        if last >= batch_id:
            return
        new = workspace.saved(W.latest_snapshots(W.decode_payloads(batch).drop("status_code")).withColumn("bucket", bucket))
        touched = sorted(row["bucket"] for row in new.select("bucket").distinct().collect())
        if not touched:
            return
        known = [folders[name] for name in touched if name in folders]
        rows = new.drop("bucket")
        if known:
            rows = rows.unionByName(spark.read.parquet(*known))
        folder = f"{table_root}/data/{batch_id:020d}-{uuid.uuid4().hex}"
        merged = W.latest_snapshots(rows).withColumn("bucket", bucket)
        merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(folder)
        written = {name: f"{folder}/bucket={name}" for name in touched}
        manifest = json.dumps(folders | written)
        spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.text(f"{table_root}/manifests/{batch_id:020d}-{uuid.uuid4().hex}")
        for path in dropped:
            workspace.remove_folder(spark, path)
        dropped.clear()
        dropped.update(mine.intersection(known))
        mine.difference_update(known)
        mine.update(written.values())

    _drain(stream, write, checkpoint)


# ------------------------------------------------------------------ registered jobs


def _area(spark: SparkSession, data_dir: str, name: str, feed: str, others: list[str]) -> str:
    """The output folder of a stream, the same as long as its results so far hold.

    Changes of the ``others`` tables, which results depend on, lead to a new folder. A feed that is a folder may gain
    files: the stream goes on with these. A feed of one file is read anew when it changes.
    """
    whole = [feed] if workspace.is_file(spark, table_path(data_dir, feed)) else []
    return workspace.dataset_area(spark, data_dir, f"stream-{name}-{workspace.input_fingerprint(spark, data_dir, whole + others)}")


def stream_score_requests(spark: SparkSession, data_dir: str, heuristic: bool = False) -> DataFrame:
    """Score the delay-request feed as a stream against the stored snapshots; the drained result."""
    learned_from = [] if heuristic else TABLE_ORDER[:4]
    out = _area(spark, data_dir, "score" + ("-heuristic" if heuristic else ""), "delay_requests", ["weather_payloads", *learned_from])
    predict = None if heuristic else RQ.model_predictor(spark, data_dir)
    run_score_stream(spark, table_path(data_dir, "delay_requests"), RQ.latest_snapshots(spark, data_dir), out,
                     predict)
    return read_batches(spark, f"{out}/scores").select(*RQ.SCORE_COLUMNS)


def stream_optimize_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sequence the route-request feed as a stream; the drained result, one row per valid request."""
    out = _area(spark, data_dir, "routes", "route_requests", ["weather_payloads"])
    run_route_stream(spark, table_path(data_dir, "route_requests"), RQ.latest_snapshots(spark, data_dir), out)
    cols = ["request_id", "route_id", *RQ.RJ.REPORT_COLUMNS, *RQ.ROUTE_RESULT_WEATHER]
    return read_batches(spark, f"{out}/results").select(*cols)


def stream_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-location snapshot table current from the weather-response feed; the final table."""
    out = _area(spark, data_dir, "snapshots", "weather_payloads", [])
    run_snapshot_stream(spark, table_path(data_dir, "weather_payloads"), f"{out}/table", f"{out}/_checkpoint")
    table = latest_snapshot_version(spark, f"{out}/table")
    if table is None:
        table = spark.createDataFrame([], RQ.latest_snapshots(spark, data_dir).schema)
    return table
