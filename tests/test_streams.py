"""Streams equal their batch forms, however the feed is split, and restarts add nothing."""

import glob
import os
import shutil

import pyarrow.parquet as pq

from fleetlens.plans import request_jobs as RQ
from fleetlens.streaming import jobs as S

from helpers import canonical


def split_feed(src, folder, parts, resend=True):
    """Write a feed as ``parts`` files (the first rows resent in the last file)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    step = max(1, n // parts)
    for k in range(parts):
        chunk = table.slice(k * step, step if k < parts - 1 else n)
        if resend and k == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 5)])
        pq.write_table(chunk, os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def test_score_stream_equals_batch(spark, sf_small, scratch):
    feed = split_feed(os.path.join(sf_small, "delay_requests.parquet"), os.path.join(scratch, "dr-feed"), 3)
    snaps = RQ.latest_snapshots(spark, sf_small)
    out = os.path.join(scratch, "dr-out")
    S.run_score_stream(spark, feed, snaps, out, files_per_trigger=1)
    S.run_score_stream(spark, feed, snaps, out, files_per_trigger=1)  # restart: nothing new
    got = S.read_batches(spark, f"{out}/scores").select(*RQ.SCORE_COLUMNS).collect()
    batch, rejects = RQ.score_request_table(spark.read.parquet(os.path.join(sf_small, "delay_requests.parquet")),
                                            snaps)
    assert canonical(got) == canonical(batch.collect())
    assert S.read_batches(spark, f"{out}/rejects").count() == rejects.count()


def test_route_stream_equals_batch(spark, sf_small, scratch):
    feed = split_feed(os.path.join(sf_small, "route_requests.parquet"), os.path.join(scratch, "rr-feed"), 2)
    snaps = RQ.latest_snapshots(spark, sf_small)
    out = os.path.join(scratch, "rr-out")
    S.run_route_stream(spark, feed, snaps, out, files_per_trigger=1)
    got = S.read_batches(spark, f"{out}/results").collect()
    batch, _ = RQ.optimize_request_table(spark.read.parquet(os.path.join(sf_small, "route_requests.parquet")), snaps)
    assert canonical(got) == canonical(batch.collect())


def test_snapshot_stream_equals_batch(spark, sf_small, scratch):
    src = os.path.join(sf_small, "weather_payloads.parquet")
    feed = split_feed(src, os.path.join(scratch, "wp-feed"), 4, resend=False)
    out = os.path.join(scratch, "wp-out")
    S.run_snapshot_stream(spark, feed, f"{out}/table", f"{out}/_checkpoint", files_per_trigger=1)
    S.run_snapshot_stream(spark, feed, f"{out}/table", f"{out}/_checkpoint", files_per_trigger=1)
    got = S.latest_snapshot_version(spark, f"{out}/table")
    expected = RQ.latest_snapshots(spark, sf_small)
    assert canonical(got.select(*expected.columns).collect()) == canonical(expected.collect())


def test_one_row_rewrites_one_bucket(spark, sf_small, scratch):
    table = pq.read_table(os.path.join(sf_small, "weather_payloads.parquet"))
    feed, out = os.path.join(scratch, "one-feed"), os.path.join(scratch, "one-out")
    os.makedirs(feed)
    pq.write_table(table.slice(1), f"{feed}/a.parquet")
    S.run_snapshot_stream(spark, feed, f"{out}/table", f"{out}/_checkpoint")
    _, first = S._manifest(spark, f"{out}/table")
    pq.write_table(table.slice(0, 1), f"{feed}/b.parquet")
    S.run_snapshot_stream(spark, feed, f"{out}/table", f"{out}/_checkpoint")
    _, second = S._manifest(spark, f"{out}/table")
    assert len(first) > 1 and len(set(second.values()) - set(first.values())) == 1


def test_replaced_buckets_are_removed(spark, sf_small, scratch):
    feed = split_feed(os.path.join(sf_small, "weather_payloads.parquet"), os.path.join(scratch, "many-feed"), 5, resend=False)
    out = os.path.join(scratch, "many-out")
    S.run_snapshot_stream(spark, feed, f"{out}/table", f"{out}/_checkpoint", files_per_trigger=1)
    _, now = S._manifest(spark, f"{out}/table")
    _, before = S._manifest(spark, f"{out}/table", before=4)
    left = {path for path in glob.glob(f"{out}/table/data/*/bucket=*")}
    assert left == {path.removeprefix("file:") for path in {*now.values(), *before.values()}}


def test_feed_folder_that_gains_a_file_goes_on(spark, sf_small, scratch):
    """The folder is read by its URI; the second run reads the new file only."""
    data = os.path.join(scratch, "growing")
    os.makedirs(f"{data}/delay_requests.parquet")
    shutil.copy(os.path.join(sf_small, "weather_payloads.parquet"), data)
    table = pq.read_table(os.path.join(sf_small, "delay_requests.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{data}/delay_requests.parquet/a.parquet")
    uri = f"file://{data}"
    first = S.stream_score_requests(spark, uri, heuristic=True)
    batches = set(first.inputFiles())
    pq.write_table(table.slice(half), f"{data}/delay_requests.parquet/b.parquet")
    second = S.stream_score_requests(spark, uri, heuristic=True)
    assert batches < set(second.inputFiles())
    expected, _ = RQ.score_request_table(spark.read.parquet(os.path.join(sf_small, "delay_requests.parquet")), RQ.latest_snapshots(spark, uri))
    assert canonical(second.collect()) == canonical(expected.collect())


def test_single_files_behind_a_uri(spark, sf_small):
    got = S.stream_weather_snapshots(spark, f"file://{os.path.abspath(sf_small)}")
    expected = RQ.latest_snapshots(spark, sf_small)
    assert canonical(got.select(*expected.columns).collect()) == canonical(expected.collect())
