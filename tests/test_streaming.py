"""Streaming jobs on files written here: state partitions, restarts, late rows."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from strata.sources.tables import read_feed
from strata.sources.warehouse import Warehouse
from strata.streaming import changes


def test_change_stream_keeps_chosen_state_partitions_and_restarts(spark, data_root):
    source = read_feed(spark, os.path.join(data_root, "sf0.001"), "crm_cust_changes")
    folder = tempfile.mkdtemp(prefix="strata-changes-")
    source.write.parquet(folder + "/part=0")
    target = tempfile.mkdtemp(prefix="strata-changes-out-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = changes.ingest_change_stream(spark, folder, target, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(glob.glob(target + "/_checkpoint/offsets/[0-9]*"))
    metadata = json.loads(open(offsets[0]).read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
    expected = source.select("change_seq").distinct().count()
    assert first.count() == expected
    again = changes.ingest_change_stream(spark, folder, target, state_partitions=3)
    assert again.count() == expected


def test_audit_counts_late_changes_of_every_batch(spark, data_root):
    source = read_feed(spark, os.path.join(data_root, "sf0.001"), "crm_cust_changes").limit(1)
    folder = tempfile.mkdtemp(prefix="strata-changes-")
    # Made up for the test: the third and fourth change arrive months late.
    for n, day in enumerate(["2025-03-01", "2025-03-02", "2025-01-01", "2025-01-02", "2025-03-03", "2025-03-04"]):
        change = source.withColumns({"change_seq": F.lit(n).cast("long"), "change_ts": F.lit(day).cast("timestamp_ntz")})
        change.coalesce(1).write.parquet(f"{folder}/part={n}")
        for path in glob.glob(f"{folder}/part={n}/*.parquet"):
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    target = tempfile.mkdtemp(prefix="strata-changes-out-")
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, "3")
    try:
        assert changes.ingest_change_stream(spark, folder, target).count() == 4
        assert spark.conf.get(kept) == "3"
    finally:
        spark.conf.set(kept, before)
    audit = Warehouse(spark, target).audit().collect()
    assert [(r.rows, r.rejected) for r in audit] == [(4, 2)]
