"""Form entries streamed into the masters, against one run after another."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from patchwell.sources.tables import read_masters
from patchwell.streaming.master_stream import applied_requests, start_applying
from tests.conftest import data_dir
from tests.test_brute_force import _sequential_form_entries


def test_restarts_neither_lose_nor_repeat_a_request(spark):
    tables = data_dir("odd")
    requests = spark.read.parquet(f"{tables}/manual_updates.parquet")
    middle = sorted(str(r.received_at) for r in requests.select("received_at").collect())[requests.count() // 2]
    early = F.col("received_at").cast("string") < middle
    source, root = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="applied-")
    masters = read_masters(spark, tables)
    requests.where(early).write.mode("append").parquet(source)
    start_applying(spark, source, masters, root).awaitTermination()
    first = applied_requests(spark, root).count()
    # the later arrivals come with copies of earlier ones
    requests.where(~early).unionByName(requests.where(early).limit(20)).write.mode("append").parquet(source)
    start_applying(spark, source, masters, root).awaitTermination()
    rows = applied_requests(spark, root).collect()
    got = {r.request_id: (r.patient_id, r.phone_status, r.address_status, r.birthdate_status) for r in rows}
    assert 0 < first < len(got) == len(rows)
    assert got == _sequential_form_entries("odd")
