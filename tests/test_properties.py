"""Properties: the line splitter inverts CSV quoting, and rerunning a file turns every success
of a patient named once into a skip."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patchwell import jobs
from patchwell.config import Status
from patchwell.sources.upload_lines import split_line
from tests.conftest import data_dir

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\\N0é-\t')), max_size=12)


def _quote(field: str) -> str:
    if "," in field or '"' in field:
        return '"' + field.replace('"', '""') + '"'
    return field


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40),
       st.booleans())
def test_split_inverts_quoting(spark, rows, crlf):
    lines = [",".join(_quote(f) for f in fields) + ("\r" if crlf else "") for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.fields) for r in df.select("i", split_line(F.col("line")).alias("fields")).collect()}
    assert [got[i] for i in range(len(rows))] == rows


def test_rerun_turns_successes_of_single_lines_into_skips(spark):
    tables = data_dir("sf0.01")
    first = jobs.apply_upload_file(spark, tables)
    second = jobs.rerun_batch_is_noop(spark, tables)
    repeated = first.groupBy("patient_id").count().filter("count > 1").select("patient_id")
    single = first.filter(F.col("patient_id").isNotNull()).join(repeated, "patient_id", "left_anti")
    pairs = single.select("file_id", "line_no", *[F.col(c).alias(f"first_{c}") for c in
                                                  ("phone_status", "address_status", "birthdate_status")]) \
        .join(second, ["file_id", "line_no"])
    rows = pairs.collect()
    assert rows
    for r in rows:
        for c in ("phone_status", "address_status", "birthdate_status"):
            before, after = r[f"first_{c}"], r[c]
            if before in (Status.DONE, Status.SKIPPED):
                assert after == Status.SKIPPED, (r.line_no, c, before, after)
            else:
                assert after == before


def test_partitioning_does_not_change_results(spark):
    from patchwell.operators.classify import classify_batch
    from patchwell.sources.tables import read_masters, read_table
    from patchwell.sources.upload_lines import load_upload_lines

    tables = data_dir("odd")
    batch = load_upload_lines(read_table(spark, tables, "upload_lines"))
    masters = read_masters(spark, tables)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, shuffle in ((1, "1"), (5, "3"), (13, "17")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            results.append(sorted(map(tuple, classify_batch(batch.repartition(parts), masters).collect()),
                                  key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]
