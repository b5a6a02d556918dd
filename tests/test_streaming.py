"""Streaming jobs survive stops: files land in several steps and each step is a
separate run on the same checkpoint; the final tables equal the batch jobs."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from wellflow.plans import montana, production, reports
from wellflow.streaming import jobs


def _land(src: str, folder: str, name: str, parts: int, sort_by: str | None = None, overlap: int = 0):
    """Writes table ``name`` as ``parts`` files; with ``overlap``, each part repeats rows of the previous one."""
    t = pq.read_table(src).to_pandas()
    if sort_by:
        t = t.sort_values(sort_by, kind="stable")
    step = -(-len(t) // parts)
    files = []
    for i in range(parts):
        lo = max(0, i * step - overlap)
        chunk = t.iloc[lo:(i + 1) * step]
        path = f"{folder}/{name}_{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        files.append(path)
    return files


def _staged(tmp, src_dir, name, parts, **kw):
    import os
    import shutil
    stage, landing = f"{tmp}/stage_{name}", f"{tmp}/landing"
    os.makedirs(stage, exist_ok=True)
    os.makedirs(landing, exist_ok=True)
    files = _land(f"{src_dir}/{name}.parquet", stage, name, parts, **kw)

    def deliver(i):
        target = f"{landing}/{os.path.basename(files[i])}"
        shutil.copy(files[i], target)
        os.utime(target, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    return landing, deliver


def test_unified_production_stream_equals_batch_across_restarts(spark, data_root, scratch_dir):
    src = f"{data_root}/odd"
    landing, deliver_nd = _staged(scratch_dir, src, "nd_production", 3)
    _, deliver_mt = _staged(scratch_dir, src, "mt_well_production", 2)
    out = f"{scratch_dir}/job"
    # The first run starts before any Montana file has landed.
    deliver_nd(0)
    jobs.keep_unified_production(spark, landing, out)
    deliver_mt(0)
    jobs.keep_unified_production(spark, landing, out)
    deliver_nd(1)
    jobs.keep_unified_production(spark, landing, out)
    jobs.keep_unified_production(spark, landing, out)
    deliver_nd(2)
    deliver_mt(1)
    got = jobs.keep_unified_production(spark, landing, out)
    want = production.unified_production(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_duplicate_suppression_across_restarts(spark, data_root, scratch_dir):
    src = f"{data_root}/odd"
    landing, deliver = _staged(scratch_dir, src, "nd_production", 3, overlap=500)
    out = f"{scratch_dir}/job"
    for i in range(3):
        deliver(i)
        got = jobs.suppress_duplicates(spark, landing, out)
    want = spark.read.parquet(f"{src}/nd_production.parquet").distinct()
    assert got.count() == want.count()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_operator_totals_stream_equals_batch(spark, data_root, scratch_dir):
    src = f"{data_root}/odd"
    # Newest versions first, so amendments arrive before what they replace is revised.
    landing, deliver = _staged(scratch_dir, src, "mt_well_production", 3, sort_by="dt_mod")
    out = f"{scratch_dir}/job"
    for i in (2, 0, 1):
        deliver(i)
        got = jobs.keep_operator_totals(spark, landing, out)
    want = montana.montana_operator_monthly_production(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_report_stream_equals_batch_merge(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.01"
    landing, deliver = _staged(scratch_dir, src, "report_files", 3, sort_by="loaded_at")
    out = f"{scratch_dir}/job"
    for i in range(3):
        deliver(i)
        got = jobs.keep_report_store(spark, landing, out)
    want = reports.lease_report_ingest(spark, src)
    key = reports.R.LEASE_COLUMNS
    assert Counter(tuple(r) for r in got.select(*key).collect()) == Counter(tuple(r) for r in want.collect())


def test_late_reports_behind_the_watermark_are_dropped(spark, scratch_dir):
    from tables import MT_PRODUCTION
    import os
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    # Invented reports arriving one file per micro-batch; the April report comes after
    # September and December. Spark drops rows behind the previous batch's watermark.
    batches = [[("03/31/2015", "2500100001", "F1", "", "U", "7", "A", "10", "1", "1", "30", "N", "P", None)],
               [("09/30/2015", "2500100001", "F1", "", "U", "7", "A", "20", "1", "1", "30", "N", "P", None)],
               [("12/31/2015", "2500100001", "F1", "", "U", "7", "A", "30", "1", "1", "30", "N", "P", None)],
               [("04/30/2015", "2500100002", "F1", "", "U", "7", "A", "99", "1", "1", "30", "N", "P", None)]]
    schema = ", ".join(f"`{c}` string" for c in MT_PRODUCTION)
    for i, rows in enumerate(batches):
        path = f"{landing}/mt_well_production_{i}.parquet"
        spark.createDataFrame(rows, schema).toPandas().to_parquet(path)
        # The stream takes files in modification-time order: the order they landed.
        os.utime(path, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))
    got = {str(r.month)[:10]: r.oil_bbl for r in jobs.keep_late_report_windows(
        spark, landing, f"{scratch_dir}/job", delay="31 days").collect()}
    assert "2015-04-01" not in got
    assert got.get("2015-03-01") == 10 and got.get("2015-09-01") == 20


def test_late_report_state_has_no_more_parts_than_tasks_run_at_once(spark, scratch_dir):
    import os
    landing = f"{scratch_dir}/landing"
    # Invented reports.
    reports = [("w1", "f", "01/31/2015", "5", "1", "0"), ("w2", "f", "02/28/2015", " 7 ", "x", None)]
    spark.createDataFrame(reports, "API_WELLNO string, ST_FMTN_CD string, rpt_date string, BBLS_OIL_COND string, MCF_GAS string, "
                                   "BBLS_WTR string").write.parquet(f"{landing}/mt_well_production.parquet")
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        jobs.keep_late_report_windows(spark, landing, f"{scratch_dir}/job")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([n for n in os.listdir(f"{scratch_dir}/job/checkpoint/state/0") if n.isdigit()]) == cores


def _batches(out: str) -> int:
    import os
    return len([n for n in os.listdir(f"{out}/checkpoint/commits") if n.isdigit()])


def test_operator_totals_take_all_landed_files_in_one_merge(spark, data_root, scratch_dir):
    src = f"{data_root}/odd"
    landing, deliver = _staged(scratch_dir, src, "mt_well_production", 3)
    for i in range(3):
        deliver(i)
    got = jobs.keep_operator_totals(spark, landing, f"{scratch_dir}/job")
    want = montana.montana_operator_monthly_production(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert _batches(f"{scratch_dir}/job") == 1


def test_delivered_rows_are_remembered_on_disk(spark, data_root, scratch_dir):
    import glob
    landing, deliver = _staged(scratch_dir, f"{data_root}/odd", "nd_production", 2)
    deliver(0)
    deliver(1)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.suppress_duplicates(spark, landing, f"{scratch_dir}/job")
    assert _batches(f"{scratch_dir}/job") == 1
    # The memory-bound store keeps .delta files instead.
    state = [f for f in glob.glob(f"{scratch_dir}/job/checkpoint/state/0/[0-9]*/**", recursive=True)]
    assert any(f.endswith((".zip", ".changelog")) for f in state) and not any(f.endswith(".delta") for f in state)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_report_stream_takes_all_landed_files_in_one_merge(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.01"
    landing, deliver = _staged(scratch_dir, src, "report_files", 3, sort_by="loaded_at")
    for i in range(3):
        deliver(i)
    got = jobs.keep_report_store(spark, landing, f"{scratch_dir}/job")
    want = reports.report_batch_merge(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert _batches(f"{scratch_dir}/job") == 1
