"""Dense key series with far-off times, and the partitioned store after an append."""

from pyspark.sql import functions as F

from rollwatch import schemas
from rollwatch.operators import visibility
from rollwatch.plans import jobs
from rollwatch.session import new_run_dir


def test_wrong_clocks_cost_one_bucket_each(spark):
    facts = [(1, "pubdelay", "dnskey", "192.0.2.1", ts, vp, 13, 3, 257, tag, None)
             for ts, vp, tag in [(0, "1_a", 7), (600, "1_a", 7), (600, "2_a", 8), (600, None, 8), (10 ** 12, "3_a", 7)]]
    obs = spark.createDataFrame(facts, "msm_id long, monitoring_goal string, query_type string, "
                                "target string, ts long, vp string, algorithm int, protocol int, flags int, key_tag int, return_code string")
    dense = visibility.densified_key_series(visibility.key_rows(obs))
    last = 10 ** 12 - 10 ** 12 % 300
    assert sorted((r.bucket, r.key_tag, r.probes) for r in dense.collect()) == [
        (0, 7, 1), (0, 8, 0), (600, 7, 1), (600, 8, 1), (last, 7, 1), (last, 8, 0)]
    report = visibility.key_report(obs).where("bucket = 600").orderBy("key_tag").collect()
    assert [(r.probes, r.share) for r in report] == [(1, 50.0), (1, 50.0)]


def test_the_written_store_holds_every_fact(spark, data_root, monkeypatch):
    folders = []
    monkeypatch.setattr(jobs, "new_run_dir", lambda s, name: folders.append(new_run_dir(s, name)) or folders[-1])
    facts = jobs.append_observations(spark, f"{data_root}/sf0.001")
    written = spark.read.parquet(f"{folders[0]}/store/facts")
    assert written.count() == facts.count() == facts.distinct().count()
    assert written.select(*schemas.FACT_COLUMNS).exceptAll(facts).count() == 0
    assert written.where(F.to_date(F.timestamp_seconds("ts")) != F.col("day")).count() == 0

