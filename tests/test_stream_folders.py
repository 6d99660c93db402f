"""Streams over a feed in several files equal those over one file, also when stopped and continued."""

import pytest

from airpanel.plans import jobs


@pytest.mark.parametrize("job", [jobs.streaming_late_arrival_profile, jobs.streaming_hourly_means])
def test_folder_of_parts_equals_one_file(spark, data_dir, tmp_path, job):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/sensor_readings.parquet")
    feed.repartition(3, "id").write.parquet(f"{tmp_path}/sensor_readings.parquet")

    def rows(folder):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in job(spark, folder).collect())

    one = rows(f"{data_dir}/sf0.001")
    assert one and rows(str(tmp_path)) == one


@pytest.mark.parametrize("job", [jobs.streaming_hourly_means, jobs.streaming_pm25_alerts])
def test_a_stopped_stream_goes_on_with_new_files(spark, data_dir, tmp_path, job):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/sensor_readings.parquet")
    middle = feed.selectExpr("percentile_approx(unix_micros(cast(received_at as timestamp)), 0.5)").first()[0]
    first = f"unix_micros(cast(received_at as timestamp)) <= {middle}"
    folder, out = f"{tmp_path}/sensor_readings.parquet", f"{tmp_path}/stream"

    def rows(table):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in table.collect())

    feed.where(first).write.parquet(folder)
    before = rows(job(spark, str(tmp_path), out))
    feed.where(f"not ({first})").write.mode("append").parquet(folder)
    after = rows(job(spark, str(tmp_path), out))
    assert before != after and after == rows(job(spark, f"{data_dir}/sf0.001"))
    assert rows(job(spark, str(tmp_path), out)) == after  # nothing new
