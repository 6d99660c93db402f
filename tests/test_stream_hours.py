"""Hourly means of the stream on odd readings, over two batches."""

from datetime import datetime
from airpanel.plans import jobs
from airpanel.sources.tables import SENSOR_READINGS


def written(spark, folder, rows):
    """Add (id, city, device, time, arrival, PM2.5) to the feed, made up for the test; other measures are null."""
    def day(text):
        return text and datetime.fromisoformat(text if "-" in text else f"2024-03-01 {text}")

    spark.createDataFrame(
        [dict(id=i, city=city, device_name=device, data_created_time=day(at), received_at=day(arrived), pm_25=pm)
         for i, city, device, at, arrived, pm in rows], SENSOR_READINGS).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")


def hours(table):
    return sorted(((r.city or "", r.node_id or "", f"{r.ts:%Y-%m-%d %H}", r.n_readings, r.pm_25) for r in table.collect()))


def test_odd_readings_over_two_batches(spark, tmp_path):
    folder, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    written(spark, folder, [
        (1, "x", "a", "10:00:05", "10:01:00", 10.0), (1, "x", "a", "10:00:05", "10:01:00", 10.0),  # delivered twice
        (2, "x", "a", "10:00:05", "10:02:00", 20.0),  # corrects the one before
        (3, "x", "a", "10:30:00", "10:31:00", float("nan")), (4, "x", "a", "10:40:00", "10:41:00", 40.0),
        (5, "x", "a", "11:00:00", None, 5.0), (6, "x", "a", "11:00:00", "11:01:00", 7.0),  # no arrival time counts as earliest
        (7, "x", "a", "12:00:00", "12:01:00", 3.0), (8, "x", "a", "12:00:00", "12:01:00", 9.0),  # a tie goes to the larger id
        (9, "x", "a", "13:00:00", "13:01:00", None),
        (15, "x", "a", "14:00:00.7", "14:01:00", 3.0), (16, "x", "a", "14:00:00.2", "14:02:00", 4.0),  # within one second
        (10, None, "a", "10:00:00", "10:01:00", 1.0), (11, "x", None, "10:00:00", "10:01:00", 2.0),
        (12, "x", "b", "1970-01-01 00:00:07", "10:01:00", 6.0)])  # a clock that was never set
    first = hours(jobs.streaming_hourly_means(spark, folder, out))
    same = [("", "a", "2024-03-01 10", 1, 1.0), ("x", "", "2024-03-01 10", 1, 2.0), ("x", "a", "2024-03-01 11", 1, 7.0),
            ("x", "a", "2024-03-01 12", 1, 9.0), ("x", "a", "2024-03-01 13", 1, None),
            ("x", "a", "2024-03-01 14", 1, 4.0), ("x", "b", "1970-01-01 00", 1, 6.0)]
    assert first == sorted([*same, ("x", "a", "2024-03-01 10", 3, 30.0)])

    written(spark, folder, [
        (13, "x", "a", "10:40:00", "15:00:00", 70.0), (14, "x", "a", "10:50:00", "15:00:00", 30.0),
        (3, "x", "a", "10:00:05", "10:00:30", 99.0)])  # arrived before the one that counts
    assert hours(jobs.streaming_hourly_means(spark, folder, out)) == sorted([*same, ("x", "a", "2024-03-01 10", 4, 40.0)])


def test_readings_up_to_thirty_days_late_count(spark, tmp_path):
    folder, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    written(spark, folder, [(1, "x", "a", "2024-03-31 10:59:00", "2024-03-31 11:00:00", 1.0)])
    jobs.streaming_hourly_means(spark, folder, out)
    written(spark, folder, [(2, "x", "a", "2024-03-01 10:59:01", "2024-03-31 11:01:00", 2.0),
                            (3, "x", "a", "2024-02-20 10:00:00", "2024-03-31 11:01:00", 3.0)])
    assert hours(jobs.streaming_hourly_means(spark, folder, out)) == [
        ("x", "a", "2024-03-01 10", 1, 2.0), ("x", "a", "2024-03-31 10", 1, 1.0)]
