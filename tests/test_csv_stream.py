"""Order lines from CSV files that land while the job is stopped."""

from pyspark.sql import functions as F

from shopsight.sources.feed_csv import HEADER
from shopsight.streaming import jobs


def test_landed_csv_files_are_ingested_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    record = ",".join(["{}", *["x"] * (len(HEADER) - 5), "1.5", "2", "0.1", "-3"])  # made up for the test

    def run():
        jobs.feed_ingest_stream(spark, str(landing), str(tmp_path), *(str(tmp_path / n) for n in ("sink", "bad", "state"))).awaitTermination()

    for i, lines in enumerate([[record.format(1), "", record.format(2)], ["too,short", record.format(3)]]):
        (landing / f"{i}.csv").write_text("\r\n".join([",".join(HEADER), *lines]) + "\r\n")
        run()
    run()
    got = jobs.read_batches(spark, str(tmp_path / "sink")).select("file_name", "line_no", "row_id", "profit").collect()
    assert sorted(map(tuple, got)) == [("landing/0.csv", 2, 1, -3.0), ("landing/0.csv", 4, 2, -3.0), ("landing/1.csv", 3, 3, -3.0)]
    assert [r["line"] for r in jobs.read_batches(spark, str(tmp_path / "bad")).collect()] == ["too,short"]


def test_each_line_of_a_batch_is_parsed_once(spark, scratch):
    # Lines made up for the test: a header, and records with too few fields.
    rows = [("a.csv", i + 1, f"{i},x") for i in range(20)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/landing")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = spark.readStream.schema("file_name string, line_no bigint, line string").parquet(f"{scratch}/landing")
    jobs.feed_lines_stream(lines.withColumn("line", counted("line")), f"{scratch}/sink", f"{scratch}/quarantine",
                           f"{scratch}/checkpoint").awaitTermination()
    assert read.value == 20
    assert jobs.read_batches(spark, f"{scratch}/quarantine").count() == 19
