"""Typed scans of text exports and the TSV and report sinks."""

import os

import pytest
from pyspark.errors import AnalysisException

from helpers import bag
from ledgerlens.model import TX_INPUTS, TX_OUTPUTS
from ledgerlens.sources import ledger as src
from ledgerlens.sources.tsv import from_one_task, read_report, read_report_lines, round_trip_tsv, write_report, write_tsv


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


def test_text_export_is_permissive(spark, scratch):
    path = write_lines(
        scratch,
        "tx_inputs.tsv",
        [
            "1\t0\t0\t0\t5\t100",
            "",
            "2\t0\t1\tx\t6\t200\textra",
            "3000000000\t1\t2\t0\t-1\t9000000000",
        ],
    )
    rows = src.scan_tx_inputs(spark, path).collect()
    assert bag(rows) == bag(
        [(1, 0, 0, 0, 5, 100), (2, 0, 1, None, 6, 200), (3000000000, 1, 2, 0, -1, 9000000000)]
    )


def test_fail_fast_mode_rejects_bad_fields(spark, scratch):
    path = write_lines(scratch, "tx_inputs.tsv", ["2\t0\t1\tx\t6\t200"])
    with pytest.raises(Exception):
        src.scan_tx_inputs(spark, path, mode="FAILFAST").collect()


def test_address_export_needs_only_its_first_field(spark, scratch):
    path = write_lines(scratch, "addresses.tsv", ["7", "8\t1abc\tmore", "", "9\t"])
    rows = src.scan_addresses(spark, path).collect()
    assert bag(rows) == bag([(7, None), (8, "1abc"), (9, None)])


def test_tsv_round_trip_keeps_nulls_and_64_bit_values(spark, scratch):
    rows = [(1, 0, None, 2**62), (1, 0, None, 2**62), (2, 1, -1, None)]
    frame = spark.createDataFrame(rows, TX_OUTPUTS)
    back = round_trip_tsv(frame, os.path.join(scratch, "out"))
    assert bag(back.collect()) == bag(rows)


def test_writing_to_an_existing_path_fails_and_keeps_it(spark, scratch):
    frame = spark.createDataFrame([(1, 0, 5, 10)], TX_OUTPUTS)
    target = os.path.join(scratch, "out")
    write_tsv(frame, target)
    before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException):
        write_tsv(frame, target)
    assert sorted(os.listdir(target)) == before


def test_single_file_write(spark, scratch):
    frame = spark.range(1000).selectExpr("id AS tx_id", "0 AS output_seq", "id AS addr_id", "id AS amount")
    target = os.path.join(scratch, "one")
    write_tsv(frame.repartition(7), target, single_file=True)
    data = [n for n in os.listdir(target) if not n.startswith(("_", "."))]
    assert len(data) == 1


def test_the_writer_of_a_single_file_reads_stored_columns(spark):
    rows = from_one_task(spark.range(1000).repartition(7))
    assert rows.rdd.getNumPartitions() == 1
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Exchange" not in plan
    assert rows.count() == 1000


def test_report_lines_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [(5, None, 2.5, "abc")], "n bigint, missing bigint, ratio double, hash string"
    )
    target = os.path.join(scratch, "report")
    write_report(report, target)
    lines = {r.metric: r.value for r in read_report_lines(spark, target).collect()}
    assert lines["n"] == 5.0 and lines["missing"] is None and lines["ratio"] == 2.5
    assert lines["hash"] is None
    typed = read_report(spark, target, report.schema).first()
    assert (typed.n, typed.missing, typed.ratio, typed.hash) == (5, None, 2.5, "abc")
    with pytest.raises(AnalysisException):
        write_report(report, target)


def test_parquet_scan_prunes_columns(spark, data_root):
    frame = src.scan_tx_inputs(spark, os.path.join(data_root, "sf0.001", "tx_inputs.parquet"))
    plan = frame.select("addr_id", "amount")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<addr_id:bigint,amount:bigint>" in plan
    assert frame.schema == TX_INPUTS


def test_block_times_round_trip_with_microseconds(spark, scratch):
    import datetime as dt

    from ledgerlens.model import BLOCKS

    when = dt.datetime(2011, 1, 20, 5, 41, 49, 294877, tzinfo=dt.timezone.utc)
    frame = spark.createDataFrame([(1, "00ab", when, 5), (2, None, None, None)], BLOCKS)
    back = round_trip_tsv(frame, os.path.join(scratch, "blocks"))
    assert bag(back.collect()) == bag(frame.collect())


def test_block_export_accepts_space_separated_times(spark, scratch):
    path = write_lines(scratch, "blocks.tsv", ["1\tab\t2011-01-20 05:41:49.294877\t5", "2\tcd\tlater\t6"])
    rows = src.scan_blocks(spark, path).collect()
    assert rows[0].block_time is not None and rows[0].block_time.microsecond == 294877
    assert rows[1].block_time is None and rows[1].n_tx == 6


def test_tsv_keeps_white_space_and_empty_texts(spark, scratch):
    from ledgerlens.sources.tsv import round_trip_tsv

    rows = [(1, " aB "), (2, ""), (3, None), (4, "a\tb"), (None, "x ")]
    frame = spark.createDataFrame(rows, "id bigint, text string")
    found = round_trip_tsv(frame, f"{scratch}/texts").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_unreadable_records_do_not_count(spark, scratch):
    from ledgerlens.sources import storage

    path = f"{scratch}/marks/done"
    assert storage.read_record(spark, path) is None
    storage.write_record(spark, path, {"n": 1})
    storage.write_record(spark, path, {"n": 2})
    storage.write_text(spark, f"{path}.99999999999999999999", "")
    assert storage.read_record(spark, path) == {"n": 2}


def test_line_breaks_in_texts_survive_text_tables_and_reports(spark, scratch):
    texts = ["a\nb", "\r\n", "\x01n", "\x01\n\x01", "back\\nslash", 'quo"te\n\t', " plain ", "", None]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "n long, text string").repartition(3)
    assert bag(round_trip_tsv(frame, f"{scratch}/table").collect()) == bag(rows)
    report = spark.createDataFrame([(1, "first\r\nsecond")], "n long, text string")
    write_report(report, f"{scratch}/report")
    assert read_report(spark, f"{scratch}/report", report.schema).collect() == report.collect()
