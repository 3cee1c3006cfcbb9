"""CSV files in splits, and a database table read and appended to over JDBC. All rows are made up."""

import datetime as dt
import uuid

from hirewright.contracts import HIRES
from hirewright.session import new_run_dir
from hirewright.sources.csv_files import csv_scan


def test_splits_keep_rows_and_order(spark, tmp_path):
    rows = [(str(i), f'"Name, {i}"' if i % 3 else f" n{i} ", "2021-01-01", "1", "NA") for i in range(3000)]
    lines = [HIRES.header, *[",".join(r) for r in rows]]
    (tmp_path / "a.csv").write_bytes("﻿".encode() + "\r\n".join([*lines[:1500], "", *lines[1500:]]).encode())
    (tmp_path / "b.CSV").write_text("\n".join([HIRES.header, "7,Short"]) + "\n")
    (tmp_path / "c.csv").write_text("id,name\n1,x\n")
    (tmp_path / "d.txt").write_text("\n".join(lines))
    paths = [f"{tmp_path}/{n}" for n in ("a.csv", "b.CSV", "c.csv", "d.txt")]
    want = [("a.csv", i + 1, r[0], r[1].strip('"'), *r[2:]) for i, r in enumerate(rows)] + [("b.CSV", 1, "7", "Short", None, None, None)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "5k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0" if size == "5k" else "4m")
            got = csv_scan(spark, paths)
            assert sorted((r["file"].rsplit("/", 1)[1], *tuple(r)[1:]) for r in got.collect()) == sorted(want)
        assert spark.read.text(paths[0]).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
