"""Made-up upload rows for tests: every name, time and value here is invented."""

import datetime as dt

from pyspark.sql import types as T

UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

HIRE_HEADER = "id,name,datetime,department_id,job_id"


def uploads(spark, files):
    """files: list of (file_id, file_name, target_table, content str or bytes); arrival
    order follows file_id."""
    rows = []
    for fid, name, target, content in files:
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((fid, name, target, dt.datetime(2021, 1, 1) + dt.timedelta(hours=fid), bytearray(data)))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def hire_file(*lines, header=HIRE_HEADER, end="\n"):
    return end.join([header, *lines]) + end


def dims(spark, departments=(1, 2, 3), jobs=(1, 2, 3)):
    d = spark.createDataFrame([(i, f"Dept {i}") for i in departments], "id bigint, department string")
    j = spark.createDataFrame([(i, f"Job {i}") for i in jobs], "id bigint, job string")
    return d, j
