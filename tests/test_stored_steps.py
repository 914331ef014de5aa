"""Steps whose results are stored: what they leave behind, and that costly work before them is done once."""

import datetime as dt
import time
from tidemark.session import stored
from tidemark.streaming.jobs import reconcile_late_events


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, end = shuffle_files(spark), time.monotonic() + 10
    table = stored(spark.range(1000).repartition(7, "id"), "numbers")
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
