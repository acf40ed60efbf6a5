"""Intermediate tables leave nothing behind but themselves."""

import time

from tally.llm.storage import WHILE_WRITING, stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    before, settings = shuffle_files(spark), {key: spark.conf.get(key, None) for key in WHILE_WRITING}
    table = stored(spark.range(10_000).repartition(8, "id"), "numbers")
    wait_until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < wait_until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 10_000
    assert {key: spark.conf.get(key, None) for key in WHILE_WRITING} == settings
