"""Intermediate tables leave nothing on disk but themselves."""

import time
from pathlib import Path

from transitlake.llm.tables import CLEAN_UP, saved


def test_shuffle_files_go_once_a_table_is_saved(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for d in folders for f in Path(d).rglob("shuffle_*.data")}
    before, setting = files(), spark.conf.get(CLEAN_UP)
    table = saved(spark.range(1000).repartition(4, "id"), "numbers")
    # Their removal may take a moment.
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert spark.conf.get(CLEAN_UP) == setting and table.count() == 1000
