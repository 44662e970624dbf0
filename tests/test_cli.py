"""The command-line runner lists the named queries and writes a result folder."""

from __future__ import annotations

import os
import tempfile

from shockwatch.__main__ import main


def test_writes_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    main(["window_status", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
