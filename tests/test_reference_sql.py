"""Each job against its DuckDB reference SQL, on a clean and a dirty table set."""

from __future__ import annotations

import pytest

from logtally.plans import  files, streams
from tests.compare import diff, duck, same


def test_late_file_arrivals_at_larger_scale(spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    got = files.late_file_arrivals(spark, folder).collect()
    want = duck(folder).execute(files.LATE_FILE_ARRIVALS_SQL).fetchall()
    assert got and same(got, want), diff(got, want)
