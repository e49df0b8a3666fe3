"""Jobs that store or reshape bars return no rows where the landed tables hold none."""

from __future__ import annotations

import os

import pytest

from sparkbars.plans import equities, ingest, research, store

JOBS = (
    store.write_bars, store.read_bars, store.entity_datasets, store.migrate_table, store.full_refresh, store.refresh_table,
    store.incremental_ingest, ingest.ingest_vendor_bars, research.research_panel, equities.universe_filter, equities.to_stacked,
)


@pytest.fixture(scope="module")
def no_rows(spark, data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no-rows")
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(source, name)).limit(0).write.parquet(str(folder / name))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
