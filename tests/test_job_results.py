"""Test each deterministic job against its SQL query or brute-force reference implementation."""

import pytest

from gridburn.jobs import JOBS
from gridburn.plans import sql
from tests.model import maps, rasters, text
from tests.support import assert_same_rows

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(model, name)
    for model in (text, maps, rasters)
    for name in JOBS
    if hasattr(model, name)
}
NONDETERMINISTIC_COLUMNS = {
    "publish_rasters": ["uri"],
    "write_geotiff_tiles": ["file_path"],
    "export_geotiff_pyramids": ["file_path"],
}


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job_matches_sql_query(spark, tables, name):
    result = JOBS[name](spark, tables.folder).drop(
        *NONDETERMINISTIC_COLUMNS.get(name, [])
    )
    expected = tables.query(sql.load_statement(name))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(spark, tables, name):
    if name == "check_raster_files" and not tables.raster_files:
        with pytest.raises(ValueError, match="no raster files"):
            JOBS[name](spark, tables.folder)
        return
    result = JOBS[name](spark, tables.folder).drop(
        *NONDETERMINISTIC_COLUMNS.get(name, [])
    )
    assert_same_rows(result, REFERENCE_IMPLEMENTATIONS[name](tables))
