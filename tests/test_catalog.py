"""Tests for the service's catalog jobs, using a few synthetic rows and hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from accordant.queries import jobs, workspaces
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 6, day, tzinfo=UTC) for day in (2, 3, 6))
TABLES = {
    "workspaces": [(1, 7, "Census", None, MONDAY), (2, 8, "Empty", None, MONDAY)],
    "uploads": [
        (10, 7, 1, "late.csv", FRIDAY, b"a"),
        (11, 7, 1, "early.csv", MONDAY, b"bb"),
        (12, 8, None, "foreign.csv", MONDAY, b"ccc"),
    ],
    "workspace_sources": [(1, 11, True, 5), (1, 12, False, 0), (1, 99, True, 0)],
    "source_toggles": [
        (1, 7, 1, 11, True, TUESDAY),
        (2, 7, 1, 11, False, TUESDAY),
        (3, 7, 1, 11, True, MONDAY),
        (4, 7, 1, 10, None, MONDAY),
        (5, 8, 1, 12, True, FRIDAY),
        (6, 7, 1, 99, False, FRIDAY),
    ],
    "job_requests": [
        (20, 7, 1, "first", "{}", MONDAY),
        (21, 7, 1, "second", "{}", TUESDAY),
    ],
    "job_sources": [(20, 10, 0)],
    "job_updates": [
        (3, 20, "running", None, FRIDAY),
        (1, 20, "running", None, MONDAY),
        (1, 20, "running", None, MONDAY),
        (2, 20, "failed", "out of ink", TUESDAY),
        (4, 99, "succeeded", None, FRIDAY),
    ],
    "stored_rows": [
        (row_id, dataset_id, 20, FRIDAY, *[None] * 7)
        for row_id, dataset_id in enumerate([31, 30, 31])
    ],
}
EXPECTED = {
    workspaces.upsert_source_toggles: [
        (1, 10, True, 0, "inserted"),
        (1, 11, False, 5, "updated"),
        (1, 12, False, 0, "unchanged"),
        (1, 99, True, 0, "unchanged"),
    ],
    workspaces.link_workspace_uploads: [
        (1, 10, True, 1, True),
        *[(*link, False) for link in TABLES["workspace_sources"]],
    ],
    workspaces.list_workspace_sources: [
        (1, 1, 7, "Census", 12, False, "deleted source", None),
        (1, 2, 7, "Census", 99, True, "deleted source", None),
        (1, 3, 7, "Census", 11, True, "early.csv", MONDAY),
        (2, 0, 8, "Empty", None, None, None, None),
    ],
    workspaces.delete_unused_uploads: [
        (10, 7, "used_by_job", 0, 0),
        (11, 7, "included", 0, 0),
        (12, 8, "deleted", 1, 3),
    ],
    jobs.apply_job_updates: [
        (20, 7, "running", FRIDAY, TUESDAY, "out of ink", 2),
        (21, 7, "queued", None, None, None, 0),
    ],
    jobs.list_job_history: [
        (21, 7, 1, "second", TUESDAY, [], 0),
        (20, 7, 2, "first", MONDAY, [30, 31], 3),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, job):
    assert_same_rows(job(spark, write_tables(tmp_path, TABLES)), EXPECTED[job])
