"""Test that every job with an exact result matches its pure Python reference implementation."""

import pytest

from sortroom.plans import (
    bundles,
    curation,
    ingestion,
    ledger,
    mail,
    payloads,
    quality,
    repairs,
    reports,
)
from sortroom.streaming import ingestion as stream_ingestion
from sortroom.streaming import monitors
from tests.brute_force import analysis, loading
from tests.brute_force import reports as plain_reports
from tests.comparing import assert_rows_equal

BATCH_MODULES = (
    mail,
    payloads,
    quality,
    ledger,
    curation,
    bundles,
    reports,
    ingestion,
    repairs,
)
JOB_REFERENCE_PAIRS = {
    name: (job, getattr(reference_module, name))
    for module in (*BATCH_MODULES, stream_ingestion, monitors)
    for name, job in vars(module).items()
    for reference_module in (analysis, loading, plain_reports)
    if getattr(job, "__module__", None) == module.__name__
    and not name.startswith("_")
    and hasattr(reference_module, name)
}


@pytest.mark.parametrize("name", JOB_REFERENCE_PAIRS)
def test_job_matches_brute_force(spark, data_dir, archive, name):
    job, reference_job = JOB_REFERENCE_PAIRS[name]
    expected = list(reference_job(archive))
    assert expected, "the input gives this job nothing to do"
    assert_rows_equal(
        job(spark, data_dir).drop("error_text", "last_error_text"), expected
    )
