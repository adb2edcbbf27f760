"""Every job with reference SQL returns the same rows as the SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_result
from marketlake.plans.sql import reference_sql_by_job
from marketlake.streaming import stream_jobs


@pytest.mark.parametrize(
    "stream_job,batch_name",
    [("stream_land_responses", "land_api_responses")],
)
def test_streams_match_the_batch_sql(spark, odd, stream_job, batch_name):
    got = getattr(stream_jobs, stream_job)(spark, odd).toPandas()
    want = duckdb_result(reference_sql_by_job()[batch_name], odd)
    assert diff(got, want) == []
