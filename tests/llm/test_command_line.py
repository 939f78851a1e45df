"""Tests for the corpus job CLI, using a synthetic page."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from lanegauge.llm.__main__ import main
from tests.llm.corpus import build
from tests.support import rows


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    page = (1, "u", "<nav><a href=/>Home</a></nav><p>The article.")
    pages_df = build(spark, "page_id bigint, url string, html string", [page])
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    argv = ["page_main_text", str(tmp_path), "--output", f"{tmp_path}/texts"]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert rows(spark.read.parquet(f"{tmp_path}/texts")) == [
        (1, "u", "The article.", 12)
    ]


def test_rejects_unknown_job():
    with pytest.raises(SystemExit, match="2"):
        main(["no_such_job", "tables", "--output", "result"])
