"""Tests for landing CSV exports that yield no rows, or only repeated header lines as rows."""

import pytest

from paysieve.jobs.landing import land_exports
from paysieve.schema import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS).upper() + "\n"


@pytest.mark.parametrize(
    ("content", "rows"),
    [("", 0), (HEADER, 0), ("not,a,header\n1,2,3\n", 0), (3 * HEADER, 2)],
    ids=["empty", "header only", "refused", "repeated header"],
)
def test_landed_files_have_raw_schema_and_audited_row_count(
    spark, tmp_path, content, rows
):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "export.csv").write_text(content)
    raw_df = land_exports(
        spark, str(tmp_path / "exports"), str(tmp_path / "output"), expected_rows=rows
    )
    assert spark.read.parquet(*raw_df.inputFiles()).select(*RAW_COLUMNS).count() == rows
