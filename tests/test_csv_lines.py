import collections
import os

import pytest


def _made_up_file(spark):
    # made-up export lines for the test: multi-line quoted fields, CRLF, a BOM,
    # blank lines, a repeated header, short and long records and an unclosed quote
    lines = [
        "\ufeffId,First_Name, Notes\r",
        '1,Ann,"line one',
        "line two, with comma",
        'end""quote"\r',
        "",
        "2,,\\N\r",
        'id,first_name,notes\r',
        '3,"",""\r',
        "4,too,many,fields\r",
        "5,short\r",
        '6,Bo,"never',
        "closed",
    ]
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), rows


@pytest.mark.parametrize(
    "job",
    ["parse_csv_exports", "quarantine_bad_csv_records", "csv_file_inventory", "scan_csv_columns", "type_csv_profiles",
     "migrate_csv_file", "match_profiles_by_token"],
)
def test_jobs_match_sql(spark, sf001, job):
    from maskferry.plans import export_jobs
    from tests.compare import assert_same

    assert_same(getattr(export_jobs, job)(spark, sf001), sf001, getattr(export_jobs, job.upper() + "_SQL"))
