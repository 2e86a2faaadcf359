import os
import subprocess
import sys
import textwrap

import pytest

from maskferry.sinks.hive_text import (
    create_hive_text_table,
    encode_lines,
    insert_hive_text,
    read_hive_text,
)

AWKWARD = [None, "", "\\N", "a,b", "l1\nl2", " p ", 'q"q', "b\\s", "x\r\ny", "\\", "Zoë", "\r", "\t", "\\\\N,"]


def _rows():
    return [(str(i), v, "z") for i, v in enumerate(AWKWARD)]


def test_decoded_line(spark):
    lines = spark.createDataFrame([("1,\\N,a\\,b,l1\\nl2,\\\\N,",)], "value string")
    assert list(read_hive_text(lines, list("abcdef")).first()) == ["1", None, "a,b", "l1\nl2", "\\N", ""]
    with pytest.raises(Exception, match="6 fields, expected 2"):
        read_hive_text(lines, ["a", "b"]).collect()


def test_fallback_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame(_rows(), "k string, v string, w string")
    create_hive_text_table(spark, "hive_text_test.t", str(tmp_path / "t"), df.columns)
    insert_hive_text(df, "hive_text_test.t")
    insert_hive_text(df, "hive_text_test.t")
    back = sorted(tuple(r) for r in spark.table("hive_text_test.t").collect())
    assert back == sorted(_rows() * 2)
    assert spark.sql("SELECT v FROM hive_text_test.t WHERE k = '3'").distinct().first().v == "a,b"


HIVE_WRITER = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    out, scratch = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", scratch + "/wh")
             .config("javax.jdo.option.ConnectionURL", f"jdbc:derby:;databaseName={scratch}/metastore;create=true")
             .enableHiveSupport().getOrCreate())
    sys.path.insert(0, sys.argv[3])
    from maskferry.sinks.hive_text import create_hive_text_table, insert_hive_text
    rows = [(str(i), v, "z") for i, v in enumerate(%r)]
    df = spark.createDataFrame(rows, "k string, v string, w string").coalesce(1)
    create_hive_text_table(spark, "hv.t", out, df.columns)
    insert_hive_text(df, "hv.t")
    assert sorted(tuple(r) for r in spark.table("hv.t").collect()) == sorted(rows)
    """
) % (AWKWARD,)


def test_same_bytes_as_hive_serde(spark, tmp_path):
    script = tmp_path / "hive_writer.py"
    script.write_text(HIVE_WRITER)
    out = str(tmp_path / "hive_out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_LOCAL_DIRS=str(tmp_path))
    subprocess.run([sys.executable, str(script), out, str(tmp_path / "scratch"), repo], check=True, env=env, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    hive_lines = sorted(r.value for r in spark.read.text(out).collect())
    ours = sorted(r.value for r in encode_lines(spark.createDataFrame(_rows(), "k string, v string, w string")).collect())
    assert hive_lines == ours
    back = sorted(tuple(r) for r in read_hive_text(spark.read.text(out), ["k", "v", "w"]).collect())
    assert back == sorted(_rows())
