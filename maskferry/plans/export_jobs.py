"""Ready-made jobs over the CSV profile exports held as raw lines (``profile_csv_lines``).

Each takes ``(spark, folder)`` and parses every file of the table by its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.operators.protect import protect_remote
from maskferry.plans.exports import migrate_exports
from maskferry.plans.pipelines import remote
from maskferry.plans.runs import EXPORT_CONTEXT, EXPORT_SENSITIVE, PROFILE_CONTEXT, run_target, stand_in_service
from maskferry.sources import csv_lines
from maskferry.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_csv_lines")


def parse_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One all-string row per good export record."""
    return csv_lines.parse_csv_exports(_lines(spark, folder))


def quarantine_bad_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export records that cannot be parsed, with place and reason."""
    return csv_lines.quarantine_bad_csv_records(_lines(spark, folder))


def csv_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, records, bad records, blank lines and repeated headers per export file."""
    return csv_lines.csv_file_inventory(_lines(spark, folder))


def csv_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each export's normalized header, missing columns, line ending and byte-order mark."""
    return csv_lines.csv_header_mapping(_lines(spark, folder))


def scan_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Email and first name of every good export record, listed as 'EMAIL_ADDRESS,first_name,'."""
    return csv_lines.scan_csv_columns(_lines(spark, folder), "EMAIL_ADDRESS,first_name,")


def type_csv_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Good export records with the profile table's types and the fields that did not parse."""
    return csv_lines.type_profile_records(csv_lines.parse_csv_exports(_lines(spark, folder)))


def migrate_csv_file(spark: SparkSession, folder: str) -> DataFrame:
    """Protect email and first name of every export record and append the result as text."""
    target = run_target(spark, "crm_tar", "exports_enc", "exports_enc")
    protect = remote(EXPORT_CONTEXT, stand_in_service())
    return migrate_exports(_lines(spark, folder), EXPORT_SENSITIVE, protect, target)


def match_profiles_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles and export records joined on equal email tokens, counted per token on each side.

    Both sides are protected first; rows are pre-counted per token on each
    side, so a token shared by very many rows is one row per side in the join.
    NULL emails are dropped before protection (they take no part and are not
    sent), so no filter sits on the protected column.
    """
    service = stand_in_service()
    has_email = F.col("email_address").isNotNull()
    profiles = read_table(spark, folder, "profiles").select("email_address").where(has_email)
    exports = csv_lines.parse_csv_exports(_lines(spark, folder)).select("email_address").where(has_email)

    def tokens(df: DataFrame, name: str) -> DataFrame:
        protected = protect_remote(df, "email_address", PROFILE_CONTEXT, service)
        return protected.groupBy(F.col("email_address").alias("email_token")).agg(F.count(F.lit(1)).alias(name))

    return tokens(profiles, "profile_rows").join(tokens(exports, "export_records"), "email_token")


def export_records_per_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For every profile id the number of good export records with that id, 0 if there are none.

    Ids compare as numbers; both sides are reduced to one row per id before they meet.
    """
    found = csv_lines.parse_csv_exports(_lines(spark, folder), ["id"])
    counts = found.groupBy(csv_lines.whole_number(F.col("id"), "bigint").alias("id")).agg(F.count("*").alias("export_records"))
    return read_table(spark, folder, "profiles").select("id").distinct().join(counts, "id", "left").fillna(0, ["export_records"])


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return, used by the test suite.

CSV_HEADER_MAPPING_SQL = """
WITH h AS (
  SELECT file_name, line,
         list_transform(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), ','),
                        lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS cols
  FROM profile_csv_lines WHERE line_no = 1
)
SELECT file_name, cols AS columns,
       list_filter(['id', 'city', 'first_name', 'last_name', 'gender', 'birthday', 'score', 'email_address',
                    'phone', 'national_id', 'notes'], lambda c: NOT list_contains(cols, c)) AS missing,
       ends_with(line, chr(13)) AS crlf,
       starts_with(line, chr(65279)) AS has_bom
FROM h
"""

_EXPORT_RECORD_CTES = r"""
WITH lines AS (
  SELECT file_name, line_no, line,
         (length(line) - length(replace(line, '"', ''))) % 2 AS odd
  FROM profile_csv_lines
), states AS (
  SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_name ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS in_quote
  FROM lines
), starts AS (
  SELECT *, max(CASE WHEN in_quote = 0 THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_start
  FROM states
), heads AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), ','),
                        lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM profile_csv_lines WHERE line_no = 1
), records AS (
  SELECT file_name, record_start AS first_line, max(line_no) AS last_line, count(*) AS n_lines,
         string_agg(line, chr(10) ORDER BY line_no) AS raw,
         (arg_max(in_quote, line_no) + arg_max(odd, line_no)) % 2 = 1 AS unclosed
  FROM starts GROUP BY file_name, record_start
), split AS (
  SELECT r.*, h.names,
         CASE WHEN NOT r.unclosed THEN regexp_extract_all(regexp_replace(r.raw, '\r$', '') || ',',
                                                          '("(?:[^"]|"")*"|[^,]*),', 1) END AS parts
  FROM records r LEFT JOIN heads h ON h.file_name = r.file_name
), fields AS (
  SELECT *,
         list_transform(parts, lambda p: CASE WHEN starts_with(p, '"') THEN replace(p[2:-2], '""', '"')
                                               WHEN p = '' OR p = '\N' THEN NULL ELSE p END) AS vals,
         list_transform(parts, lambda p: lower(regexp_replace(CASE WHEN starts_with(p, '"')
                                                                   THEN replace(p[2:-2], '""', '"') ELSE p END,
                                                              '^\s+|\s+$', '', 'g'))) AS norm
  FROM split
), classified AS (
  SELECT *,
         CASE WHEN first_line = 1 THEN 'header'
              WHEN n_lines = 1 AND raw IN ('', chr(13)) THEN 'blank'
              WHEN unclosed THEN 'bad'
              WHEN norm = names THEN 'repeated_header'
              WHEN len(parts) <> len(names) THEN 'bad'
              ELSE 'good' END AS kind
  FROM fields
)"""


def _export_value(name: str) -> str:
    return f"CASE WHEN list_position(names, '{name}') IS NOT NULL THEN vals[list_position(names, '{name}')] END"


_EXPORTS = ["id", "city", "first_name", "last_name", "gender", "birthday", "score", "email_address", "phone", "national_id", "notes"]
PARSE_CSV_EXPORTS_SQL = _EXPORT_RECORD_CTES + "\nSELECT file_name, first_line AS record_line, " + ", ".join(f"{_export_value(c)} AS {c}" for c in _EXPORTS) + " FROM classified WHERE kind = 'good'"
QUARANTINE_BAD_CSV_RECORDS_SQL = _EXPORT_RECORD_CTES + """
SELECT file_name, first_line, last_line, CASE WHEN unclosed THEN 'unclosed_quote' ELSE 'field_count' END AS reason, raw
FROM classified WHERE kind = 'bad'"""
CSV_FILE_INVENTORY_SQL = _EXPORT_RECORD_CTES + """
SELECT file_name, sum(n_lines)::BIGINT AS lines, count(*) FILTER (WHERE kind = 'good') AS records,
       count(*) FILTER (WHERE kind = 'bad') AS bad_records, count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'repeated_header') AS repeated_headers
FROM classified GROUP BY file_name"""

SCAN_CSV_COLUMNS_SQL = f"SELECT file_name, record_line, email_address, first_name FROM ({PARSE_CSV_EXPORTS_SQL})"

TYPE_CSV_PROFILES_SQL = f"""
WITH p AS ({PARSE_CSV_EXPORTS_SQL}), t AS (
  SELECT *,
         CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS t_id,
         CASE WHEN regexp_full_match(score, '-?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS t_score,
         CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(birthday AS DATE) END AS t_birthday
  FROM p
)
SELECT file_name, record_line, t_id AS id, city, first_name, last_name, gender, t_birthday AS birthday, t_score AS score,
       email_address, phone, national_id, notes,
       list_filter([CASE WHEN id IS NOT NULL AND t_id IS NULL THEN 'id' END,
                    CASE WHEN birthday IS NOT NULL AND t_birthday IS NULL THEN 'birthday' END,
                    CASE WHEN score IS NOT NULL AND t_score IS NULL THEN 'score' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t"""

_PLAIN_EXPORTS = [c for c in _EXPORTS if c not in ("email_address", "first_name")]
MIGRATE_CSV_FILE_SQL = (
    f"SELECT file_name, record_line, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in _PLAIN_EXPORTS)
    + ", sha256('7|0|profile_export|email_address|' || coalesce(email_address, '')) AS email_address"
    + ", sha256('7|0|profile_export|first_name|' || coalesce(first_name, '')) AS first_name"
    + f" FROM ({PARSE_CSV_EXPORTS_SQL})"
)
STREAM_INGEST_CSV_EXPORTS_SQL = MIGRATE_CSV_FILE_SQL

EXPORT_RECORDS_PER_PROFILE_SQL = f"""
WITH e AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, count(*) AS n FROM ({PARSE_CSV_EXPORTS_SQL}) WHERE regexp_full_match(id, '-?[0-9]+') GROUP BY 1
)
SELECT p.id, coalesce(e.n, 0) AS export_records FROM (SELECT DISTINCT id FROM profiles) p LEFT JOIN e ON e.id = p.id"""

MATCH_PROFILES_BY_TOKEN_SQL = f"""
WITH p AS (
  SELECT sha256('5|0|individual_profile|email_address|' || email_address) AS email_token, count(*) AS profile_rows
  FROM profiles WHERE email_address IS NOT NULL GROUP BY 1
), e AS (
  SELECT sha256('5|0|individual_profile|email_address|' || email_address) AS email_token, count(*) AS export_records
  FROM ({PARSE_CSV_EXPORTS_SQL}) WHERE email_address IS NOT NULL GROUP BY 1
)
SELECT p.email_token, p.profile_rows, e.export_records FROM p JOIN e ON e.email_token = p.email_token"""
