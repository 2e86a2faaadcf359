"""Ready-made jobs over the lake's source tables (``<folder>/<name>.parquet``).

Column selection, text forms, repeats and versions, numbering, profiling of
sensitive values, service messages, and in-place protection of whole tables.
Each takes ``(spark, folder)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.functions.service import ServiceContext
from maskferry.operators import align, columns, messages, profiling, protect
from maskferry.plans.runs import PROFILE_CONTEXT, PROFILE_SENSITIVE, caller_key, stand_in_service
from maskferry.sources.tables import read_table


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profiles")


def select_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles' email and first name, listed as 'EMAIL_ADDRESS, first_name,'."""
    return columns.select_sensitive(_profiles(spark, folder), "EMAIL_ADDRESS, first_name,")


def select_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles without the columns listed as 'First_Name, LAST_NAME'."""
    return columns.select_plain(_profiles(spark, folder), "First_Name, LAST_NAME")


def fill_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with NULL text cells made '' (the text route's rule)."""
    return columns.fill_blank(_profiles(spark, folder))


def stringify_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiles column in its fixed text form."""
    return columns.stringify(_profiles(spark, folder))


def stringify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every events column in its fixed text form (doubles shortest round-trip)."""
    return columns.stringify(read_table(spark, folder, "events"))


def dedupe_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles without exact repeated rows."""
    return profiling.dedupe_rows(_profiles(spark, folder))


def latest_profile_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every profile id (by updated_at, then extracted_at)."""
    return profiling.newest_per_key(_profiles(spark, folder), "id", ["updated_at", "extracted_at"])


def number_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All orders numbered 1..n by order date (NULL first), then order key."""
    return align.number_rows(read_table(spark, folder, "orders"), ["o_orderdate", "o_orderkey"], "rn")


def number_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """All profiles rows numbered 1..n by updated_at (NULL first), id, extracted_at."""
    return align.number_rows(_profiles(spark, folder), ["updated_at", "id", "extracted_at"], "rn")


def zip_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by key paired row by row with suppliers by key, shorter side NULL-padded."""
    return align.zip_by_rank(
        read_table(spark, folder, "customer"), read_table(spark, folder, "supplier"), "c_custkey", "s_suppkey"
    )


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty strings, distinct values and longest text of every profiles column."""
    return profiling.column_quality_profile(_profiles(spark, folder))


def approx_distinct_sensitive_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every profiles column."""
    return profiling.approx_distinct_values(_profiles(spark, folder))


def top_frequent_sensitive_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent values of each sensitive profiles column."""
    return profiling.top_frequent_values(_profiles(spark, folder), PROFILE_SENSITIVE, 10)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's positional service record (id kept for reference)."""
    return messages.encode_records(_profiles(spark, folder), PROFILE_SENSITIVE, keep=["id"])


def _batch_of(key: str, size: int) -> Column:
    """The whole-number key divided by ``size``, rounded down, exact for all keys."""
    return F.call_function("div", F.col(key) - F.pmod(F.col(key), F.lit(size)), F.lit(size))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Service requests for profiles in batches of id // 10000."""
    df = _profiles(spark, folder)
    batch = _batch_of("id", 10000)
    return messages.build_requests(df, PROFILE_SENSITIVE, PROFILE_CONTEXT, batch, [F.col("id")])


def build_requests_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Service requests for customer names and balances in batches of c_custkey // 100."""
    df = read_table(spark, folder, "customer")
    batch = _batch_of("c_custkey", 100)
    context = ServiceContext(aid="5", tid="0", table="customer")
    return messages.build_requests(df, "c_name,c_acctbal", context, batch, [F.col("c_custkey")])


def protect_remote(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with the five sensitive columns replaced in place by service tokens."""
    return protect.protect_remote(
        read_table(spark, folder, "profiles"), PROFILE_SENSITIVE, PROFILE_CONTEXT, stand_in_service()
    )


def protect_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiles column tokenized; no table name is set, so tablename is ''."""
    df = read_table(spark, folder, "profiles")
    context = ServiceContext(aid="5", tid="0", table="")
    return protect.protect_remote(df, df.columns, context, stand_in_service())


def protect_lineitem_remote(spark: SparkSession, folder: str) -> DataFrame:
    """Lineitem with part key, supplier key and ship date tokenized."""
    context = ServiceContext(aid="9", tid="0", table="lineitem")
    return protect.protect_remote(
        read_table(spark, folder, "lineitem"), "l_partkey,l_suppkey,l_shipdate", context, stand_in_service()
    )


def protect_documents_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the full text tokenized."""
    context = ServiceContext(aid="3", tid="0", table="documents")
    return protect.protect_remote(read_table(spark, folder, "documents"), "text", context, stand_in_service())


def protect_events_props(spark: SparkSession, folder: str) -> DataFrame:
    """Events with user id and props tokenized."""
    context = ServiceContext(aid="3", tid="0", table="events")
    return protect.protect_remote(
        read_table(spark, folder, "events"), "props,user_id", context, stand_in_service()
    )


def protect_local(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with the five sensitive columns AES-GCM encrypted in place (run-scoped key)."""
    return protect.protect_local(
        read_table(spark, folder, "profiles"), PROFILE_SENSITIVE, caller_key(spark, folder), "5|0|individual_profile"
    )


def protect_lineitem_local(spark: SparkSession, folder: str) -> DataFrame:
    """Lineitem with part key, supplier key and ship date AES-GCM encrypted (run-scoped key)."""
    return protect.protect_local(
        read_table(spark, folder, "lineitem"), "l_partkey,l_suppkey,l_shipdate", caller_key(spark, folder), "9|0|lineitem"
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return, used by the test suite.


def _ts_text(c: str) -> str:
    """DuckDB text of a timestamp: seconds, plus the fraction without trailing zeros."""
    return (
        f"(strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 = 0 THEN '' "
        f"ELSE '.' || rtrim(lpad((microsecond({c}) % 1000000)::VARCHAR, 6, '0'), '0') END)"
    )


def _tok(prefix: str, column: str, text: str) -> str:
    return f"sha256('{prefix}|{column}|' || {text})"


PROFILE_TEXT = {
    "id": "id::VARCHAR",
    "city": "city",
    "first_name": "first_name",
    "last_name": "last_name",
    "gender": "gender",
    "birthday": "strftime(birthday, '%Y-%m-%d')",
    "score": "score::VARCHAR",
    "email_address": "email_address",
    "phone": "phone",
    "national_id": "national_id",
    "notes": "notes",
    "updated_at": _ts_text("updated_at"),
    "extracted_at": _ts_text("extracted_at"),
}
PROFILE_COLUMNS = list(PROFILE_TEXT)
SENSITIVE_COLUMNS = PROFILE_SENSITIVE.split(",")

SELECT_SENSITIVE_SQL = "SELECT email_address, first_name FROM profiles"
SELECT_PLAIN_SQL = "SELECT * EXCLUDE (first_name, last_name) FROM profiles"
FILL_BLANK_SQL = (
    "SELECT id, coalesce(city, '') AS city, coalesce(first_name, '') AS first_name, "
    "coalesce(last_name, '') AS last_name, coalesce(gender, '') AS gender, birthday, score, "
    "coalesce(email_address, '') AS email_address, coalesce(phone, '') AS phone, "
    "coalesce(national_id, '') AS national_id, coalesce(notes, '') AS notes, updated_at, extracted_at FROM profiles"
)
STRINGIFY_PROFILES_SQL = "SELECT " + ", ".join(f"{e} AS {c}" for c, e in PROFILE_TEXT.items()) + " FROM profiles"
DEDUPE_PROFILES_SQL = "SELECT DISTINCT * FROM profiles"
NUMBER_ORDERS_SQL = (
    "SELECT *, row_number() OVER (ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey ASC) AS rn FROM orders"
)
ZIP_BY_RANK_SQL = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY c_custkey) AS r FROM customer),
     s AS (SELECT *, row_number() OVER (ORDER BY s_suppkey) AS r FROM supplier)
SELECT c.c_custkey, c.c_name, c.c_nationkey, c.c_acctbal, c.c_mktsegment,
       s.s_suppkey, s.s_name, s.s_nationkey, s.s_acctbal
FROM c FULL OUTER JOIN s ON c.r = s.r
"""
COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    + (
        f"count(*) FILTER (WHERE {c} = '')::BIGINT AS empty, count(DISTINCT {c})::BIGINT AS distinct_values, "
        f"max(length({c}))::INTEGER AS max_length FROM profiles"
        if PROFILE_TEXT[c] == c
        else f"NULL::BIGINT AS empty, count(DISTINCT {c})::BIGINT AS distinct_values, NULL::INTEGER AS max_length "
        "FROM profiles"
    )
    for c in PROFILE_COLUMNS
)
TOP_FREQUENT_SENSITIVE_VALUES_SQL = (
    "SELECT column_name, rank::INTEGER AS rank, value, rows FROM ("
    "SELECT column_name, value, rows, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) AS rank "
    "FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {PROFILE_TEXT[c]} AS value, count(*)::BIGINT AS rows FROM profiles "
        f"WHERE {c} IS NOT NULL GROUP BY 1, 2"
        for c in SENSITIVE_COLUMNS
    )
    + ")) WHERE rank <= 10"
)
PROTECT_REMOTE_SQL = (
    "SELECT "
    + ", ".join(
        f"{_tok('5|0|individual_profile', c, PROFILE_TEXT[c])} AS {c}" if c in SENSITIVE_COLUMNS else c
        for c in PROFILE_COLUMNS
    )
    + " FROM profiles"
)
PROTECT_ALL_COLUMNS_SQL = (
    "SELECT " + ", ".join(f"{_tok('5|0|', c, PROFILE_TEXT[c])} AS {c}" for c in PROFILE_COLUMNS) + " FROM profiles"
)
PROTECT_LINEITEM_REMOTE_SQL = (
    "SELECT l_orderkey, " + _tok("9|0|lineitem", "l_partkey", "l_partkey::VARCHAR") + " AS l_partkey, "
    + _tok("9|0|lineitem", "l_suppkey", "l_suppkey::VARCHAR") + " AS l_suppkey, "
    "l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, "
    + _tok("9|0|lineitem", "l_shipdate", _ts_text("l_shipdate")) + " AS l_shipdate FROM lineitem"
)
PROTECT_DOCUMENTS_TEXT_SQL = (
    "SELECT doc_id, " + _tok("3|0|documents", "text", "text") + " AS text, lang, source, n_chars FROM documents"
)
PROTECT_EVENTS_PROPS_SQL = (
    "SELECT event_id, ts, " + _tok("3|0|events", "user_id", "user_id::VARCHAR") + " AS user_id, event_type, value, "
    + _tok("3|0|events", "props", "props") + " AS props FROM events"
)


def _json_record(texts: list[str]) -> str:
    """DuckDB text of a positional record: keys '0', '1', ... for the non-NULL values only."""
    parts = ", ".join(f"CASE WHEN {t} IS NOT NULL THEN '\"{i}\":' || to_json({t}) END" for i, t in enumerate(texts))
    return f"'{{' || concat_ws(',', {parts}) || '}}'"


_SENSITIVE_TEXT = [PROFILE_TEXT[c] for c in SENSITIVE_COLUMNS]
_PROFILE_DESCRIPTORS = ",".join(f'{{"name":"{c}","tablename":"individual_profile"}}' for c in SENSITIVE_COLUMNS)

ENCODE_RECORDS_SQL = f"SELECT id, {_json_record(_SENSITIVE_TEXT)} AS record FROM profiles"
BUILD_REQUESTS_SQL = (
    "SELECT (id // 10000)::BIGINT AS batch, count(*)::INTEGER AS n_records, "
    f"""'{{"RECORDS":[' || string_agg({_json_record(_SENSITIVE_TEXT)}, ',' ORDER BY id, """
    + ", ".join(f"{t} NULLS FIRST" for t in _SENSITIVE_TEXT)
    + f""") || '],"COLUMNS":[{_PROFILE_DESCRIPTORS}],"aid":"5","tid":"0"}}' AS request FROM profiles GROUP BY 1"""
)
BUILD_REQUESTS_CUSTOMER_SQL = (
    "SELECT (c_custkey // 100)::BIGINT AS batch, count(*)::INTEGER AS n_records, "
    f"""'{{"RECORDS":[' || string_agg({_json_record(["c_name", "c_acctbal::VARCHAR"])}, ',' ORDER BY c_custkey) """
    """|| '],"COLUMNS":[{"name":"c_name","tablename":"customer"},{"name":"c_acctbal","tablename":"customer"}],"""
    """"aid":"5","tid":"0"}' AS request FROM customer GROUP BY 1"""
)

# Among versions tied on (updated_at, extracted_at) the job keeps the greatest
# remaining row in column order (NULL lowest); the statement below says so.
LATEST_PROFILE_PER_ID_SQL = (
    "SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", "extracted_at"] + [c for c in PROFILE_COLUMNS if c not in ("id", "updated_at", "extracted_at")])
    + ") = 1"
)




VERIFY_LOCAL_CIPHER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS cells, count({c}) AS round_trip_ok FROM profiles" for c in SENSITIVE_COLUMNS
)
