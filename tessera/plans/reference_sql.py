"""Reference SQL (DuckDB dialect) stating what the resale jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``resale_records``, ``source_files``, ``run_settings``,
``file_deliveries``). The statements restate the rules row by row, with plain
window functions and exact quantiles, so they serve as an independent check of
the distributed Spark jobs on small tables. They are not used to run the jobs.
"""

from __future__ import annotations

from tessera.functions.text import MONTH_PATTERN, NUMBER_PATTERN, NULL_TOKENS, WHITESPACE_CLASS

_WS = WHITESPACE_CLASS
_MONTH_RE = MONTH_PATTERN.replace(r"\z", "$")
_NUM_RE = NUMBER_PATTERN.replace(r"\z", "$")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _by_name(col: str) -> str:
    return f"CASE WHEN list_contains(header, '{col}') THEN {col} END"


def _collapse(col: str) -> str:
    return f"trim(regexp_replace({col}, '{_WS}+', ' ', 'g'), ' ')"


def _month_date(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_MONTH_RE}') THEN make_date("
            f"CAST(substr({col}, 1, 4) AS INTEGER), CAST(split_part({col}, '-', 2) AS INTEGER), 1) END")


def _number(col: str) -> str:
    t = _collapse(col)
    v = f"CASE WHEN regexp_matches({t}, '{_NUM_RE}') THEN try_cast({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


_CANON = ["month", "town", "flat_type", "block", "street_name", "storey_range",
          "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
          "resale_price"]
_TEXT = ["month", "town", "flat_type", "block", "street_name", "storey_range", "flat_model",
         "remaining_lease"]
_UPPER = ["town", "flat_type", "street_name", "storey_range"]
_KEY = "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, " \
       "lease_commence_date, remaining_lease"
_STD_COLS = ", ".join(_CANON) + ", source_file, source_path, source_row_number, month_date"
_LEASE_COLS = ("remaining_lease_years, remaining_lease_months, remaining_lease_recomputed, "
               "remaining_lease_as_of_date")
_CLEAN_COLS = _STD_COLS + ", " + _LEASE_COLS + ", price_per_sqm, year, is_anomalous_price, anomaly_reason"


def _std_select() -> str:
    parts = []
    for c in _CANON:
        if c in _TEXT:
            e = _collapse(c)
            parts.append(f"upper({e}) AS {c}" if c in _UPPER else f"{e} AS {c}")
        elif c == "lease_commence_date":
            v = _number(c)
            parts.append(f"CASE WHEN {v} = floor({v}) THEN try_cast({v} AS BIGINT) END AS {c}")
        else:
            parts.append(f"{_number(c)} AS {c}")
    return ", ".join(parts)


def _first_two_num(expr: str) -> str:
    t = _collapse(expr)
    return f"CASE WHEN regexp_matches({t}, '{_NUM_RE}') THEN try_cast({t} AS DOUBLE) END"


def resale_ctes(settings_filter: str = "config_id = 'default'") -> str:
    """The shared WITH chain: settings, staging, standardising, rules, dedup, flags."""
    raw = ", ".join(f"{_tok(_by_name(c))} AS {c}" for c in _CANON)
    return f"""
WITH s AS (
  SELECT *, make_date(CAST(substr(start_month, 1, 4) AS INTEGER), CAST(substr(start_month, 6, 2) AS INTEGER), 1) AS p_start,
         make_date(CAST(substr(end_month, 1, 4) AS INTEGER), CAST(substr(end_month, 6, 2) AS INTEGER), 1) AS p_end
  FROM run_settings WHERE {settings_filter}
),
csv AS (
  SELECT file_path, archive_path, header FROM source_files
  WHERE header IS NOT NULL AND suffix(lower(file_path), '.csv')
),
rec AS (
  SELECT r.file_path, r.line_number, c.header, {raw}
  FROM resale_records r JOIN csv c USING (file_path)
),
rec_m AS (
  SELECT rec.*, {_month_date('month')} AS raw_month_date FROM rec
),
file_sel AS (
  SELECT c.file_path, regexp_extract(c.file_path, '[^/]*$') AS source_file,
         count(r.file_path) AS record_count,
         count(*) FILTER (WHERE r.raw_month_date BETWEEN s.p_start AND s.p_end) AS in_period_count,
         min(r.raw_month_date) AS first_month, max(r.raw_month_date) AS last_month
  FROM csv c CROSS JOIN s LEFT JOIN rec_m r ON r.file_path = c.file_path
  GROUP BY c.file_path
),
staging AS (
  SELECT {", ".join(_CANON)}, regexp_extract(r.file_path, '[^/]*$') AS source_file,
         r.file_path AS source_path, r.line_number AS source_row_number
  FROM rec_m r CROSS JOIN s
  WHERE r.file_path IN (SELECT file_path FROM file_sel WHERE in_period_count > 0)
    AND (r.raw_month_date IS NULL OR r.raw_month_date BETWEEN s.p_start AND s.p_end)
),
std0 AS (
  SELECT {_std_select()}, source_file, source_path, source_row_number FROM staging
),
std AS (
  SELECT *, {_month_date('month')} AS month_date FROM std0
),
dom AS (
  SELECT column_name, value, count(*) AS row_count,
         count(*) >= (SELECT minimum_category_frequency FROM s)
           AND NOT (column_name = 'town' AND value = '') AS accepted
  FROM (
    SELECT 'town' AS column_name, upper(town) AS value FROM std
    UNION ALL SELECT 'flat_type', upper(flat_type) FROM std
    UNION ALL SELECT 'flat_model', upper(flat_model) FROM std
  ) WHERE value IS NOT NULL
  GROUP BY column_name, value
),
tagged AS (
  SELECT std.*, concat_ws('|',
    CASE WHEN month_date IS NULL THEN 'INVALID_MONTH_FORMAT' END,
    CASE WHEN month_date IS NOT NULL AND NOT (month_date BETWEEN s.p_start AND s.p_end) THEN 'MONTH_OUT_OF_SCOPE' END,
    CASE WHEN upper(town) IN (SELECT value FROM dom WHERE column_name = 'town' AND accepted) THEN NULL ELSE 'INVALID_TOWN' END,
    CASE WHEN upper(flat_type) IN (SELECT value FROM dom WHERE column_name = 'flat_type' AND accepted) THEN NULL ELSE 'INVALID_FLAT_TYPE' END,
    CASE WHEN upper(flat_model) IN (SELECT value FROM dom WHERE column_name = 'flat_model' AND accepted) THEN NULL ELSE 'INVALID_FLAT_MODEL' END,
    CASE WHEN coalesce(regexp_matches(storey_range, '^[0-9]{{2}} TO [0-9]{{2}}$'), false) THEN NULL ELSE 'INVALID_STOREY_RANGE' END,
    CASE WHEN coalesce({_first_two_num('left(storey_range, 2)')} > {_first_two_num('right(storey_range, 2)')}, false) THEN 'INVALID_STOREY_ORDER' END,
    CASE WHEN coalesce(regexp_matches(block, '[0-9]'), false) THEN NULL ELSE 'INVALID_BLOCK' END,
    CASE WHEN coalesce(street_name = '', true) THEN 'MISSING_STREET_NAME' END,
    CASE WHEN coalesce(floor_area_sqm > 0, false) THEN NULL ELSE 'INVALID_FLOOR_AREA' END,
    CASE WHEN coalesce(lease_commence_date BETWEEN 1 AND year(s.as_of_date), false) THEN NULL ELSE 'INVALID_LEASE_COMMENCE_YEAR' END,
    CASE WHEN coalesce(resale_price > 0, false) THEN NULL ELSE 'INVALID_RESALE_PRICE' END
  ) AS failure_reason
  FROM std CROSS JOIN s
),
vfail AS (SELECT * FROM tagged WHERE failure_reason <> ''),
valid AS (
  SELECT {_STD_COLS},
    CAST(greatest(0, (lease_commence_date + s.lease_years - year(s.as_of_date)) * 12 + 1 - month(s.as_of_date)) // 12 AS BIGINT) AS remaining_lease_years,
    CAST(greatest(0, (lease_commence_date + s.lease_years - year(s.as_of_date)) * 12 + 1 - month(s.as_of_date)) % 12 AS BIGINT) AS remaining_lease_months,
    printf('%d years %02d months',
      greatest(0, (lease_commence_date + s.lease_years - year(s.as_of_date)) * 12 + 1 - month(s.as_of_date)) // 12,
      greatest(0, (lease_commence_date + s.lease_years - year(s.as_of_date)) * 12 + 1 - month(s.as_of_date)) % 12) AS remaining_lease_recomputed,
    strftime(s.as_of_date, '%Y-%m-%d') AS remaining_lease_as_of_date
  FROM tagged CROSS JOIN s WHERE failure_reason = ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}
                               ORDER BY resale_price DESC, source_path, source_row_number) AS dup_rank
  FROM valid
),
dedup AS (SELECT * EXCLUDE (dup_rank) FROM ranked WHERE dup_rank = 1),
rejects AS (SELECT * EXCLUDE (dup_rank), 'DUPLICATE_LOWER_PRICE' AS failure_reason FROM ranked WHERE dup_rank > 1),
priced AS (
  SELECT *, resale_price / floor_area_sqm AS price_per_sqm, CAST(year(month_date) AS INTEGER) AS year FROM dedup
),
quart AS (
  SELECT year, town, flat_type, count(*) AS row_count,
         quantile_cont(price_per_sqm, 0.25) AS q1, quantile_cont(price_per_sqm, 0.75) AS q3
  FROM priced GROUP BY year, town, flat_type
),
fences AS (
  SELECT quart.*, q3 - q1 AS iqr, q1 - s.anomaly_iqr_multiplier * (q3 - q1) AS lower_fence,
         q3 + s.anomaly_iqr_multiplier * (q3 - q1) AS upper_fence
  FROM quart CROSS JOIN s
),
cleaned AS (
  SELECT p.*, coalesce(p.price_per_sqm < f.lower_fence OR p.price_per_sqm > f.upper_fence, false) AS is_anomalous_price,
         CASE WHEN coalesce(p.price_per_sqm < f.lower_fence OR p.price_per_sqm > f.upper_fence, false)
              THEN 'POTENTIAL_PRICE_ANOMALY_IQR' END AS anomaly_reason
  FROM priced p LEFT JOIN fences f USING (year, town, flat_type)
),
means AS (
  SELECT month_date, town, flat_type, count(*) AS row_count, avg(resale_price) AS mean_price,
         CAST(round_even(avg(resale_price), 0) AS BIGINT) AS rounded_mean
  FROM cleaned GROUP BY month_date, town, flat_type
),
transformed AS (
  SELECT c.*, 'S' || lpad(regexp_replace(c.block, '[^0-9]', '', 'g'), 3, '0')
              || lpad(CAST(m.rounded_mean AS VARCHAR), 2, '0') || strftime(c.month_date, '%m')
              || left(c.town, 1) AS resale_identifier
  FROM cleaned c JOIN means m USING (month_date, town, flat_type)
),
hashed AS (
  SELECT * EXCLUDE (resale_identifier), sha256(resale_identifier) AS hashed_resale_identifier FROM transformed
),
failed AS (
  SELECT {", ".join(_CANON)}, source_file, source_row_number, month_date, failure_reason,
         CAST(NULL AS BIGINT) AS remaining_lease_years, CAST(NULL AS BIGINT) AS remaining_lease_months,
         CAST(NULL AS VARCHAR) AS remaining_lease_recomputed, CAST(NULL AS VARCHAR) AS remaining_lease_as_of_date,
         source_path
  FROM vfail
  UNION ALL
  SELECT {", ".join(_CANON)}, source_file, source_row_number, month_date, failure_reason,
         {_LEASE_COLS}, source_path
  FROM rejects
)
"""


_CTES = resale_ctes()

STAGING_MASTER_SQL = _CTES + "SELECT * FROM staging"

SOURCE_FILE_SELECTION_SQL = _CTES + """
SELECT file_path, source_file, record_count, in_period_count, first_month, last_month,
       in_period_count > 0 AS selected FROM file_sel"""

SOURCE_SCHEMA_REPORT_SQL = _CTES + """
SELECT c.file_path, regexp_extract(c.file_path, '[^/]*$') AS file, CAST(len(c.header) AS INTEGER) AS column_count,
       array_to_string(c.header, ', ') AS columns
FROM csv c JOIN file_sel f USING (file_path) WHERE f.in_period_count > 0"""

REQUIRED_COLUMN_CHECK_SQL = _CTES + """
SELECT c.file_path,
       list_sort(list_filter(['month', 'town', 'flat_type', 'block', 'street_name', 'storey_range',
                              'floor_area_sqm', 'flat_model', 'lease_commence_date', 'resale_price'],
                             lambda x: NOT list_contains(c.header, x))) AS missing,
       len(list_filter(['month', 'town', 'flat_type', 'block', 'street_name', 'storey_range',
                        'floor_area_sqm', 'flat_model', 'lease_commence_date', 'resale_price'],
                       lambda x: NOT list_contains(c.header, x))) = 0 AS ok
FROM csv c JOIN file_sel f USING (file_path) WHERE f.in_period_count > 0"""

HEADER_LAYOUT_GROUPS_SQL = _CTES + """
SELECT c.header, count(*) AS file_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS record_count,
       list_sort(list(c.file_path)) AS files
FROM csv c LEFT JOIN (SELECT file_path, count(*) AS n FROM resale_records GROUP BY file_path) r USING (file_path)
GROUP BY c.header"""

_PROFILE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS ord, CAST({c} AS VARCHAR) AS value FROM staging"
    for i, c in enumerate(_CANON + ["source_file", "source_row_number"]))

COLUMN_PROFILE_SQL = _CTES + f"""
SELECT column_name AS "column", CASE WHEN column_name = 'source_row_number' THEN 'bigint' ELSE 'string' END AS dtype,
       count(*) AS row_count, count(*) - count(value) AS null_count,
       round_even(100.0 * (count(*) - count(value)) / count(*), 4) AS null_pct,
       count(DISTINCT value) AS distinct_count
FROM ({_PROFILE_UNION}) GROUP BY column_name"""

_DIST_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM staging"
    for c in ["town", "flat_type", "flat_model", "storey_range"])

VALUE_DISTRIBUTION_SQL = _CTES + f"""
SELECT column_name, value, count(*) AS row_count FROM ({_DIST_UNION}) GROUP BY column_name, value"""

_TRIM_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS value FROM staging"
    for c in ["town", "flat_type", "flat_model", "storey_range"])

RAREST_VALUES_SQL = _CTES + f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, row_count FROM (
  SELECT column_name, value, row_count,
         row_number() OVER (PARTITION BY column_name ORDER BY row_count, value NULLS FIRST) AS rank
  FROM (SELECT column_name, value, count(*) AS row_count FROM ({_TRIM_UNION}) GROUP BY column_name, value)
) WHERE rank <= 10"""

_AUDIT_UNION = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
        CASE WHEN r.{c} IS NULL THEN '<missing>' WHEN r.{c} IN ({_TOKENS}) THEN r.{c}
             WHEN regexp_matches(r.{c}, '^{_WS}+$') THEN '<blank>' END AS token
        FROM resale_records r JOIN csv c USING (file_path) WHERE list_contains(c.header, '{c}')"""
    for c in _CANON + ["remarks"])

NULL_TOKEN_AUDIT_SQL = _CTES + f"""
SELECT column_name, token, count(*) AS row_count FROM ({_AUDIT_UNION}) WHERE token IS NOT NULL
GROUP BY column_name, token"""

_VARIANT_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw FROM staging WHERE {c} IS NOT NULL"
    for c in ["town", "flat_type", "flat_model"])

CATEGORY_VARIANT_REPORT_SQL = _CTES + f"""
SELECT column_name, upper({_collapse('raw')}) AS normalised_value, count(*) AS row_count,
       count(DISTINCT raw) AS variant_count, list_sort(list(DISTINCT raw)) AS variants
FROM ({_VARIANT_UNION}) GROUP BY column_name, upper({_collapse('raw')})"""

STANDARDIZED_RECORDS_SQL = _CTES + "SELECT * FROM std"

CATEGORY_FREQUENCY_DOMAIN_SQL = _CTES + "SELECT column_name, value, row_count, accepted FROM dom"

VALIDATION_FAILURES_SQL = _CTES + "SELECT * FROM vfail"

VALID_WITH_LEASE_SQL = _CTES + "SELECT * FROM valid"

LEASE_TERM_BY_START_YEAR_SQL = _CTES + """
SELECT rs.config_id, y.s AS lease_commence_date,
  CAST(greatest(0, (y.s + rs.lease_years - year(rs.as_of_date)) * 12 + 1 - month(rs.as_of_date)) // 12 AS BIGINT) AS remaining_lease_years,
  CAST(greatest(0, (y.s + rs.lease_years - year(rs.as_of_date)) * 12 + 1 - month(rs.as_of_date)) % 12 AS BIGINT) AS remaining_lease_months,
  printf('%d years %02d months',
    greatest(0, (y.s + rs.lease_years - year(rs.as_of_date)) * 12 + 1 - month(rs.as_of_date)) // 12,
    greatest(0, (y.s + rs.lease_years - year(rs.as_of_date)) * 12 + 1 - month(rs.as_of_date)) % 12) AS remaining_lease_recomputed
FROM (SELECT DISTINCT lease_commence_date AS s FROM std WHERE lease_commence_date IS NOT NULL) y
JOIN run_settings rs ON y.s BETWEEN 1 AND year(rs.as_of_date)"""

FAILURE_REASON_COUNTS_SQL = _CTES + """
SELECT failure_reason, count(*) AS row_count FROM failed GROUP BY failure_reason"""

FAILURE_CODE_BREAKDOWN_SQL = _CTES + """
SELECT code, count(*) AS row_count, count(*) / (SELECT count(*) FROM staging) AS share_of_staged
FROM (SELECT unnest(string_split(failure_reason, '|')) AS code FROM failed) GROUP BY code"""

SOURCE_FILE_QUALITY_SCORECARD_SQL = _CTES + """
SELECT source_path, regexp_extract(source_path, '[^/]*$') AS source_file, count(*) AS staged_rows,
       count(*) FILTER (WHERE o = 1) AS validation_failed, count(*) FILTER (WHERE o = 2) AS duplicate_failed,
       count(*) FILTER (WHERE o = 3) AS cleaned_rows, count(*) FILTER (WHERE a) AS anomalies,
       (count(*) FILTER (WHERE o = 1) + count(*) FILTER (WHERE o = 2)) / count(*) AS failure_share
FROM (SELECT source_path, 1 AS o, false AS a FROM vfail
      UNION ALL SELECT source_path, 2, false FROM rejects
      UNION ALL SELECT source_path, 3, is_anomalous_price FROM cleaned)
GROUP BY source_path"""

MONTH_QUALITY_COUNTS_SQL = _CTES + """
SELECT month_date, count(*) AS staged_rows,
       count(*) FILTER (WHERE o = 1) AS validation_failed, count(*) FILTER (WHERE o = 2) AS duplicate_failed,
       count(*) FILTER (WHERE o = 3) AS cleaned_rows
FROM (SELECT month_date, 1 AS o FROM vfail UNION ALL SELECT month_date, 2 FROM rejects
      UNION ALL SELECT month_date, 3 FROM cleaned)
GROUP BY month_date"""

DEDUPLICATED_RECORDS_SQL = _CTES + "SELECT * FROM dedup"

DUPLICATE_REJECTS_SQL = _CTES + "SELECT * FROM rejects"

DUPLICATE_GROUP_REPORT_SQL = _CTES + f"""
SELECT {_KEY}, count(*) AS group_rows, count(DISTINCT resale_price) AS distinct_prices,
       min(resale_price) AS min_price, max(resale_price) AS max_price, count(DISTINCT source_path) AS file_count,
       arg_min(source_path, dup_rank) AS kept_source_path, arg_min(source_row_number, dup_rank) AS kept_source_row_number
FROM ranked GROUP BY ALL HAVING count(*) >= 2"""

CROSS_FILE_DUPLICATES_SQL = _CTES + f"""
SELECT r.source_path, count(*) AS rejected_rows,
       count(*) FILTER (WHERE r.source_path = k.source_path) AS same_file,
       count(*) FILTER (WHERE r.source_path <> k.source_path) AS other_file
FROM ranked r JOIN (SELECT * FROM ranked WHERE dup_rank = 1) k
  ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM k.{c}" for c in _KEY.split(", "))}
WHERE r.dup_rank > 1 GROUP BY r.source_path"""

PEER_QUARTILES_SQL = _CTES + "SELECT * FROM fences"

PRICE_ANOMALY_FLAGS_SQL = _CTES + f"SELECT {_CLEAN_COLS} FROM cleaned"

ANOMALY_REVIEW_SQL = _CTES + f"SELECT {_CLEAN_COLS} FROM cleaned WHERE is_anomalous_price"

ANOMALY_RATE_BY_PEER_GROUP_SQL = _CTES + """
SELECT c.year, c.town, c.flat_type, count(*) AS row_count,
       count(*) FILTER (WHERE is_anomalous_price) AS flagged,
       count(*) FILTER (WHERE is_anomalous_price AND price_per_sqm > upper_fence) AS flagged_high,
       count(*) FILTER (WHERE is_anomalous_price AND price_per_sqm < lower_fence) AS flagged_low,
       count(*) FILTER (WHERE is_anomalous_price) / count(*) AS flagged_share
FROM cleaned c JOIN fences f USING (year, town, flat_type) GROUP BY c.year, c.town, c.flat_type"""

GROUP_MEAN_PRICE_SQL = _CTES + "SELECT * FROM means"

RESALE_IDENTIFIERS_SQL = _CTES + f"SELECT {_CLEAN_COLS}, resale_identifier FROM transformed"

HASHED_IDENTIFIERS_SQL = _CTES + f"SELECT {_CLEAN_COLS}, hashed_resale_identifier FROM hashed"

IDENTIFIER_COLLISIONS_SQL = _CTES + """
SELECT sum(n) AS row_count, count(*) AS distinct_identifiers,
       (SELECT count(DISTINCT hashed_resale_identifier) FROM hashed) AS distinct_hashes,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_sharing_identifier, max(n) AS largest_group,
       count(*) FILTER (WHERE n > 1) AS colliding_identifiers
FROM (SELECT resale_identifier, count(*) AS n FROM transformed GROUP BY resale_identifier)"""

HASH_CARDINALITY_CHECK_SQL = _CTES + """
SELECT i AS distinct_identifiers, h AS distinct_hashes, i = h AS preserved FROM
  (SELECT count(DISTINCT resale_identifier) AS i FROM transformed),
  (SELECT count(DISTINCT hashed_resale_identifier) AS h FROM hashed)"""

FAILED_ZONE_SQL = _CTES + "SELECT * FROM failed"

_ZONES = [("master", "staging"), ("validation_failed", "vfail"), ("duplicate_failed", "rejects"),
          ("anomaly_review", "(SELECT * FROM cleaned WHERE is_anomalous_price)"),
          ("cleaned", "cleaned"), ("transformed", "transformed"), ("hashed", "hashed"),
          ("failed_total", "failed")]

ZONE_ROW_COUNTS_SQL = _CTES + " UNION ALL ".join(
    f"SELECT '{z}' AS zone, (SELECT count(*) FROM {t}) AS row_count" for z, t in _ZONES)

RECONCILIATION_CHECKS_SQL = _CTES + f"""
SELECT (SELECT count(*) FROM staging) = (SELECT count(*) FROM cleaned) + (SELECT count(*) FROM failed) AS reconciled,
       (SELECT count(*) FILTER (WHERE is_anomalous_price) FROM cleaned)
         = (SELECT count(*) FROM cleaned WHERE is_anomalous_price) AS anomalies_retained_in_cleaned,
       (SELECT count(DISTINCT resale_identifier) FROM transformed)
         = (SELECT count(DISTINCT hashed_resale_identifier) FROM hashed) AS hash_cardinality_preserved,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM cleaned GROUP BY {_KEY})) <= 1
         AS cleaned_has_no_duplicate_keys,
       (SELECT count(*) FROM cleaned) = (SELECT count(*) FROM transformed)
         AND (SELECT count(*) FROM transformed) = (SELECT count(*) FROM hashed) AS zone_sizes_equal"""

ORDERED_PREVIEW_SQL = _CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS LAST" for c in _KEY.split(", "))},
                              resale_price DESC, source_path, source_row_number) AS INTEGER) AS rank,
       month, town, flat_type, block, street_name, resale_price, source_file, source_path, source_row_number
FROM rejects
ORDER BY rank LIMIT 10"""

DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM file_deliveries)
SELECT object_path, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'complete') AS complete,
       count(*) FILTER (WHERE status = 'partial') AS partial,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       min(delivered_at) AS first_delivered_at,
       min(delivered_at) FILTER (WHERE status = 'complete') AS first_complete_at,
       max(delivered_at) FILTER (WHERE status = 'complete') AS last_complete_at,
       count(*) FILTER (WHERE status = 'complete') >= 2 AS redelivered,
       arg_max(byte_count, (delivered_at, delivery_id)) FILTER (WHERE status = 'complete') AS last_complete_bytes
FROM d GROUP BY object_path"""

DELIVERY_STAGING_LAG_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, object_path, delivered_at FROM file_deliveries WHERE status = 'complete'),
o AS (SELECT object_path, min(delivered_at) AS first_complete_at FROM d GROUP BY object_path),
e AS (SELECT DISTINCT entry_id, object_path, logged_at, outcome FROM ingestion_ledger JOIN d USING (delivery_id)),
s AS (SELECT o.*, (SELECT min(logged_at) FROM e WHERE e.object_path = o.object_path AND outcome = 'staged')
             AS first_staged_at FROM o)
SELECT *, (SELECT count(*) FROM e WHERE e.object_path = s.object_path AND outcome = 'failed'
           AND (first_staged_at IS NULL OR logged_at < first_staged_at)) AS failed_attempts,
       CAST(floor((epoch_us(first_staged_at) - epoch_us(first_complete_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM s"""

ANOMALY_COMPARABLE_SALES_SQL = _CTES + """
SELECT a.source_path, a.source_row_number,
       CAST(row_number() OVER (PARTITION BY a.source_path, a.source_row_number
         ORDER BY c.month_date DESC, abs(c.floor_area_sqm - a.floor_area_sqm), c.source_path, c.source_row_number)
         AS INTEGER) AS rank,
       c.source_path AS comparable_path, c.source_row_number AS comparable_row_number,
       c.month_date AS comparable_month_date, c.price_per_sqm AS comparable_price_per_sqm,
       a.price_per_sqm / c.price_per_sqm AS price_ratio
FROM cleaned a JOIN cleaned c USING (town, street_name, flat_type)
WHERE a.is_anomalous_price AND NOT c.is_anomalous_price AND c.month_date <= a.month_date
QUALIFY rank <= 5"""

TOWN_FLAT_TYPE_PRICE_INDEX_SQL = _CTES + """
, m AS (SELECT town, flat_type, hash(street_name, block, storey_range, floor_area_sqm, flat_model,
                                     lease_commence_date) AS unit,
               12 * year(month_date) + month(month_date) AS n, avg(price_per_sqm) AS p
        FROM cleaned WHERE NOT is_anomalous_price GROUP BY ALL),
l AS (SELECT town, flat_type, lag(n) OVER w AS a, n AS b, ln(p / lag(p) OVER w) / (n - lag(n) OVER w) AS g
      FROM m WINDOW w AS (PARTITION BY town, flat_type, unit ORDER BY n)),
c AS (SELECT town, flat_type, unnest(range(min(a), max(b) + 1)) AS n FROM l WHERE a IS NOT NULL GROUP BY town, flat_type),
f AS (SELECT c.town, c.flat_type, c.n, count(l.g) AS pairs, coalesce(avg(l.g), 0) AS g
      FROM c LEFT JOIN l ON c.town = l.town AND c.flat_type = l.flat_type AND l.a < c.n AND c.n <= l.b GROUP BY ALL)
SELECT town, flat_type, make_date(CAST((n - 1) // 12 AS INTEGER), CAST((n - 1) % 12 + 1 AS INTEGER), 1) AS month_date,
       pairs, exp(g) AS growth_factor, 100 * exp(sum(g) OVER (PARTITION BY town, flat_type ORDER BY n)) AS price_index
FROM f"""

MONTHLY_PRICE_SUMMARY_SQL = _CTES + """
SELECT month_date, town, flat_type, count(*) AS sales, avg(resale_price) AS mean_price,
       quantile_cont(resale_price, 0.5) AS median_price, quantile_cont(price_per_sqm, 0.5) AS median_price_per_sqm
FROM cleaned GROUP BY month_date, town, flat_type"""

YOY_TOWN_PRICE_CHANGE_SQL = _CTES + """
, m AS (SELECT town, year, count(*) AS sales, quantile_cont(price_per_sqm, 0.5) AS med
        FROM cleaned WHERE NOT is_anomalous_price GROUP BY town, year)
SELECT a.town, a.year, a.sales, a.med AS median_price_per_sqm, b.med AS prev_median_price_per_sqm,
       a.med / b.med - 1 AS yoy_change
FROM m a LEFT JOIN m b ON a.town = b.town AND b.year = a.year - 1"""

ROLLING_THREE_MONTH_PSM_SQL = _CTES + """
, m AS (SELECT town, month_date, count(*) AS sales, sum(price_per_sqm) AS s,
               year(month_date) * 12 + month(month_date) AS mi
        FROM cleaned GROUP BY town, month_date)
SELECT town, month_date, sales, s / sales AS mean_price_per_sqm,
       CAST(sum(sales) OVER w AS BIGINT) AS window_sales, sum(s) OVER w / sum(sales) OVER w AS rolling_mean_price_per_sqm
FROM m WINDOW w AS (PARTITION BY town ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

_UNIT = "town, street_name, block, storey_range, floor_area_sqm, flat_model, lease_commence_date"

REPEAT_SALE_PAIRS_SQL = _CTES + f"""
, m AS (SELECT {_UNIT}, month_date, avg(resale_price) AS p FROM cleaned WHERE NOT is_anomalous_price
        GROUP BY {_UNIT}, month_date),
l AS (SELECT *, lag(month_date) OVER w AS month_a, lag(p) OVER w AS price_a FROM m
      WINDOW w AS (PARTITION BY {_UNIT} ORDER BY month_date))
SELECT {_UNIT}, month_a, month_date AS month_b, price_a, p AS price_b,
       CAST((year(month_date) * 12 + month(month_date)) - (year(month_a) * 12 + month(month_a)) AS INTEGER) AS months_apart,
       p / price_a - 1 AS growth
FROM l WHERE month_a IS NOT NULL"""

LEASE_BAND_PRICES_SQL = _CTES + """
SELECT year, flat_type, CAST(10 * floor(remaining_lease_years / 10) AS BIGINT) AS lease_band, count(*) AS sales,
       quantile_cont(price_per_sqm, 0.5) AS median_price_per_sqm
FROM cleaned WHERE NOT is_anomalous_price GROUP BY ALL"""

STOREY_BAND_PREMIUM_SQL = _CTES + """
, b AS (SELECT town, year, storey_range, count(*) AS sales, quantile_cont(price_per_sqm, 0.5) AS med
        FROM cleaned WHERE NOT is_anomalous_price GROUP BY ALL),
t AS (SELECT town, year, quantile_cont(price_per_sqm, 0.5) AS tmed FROM cleaned WHERE NOT is_anomalous_price GROUP BY ALL)
SELECT b.town, b.year, b.storey_range, b.sales, b.med AS median_price_per_sqm, t.tmed AS town_median_price_per_sqm,
       b.med / t.tmed - 1 AS premium
FROM b JOIN t USING (town, year)"""

TOP_STREETS_PER_TOWN_SQL = _CTES + """
SELECT town, CAST(rank AS INTEGER) AS rank, street_name, sales, share FROM (
  SELECT town, street_name, sales, sales / sum(sales) OVER (PARTITION BY town) AS share,
         row_number() OVER (PARTITION BY town ORDER BY sales DESC, street_name) AS rank
  FROM (SELECT town, street_name, count(*) AS sales FROM cleaned GROUP BY town, street_name)
) WHERE rank <= 5"""

TOWN_VOLUME_SHARE_SQL = _CTES + """
SELECT year, town, sales, sales / sum(sales) OVER (PARTITION BY year) AS share,
       CAST(rank() OVER (PARTITION BY year ORDER BY sales DESC) AS INTEGER) AS rank
FROM (SELECT year, town, count(*) AS sales FROM cleaned GROUP BY year, town)"""

PRICE_BAND_HISTOGRAM_SQL = _CTES + """
SELECT year, flat_type, CAST(50000 * floor(resale_price / 50000) AS BIGINT) AS price_band, count(*) AS sales
FROM cleaned GROUP BY ALL"""

VOLUME_CUBE_SQL = _CTES + """
SELECT CAST(GROUPING(year, town, flat_type) AS INTEGER) AS level, year, town, flat_type, count(*) AS sales,
       avg(resale_price) AS mean_price
FROM cleaned GROUP BY CUBE (year, town, flat_type)"""

MONTH_COVERAGE_GAPS_SQL = _CTES + """
, sold AS (SELECT DISTINCT town, flat_type, month_date FROM cleaned),
grid AS (SELECT p.town, p.flat_type, CAST(g.m AS DATE) AS month_date
         FROM (SELECT DISTINCT town, flat_type FROM sold) p
         CROSS JOIN s CROSS JOIN generate_series(s.p_start, s.p_end, INTERVAL 1 MONTH) AS g(m))
SELECT g.town, g.flat_type, g.month_date,
       CAST((year(g.month_date) * 12 + month(g.month_date))
            - (SELECT max(year(x.month_date) * 12 + month(x.month_date)) FROM sold x
               WHERE x.town = g.town AND x.flat_type = g.flat_type AND x.month_date < g.month_date) AS INTEGER)
         AS months_since_last_sale
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM sold x WHERE x.town = g.town AND x.flat_type = g.flat_type AND x.month_date = g.month_date)"""

FAILURE_EXAMPLES_SQL = _CTES + """
SELECT code, CAST(rank AS INTEGER) AS rank, source_path, source_row_number, failure_reason, month, town,
       storey_range, resale_price FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY source_path, source_row_number) AS rank
  FROM (SELECT *, unnest(string_split(failure_reason, '|')) AS code FROM failed)
) WHERE rank <= 5"""

STREAM_MONTHLY_VOLUME_SQL = _CTES + """
SELECT month_date, town, count(*) AS sales, sum(resale_price) AS total_price FROM valid GROUP BY month_date, town"""

STREAM_VALIDATION_COUNTS_SQL = _CTES + """
SELECT source_path, code, count(*) AS row_count
FROM (SELECT source_path, unnest(string_split(failure_reason, '|')) AS code FROM vfail)
GROUP BY source_path, code"""

CATALOG_PARTITION_QUERY_SQL = _CTES + """
SELECT town, flat_type, count(*) AS sales, avg(resale_price) AS mean_price, max(price_per_sqm) AS max_price_per_sqm,
       count(*) FILTER (WHERE is_anomalous_price) AS flagged
FROM cleaned WHERE month_date = DATE '2015-06-01' GROUP BY town, flat_type"""

PROCESSED_ZONE_PUBLISH_SQL = _CTES + """
SELECT dataset, CAST(year(month_date) AS INTEGER) AS year, CAST(month(month_date) AS INTEGER) AS month_num,
       count(*) AS row_count
FROM (SELECT 'cleaned' AS dataset, month_date FROM cleaned
      UNION ALL SELECT 'failed', month_date FROM failed
      UNION ALL SELECT 'transformed', month_date FROM transformed
      UNION ALL SELECT 'hashed', month_date FROM hashed)
GROUP BY ALL"""

RAW_ZONE_COPY_SQL = _CTES + """
SELECT f.file_path AS source_path, f.source_file, c.archive_path, f.record_count + 1 AS line_count
FROM file_sel f JOIN csv c USING (file_path) WHERE f.in_period_count > 0"""

ARCHIVE_CSV_SCAN_SQL = """
WITH csv AS (SELECT file_path, archive_path, header FROM source_files
             WHERE header IS NOT NULL AND suffix(lower(file_path), '.csv') AND archive_path IS NOT NULL)
SELECT c.archive_path, r.file_path AS member_path, r.line_number, """ + ", ".join(
    f"CASE WHEN list_contains(c.header, '{x}') THEN r.{x} END AS {x}" for x in _CANON) + """
FROM resale_records r JOIN csv c USING (file_path)"""

INCREMENTAL_DELIVERY_INGEST_SQL = _CTES + """
, d AS (SELECT DISTINCT ON (delivery_id) * FROM file_deliveries),
avail AS (SELECT object_path, count(*) AS complete_deliveries, max(delivered_at) AS last_complete_at
          FROM d WHERE status = 'complete' GROUP BY object_path),
files AS (SELECT c.file_path, coalesce(c.archive_path, c.file_path) AS object_path FROM csv c)
SELECT f.file_path AS source_path, f.object_path, a.complete_deliveries, a.last_complete_at,
       (SELECT count(*) FROM staging st WHERE st.source_path = f.file_path) AS staged_rows
FROM files f JOIN avail a USING (object_path)"""

CSV_SOURCE_SCAN_SQL = """
WITH csv AS (SELECT file_path, header FROM source_files
             WHERE header IS NOT NULL AND suffix(lower(file_path), '.csv') AND archive_path IS NULL)
SELECT r.file_path AS source_path, r.line_number, """ + ", ".join(
    f"CASE WHEN list_contains(c.header, '{x}') THEN r.{x} END AS {x}" for x in _CANON) + """
FROM resale_records r JOIN csv c USING (file_path)"""


# Job name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "staging_master": STAGING_MASTER_SQL,
    "source_file_selection": SOURCE_FILE_SELECTION_SQL,
    "source_schema_report": SOURCE_SCHEMA_REPORT_SQL,
    "required_column_check": REQUIRED_COLUMN_CHECK_SQL,
    "header_layout_groups": HEADER_LAYOUT_GROUPS_SQL,
    "standardized_records": STANDARDIZED_RECORDS_SQL,
    "category_frequency_domain": CATEGORY_FREQUENCY_DOMAIN_SQL,
    "validation_failures": VALIDATION_FAILURES_SQL,
    "valid_with_lease": VALID_WITH_LEASE_SQL,
    "lease_term_by_start_year": LEASE_TERM_BY_START_YEAR_SQL,
    "failure_reason_counts": FAILURE_REASON_COUNTS_SQL,
    "failure_code_breakdown": FAILURE_CODE_BREAKDOWN_SQL,
    "source_file_quality_scorecard": SOURCE_FILE_QUALITY_SCORECARD_SQL,
    "month_quality_counts": MONTH_QUALITY_COUNTS_SQL,
    "deduplicated_records": DEDUPLICATED_RECORDS_SQL,
    "duplicate_rejects": DUPLICATE_REJECTS_SQL,
    "duplicate_group_report": DUPLICATE_GROUP_REPORT_SQL,
    "cross_file_duplicates": CROSS_FILE_DUPLICATES_SQL,
    "peer_quartiles": PEER_QUARTILES_SQL,
    "price_anomaly_flags": PRICE_ANOMALY_FLAGS_SQL,
    "anomaly_review": ANOMALY_REVIEW_SQL,
    "anomaly_rate_by_peer_group": ANOMALY_RATE_BY_PEER_GROUP_SQL,
    "group_mean_price": GROUP_MEAN_PRICE_SQL,
    "resale_identifiers": RESALE_IDENTIFIERS_SQL,
    "hashed_identifiers": HASHED_IDENTIFIERS_SQL,
    "identifier_collisions": IDENTIFIER_COLLISIONS_SQL,
    "hash_cardinality_check": HASH_CARDINALITY_CHECK_SQL,
    "failed_zone": FAILED_ZONE_SQL,
    "zone_row_counts": ZONE_ROW_COUNTS_SQL,
    "reconciliation_checks": RECONCILIATION_CHECKS_SQL,
    "ordered_preview": ORDERED_PREVIEW_SQL,
    "monthly_price_summary": MONTHLY_PRICE_SUMMARY_SQL,
    "yoy_town_price_change": YOY_TOWN_PRICE_CHANGE_SQL,
    "rolling_three_month_psm": ROLLING_THREE_MONTH_PSM_SQL,
    "repeat_sale_pairs": REPEAT_SALE_PAIRS_SQL,
    "lease_band_prices": LEASE_BAND_PRICES_SQL,
    "storey_band_premium": STOREY_BAND_PREMIUM_SQL,
    "top_streets_per_town": TOP_STREETS_PER_TOWN_SQL,
    "town_volume_share": TOWN_VOLUME_SHARE_SQL,
    "price_band_histogram": PRICE_BAND_HISTOGRAM_SQL,
    "volume_cube": VOLUME_CUBE_SQL,
    "month_coverage_gaps": MONTH_COVERAGE_GAPS_SQL,
    "failure_examples": FAILURE_EXAMPLES_SQL,
    "stream_monthly_volume": STREAM_MONTHLY_VOLUME_SQL,
    "stream_validation_counts": STREAM_VALIDATION_COUNTS_SQL,
    "incremental_delivery_ingest": INCREMENTAL_DELIVERY_INGEST_SQL,
}
