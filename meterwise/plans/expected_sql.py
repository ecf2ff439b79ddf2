"""DuckDB SQL stating what the jobs of ``meterwise.plans.jobs`` return.

Each constant is a query over views named ``trip_records``,
``file_landings`` and ``zone_lookup``. They are written independently of
the Spark code (window functions and joins over whole tables, no
incremental state) and serve as its test oracle. Approximate quantiles and
the date-cursor refresh have no entry: their result is not a closed form.
"""

# Shared steps, as CTE bodies.

CURRENT_BRONZE_CTE = """
latest AS (
    SELECT landing_id FROM (
        SELECT landing_id,
               row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, landing_id DESC) AS pos
        FROM file_landings)
    WHERE pos = 1),
bronze AS (
    SELECT t.*, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trip_records t
    WHERE t.landing_id IN (SELECT landing_id FROM latest))"""

_VALID_WHERE = """
    tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) >= 60
    AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43260
    AND NOT isnan(trip_distance) AND trip_distance > 0 AND trip_distance < 200
    AND NOT isnan(fare_amount) AND fare_amount >= 0
    AND NOT isnan(total_amount) AND total_amount >= 0
    AND (passenger_count IS NULL OR passenger_count BETWEEN 0 AND 8)
    AND payment_type BETWEEN 1 AND 6"""

_SILVER_SELECT = """
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           tpep_pickup_datetime AS pickup_at,
           tpep_dropoff_datetime AS dropoff_at,
           CAST(round(passenger_count) AS BIGINT) AS passenger_count,
           trip_distance AS trip_distance_miles,
           pulocationid AS pu_location_id,
           dolocationid AS do_location_id,
           payment_type,
           fare_amount, tip_amount, tolls_amount, total_amount,
           CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60.0
               AS trip_duration_min"""

SILVER_CTE = CURRENT_BRONZE_CTE + f""",
silver AS ({_SILVER_SELECT}
    FROM bronze
    WHERE {_VALID_WHERE})"""

ENRICHED_CTE = SILVER_CTE + """,
enriched AS (
    SELECT s.*,
           pz.borough AS pu_borough, pz.zone AS pu_zone,
           dz.borough AS do_borough, dz.zone AS do_zone,
           CAST(hour(s.pickup_at) AS BIGINT) AS pickup_hour,
           strftime(s.pickup_date, '%A') AS pickup_weekday,
           CASE WHEN s.trip_distance_miles > 0 THEN round(s.total_amount / s.trip_distance_miles, 2) END
               AS dollars_per_mile,
           CASE WHEN s.trip_duration_min > 0 THEN round(s.total_amount / s.trip_duration_min, 2) END
               AS dollars_per_minute,
           CASE WHEN s.fare_amount > 0 THEN round(s.tip_amount / s.fare_amount * 100, 1) END AS tip_pct,
           CASE WHEN s.pu_location_id IN (1, 132, 138) OR s.do_location_id IN (1, 132, 138)
                THEN true ELSE false END AS is_airport_trip,
           CASE WHEN s.payment_type = 1 THEN 'card' WHEN s.payment_type = 2 THEN 'cash' ELSE 'other' END
               AS payment_method
    FROM silver s
    LEFT JOIN zone_lookup pz ON s.pu_location_id = pz.locationid
    LEFT JOIN zone_lookup dz ON s.do_location_id = dz.locationid)"""

ZONE_HOUR_CTE = ENRICHED_CTE + """,
zone_hour AS (
    SELECT pu_borough, pu_zone, pickup_hour,
           count(*) AS trip_count,
           round(sum(total_amount), 2) AS total_earnings,
           round(sum(trip_duration_min) / 60.0, 1) AS hours_worked,
           round(sum(total_amount) / nullif(sum(trip_duration_min) / 60.0, 0), 2) AS earnings_per_hour,
           round(avg(total_amount), 2) AS avg_fare_per_trip,
           round(avg(trip_distance_miles), 2) AS avg_distance_miles
    FROM enriched
    WHERE pu_zone IS NOT NULL
    GROUP BY pu_borough, pu_zone, pickup_hour
    HAVING count(*) >= 50)"""

_BUCKET = """CASE WHEN trip_distance_miles < 1 THEN '0 to 1 mi'
                 WHEN trip_distance_miles < 3 THEN '1 to 3 mi'
                 WHEN trip_distance_miles < 6 THEN '3 to 6 mi'
                 WHEN trip_distance_miles < 12 THEN '6 to 12 mi'
                 ELSE '12 mi and up' END"""

TIPPING_CTE = ENRICHED_CTE + """,
tipping AS (
    SELECT payment_method,
           count(*) AS trip_count,
           round(avg(fare_amount), 2) AS avg_fare,
           round(avg(tip_amount), 2) AS avg_tip,
           round(avg(tip_pct), 1) AS avg_tip_pct,
           round(count_if(tip_amount > 0) / count(*) * 100, 1) AS pct_trips_with_recorded_tip
    FROM enriched GROUP BY payment_method)"""

AIRPORT_CTE = ENRICHED_CTE + """,
airport AS (
    SELECT is_airport_trip,
           count(*) AS trip_count,
           round(avg(total_amount), 2) AS avg_total_per_trip,
           round(avg(trip_distance_miles), 2) AS avg_distance_miles,
           round(avg(trip_duration_min), 1) AS avg_duration_min,
           round(avg(dollars_per_minute), 2) AS avg_dollars_per_minute,
           round(avg(dollars_per_mile), 2) AS avg_dollars_per_mile
    FROM enriched GROUP BY is_airport_trip)"""

EFFICIENCY_CTE = ENRICHED_CTE + f""",
efficiency AS (
    SELECT {_BUCKET} AS distance_bucket,
           count(*) AS trip_count,
           round(avg(total_amount), 2) AS avg_total,
           round(avg(trip_duration_min), 1) AS avg_duration_min,
           round(avg(dollars_per_minute), 2) AS avg_dollars_per_minute,
           round(avg(tip_pct), 1) AS avg_tip_pct,
           min(trip_distance_miles) AS min_miles
    FROM enriched GROUP BY 1)"""


def _rollup(source: str, keys: str) -> str:
    return f"""
    SELECT {keys},
           count(*) AS trip_count,
           round(sum(total_amount), 2) AS total_earnings,
           round(sum(trip_duration_min) / 60.0, 1) AS hours_worked,
           round(sum(total_amount) / nullif(sum(trip_duration_min) / 60.0, 0), 2) AS earnings_per_hour
    FROM {source} GROUP BY {keys}"""


# Enriched trips and marts.

ENRICHED_TRIPS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

EARNINGS_BY_ZONE_HOUR_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT * FROM zone_hour ORDER BY earnings_per_hour DESC NULLS LAST, pu_borough, pu_zone, pickup_hour"""

TIPPING_BY_PAYMENT_SQL = f"WITH {TIPPING_CTE} SELECT * FROM tipping ORDER BY trip_count DESC, payment_method"

AIRPORT_RUNS_SQL = f"WITH {AIRPORT_CTE} SELECT * FROM airport ORDER BY is_airport_trip DESC"

TRIP_EFFICIENCY_SQL = f"""WITH {EFFICIENCY_CTE}
SELECT distance_bucket, trip_count, avg_total, avg_duration_min, avg_dollars_per_minute, avg_tip_pct
FROM efficiency ORDER BY min_miles"""

BEST_HOURS_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT pickup_hour, CAST(sum(trip_count) AS BIGINT) AS trips,
       round(sum(total_earnings) / nullif(sum(hours_worked), 0), 2) AS earnings_per_hour
FROM zone_hour GROUP BY pickup_hour ORDER BY earnings_per_hour DESC NULLS LAST, pickup_hour"""

TOP_ZONE_HOURS_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT pu_borough, pu_zone, pickup_hour, trip_count, earnings_per_hour, avg_fare_per_trip
FROM zone_hour
ORDER BY earnings_per_hour DESC NULLS LAST, pu_borough NULLS FIRST, pu_zone NULLS FIRST, pickup_hour
LIMIT 15"""

TIPPING_REPORT_SQL = TIPPING_BY_PAYMENT_SQL

AIRPORT_REPORT_SQL = f"""WITH {AIRPORT_CTE}
SELECT is_airport_trip, trip_count, avg_total_per_trip, avg_duration_min, avg_dollars_per_minute
FROM airport ORDER BY is_airport_trip DESC"""

EFFICIENCY_REPORT_SQL = f"""WITH {EFFICIENCY_CTE}
SELECT distance_bucket, trip_count, avg_total, avg_duration_min, avg_dollars_per_minute
FROM efficiency ORDER BY avg_dollars_per_minute DESC NULLS LAST, min_miles"""

TOP_ZONE_HOURS_BY_BOROUGH_SQL = f"""WITH {ZONE_HOUR_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pu_borough
                                 ORDER BY earnings_per_hour DESC NULLS LAST, pu_zone NULLS FIRST, pickup_hour)
              AS rank_in_borough
    FROM zone_hour)
SELECT pu_borough, CAST(rank_in_borough AS BIGINT) AS rank_in_borough, pu_zone, pickup_hour, trip_count,
       earnings_per_hour
FROM ranked WHERE rank_in_borough <= 3 ORDER BY pu_borough, rank_in_borough"""

EARNINGS_BY_WEEKDAY_HOUR_SQL = f"WITH {ENRICHED_CTE} {_rollup('enriched', 'pickup_weekday, pickup_hour')}"

DAILY_EARNINGS_SQL = f"WITH {SILVER_CTE} {_rollup('silver', 'pickup_date')} ORDER BY pickup_date"

BOROUGH_HOUR_EARNINGS_SQL = f"WITH {ENRICHED_CTE} {_rollup('enriched', 'pu_borough, pickup_hour')}"

ZONE_PAIR_FLOWS_SQL = f"WITH {SILVER_CTE} {_rollup('silver', 'pu_location_id, do_location_id')}"

AIRPORT_RUNS_BY_HOUR_SQL = f"""WITH {ENRICHED_CTE}
SELECT is_airport_trip, pickup_hour, count(*) AS trip_count,
       round(avg(total_amount), 2) AS avg_total_per_trip,
       round(avg(dollars_per_minute), 2) AS avg_dollars_per_minute
FROM enriched GROUP BY is_airport_trip, pickup_hour"""

EARNINGS_BY_ZONE_HOUR_MONTHLY_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, pu_borough, pu_zone, pickup_hour,
       count(*) AS trip_count,
       round(sum(total_amount), 2) AS total_earnings,
       round(sum(trip_duration_min) / 60.0, 1) AS hours_worked,
       round(sum(total_amount) / nullif(sum(trip_duration_min) / 60.0, 0), 2) AS earnings_per_hour,
       round(avg(total_amount), 2) AS avg_fare_per_trip
FROM enriched WHERE pu_zone IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 50"""

# Profiles.

RAW_PAYMENT_CODE_PROFILE_SQL = f"""WITH {CURRENT_BRONZE_CTE}
SELECT payment_type, count(*) AS violations FROM bronze
WHERE payment_type IS NOT NULL AND payment_type NOT BETWEEN 1 AND 6
GROUP BY payment_type ORDER BY payment_type"""

_FILE_COLUMNS = (
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
)

BRONZE_NULL_PROFILE_SQL = f"WITH {CURRENT_BRONZE_CTE} " + " UNION ALL ".join(
    f"SELECT source_month, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM bronze GROUP BY source_month"
    for c in _FILE_COLUMNS
)

LATE_ROWS_REPORT_SQL = f"""WITH {CURRENT_BRONZE_CTE},
m AS (SELECT *, CAST(source_month || '-01' AS DATE) AS month_start FROM bronze)
SELECT source_month,
       count(*) FILTER (WHERE pickup_date >= month_start AND pickup_date < month_start + INTERVAL 1 MONTH) AS in_month,
       count(*) FILTER (WHERE pickup_date < month_start) AS before,
       count(*) FILTER (WHERE pickup_date >= month_start + INTERVAL 1 MONTH) AS after,
       count(*) FILTER (WHERE pickup_date IS NULL) AS undated
FROM m GROUP BY source_month ORDER BY source_month"""

_ALL_COLUMNS = ", ".join(_FILE_COLUMNS + ("source_month", "landing_id"))

DUPLICATE_ROWS_REPORT_SQL = f"""WITH {CURRENT_BRONZE_CTE},
per_row AS (SELECT {_ALL_COLUMNS}, count(*) AS copies FROM bronze GROUP BY {_ALL_COLUMNS})
SELECT source_month, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM per_row GROUP BY source_month ORDER BY source_month"""

_FILE_COLUMN_LIST = ", ".join(_FILE_COLUMNS)

CORRECTION_DIFF_SQL = f"""WITH ranked AS (
    SELECT source_month, landing_id,
           row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, landing_id DESC) AS pos,
           count(*) OVER (PARTITION BY source_month) AS landed
    FROM file_landings),
pairs AS (SELECT source_month, landing_id, CASE WHEN pos = 1 THEN 'new' ELSE 'old' END AS side
          FROM ranked WHERE pos <= 2 AND landed >= 2),
per_row AS (
    SELECT p.source_month, {", ".join("t." + c for c in _FILE_COLUMNS)},
           count(*) FILTER (WHERE p.side = 'old') AS o, count(*) FILTER (WHERE p.side = 'new') AS n
    FROM trip_records t JOIN pairs p ON t.landing_id = p.landing_id
    GROUP BY p.source_month, {", ".join("t." + c for c in _FILE_COLUMNS)}),
months AS (SELECT DISTINCT source_month FROM pairs),
diff AS (SELECT source_month, sum(o) AS old_rows, sum(n) AS new_rows,
                sum(greatest(o - n, 0)) AS withdrawn, sum(greatest(n - o, 0)) AS added
         FROM per_row GROUP BY source_month)
SELECT m.source_month,
       CAST(coalesce(old_rows, 0) AS BIGINT) AS old_rows, CAST(coalesce(new_rows, 0) AS BIGINT) AS new_rows,
       CAST(coalesce(withdrawn, 0) AS BIGINT) AS withdrawn, CAST(coalesce(added, 0) AS BIGINT) AS added
FROM months m LEFT JOIN diff USING (source_month) ORDER BY source_month"""

LATEST_LANDINGS_SQL = """SELECT source_month, landing_id, landed_at, landing_kind, landings FROM (
    SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY landed_at DESC, landing_id DESC) AS pos,
           count(*) OVER (PARTITION BY source_month) AS landings
    FROM file_landings) WHERE pos = 1 ORDER BY source_month"""

ZONE_ID_DUPLICATES_SQL = """SELECT locationid, count(*) AS copies FROM zone_lookup
WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) >= 2 ORDER BY locationid"""

ZONE_NAME_COLLISIONS_SQL = """SELECT borough, zone, list_sort(list(DISTINCT locationid)) AS ids,
       CAST(count(DISTINCT locationid) AS BIGINT) AS id_count
FROM zone_lookup WHERE locationid IS NOT NULL
GROUP BY borough, zone HAVING count(DISTINCT locationid) >= 2 ORDER BY borough, zone"""

UNMATCHED_ZONE_IDS_SQL = f"""WITH {SILVER_CTE},
ends AS (SELECT 'pickup' AS trip_end, pu_location_id AS location_id FROM silver
         UNION ALL SELECT 'dropoff', do_location_id FROM silver)
SELECT trip_end, location_id, count(*) AS trips FROM ends
WHERE location_id IS NULL OR location_id NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)
GROUP BY trip_end, location_id ORDER BY trip_end, location_id"""

_RULES = f"""
    (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS r_missing_time,
    (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (tpep_dropoff_datetime > tpep_pickup_datetime)) AS r_time_order,
    (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) >= 60
                 AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43260)) AS r_duration,
    (trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 OR trip_distance >= 200) AS r_distance,
    (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0
        OR total_amount IS NULL OR isnan(total_amount) OR total_amount < 0) AS r_amounts,
    (passenger_count IS NOT NULL AND NOT (passenger_count BETWEEN 0 AND 8)) AS r_passengers,
    (payment_type IS NULL OR NOT (payment_type BETWEEN 1 AND 6)) AS r_payment_type"""

_RULE_NAMES = ("missing_time", "time_order", "duration", "distance", "amounts", "passengers", "payment_type")

REJECTED_TRIPS_SQL = f"""WITH {CURRENT_BRONZE_CTE},
flagged AS (SELECT *, {_RULES} FROM bronze)
SELECT {_ALL_COLUMNS},
       list_filter([{", ".join(f"CASE WHEN r_{n} THEN '{n}' END" for n in _RULE_NAMES)}], lambda x: x IS NOT NULL)
           AS reasons
FROM flagged WHERE {" OR ".join(f"r_{n}" for n in _RULE_NAMES)}"""

REJECTION_SUMMARY_SQL = f"""WITH {CURRENT_BRONZE_CTE},
flagged AS (SELECT source_month, {_RULES} FROM bronze),
counts AS (SELECT source_month, count(*) AS month_rows,
                  {", ".join(f"count(*) FILTER (WHERE r_{n}) AS {n}" for n in _RULE_NAMES)}
           FROM flagged GROUP BY source_month),
long AS ({" UNION ALL ".join(f"SELECT source_month, '{n}' AS rule, {n} AS rejected, month_rows FROM counts" for n in _RULE_NAMES)})
SELECT source_month, rule, rejected, month_rows FROM long WHERE rejected > 0 ORDER BY source_month, rule"""

QUALITY_GATE_SILVER_SQL = f"""WITH {SILVER_CTE}
SELECT check_name, column_name, failures, failures = 0 AS passed FROM (
    SELECT 1 AS pos, 'not_null' AS check_name, 'pickup_date' AS column_name,
           count(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM silver
    UNION ALL SELECT 2, 'not_null', 'pickup_at', count(*) FILTER (WHERE pickup_at IS NULL) FROM silver
    UNION ALL SELECT 3, 'not_null', 'trip_duration_min', count(*) FILTER (WHERE trip_duration_min IS NULL) FROM silver
    UNION ALL SELECT 4, 'not_null', 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM silver
    UNION ALL SELECT 5, 'accepted_values', 'payment_type',
           count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) FROM silver)
ORDER BY pos"""

QUALITY_GATE_MARTS_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT 'not_null' AS check_name, 'earnings_per_hour' AS column_name,
       count(*) FILTER (WHERE earnings_per_hour IS NULL) AS failures,
       count(*) FILTER (WHERE earnings_per_hour IS NULL) = 0 AS passed
FROM zone_hour"""

SILVER_HIGH_WATERMARK_SQL = f"WITH {SILVER_CTE} SELECT coalesce(max(pickup_date), DATE '1900-01-01') AS watermark FROM silver"

# Loads and tables.

_BRONZE_COLUMNS = _ALL_COLUMNS + ", pickup_date"

RELOAD_MONTH_SQL = f"WITH {CURRENT_BRONZE_CTE} SELECT {_BRONZE_COLUMNS} FROM bronze"

STREAM_BRONZE_INGEST_SQL = RELOAD_MONTH_SQL

# The original loader: a landing's rows survive every later landing unless
# one of them is for the month their pickup falls in.
_ORIGINAL_SURVIVORS = """
seq AS (
    SELECT landing_id, source_month,
           row_number() OVER (ORDER BY landed_at, landing_id) AS load_seq
    FROM file_landings),
rows AS (
    SELECT t.*, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, s.load_seq,
           strftime(t.tpep_pickup_datetime, '%Y-%m') AS pickup_month
    FROM trip_records t JOIN seq s ON t.landing_id = s.landing_id)"""

INGEST_MONTH_REFERENCE_SQL = f"""WITH {_ORIGINAL_SURVIVORS}
SELECT {_BRONZE_COLUMNS} FROM rows r
WHERE r.pickup_month IS NULL OR NOT EXISTS (
    SELECT 1 FROM seq l WHERE l.source_month = r.pickup_month AND l.load_seq > r.load_seq)"""

BRONZE_ROWS_AFTER_EACH_LOAD_SQL = f"""WITH {_ORIGINAL_SURVIVORS},
counts AS (SELECT landing_id, pickup_month, load_seq, count(*) AS n FROM rows
           GROUP BY landing_id, pickup_month, load_seq)
SELECT k.load_seq, k.landing_id, k.source_month,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS bronze_rows
FROM seq k LEFT JOIN counts c
  ON c.load_seq <= k.load_seq
 AND (c.pickup_month IS NULL OR NOT EXISTS (
        SELECT 1 FROM seq l WHERE l.source_month = c.pickup_month
                              AND l.load_seq > c.load_seq AND l.load_seq <= k.load_seq))
GROUP BY k.load_seq, k.landing_id, k.source_month ORDER BY k.load_seq"""

RELOAD_DEFECT_IMPACT_SQL = f"""WITH {_ORIGINAL_SURVIVORS}, {CURRENT_BRONZE_CTE},
ref AS (SELECT source_month, count(*) AS n FROM rows r
        WHERE r.pickup_month IS NULL OR NOT EXISTS (
            SELECT 1 FROM seq l WHERE l.source_month = r.pickup_month AND l.load_seq > r.load_seq)
        GROUP BY source_month),
exact AS (SELECT source_month, count(*) AS n FROM bronze GROUP BY source_month)
SELECT coalesce(ref.source_month, exact.source_month) AS source_month,
       CAST(coalesce(ref.n, 0) AS BIGINT) AS reference_rows, CAST(coalesce(exact.n, 0) AS BIGINT) AS reload_rows,
       CAST(coalesce(ref.n, 0) - coalesce(exact.n, 0) AS BIGINT) AS difference
FROM ref FULL JOIN exact ON ref.source_month = exact.source_month ORDER BY 1"""

CLEAR_MONTH_SQL = f"""WITH {CURRENT_BRONZE_CTE}
SELECT {_BRONZE_COLUMNS} FROM bronze
WHERE pickup_date IS NULL OR NOT (pickup_date >= DATE '2023-03-01' AND pickup_date < DATE '2023-04-01')"""

LOAD_ZONES_SQL = "SELECT locationid, borough, zone, service_zone FROM zone_lookup"

SILVER_TRIPS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

REFRESH_SILVER_DATES_SQL = SILVER_TRIPS_SQL

BACKFILL_MONTHS_SQL = f"""WITH {SILVER_CTE}
SELECT pickup_date, count(*) AS trips FROM silver GROUP BY pickup_date ORDER BY pickup_date"""

RUN_MONTH_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT check_name, column_name, failures, failures = 0 AS passed FROM (
    SELECT 1 AS pos, 'not_null' AS check_name, 'pickup_date' AS column_name,
           count(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM silver
    UNION ALL SELECT 2, 'not_null', 'pickup_at', count(*) FILTER (WHERE pickup_at IS NULL) FROM silver
    UNION ALL SELECT 3, 'not_null', 'trip_duration_min', count(*) FILTER (WHERE trip_duration_min IS NULL) FROM silver
    UNION ALL SELECT 4, 'not_null', 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM silver
    UNION ALL SELECT 5, 'accepted_values', 'payment_type',
           count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) FROM silver
    UNION ALL SELECT 6, 'not_null', 'earnings_per_hour',
           count(*) FILTER (WHERE earnings_per_hour IS NULL) FROM zone_hour)
ORDER BY pos"""

PUBLISH_MARTS_SQL = f"""WITH {ZONE_HOUR_CTE}
SELECT 'earnings_by_zone_hour' AS mart_name, count(*) AS row_count FROM zone_hour
UNION ALL SELECT 'tipping_by_payment', count(DISTINCT payment_method) FROM enriched
UNION ALL SELECT 'airport_runs', count(DISTINCT is_airport_trip) FROM enriched
UNION ALL SELECT 'trip_efficiency', count(DISTINCT {_BUCKET}) FROM enriched"""

TABLE_ROW_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'zones', count(*) FROM zone_lookup"""

# Streams.

STREAM_CLEAN_TRIPS_SQL = f"""WITH bronze AS (
    SELECT * FROM trip_records WHERE landing_id IN (SELECT landing_id FROM file_landings))
{_SILVER_SELECT} FROM bronze WHERE {_VALID_WHERE}"""

STREAM_ZONE_HOUR_EARNINGS_SQL = f"""WITH {SILVER_CTE}
SELECT pickup_date, pu_location_id, CAST(hour(pickup_at) AS BIGINT) AS pickup_hour, count(*) AS trip_count,
       round(sum(total_amount), 2) AS total_earnings, round(sum(trip_duration_min), 1) AS duration_min
FROM silver GROUP BY 1, 2, 3"""

STREAM_LATE_ROW_ALERTS_SQL = f"""WITH seq AS (
    SELECT landing_id, source_month, row_number() OVER (ORDER BY landed_at, landing_id) AS load_seq
    FROM file_landings),
valid AS (
    SELECT t.landing_id, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trip_records t WHERE {_VALID_WHERE.replace("tpep_", "t.tpep_")}),
per AS (SELECT s.landing_id, s.source_month, s.load_seq, max(v.pickup_date) AS max_day, count(v.landing_id) AS valid_rows
        FROM seq s LEFT JOIN valid v ON v.landing_id = s.landing_id GROUP BY 1, 2, 3),
seen AS (SELECT *, max(max_day) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_day
         FROM per)
SELECT s.landing_id, s.source_month, CAST(s.valid_rows AS BIGINT) AS valid_rows,
       CAST((SELECT count(*) FROM valid v WHERE v.landing_id = s.landing_id AND v.pickup_date <= s.seen_day)
            AS BIGINT) AS late_rows
FROM seen s ORDER BY s.landing_id"""

# The date-cursor refresh in closed form: a landing's valid rows dated after
# the latest valid day of every earlier landing; the first landing, all.
_CURSOR_SILVER_CTE = f"""seq AS (
    SELECT landing_id, row_number() OVER (ORDER BY landed_at, landing_id) AS load_seq FROM file_landings),
valid AS (
    SELECT t.*, s.load_seq FROM trip_records t JOIN seq s ON t.landing_id = s.landing_id
    WHERE {_VALID_WHERE.replace("tpep_", "t.tpep_")}),
days AS (SELECT s.load_seq, max(CAST(v.tpep_pickup_datetime AS DATE)) AS max_day
         FROM seq s LEFT JOIN valid v ON v.load_seq = s.load_seq GROUP BY s.load_seq),
cursor_days AS (SELECT load_seq,
                  CASE WHEN load_seq = 1 THEN NULL
                       ELSE coalesce(max(max_day) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                     DATE '1900-01-01') END AS cursor_day
           FROM days),
cursor_silver AS ({_SILVER_SELECT}
    FROM valid v JOIN cursor_days c ON v.load_seq = c.load_seq
    WHERE c.cursor_day IS NULL OR CAST(v.tpep_pickup_datetime AS DATE) > c.cursor_day)"""

REFRESH_SILVER_INCREMENTAL_REFERENCE_SQL = f"WITH {_CURSOR_SILVER_CTE} SELECT * FROM cursor_silver"

INCREMENTAL_GAP_REPORT_SQL = f"""WITH {_CURSOR_SILVER_CTE}, {SILVER_CTE},
full_rows AS (SELECT *, count(*) AS n FROM silver GROUP BY ALL),
inc_rows AS (SELECT *, count(*) AS n FROM cursor_silver GROUP BY ALL),
joined AS (
    SELECT coalesce(f.pickup_date, i.pickup_date) AS pickup_date, coalesce(f.n, 0) AS fn, coalesce(i.n, 0) AS inn
    FROM full_rows f FULL JOIN inc_rows i
      ON f.pickup_date IS NOT DISTINCT FROM i.pickup_date AND f.pickup_at IS NOT DISTINCT FROM i.pickup_at
     AND f.dropoff_at IS NOT DISTINCT FROM i.dropoff_at AND f.passenger_count IS NOT DISTINCT FROM i.passenger_count
     AND f.trip_distance_miles IS NOT DISTINCT FROM i.trip_distance_miles
     AND f.pu_location_id IS NOT DISTINCT FROM i.pu_location_id AND f.do_location_id IS NOT DISTINCT FROM i.do_location_id
     AND f.payment_type IS NOT DISTINCT FROM i.payment_type AND f.fare_amount IS NOT DISTINCT FROM i.fare_amount
     AND f.tip_amount IS NOT DISTINCT FROM i.tip_amount AND f.tolls_amount IS NOT DISTINCT FROM i.tolls_amount
     AND f.total_amount IS NOT DISTINCT FROM i.total_amount AND f.trip_duration_min IS NOT DISTINCT FROM i.trip_duration_min)
SELECT pickup_date, CAST(sum(fn) AS BIGINT) AS full_trips, CAST(sum(inn) AS BIGINT) AS incremental_trips
FROM joined GROUP BY pickup_date HAVING count(*) FILTER (WHERE fn <> inn) > 0 ORDER BY pickup_date"""

# Single-operator jobs.

_BRONZE_ROWS = f"WITH {CURRENT_BRONZE_CTE} SELECT {_BRONZE_COLUMNS} FROM bronze"

FILTER_TIME_ORDER_SQL = _BRONZE_ROWS + " WHERE tpep_dropoff_datetime > tpep_pickup_datetime"
FILTER_DURATION_SQL = _BRONZE_ROWS + """ WHERE date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) >= 60
    AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 43260"""
FILTER_DISTANCE_SQL = _BRONZE_ROWS + " WHERE NOT isnan(trip_distance) AND trip_distance > 0 AND trip_distance < 200"
FILTER_AMOUNTS_SQL = _BRONZE_ROWS + """ WHERE NOT isnan(fare_amount) AND fare_amount >= 0
    AND NOT isnan(total_amount) AND total_amount >= 0"""
FILTER_PASSENGERS_SQL = _BRONZE_ROWS + " WHERE passenger_count IS NULL OR passenger_count BETWEEN 0 AND 8"
FILTER_PAYMENT_TYPE_SQL = _BRONZE_ROWS + " WHERE payment_type BETWEEN 1 AND 6"

TYPE_TRIPS_SQL = f"""WITH {CURRENT_BRONZE_CTE}
{_SILVER_SELECT} FROM bronze"""

TRIP_DURATION_SQL = f"""WITH {CURRENT_BRONZE_CTE}
SELECT {_BRONZE_COLUMNS},
       CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60.0 AS trip_duration_min
FROM bronze"""

JOIN_PICKUP_ZONE_SQL = f"""WITH {SILVER_CTE}
SELECT s.pu_location_id, s.pickup_date, s.pickup_at, s.dropoff_at, s.passenger_count, s.trip_distance_miles,
       s.do_location_id, s.payment_type, s.fare_amount, s.tip_amount, s.tolls_amount, s.total_amount,
       s.trip_duration_min, z.borough AS pu_borough, z.zone AS pu_zone
FROM silver s LEFT JOIN zone_lookup z ON s.pu_location_id = z.locationid"""

JOIN_DROPOFF_ZONE_SQL = f"""WITH {SILVER_CTE}
SELECT s.do_location_id, s.pickup_date, s.pickup_at, s.dropoff_at, s.passenger_count, s.trip_distance_miles,
       s.pu_location_id, s.payment_type, s.fare_amount, s.tip_amount, s.tolls_amount, s.total_amount,
       s.trip_duration_min, z.borough AS do_borough, z.zone AS do_zone
FROM silver s LEFT JOIN zone_lookup z ON s.do_location_id = z.locationid"""

PICKUP_TIME_PARTS_SQL = f"""WITH {SILVER_CTE}
SELECT *, CAST(hour(pickup_at) AS BIGINT) AS pickup_hour, strftime(pickup_date, '%A') AS pickup_weekday FROM silver"""

DOLLARS_PER_MILE_SQL = f"""WITH {SILVER_CTE}
SELECT *, CASE WHEN trip_distance_miles > 0 THEN round(total_amount / trip_distance_miles, 2) END AS dollars_per_mile
FROM silver"""

DOLLARS_PER_MINUTE_SQL = f"""WITH {SILVER_CTE}
SELECT *, CASE WHEN trip_duration_min > 0 THEN round(total_amount / trip_duration_min, 2) END AS dollars_per_minute
FROM silver"""

TIP_PCT_SQL = f"""WITH {SILVER_CTE}
SELECT *, CASE WHEN fare_amount > 0 THEN round(tip_amount / fare_amount * 100, 1) END AS tip_pct FROM silver"""

FLAG_AIRPORT_SQL = f"""WITH {SILVER_CTE}
SELECT *, CASE WHEN pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138) THEN true ELSE false END
    AS is_airport_trip
FROM silver"""

PAYMENT_METHOD_SQL = f"""WITH {SILVER_CTE}
SELECT *, CASE WHEN payment_type = 1 THEN 'card' WHEN payment_type = 2 THEN 'cash' ELSE 'other' END AS payment_method
FROM silver"""

DISTANCE_BUCKET_SQL = f"""WITH {SILVER_CTE}
SELECT *, {_BUCKET} AS distance_bucket FROM silver"""

CHECK_NOT_NULL_SQL = f"""WITH {CURRENT_BRONZE_CTE}
SELECT 'not_null' AS check_name, column_name, failures, failures = 0 AS passed FROM (
    SELECT 1 AS pos, 'pickup_date' AS column_name, count(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM bronze
    UNION ALL SELECT 2, 'tpep_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM bronze
    UNION ALL SELECT 3, 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM bronze
    UNION ALL SELECT 4, 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM bronze)
ORDER BY pos"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {CURRENT_BRONZE_CTE}
SELECT payment_type, count(*) AS violations FROM bronze
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type ORDER BY payment_type"""

SCAN_TRIPS_SQL = "SELECT * FROM trip_records"

LAND_MONTH_SQL = f"WITH {CURRENT_BRONZE_CTE} SELECT {_ALL_COLUMNS} FROM bronze"

BEST_SHIFT_BY_WEEKDAY_SQL = f"""WITH {ENRICHED_CTE},
hourly AS (
    SELECT ((dayofweek(pickup_date) + 6) % 7) * 24 + pickup_hour AS how,
           count(*) AS n, sum(total_amount) AS earn, sum(trip_duration_min) * 60 AS secs
    FROM enriched GROUP BY 1),
starts AS (SELECT DISTINCT how FROM hourly),
shifts AS (
    SELECT s.how, sum(h.n) AS n, sum(h.earn) AS earn, sum(h.secs) AS secs
    FROM starts s JOIN hourly h
      ON (h.how - s.how + 168) % 168 < 4
    GROUP BY s.how),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY how // 24 ORDER BY earn / nullif(secs / 3600.0, 0) DESC NULLS LAST, how)
              AS pos
    FROM shifts)
SELECT ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][how // 24 + 1] AS shift_weekday,
       CAST(how % 24 AS BIGINT) AS start_hour, CAST(n AS BIGINT) AS trip_count,
       round(earn, 2) AS total_earnings, round(secs / 3600.0, 1) AS hours_worked,
       round(earn / nullif(secs / 3600.0, 0), 2) AS earnings_per_hour
FROM ranked WHERE pos = 1 ORDER BY how // 24"""

APPEND_BRONZE_SQL = f"""SELECT {_BRONZE_COLUMNS} FROM (
    SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trip_records
    WHERE landing_id IN (SELECT landing_id FROM file_landings))"""

ROWS_AFTER_WATERMARK_SQL = f"""WITH {SILVER_CTE}
SELECT {_BRONZE_COLUMNS} FROM bronze
WHERE pickup_date > (SELECT coalesce(max(pickup_date), DATE '1900-01-01') FROM silver)"""

# A fleet's own trips, by vehicle and shift.

_FLEET_CTE = f"""trips AS (
    SELECT DISTINCT * FROM vehicle_trips WHERE {_VALID_WHERE}
), timed AS (
    SELECT t.*, (SELECT min(n.tpep_pickup_datetime) FROM trips n
                 WHERE n.vehicle_id = t.vehicle_id AND n.shift_id = t.shift_id
                   AND n.tpep_pickup_datetime > t.tpep_pickup_datetime) AS next_pickup
    FROM trips t
)"""

WAITING_TIME_BETWEEN_TRIPS_SQL = f"""WITH {_FLEET_CTE}, waits AS (
    SELECT pulocationid, hour(tpep_pickup_datetime) AS pickup_hour, total_amount,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0 AS trip_hours,
           greatest(coalesce(epoch_us(next_pickup) - epoch_us(tpep_dropoff_datetime), 0), 0) / 3.6e9 AS waiting
    FROM timed
)
SELECT z.borough AS pu_borough, z.zone AS pu_zone, pickup_hour, count(*) AS trip_count,
       sum(trip_hours)::DOUBLE AS trip_hours, sum(waiting)::DOUBLE AS waiting_hours,
       sum(total_amount) / sum(trip_hours) AS paid_earnings_per_hour,
       sum(total_amount) / (sum(trip_hours) + sum(waiting)) AS earnings_per_hour
FROM waits LEFT JOIN zone_lookup z ON z.locationid = pulocationid
GROUP BY ALL"""

EMPTY_RETURN_RATE_SQL = f"""WITH {_FLEET_CTE}, dropped AS (
    SELECT dolocationid, next_pickup,
           (epoch_us(next_pickup) - epoch_us(tpep_dropoff_datetime)) / 6e7 AS unpaid,
           NOT EXISTS (SELECT 1 FROM trips n
                       WHERE n.vehicle_id = t.vehicle_id AND n.shift_id = t.shift_id
                         AND n.tpep_pickup_datetime = t.next_pickup AND n.pulocationid IN (1, 132, 138)) AS away
    FROM timed t WHERE dolocationid IN (1, 132, 138)
), judged AS (
    SELECT *, coalesce(unpaid >= 20 AND away, false) AS is_empty FROM dropped
)
SELECT dolocationid, count(*), count(*) FILTER (next_pickup IS NULL), count(*) FILTER (is_empty),
       (count(*) FILTER (is_empty)) / count(*)::DOUBLE, avg(unpaid) FILTER (is_empty)
FROM judged GROUP BY 1"""

NEXT_HOUR_AFTER_DROPOFF_SQL = f"""WITH {_FLEET_CTE}, numbered AS (
    SELECT *, row_number() OVER () AS n FROM trips
), followed AS (
    SELECT t.n, t.dolocationid,
           bool_or(x.tpep_pickup_datetime >= t.tpep_dropoff_datetime + INTERVAL 60 MINUTE) AS goes_on,
           sum(x.total_amount) FILTER (x.tpep_pickup_datetime >= t.tpep_dropoff_datetime
               AND x.tpep_pickup_datetime < t.tpep_dropoff_datetime + INTERVAL 60 MINUTE) AS earned,
           count(*) FILTER (x.tpep_pickup_datetime >= t.tpep_dropoff_datetime
               AND x.tpep_pickup_datetime < t.tpep_dropoff_datetime + INTERVAL 60 MINUTE) AS pickups
    FROM numbered t JOIN numbered x USING (vehicle_id, shift_id) GROUP BY ALL
)
SELECT dolocationid, count(*), avg(coalesce(earned, 0)), avg((pickups = 0)::INT::DOUBLE)
FROM followed WHERE goes_on GROUP BY 1"""

BEST_DAY_DEPENDENCE_SQL = f"""WITH {ENRICHED_CTE}, days AS (
    SELECT pu_borough, pu_zone, pickup_hour, pickup_date, count(*) AS n, sum(total_amount) AS earned,
           sum(trip_duration_min) / 60 AS hours
    FROM enriched WHERE pu_zone IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pu_borough, pu_zone, pickup_hour
                                 ORDER BY round(earned, 2) DESC, pickup_date) AS place
    FROM days
)
SELECT pu_borough, pu_zone, pickup_hour, count(*), min(pickup_date) FILTER (place = 1),
       sum(earned) FILTER (place = 1) / nullif(sum(earned), 0), sum(earned) / sum(hours),
       sum(earned) FILTER (place > 1) / sum(hours) FILTER (place > 1)
FROM ranked GROUP BY 1, 2, 3 HAVING sum(n) >= 50"""

ADVICE_BACKTEST_SQL = f"""WITH {ENRICHED_CTE}, months AS (
    SELECT date_trunc('month', pickup_date)::DATE AS m, pu_borough AS b, pu_zone AS z, pickup_hour AS h,
           count(*) AS n, sum(total_amount) AS earned, sum(trip_duration_min) / 60 AS hours
    FROM enriched WHERE pu_zone IS NOT NULL GROUP BY ALL
), advice AS (
    SELECT * FROM months WHERE n >= 50
    QUALIFY row_number() OVER (PARTITION BY m ORDER BY earned / hours DESC,
                               b NULLS FIRST, z NULLS FIRST, h NULLS FIRST) <= 15
), later AS (
    SELECT (m - INTERVAL 1 MONTH)::DATE AS m, b, z, h, n, earned, hours FROM months
), overall AS (
    SELECT m, sum(earned) / sum(hours) AS rate FROM later GROUP BY 1
)
SELECT o.m, count(a.n), sum(a.earned) / sum(a.hours), coalesce(sum(l.n), 0)::BIGINT, sum(l.earned) / sum(l.hours), o.rate
FROM overall o
LEFT JOIN advice a ON a.m = o.m
LEFT JOIN later l ON l.m = a.m AND l.b IS NOT DISTINCT FROM a.b AND l.z = a.z AND l.h = a.h
WHERE o.m IN (SELECT m FROM months)
GROUP BY o.m, o.rate"""

WAITING_QUEUES_SQL = f"""WITH {_FLEET_CTE}, waits AS (
    SELECT dolocationid AS location_id, tpep_dropoff_datetime AS since, next_pickup AS until
    FROM timed t
    WHERE next_pickup > tpep_dropoff_datetime
      AND EXISTS (SELECT 1 FROM trips n
                  WHERE n.vehicle_id = t.vehicle_id AND n.shift_id = t.shift_id
                    AND n.tpep_pickup_datetime = t.next_pickup AND n.pulocationid = t.dolocationid)
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM waits
), parts AS (
    SELECT location_id, h, greatest(since, h) AS since, least(until, h + INTERVAL 1 HOUR) AS until FROM hours
), queues AS (
    SELECT a.location_id, a.h, a.since AS moment, count(*) AS n
    FROM (SELECT DISTINCT location_id, h, since FROM parts) a
    JOIN parts b ON b.location_id = a.location_id AND b.h = a.h AND b.since <= a.since AND a.since < b.until
    GROUP BY ALL
), longest AS (
    SELECT location_id, hour(h) AS hour_of_day, n, moment,
           row_number() OVER (PARTITION BY location_id, hour(h) ORDER BY n DESC, moment) AS place
    FROM queues
), total AS (
    SELECT location_id, hour(h) AS hour_of_day, sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS queue_hours FROM parts GROUP BY ALL
)
SELECT location_id, hour_of_day, queue_hours, n, moment FROM total JOIN longest USING (location_id, hour_of_day) WHERE place = 1"""

_SHIFT_FIGURES_CTE = f"""{_FLEET_CTE}, waits AS (
    SELECT *, greatest(coalesce(epoch_us(next_pickup) - epoch_us(tpep_dropoff_datetime), 0), 0) AS wait FROM timed
), figures AS (
    SELECT vehicle_id, shift_id, count(*) AS trips, sum(total_amount) AS earnings,
           (epoch_us(max(tpep_dropoff_datetime)) - epoch_us(min(tpep_pickup_datetime))) / 3.6e9 AS hours,
           sum(wait) / 3.6e9 AS waited, max(wait) / 3.6e9 AS longest_wait, max(tpep_dropoff_datetime) AS last_dropoff_at,
           count(*) FILTER (pulocationid IN (1, 132, 138) OR dolocationid IN (1, 132, 138)) AS airport_trips,
           count(*) FILTER (trip_distance < 1) AS short_trips
    FROM waits GROUP BY ALL
)"""

SHIFT_HABITS_SQL = f"""WITH {_SHIFT_FIGURES_CTE}, quarters AS (
    SELECT *, ntile(4) OVER (ORDER BY earnings / hours, vehicle_id, shift_id) AS quarter FROM figures
)
SELECT quarter, count(*), sum(earnings) / sum(hours), sum(trips) / sum(hours), sum(waited) / sum(hours),
       sum(airport_trips) / sum(trips), sum(short_trips) / sum(trips), sum(earnings) / sum(trips)
FROM quarters GROUP BY 1"""

STREAM_SHIFT_EARNINGS_SQL = f"""WITH {_SHIFT_FIGURES_CTE}
SELECT vehicle_id, shift_id, trips, earnings, waited * 60, longest_wait * 60, last_dropoff_at, earnings / hours FROM figures"""

SHIFT_SETTLEMENT_SQL = """WITH amounts AS (
    SELECT DISTINCT * FROM vehicle_trips WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND total_amount <> 0
), same AS (
    SELECT vehicle_id, shift_id, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           round(abs(total_amount) * 100) AS cents,
           count(*) FILTER (total_amount > 0) AS charges, count(*) FILTER (total_amount < 0) AS refunds
    FROM amounts GROUP BY ALL
)
SELECT vehicle_id, shift_id, sum(charges), round(sum(charges * cents) / 100, 2), sum(least(charges, refunds)),
       round(sum(least(charges, refunds) * cents) / 100, 2), sum(greatest(refunds - charges, 0)),
       round(sum((charges - least(charges, refunds)) * cents) / 100, 2)
FROM same GROUP BY 1, 2"""

EXPECTED_EARNINGS_LOOKUP_SQL = f"""WITH {ENRICHED_CTE}, wanted AS (
    SELECT * FROM (SELECT DISTINCT borough, zone FROM zone_lookup WHERE zone IS NOT NULL),
        (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday),
        (SELECT unnest(range(24)) AS hour)
), groups AS (
    SELECT pu_borough, pu_zone, pickup_weekday, pickup_hour,
           GROUPING(pu_borough) AS all_boroughs, GROUPING(pu_zone) AS all_zones,
           GROUPING(pickup_weekday) AS all_weekdays, GROUPING(pickup_hour) AS all_hours,
           count(*) AS n, sum(total_amount) / (sum(trip_duration_min) / 60) AS rate
    FROM enriched
    GROUP BY GROUPING SETS ((pu_borough, pu_zone, pickup_weekday, pickup_hour), (pu_borough, pu_zone, pickup_hour),
                            (pu_borough, pickup_hour), (pickup_hour), ())
), found AS (
    SELECT w.*, g.n, g.rate, all_boroughs + all_zones + all_weekdays + all_hours AS width,
           row_number() OVER (PARTITION BY borough, zone, weekday, hour ORDER BY all_boroughs + all_zones + all_weekdays + all_hours) AS place
    FROM wanted w JOIN groups g
      ON (all_boroughs = 1 OR pu_borough IS NOT DISTINCT FROM borough) AND (all_zones = 1 OR pu_zone IS NOT DISTINCT FROM zone)
     AND (all_weekdays = 1 OR pickup_weekday = weekday) AND (all_hours = 1 OR pickup_hour = hour)
    WHERE n >= 50 OR all_hours = 1
)
SELECT borough, zone, weekday, hour, ['zone_weekday_hour', 'zone_hour', 'borough_hour', 'hour', 'all'][width + 1], n, rate
FROM found WHERE place = 1"""

EARNINGS_VERSIONS_SQL = f"""WITH silver AS (
    SELECT landing_id, {_SILVER_SELECT.strip().removeprefix("SELECT")} FROM trip_records WHERE {_VALID_WHERE}
), moments AS (
    SELECT DISTINCT landed_at AS known_from FROM file_landings
), current AS (
    SELECT known_from, landing_id,
           row_number() OVER (PARTITION BY known_from, source_month ORDER BY landed_at DESC, landing_id DESC) AS place
    FROM moments JOIN file_landings ON landed_at <= known_from
), known AS (
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, known_from, count(*) AS trips, sum(total_amount) AS earnings,
           sum(trip_duration_min) / 60 AS hours,
           sum(hash(pickup_at, dropoff_at, passenger_count, trip_distance_miles, pu_location_id, do_location_id, payment_type,
                    fare_amount, tip_amount, tolls_amount, total_amount)::HUGEINT) AS checksum
    FROM current JOIN silver USING (landing_id) WHERE place = 1 GROUP BY ALL
), states AS (
    SELECT pickup_month, known_from, coalesce(trips, 0) AS trips, coalesce(earnings, 0) AS earnings, hours, coalesce(checksum, 0) AS checksum
    FROM (SELECT DISTINCT pickup_month FROM known) CROSS JOIN moments LEFT JOIN known USING (pickup_month, known_from)
), changes AS (
    SELECT *, lag(checksum, 1, 0) OVER (PARTITION BY pickup_month ORDER BY known_from) AS checksum_before FROM states
)
SELECT pickup_month, known_from, lead(known_from) OVER (PARTITION BY pickup_month ORDER BY known_from), trips, earnings, earnings / hours
FROM changes WHERE checksum <> checksum_before"""

FORECAST_ZONE_DEMAND_SQL = f"""WITH {SILVER_CTE}, hourly AS (
    SELECT pu_location_id AS id, pickup_date AS day, hour(pickup_at) AS hour, count(*) AS n
    FROM silver WHERE pu_location_id IN (SELECT locationid FROM zone_lookup) GROUP BY 1, 2, 3
), past AS (
    SELECT *, isodow(day) AS weekday FROM hourly WHERE day < DATE '2023-12-01' AND day >= DATE '2023-12-01' - 112
), wanted AS (
    SELECT id, CAST(day AS DATE) AS day, hour FROM (SELECT DISTINCT locationid AS id FROM zone_lookup),
        (SELECT unnest(range(DATE '2023-12-01', DATE '2023-12-08', INTERVAL 1 DAY)) AS day), (SELECT unnest(range(24)) AS hour)
), known AS (
    SELECT w.*, coalesce(own.n, 0) AS own, coalesce(z.n * c.n / (SELECT sum(n) FROM past), 0) AS usual
    FROM wanted w
    LEFT JOIN (SELECT id, weekday, hour, sum(n) AS n FROM past GROUP BY ALL) own
           ON own.id = w.id AND own.weekday = isodow(w.day) AND own.hour = w.hour
    LEFT JOIN (SELECT id, sum(n) AS n FROM past GROUP BY ALL) z ON z.id = w.id
    LEFT JOIN (SELECT weekday, hour, sum(n) AS n FROM past GROUP BY ALL) c ON c.weekday = isodow(w.day) AND c.hour = w.hour
)
SELECT k.id, k.day, CAST(k.hour AS BIGINT), CAST(usual / 16 * (20 + own) / (20 + usual) AS DOUBLE),
       CAST(coalesce(sum(h.n) FILTER (WHERE h.day < k.day), 0) / 4 AS DOUBLE),
       CAST(coalesce(sum(h.n) FILTER (WHERE h.day = k.day), 0) AS BIGINT)
FROM known k LEFT JOIN hourly h ON h.id = k.id AND h.hour = k.hour AND k.day - h.day IN (0, 7, 14, 21, 28)
GROUP BY k.id, k.day, k.hour, usual, own"""
