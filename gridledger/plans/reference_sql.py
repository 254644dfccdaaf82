"""Reference SQL (DuckDB dialect) stating what each read-only job returns.

The tables are registered as views under their own names.  Every constant is
an independent statement of a job's result, used by the test suite to check
the Spark jobs; the jobs themselves never run SQL text.  Conversions use
``timezone('UTC', ...)`` so the statements do not depend on DuckDB's session
time zone.
"""

from gridledger.schemas import HEADER_BY_COLUMN

TZ = "Europe/Stockholm"

_BASE = f"""
sg AS (
    SELECT timezone('UTC', datetime) AS generation_datetime_utc,
           CAST(hour(timezone('UTC', datetime)) AS BIGINT) AS generation_hour,
           production_type,
           coalesce(actual_generation_mw, 0.0) AS actual_generation_mw,
           bidding_zone AS bidding_zone_id,
           ingested_at AS generation_ingested_at
    FROM generation_raw
    QUALIFY row_number() OVER (
        PARTITION BY datetime, production_type, bidding_zone
        ORDER BY ingested_at DESC, coalesce(actual_generation_mw, 0.0) DESC) = 1
),
sp AS (
    SELECT timezone('UTC', datetime) AS prices_datetime_utc,
           coalesce(price_eur_mwh, 0.0) AS price_eur_mwh,
           bidding_zone AS bidding_zone_id,
           timezone('UTC', ingested_at) AS price_ingested_at
    FROM prices_raw
),
sfx AS (
    SELECT CAST(date AS TIMESTAMP) AS fx_rates_date, base AS base_currency, quote AS target_currency,
           CAST(rate AS DOUBLE) AS eur_sek_rates, timezone('UTC', ingested_at) AS price_ingested_at
    FROM fx_rates_raw
),
pf AS (
    SELECT sp.prices_datetime_utc, sp.price_eur_mwh, sp.bidding_zone_id, sp.price_ingested_at,
           sfx.eur_sek_rates,
           sp.price_eur_mwh * coalesce(sfx.eur_sek_rates, 10.8) AS price_sek_mwh
    FROM sp LEFT JOIN sfx ON CAST(sp.prices_datetime_utc AS DATE) = CAST(sfx.fx_rates_date AS DATE)
),
mf AS (
    SELECT sg.generation_datetime_utc,
           strftime(sg.generation_datetime_utc, '%Y-%m-%d') AS date_day,
           strftime(sg.generation_datetime_utc, '%H:%M') AS hourly_timestamp,
           sg.bidding_zone_id, sg.production_type, sg.actual_generation_mw,
           pf.price_sek_mwh AS price_sek_per_mwh,
           sg.actual_generation_mw * pf.price_sek_mwh AS estimated_revenue_sek
    FROM sg JOIN pf ON sg.generation_datetime_utc = pf.prices_datetime_utc
                   AND sg.bidding_zone_id = pf.bidding_zone_id
),
priced AS (
    SELECT *, CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS month
    FROM mf
    WHERE CAST(date_day AS DATE) >= DATE '2019-01-01'
      AND price_sek_per_mwh IS NOT NULL AND price_sek_per_mwh <> 0
),
cost_int AS (
    SELECT month, bidding_zone_id, CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(round(price_sek_per_mwh * 1000000) AS BIGINT)) AS HUGEINT) AS x,
           CAST(round(quantile_cont(CAST(round(price_sek_per_mwh * 1000000) AS BIGINT), 0.3) * 10) AS HUGEINT) AS y
    FROM priced GROUP BY month, bidding_zone_id HAVING count(*) > 100
),
cost AS (
    SELECT month, bidding_zone_id,
           sign(x) * ((2 * abs(x) + 10 * n) // (20 * n)) / 100.0 + 0.0 AS avg_cost_per_gwh,
           sign(y) * ((2 * abs(y) + 100) // 200) / 100.0 + 0.0 AS optimized_cost_per_gwh,
           CASE WHEN x = 0 THEN NULL ELSE
               sign(x) * sign(100 * (10 * x - y * n))
               * ((2 * abs(100 * (10 * x - y * n)) + abs(x)) // (2 * abs(x))) / 10.0 + 0.0 END
               AS cost_saving_percentage
    FROM cost_int
),
si AS (
    SELECT nace_code, period AS period_code,
           CAST(strptime(period, '%YM%m') AS DATE) AS period_ipi,
           calendar_adj AS calendar_adjusted_ipi, not_adj AS not_calendar_adjusted_ipi,
           season_adj AS seasonally_adjusted_ipi, trend AS trend_ipi,
           mom_pct AS monthly_development_percentage, yoy_pct AS annual_development_percentage,
           timezone('UTC', ingested_at) AS ipi_ingested_at
    FROM ipi_raw
),
monthly AS (
    SELECT CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS observation_month,
           sum(actual_generation_mw) AS total_generation_mw, avg(price_sek_per_mwh) AS avg_price_sek,
           sum(estimated_revenue_sek) AS total_revenue_sek
    FROM mf GROUP BY 1
),
industry AS (
    SELECT si.period_ipi AS observation_month, si.nace_code, si.calendar_adjusted_ipi AS ipi_index,
           m.total_generation_mw, m.avg_price_sek, m.total_revenue_sek
    FROM si JOIN monthly m ON si.period_ipi = m.observation_month
),
lp AS (
    SELECT datetime, bidding_zone, price_eur_mwh, ingested_at
    FROM prices_raw
    QUALIFY row_number() OVER (PARTITION BY datetime, bidding_zone
                               ORDER BY ingested_at DESC, price_eur_mwh DESC NULLS LAST) = 1
),
lpp AS (SELECT * FROM lp WHERE price_eur_mwh IS NOT NULL),
nd AS (
    SELECT DISTINCT label,
           split_part(label, ' ', 1) AS nace_code,
           regexp_replace(label, '^\\S+\\s', '') AS nace_description
    FROM nace_labels
)
"""


def _q(body: str) -> str:
    return "WITH " + _BASE + body


STAGE_GENERATION_SQL = _q("SELECT * FROM sg")
STAGE_PRICES_SQL = _q("SELECT * FROM sp")
STAGE_FX_RATES_SQL = _q("SELECT * FROM sfx")
STAGE_IPI_SQL = _q("SELECT * FROM si")
NACE_DIMENSION_SQL = _q("SELECT nace_code, nace_description FROM nd")
PRICE_FACT_SEK_SQL = _q("SELECT * FROM pf")
MARKET_HOURLY_FACT_SQL = _q("SELECT * FROM mf")

GENERATION_FACT_SQL = _q("""
SELECT sg.*, z.zone_name, t.display_name, t.is_renewable
FROM sg LEFT JOIN bidding_zones z ON sg.bidding_zone_id = z.bidding_zone
        LEFT JOIN production_types t ON sg.production_type = t.production_type
""")

OFFPEAK_SAVINGS_MART_SQL = _q("SELECT * FROM cost")

OFFPEAK_PRICE_BY_ZONE_MONTH_SQL = _q("""
SELECT month, bidding_zone_id, count(*) AS row_count, quantile_cont(price_sek_per_mwh, 0.3) AS offpeak_price_sek
FROM priced GROUP BY 1, 2
""")

MONTHLY_ENERGY_SUMMARY_SQL = _q("SELECT * FROM monthly")
INDUSTRY_ENERGY_MART_SQL = _q("SELECT * FROM industry")

PRICE_KPIS_SQL = _q("""
SELECT max(price_sek_mwh) AS max_price_sek, avg(price_sek_mwh) AS avg_price_sek, min(price_sek_mwh) AS min_price_sek,
       stddev_samp(price_sek_mwh) AS stddev_price_sek,
       CASE WHEN avg(price_sek_mwh) = 0 THEN NULL ELSE stddev_samp(price_sek_mwh) / avg(price_sek_mwh) END
           AS relative_stddev
FROM pf
""")

PRICE_TREND_MONTHLY_SQL = _q("""
SELECT CAST(date_trunc('month', prices_datetime_utc) AS DATE) AS month, bidding_zone_id,
       avg(price_sek_mwh) AS avg_price_sek
FROM pf GROUP BY 1, 2
""")

ZONE_PRICE_RANKING_SQL = _q("""
SELECT bidding_zone_id, avg_price_sek,
       CAST(rank() OVER (ORDER BY avg_price_sek DESC NULLS LAST) AS INTEGER) AS price_rank,
       CASE WHEN min(avg_price_sek) OVER () = 0 THEN NULL
            ELSE avg_price_sek / min(avg_price_sek) OVER () - 1 END AS premium_over_cheapest
FROM (SELECT bidding_zone_id, avg(price_sek_mwh) AS avg_price_sek FROM pf GROUP BY 1)
""")

GENERATION_MIX_SQL = _q("""
SELECT g.production_type, t.display_name, g.total_generation_mw,
       CASE WHEN sum(g.total_generation_mw) OVER () = 0 THEN NULL
            ELSE g.total_generation_mw / sum(g.total_generation_mw) OVER () END AS share
FROM (SELECT production_type, sum(actual_generation_mw) AS total_generation_mw FROM sg GROUP BY 1) g
LEFT JOIN production_types t ON g.production_type = t.production_type
""")

SAVINGS_WATERFALL_SQL = _q("""
SELECT month, bidding_zone_id, avg_cost_per_gwh AS standard_cost, optimized_cost_per_gwh AS offpeak_cost,
       avg_cost_per_gwh - optimized_cost_per_gwh AS gap,
       sum(avg_cost_per_gwh - optimized_cost_per_gwh) OVER (
           PARTITION BY bidding_zone_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_gap
FROM cost
""")

SAVINGS_BY_ZONE_SQL = _q("""
SELECT bidding_zone_id, month_count, avg_saving_percentage,
       CAST(rank() OVER (ORDER BY avg_saving_percentage DESC NULLS LAST) AS INTEGER) AS saving_rank
FROM (SELECT bidding_zone_id, count(cost_saving_percentage) AS month_count,
             avg(cost_saving_percentage) AS avg_saving_percentage FROM cost GROUP BY 1)
""")

PRICE_IPI_SENSITIVITY_SQL = _q("""
SELECT nace_code, count(*) AS n_months,
       CASE WHEN var_samp(avg_price_sek) IS NULL OR var_samp(avg_price_sek) = 0 THEN NULL
            ELSE covar_samp(avg_price_sek, ipi_index) / var_samp(avg_price_sek) END AS slope,
       CASE WHEN stddev_samp(avg_price_sek) * stddev_samp(ipi_index) IS NULL
                 OR stddev_samp(avg_price_sek) * stddev_samp(ipi_index) = 0 THEN NULL
            ELSE covar_samp(avg_price_sek, ipi_index) / (stddev_samp(avg_price_sek) * stddev_samp(ipi_index))
       END AS correlation
FROM industry WHERE ipi_index IS NOT NULL AND avg_price_sek IS NOT NULL
GROUP BY nace_code
""")

PRICE_IPI_TREND_SQL = _q("""
SELECT observation_month, avg(avg_price_sek) AS avg_price_sek, avg(ipi_index) AS avg_ipi_index
FROM industry GROUP BY 1
""")

ZONE_REVENUE_MONTHLY_SQL = _q("""
SELECT CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS month, bidding_zone_id, count(*) AS row_count,
       sum(actual_generation_mw) AS generation_mw, sum(estimated_revenue_sek) AS revenue_sek
FROM mf GROUP BY 1, 2
""")

CAPTURE_PRICE_BY_TYPE_SQL = _q("""
SELECT CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS month, bidding_zone_id, production_type,
       sum(actual_generation_mw) AS generation_mw, sum(estimated_revenue_sek) AS revenue_sek,
       CASE WHEN sum(actual_generation_mw) = 0 THEN NULL
            ELSE sum(estimated_revenue_sek) / sum(actual_generation_mw) END AS capture_price_sek,
       avg(price_sek_per_mwh) AS avg_price_sek
FROM mf GROUP BY 1, 2, 3
""")

ZONE_CAPTURE_RATIO_MONTHLY_SQL = _q("""
SELECT month, bidding_zone_id, production_type, capture_price_sek, zone_avg_price_sek,
       CASE WHEN zone_avg_price_sek = 0 THEN NULL ELSE capture_price_sek / zone_avg_price_sek END AS capture_ratio
FROM (
    SELECT t.month, t.bidding_zone_id, t.production_type,
           CASE WHEN t.mw = 0 THEN NULL ELSE t.rev / t.mw END AS capture_price_sek, z.avg_price AS zone_avg_price_sek
    FROM (SELECT CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS month, bidding_zone_id, production_type,
                 sum(actual_generation_mw) AS mw, sum(estimated_revenue_sek) AS rev
          FROM mf GROUP BY 1, 2, 3) t
    JOIN (SELECT CAST(date_trunc('month', CAST(date_day AS DATE)) AS DATE) AS month, bidding_zone_id,
                 avg(price_sek_per_mwh) AS avg_price
          FROM mf GROUP BY 1, 2) z
      ON t.month = z.month AND t.bidding_zone_id = z.bidding_zone_id)
""")

RENEWABLE_SHARE_MONTHLY_SQL = _q("""
SELECT month, bidding_zone_id, total_mw, known_mw, renewable_mw,
       CASE WHEN known_mw = 0 THEN NULL ELSE renewable_mw / known_mw END AS renewable_share
FROM (
    SELECT CAST(date_trunc('month', sg.generation_datetime_utc) AS DATE) AS month, sg.bidding_zone_id,
           sum(sg.actual_generation_mw) AS total_mw,
           coalesce(sum(CASE WHEN t.is_renewable IS NOT NULL THEN sg.actual_generation_mw END), 0.0) AS known_mw,
           coalesce(sum(CASE WHEN t.is_renewable THEN sg.actual_generation_mw END), 0.0) AS renewable_mw
    FROM sg LEFT JOIN production_types t ON sg.production_type = t.production_type
    GROUP BY 1, 2)
""")

NEGATIVE_PRICE_HOURS_SQL = _q("""
SELECT CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month, bidding_zone,
       count(*) AS interval_count, count(price_eur_mwh) AS priced_count,
       count(*) FILTER (WHERE price_eur_mwh < 0) AS negative_count,
       count(*) FILTER (WHERE price_eur_mwh = 0) AS zero_count,
       min(price_eur_mwh) AS min_price_eur
FROM lp GROUP BY 1, 2
""")

DAILY_PRICE_PROFILE_SQL = _q(f"""
SELECT bidding_zone, CAST(hour(timezone('{TZ}', datetime)) AS INTEGER) AS hour_of_day,
       count(*) AS interval_count, avg(price_eur_mwh) AS avg_price_eur
FROM lpp GROUP BY 1, 2
""")

DAILY_PRICE_VOLATILITY_SQL = _q("""
SELECT bidding_zone, CAST(timezone('UTC', datetime) AS DATE) AS day, count(*) AS interval_count,
       avg(price_eur_mwh) AS avg_price_eur, min(price_eur_mwh) AS min_price_eur, max(price_eur_mwh) AS max_price_eur,
       max(price_eur_mwh) - min(price_eur_mwh) AS range_eur, stddev_samp(price_eur_mwh) AS stddev_price_eur
FROM lpp GROUP BY 1, 2
""")

HOURLY_PRICE_RESAMPLE_SQL = _q("""
SELECT bidding_zone, date_trunc('hour', datetime) AS hour_start, count(*) AS interval_count,
       avg(price_eur_mwh) AS avg_price_eur
FROM lpp GROUP BY 1, 2
""")

ZONE_PRICE_SPREAD_HOURLY_SQL = _q("""
SELECT datetime, count(*) AS zone_count, max(price_eur_mwh) AS max_price_eur, min(price_eur_mwh) AS min_price_eur,
       max(price_eur_mwh) - min(price_eur_mwh) AS spread_eur,
       arg_min(bidding_zone, (-price_eur_mwh, bidding_zone)) AS max_zone,
       arg_min(bidding_zone, (price_eur_mwh, bidding_zone)) AS min_zone
FROM lpp GROUP BY datetime HAVING count(*) >= 2
""")

HOURLY_GENERATION_RESAMPLE_SQL = _q("""
SELECT bidding_zone_id, production_type, date_trunc('hour', generation_datetime_utc) AS hour_start,
       count(*) AS reading_count, avg(actual_generation_mw) AS avg_generation_mw
FROM sg GROUP BY 1, 2, 3
""")

HOURLY_GENERATION_TOTALS_SQL = _q("""
SELECT bidding_zone_id, date_trunc('hour', generation_datetime_utc) AS hour_start,
       count(*) AS reading_count, sum(actual_generation_mw) AS total_generation_mw
FROM sg GROUP BY 1, 2
""")

IPI_NULL_CODE_CHECK_SQL = _q("SELECT * FROM si WHERE nace_code IS NULL")

IPI_ORPHAN_CODE_CHECK_SQL = _q("""
SELECT si.nace_code FROM si
WHERE si.nace_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM nd WHERE nd.nace_code = si.nace_code)
""")

GENERATION_REVISION_REPORT_SQL = """
SELECT datetime, production_type, bidding_zone, count(*) AS row_count, count(DISTINCT ingested_at) AS ingest_count,
       min(actual_generation_mw) AS min_mw, max(actual_generation_mw) AS max_mw,
       count(*) FILTER (WHERE actual_generation_mw IS NULL) AS null_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       coalesce(min(actual_generation_mw) <> max(actual_generation_mw)
                OR (count(*) FILTER (WHERE actual_generation_mw IS NULL) > 0
                    AND count(actual_generation_mw) > 0), false) AS value_changed
FROM generation_raw GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT source_name, bidding_zone, month, count(*) AS total_rows,
       count(*) FILTER (WHERE delay_us > CAST(5 AS BIGINT) * 86400 * 1000000) AS late_rows,
       CAST(floor(max(delay_us) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM (
    SELECT 'generation_raw' AS source_name, bidding_zone,
           CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month,
           epoch_us(ingested_at) - epoch_us(datetime) AS delay_us
    FROM generation_raw
    UNION ALL
    SELECT 'prices_raw', bidding_zone, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE),
           epoch_us(ingested_at) - epoch_us(datetime)
    FROM prices_raw)
GROUP BY 1, 2, 3
"""

PRICE_GAP_REPORT_SQL = f"""
WITH r AS (
    SELECT bidding_zone, datetime, CAST(timezone('{TZ}', datetime) AS DATE) AS day FROM prices_raw
), s AS (
    SELECT *, CASE WHEN day >= DATE '2025-10-01' THEN 15 ELSE 60 END AS step FROM r
), g AS (
    SELECT bidding_zone, day, any_value(step) AS step,
           count(DISTINCT CASE WHEN epoch_us(datetime) % (CAST(step AS BIGINT) * 60000000) = 0 THEN datetime END) AS present_count
    FROM s GROUP BY 1, 2
)
SELECT bidding_zone, day,
       CAST((epoch(timezone('{TZ}', CAST(day + 1 AS TIMESTAMP))) - epoch(timezone('{TZ}', CAST(day AS TIMESTAMP))))
            / 60 / step AS BIGINT) AS expected_count,
       present_count,
       CAST((epoch(timezone('{TZ}', CAST(day + 1 AS TIMESTAMP))) - epoch(timezone('{TZ}', CAST(day AS TIMESTAMP))))
            / 60 / step AS BIGINT) - present_count AS missing_count
FROM g
WHERE CAST((epoch(timezone('{TZ}', CAST(day + 1 AS TIMESTAMP))) - epoch(timezone('{TZ}', CAST(day AS TIMESTAMP))))
           / 60 / step AS BIGINT) - present_count > 0
"""

UNMATCHED_GENERATION_REPORT_SQL = _q("""
SELECT CAST(date_trunc('month', sg.generation_datetime_utc) AS DATE) AS month, sg.bidding_zone_id,
       count(*) AS reading_count,
       count(*) FILTER (WHERE p.k IS NULL) AS unmatched_count,
       coalesce(sum(CASE WHEN p.k IS NULL THEN sg.actual_generation_mw END), 0.0) AS unmatched_mw
FROM sg LEFT JOIN (SELECT DISTINCT prices_datetime_utc, bidding_zone_id, 1 AS k FROM sp) p
  ON sg.generation_datetime_utc = p.prices_datetime_utc AND sg.bidding_zone_id = p.bidding_zone_id
GROUP BY 1, 2
""")

UNKNOWN_PRODUCTION_TYPES_SQL = _q("""
SELECT production_type, count(*) AS reading_count, count(DISTINCT bidding_zone_id) AS zone_count,
       min(generation_datetime_utc) AS first_seen, max(generation_datetime_utc) AS last_seen
FROM sg
WHERE NOT EXISTS (SELECT 1 FROM production_types t WHERE t.production_type = sg.production_type)
GROUP BY 1
""")

FX_FALLBACK_DAYS_SQL = """
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, count(*) AS price_days,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fx_rates_raw f WHERE f.date = d.day)) AS fallback_days
FROM (SELECT DISTINCT CAST(timezone('UTC', datetime) AS DATE) AS day FROM prices_raw) d
GROUP BY 1
"""

FX_RATE_GAP_REPORT_SQL = """
WITH pair AS (SELECT * FROM fx_rates_raw WHERE base = 'EUR' AND quote = 'SEK' AND date IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                        INTERVAL 1 DAY)) AS d FROM pair)
    WHERE isodow(d) <= 5
),
flagged AS (
    SELECT day, NOT EXISTS (SELECT 1 FROM pair p WHERE p.date = days.day AND p.rate IS NOT NULL) AS missing FROM days
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY day) - row_number() OVER (PARTITION BY missing ORDER BY day) AS run
    FROM flagged
),
runs AS (SELECT max(day) AS day, count(*) AS run_days FROM numbered WHERE missing GROUP BY run),
per_month AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS business_days,
           count(*) FILTER (WHERE missing) AS missing_days
    FROM flagged GROUP BY 1
),
longest AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, max(run_days) AS r FROM runs GROUP BY 1)
SELECT p.month, p.business_days, p.missing_days, CAST(coalesce(l.r, 0) AS BIGINT) AS longest_missing_run
FROM per_month p LEFT JOIN longest l ON p.month = l.month
"""

ZONE_DAILY_COVERAGE_SQL = """
WITH days AS (
    SELECT day, unnest(['SE1', 'SE2', 'SE3', 'SE4']) AS bidding_zone
    FROM (SELECT DISTINCT CAST(timezone('UTC', datetime) AS DATE) AS day FROM generation_raw)
), counts AS (
    SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, bidding_zone, count(*) AS n
    FROM generation_raw GROUP BY 1, 2
)
SELECT d.day, d.bidding_zone, coalesce(c.n, 0) AS row_count,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM days d LEFT JOIN counts c ON c.day = d.day AND c.bidding_zone = d.bidding_zone
"""

SOURCE_FRESHNESS_CHECK_SQL = """
WITH m AS (
    SELECT 'generation_raw' AS source_name, (SELECT max(ingested_at) FROM generation_raw) AS max_ingested_at,
           86400 AS warn_s, 172800 AS error_s
    UNION ALL SELECT 'prices_raw', (SELECT max(ingested_at) FROM prices_raw), 86400, 172800
    UNION ALL SELECT 'fx_rates_raw', (SELECT max(ingested_at) FROM fx_rates_raw), 345600, 691200
    UNION ALL SELECT 'ipi_raw', (SELECT max(ingested_at) FROM ipi_raw), 345600, 691200
), a AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2026-01-02 12:00:00+00') - epoch_us(max_ingested_at) AS age_us FROM m
)
SELECT source_name, max_ingested_at, CAST(floor(age_us / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN age_us IS NULL THEN 'error' WHEN age_us > CAST(error_s AS BIGINT) * 1000000 THEN 'error'
            WHEN age_us > CAST(warn_s AS BIGINT) * 1000000 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

DISTINCT_REPORTING_INSTANTS_EXACT_SQL = """
SELECT bidding_zone, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month, count(*) AS row_count,
       count(DISTINCT datetime) AS exact_instants
FROM generation_raw GROUP BY 1, 2
"""

IPI_RECENT_PERIODS_SQL = """
SELECT * FROM ipi_raw
WHERE period IN (SELECT DISTINCT period FROM ipi_raw WHERE period IS NOT NULL ORDER BY period DESC LIMIT 36)
"""

FX_LATEST_PARSE_SQL = """
SELECT payload_id, fetched_at,
       CASE WHEN ok AND regexp_full_match(j->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(j->>'date' AS DATE)
            END AS date,
       CASE WHEN ok THEN j->>'base' END AS base,
       CASE WHEN ok THEN j->>'quote' END AS quote,
       CASE WHEN ok THEN TRY_CAST(j->>'rate' AS DOUBLE) END AS rate
FROM (SELECT payload_id, fetched_at,
             CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j,
             json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'OBJECT' AS ok
      FROM api_payloads WHERE source = 'fx_latest')
"""

FX_SERIES_PARSE_SQL = """
WITH e AS (
    SELECT payload_id, unnest(json_extract(CAST(body AS JSON), '$[*]')) AS el
    FROM api_payloads
    WHERE source = 'fx_series' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), t AS (
    SELECT payload_id,
           CASE WHEN regexp_full_match(el->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(el->>'date' AS DATE)
                END AS date,
           el->>'base' AS base, el->>'quote' AS quote, TRY_CAST(el->>'rate' AS DOUBLE) AS rate
    FROM e WHERE json_type(el) = 'OBJECT'
)
SELECT * FROM t
WHERE date IS NOT NULL AND rate IS NOT NULL AND base = 'EUR' AND quote = 'SEK'
  AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
"""

IPI_PAYLOAD_PARSE_SQL = """
WITH items AS (
    SELECT payload_id, unnest(json_extract(CAST(body AS JSON), '$.data[*]')) AS it
    FROM api_payloads
    WHERE source = 'ipi_data' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
)
SELECT payload_id, it->'key'->>0 AS nace_code, it->'key'->>1 AS period,
       TRY_CAST(it->'values'->>0 AS DOUBLE) AS calendar_adj, TRY_CAST(it->'values'->>1 AS DOUBLE) AS not_adj,
       TRY_CAST(it->'values'->>2 AS DOUBLE) AS season_adj, TRY_CAST(it->'values'->>3 AS DOUBLE) AS trend,
       TRY_CAST(it->'values'->>4 AS DOUBLE) AS mom_pct, TRY_CAST(it->'values'->>5 AS DOUBLE) AS yoy_pct
FROM items
"""

_LATEST_PERIODS = """
p AS (
    SELECT payload_id, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM api_payloads WHERE source = 'ipi_metadata'
), v AS (
    SELECT payload_id, unnest(range(CAST(coalesce(json_array_length(j, '$.variables'), 0) AS BIGINT))) AS i, j
    FROM p
), tid AS (
    SELECT payload_id, min(i) AS i FROM v WHERE (j->'variables'->i->>'code') = 'Tid' GROUP BY 1
), polls AS (
    SELECT p.payload_id, p.fetched_at,
           (SELECT max(x) FROM unnest(CAST(json_extract(p.j, ('$.variables[' || tid.i || '].values')) AS VARCHAR[])) u(x))
               AS latest_period
    FROM p LEFT JOIN tid ON p.payload_id = tid.payload_id
)
"""

IPI_LATEST_PERIOD_SQL = "WITH " + _LATEST_PERIODS + "SELECT * FROM polls"

IPI_NEW_PERIOD_DETECT_SQL = "WITH " + _LATEST_PERIODS + """
, o AS (
    SELECT payload_id, fetched_at, latest_period,
           lag(latest_period, 1, '2023M11') OVER (ORDER BY fetched_at, payload_id) AS previous_period
    FROM polls WHERE latest_period IS NOT NULL
)
SELECT payload_id, fetched_at, previous_period, latest_period AS new_period
FROM o WHERE latest_period <> previous_period
"""

_TYPE_NAME = "CASE type_column " + " ".join(
    f"WHEN '{c}' THEN '{' - '.join(filter(None, h))}'" for c, h in HEADER_BY_COLUMN.items()
) + " ELSE type_column END"

GENERATION_EXTRACT_LONG_SQL = f"""
WITH long AS (
    UNPIVOT generation_wide ON COLUMNS(* EXCLUDE (utc_start, area_code, extract_id, fetched_at))
    INTO NAME type_column VALUE actual_generation_mw
)
SELECT l.utc_start AS datetime, {_TYPE_NAME} AS production_type, l.actual_generation_mw, z.bidding_zone,
       l.extract_id, l.fetched_at
FROM long l JOIN bidding_zones z ON l.area_code = z.area_code
WHERE l.actual_generation_mw IS NOT NULL AND NOT isnan(l.actual_generation_mw)
"""


# -- loads: the table after the load ------------------------------------------------------------------

def _ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _gen_long(lo: str, hi: str, now: str) -> str:
    return f"""
long AS (
    UNPIVOT rows ON COLUMNS(* EXCLUDE (utc_start, area_code, extract_id, fetched_at))
    INTO NAME type_column VALUE mw
),
batch AS (
    SELECT l.utc_start AS datetime, {_TYPE_NAME} AS production_type, l.mw AS actual_generation_mw, z.bidding_zone,
           {_ts(now)} AS ingested_at
    FROM long l JOIN bidding_zones z ON l.area_code = z.area_code
    WHERE l.mw IS NOT NULL AND NOT isnan(l.mw) AND l.utc_start >= {_ts(lo)} AND l.utc_start < {_ts(hi)}
)
"""


def _generation_load(lo: str, hi: str, now: str, newest: str, all_zones: bool, table: str = "generation_wide") -> str:
    if newest == "extract":
        rows = f"""
newest AS (
    SELECT area_code, arg_max(extract_id, (fetched_at, extract_id)) AS eid
    FROM generation_wide WHERE fetched_at <= {_ts(now)} GROUP BY 1
),
rows AS (SELECT w.* FROM generation_wide w JOIN newest n ON w.area_code = n.area_code AND w.extract_id = n.eid),"""
    else:
        rows = f"""
rows AS (
    SELECT * FROM {table} WHERE fetched_at <= {_ts(now)}
    QUALIFY row_number() OVER (PARTITION BY area_code, utc_start ORDER BY fetched_at DESC, extract_id DESC) = 1
),"""
    zone_cond = "" if all_zones else " AND coalesce(g.bidding_zone IN (SELECT bidding_zone FROM batch), false)"
    return f"""
WITH {rows}
{_gen_long(lo, hi, now)}
SELECT g.* FROM generation_raw g
WHERE NOT (g.datetime >= {_ts(lo)} AND g.datetime < {_ts(hi)}{zone_cond})
UNION ALL
SELECT * FROM batch
"""


GENERATION_DAILY_LOAD_SQL = _generation_load(
    "2025-12-28 23:00:00", "2025-12-30 23:00:00", "2025-12-31 14:30:00", "extract", False)
GENERATION_RANGE_REPLACE_ALL_ZONES_SQL = _generation_load(
    "2025-12-28 23:00:00", "2025-12-30 23:00:00", "2025-12-31 14:30:00", "extract", True)
GENERATION_BACKFILL_LOAD_SQL = _generation_load(
    "2025-11-30 23:00:00", "2025-12-30 23:00:00", "2026-01-01 17:00:00", "row", False)

_LO, _HI, _NOW = _ts("2025-12-28 23:00:00"), _ts("2025-12-30 23:00:00"), _ts("2025-12-31 14:30:00")

PRICE_DAILY_LOAD_SQL = f"""
WITH newest AS (
    SELECT area_code, arg_max(extract_id, (fetched_at, extract_id)) AS eid
    FROM price_extracts WHERE fetched_at <= {_NOW} GROUP BY 1
),
batch AS (
    SELECT p.utc_start AS datetime, p.price_eur_mwh, z.bidding_zone, {_NOW} AS ingested_at
    FROM price_extracts p JOIN newest n ON p.area_code = n.area_code AND p.extract_id = n.eid
         JOIN bidding_zones z ON p.area_code = z.area_code
    WHERE p.utc_start >= {_LO} AND p.utc_start < {_HI}
)
SELECT g.* FROM prices_raw g
WHERE NOT (g.datetime >= {_LO} AND g.datetime < {_HI}
           AND coalesce(g.bidding_zone IN (SELECT bidding_zone FROM batch), false))
UNION ALL
SELECT * FROM batch
"""

_FX_QUOTES = """
fxq AS (
    SELECT payload_id, fetched_at,
           CASE WHEN ok AND regexp_full_match(j->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(j->>'date' AS DATE) END AS date,
           CASE WHEN ok THEN j->>'base' END AS base,
           CASE WHEN ok THEN j->>'quote' END AS quote,
           CASE WHEN ok THEN TRY_CAST(j->>'rate' AS DOUBLE) END AS rate
    FROM (SELECT payload_id, fetched_at,
                 CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j,
                 json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'OBJECT' AS ok
          FROM api_payloads WHERE source = 'fx_latest')
)
"""

FX_DAILY_LOAD_SQL = f"""
WITH {_FX_QUOTES},
latest AS (
    SELECT * FROM fxq WHERE fetched_at <= {_ts("2025-12-31 17:30:00")}
    ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
),
q AS (SELECT date, base, quote, rate FROM latest WHERE date = DATE '2025-12-30')
SELECT * FROM fx_rates_raw WHERE NOT (date = DATE '2025-12-30' AND EXISTS (SELECT 1 FROM q))
UNION ALL
SELECT date, base, quote, rate, {_ts("2025-12-31 17:30:00")} FROM q
"""

FX_HISTORY_BACKFILL_SQL = f"""
WITH latest AS (
    SELECT * FROM api_payloads WHERE source = 'fx_series' AND fetched_at <= {_ts("2025-07-01 18:10:00")}
    ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), e AS (
    SELECT unnest(json_extract(CAST(body AS JSON), '$[*]')) AS el FROM latest
    WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), t AS (
    SELECT CASE WHEN regexp_full_match(el->>'date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(el->>'date' AS DATE) END AS date,
           el->>'base' AS base, el->>'quote' AS quote, TRY_CAST(el->>'rate' AS DOUBLE) AS rate
    FROM e WHERE json_type(el) = 'OBJECT'
)
SELECT * FROM fx_rates_raw
UNION ALL
SELECT date, base, quote, rate, {_ts("2025-07-01 18:10:00")} FROM t
WHERE date IS NOT NULL AND rate IS NOT NULL AND base = 'EUR' AND quote = 'SEK'
  AND date BETWEEN DATE '2020-01-01' AND DATE '2025-07-01'
  AND NOT EXISTS (SELECT 1 FROM fx_rates_raw WHERE date < DATE '2024-01-01')
  AND NOT EXISTS (SELECT 1 FROM fx_rates_raw f WHERE f.date = t.date AND f.base = t.base AND f.quote = t.quote)
"""

_IPI_ITEMS = """
items AS (
    SELECT payload_id, fetched_at, unnest(json_extract(CAST(body AS JSON), '$.data[*]')) AS it
    FROM api_payloads
    WHERE source = 'ipi_data' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), parsed AS (
    SELECT payload_id, fetched_at, it->'key'->>0 AS nace_code, it->'key'->>1 AS period,
           TRY_CAST(it->'values'->>0 AS DOUBLE) AS calendar_adj, TRY_CAST(it->'values'->>1 AS DOUBLE) AS not_adj,
           TRY_CAST(it->'values'->>2 AS DOUBLE) AS season_adj, TRY_CAST(it->'values'->>3 AS DOUBLE) AS trend,
           TRY_CAST(it->'values'->>4 AS DOUBLE) AS mom_pct, TRY_CAST(it->'values'->>5 AS DOUBLE) AS yoy_pct
    FROM items
)
"""

IPI_NEW_PERIOD_LOAD_SQL = "WITH " + _LATEST_PERIODS + ", " + _IPI_ITEMS + f"""
, meta AS (
    SELECT latest_period FROM polls WHERE fetched_at <= {_ts("2026-01-01 00:00:00")}
    ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), reply AS (
    SELECT payload_id FROM api_payloads WHERE source = 'ipi_data' AND fetched_at <= {_ts("2026-01-01 00:00:00")}
    ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), coded AS (
    SELECT p.* FROM parsed p JOIN reply r ON p.payload_id = r.payload_id
    WHERE p.nace_code IN ('28', '29', '29-30')
), batch AS (
    SELECT nace_code, period, calendar_adj, not_adj, season_adj, trend, mom_pct, yoy_pct,
           {_ts("2026-01-01 00:00:00")} AS ingested_at
    FROM coded
    WHERE period IN (SELECT DISTINCT period FROM coded WHERE period IS NOT NULL ORDER BY period DESC LIMIT 36)
      AND (SELECT latest_period FROM meta) <> '2025M08'
)
SELECT * FROM ipi_raw WHERE period NOT IN (SELECT period FROM batch)
UNION ALL
SELECT * FROM batch
"""

PAYLOAD_QUARANTINE_SQL = """
WITH p AS (
    SELECT payload_id, source, json_valid(body) AS valid,
           CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END AS top,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM api_payloads
), r AS (
    SELECT payload_id, source,
        CASE
            WHEN source = 'fx_latest' THEN
                CASE WHEN NOT valid OR top <> 'OBJECT' THEN 'invalid_json'
                     WHEN coalesce(json_type(j->'date') = 'VARCHAR'
                                   AND regexp_full_match(j->>'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND json_type(j->'base') = 'VARCHAR' AND json_type(j->'quote') = 'VARCHAR'
                                   AND json_type(j->'rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER'), false)
                          THEN NULL
                     ELSE 'missing_field' END
            WHEN source = 'fx_series' THEN CASE WHEN NOT valid OR top <> 'ARRAY' THEN 'invalid_json' END
            WHEN source = 'ipi_data' THEN CASE WHEN NOT valid OR top <> 'OBJECT' THEN 'invalid_json' END
            WHEN source = 'ipi_metadata' THEN
                CASE WHEN NOT valid OR top <> 'OBJECT' THEN 'invalid_json'
                     WHEN coalesce(list_contains(json_extract_string(j, '$.variables[*].code'), 'Tid'), false) THEN NULL
                     ELSE 'missing_field' END
            ELSE 'unknown_source'
        END AS reason
    FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LOAD_RERUN_CHECK_SQL = """
SELECT 'first' AS side, datetime, production_type, actual_generation_mw, bidding_zone
FROM generation_raw WHERE false
"""


# -- streams: the final table, whatever the arrival order ------------------------------------------------

def _stream_cover(table: str) -> str:
    return f"""
units AS (
    SELECT DISTINCT e.extract_id, e.fetched_at, z.bidding_zone
    FROM {table} e JOIN bidding_zones z ON e.area_code = z.area_code
), cover AS (
    SELECT bidding_zone, CAST(timezone('{TZ}', fetched_at) AS DATE) - unnest([1, 2]) AS day, extract_id, fetched_at
    FROM units
), win AS (
    SELECT bidding_zone, day, arg_max(extract_id, (fetched_at, extract_id)) AS eid FROM cover GROUP BY 1, 2
)
"""


PRICE_EXTRACT_STREAM_INGEST_SQL = "WITH " + _stream_cover("price_extracts") + f"""
SELECT p.utc_start AS datetime, p.price_eur_mwh, w.bidding_zone, p.fetched_at AS ingested_at
FROM price_extracts p JOIN bidding_zones z ON p.area_code = z.area_code
     JOIN win w ON w.bidding_zone = z.bidding_zone AND w.eid = p.extract_id
               AND w.day = CAST(timezone('{TZ}', p.utc_start) AS DATE)
"""

GENERATION_EXTRACT_STREAM_INGEST_SQL = "WITH " + _stream_cover("generation_wide") + f"""
, long AS (
    UNPIVOT generation_wide ON COLUMNS(* EXCLUDE (utc_start, area_code, extract_id, fetched_at))
    INTO NAME type_column VALUE mw
)
SELECT l.utc_start AS datetime, {_TYPE_NAME} AS production_type, l.mw AS actual_generation_mw, w.bidding_zone,
       l.fetched_at AS ingested_at
FROM long l JOIN bidding_zones z ON l.area_code = z.area_code
     JOIN win w ON w.bidding_zone = z.bidding_zone AND w.eid = l.extract_id
               AND w.day = CAST(timezone('{TZ}', l.utc_start) AS DATE)
WHERE l.mw IS NOT NULL AND NOT isnan(l.mw)
"""

FX_PAYLOAD_STREAM_INGEST_SQL = "WITH " + _FX_QUOTES + f"""
SELECT date, base, quote, rate, fetched_at AS ingested_at FROM fxq
WHERE date IS NOT NULL AND date = CAST(timezone('{TZ}', fetched_at) AS DATE) - 1
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

IPI_PAYLOAD_STREAM_INGEST_SQL = "WITH " + _IPI_ITEMS + """
, coded AS (SELECT * FROM parsed WHERE nace_code IN ('28', '29', '29-30') AND period IS NOT NULL)
, ranked AS (SELECT *, dense_rank() OVER (PARTITION BY payload_id ORDER BY period DESC) AS rk FROM coded)
, kept AS (SELECT * FROM ranked WHERE rk <= 36)
, win AS (SELECT period, arg_max(payload_id, (fetched_at, payload_id)) AS pid FROM kept GROUP BY period)
SELECT k.nace_code, k.period, k.calendar_adj, k.not_adj, k.season_adj, k.trend, k.mom_pct, k.yoy_pct,
       k.fetched_at AS ingested_at
FROM kept k JOIN win w ON k.period = w.period AND k.payload_id = w.pid
"""

PEAK_SHIFT_COST_SIMULATION_SQL = _q("""
, hours AS (
    SELECT bidding_zone_id, date_trunc('hour', prices_datetime_utc) AS hour, avg(price_sek_mwh) AS price
    FROM pf WHERE price_sek_mwh <> 0 GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(date_trunc('month', hour) AS DATE) AS month,
           row_number() OVER (PARTITION BY bidding_zone_id, date_trunc('month', hour) ORDER BY price, hour) AS r,
           count(*) OVER (PARTITION BY bidding_zone_id, date_trunc('month', hour)) AS n
    FROM hours
),
g AS (
    SELECT month, bidding_zone_id, count(*) AS hour_count, count(*) FILTER (r <= (3 * n + 9) // 10) AS offpeak_hours,
           avg(price) AS s, avg(price) FILTER (r <= (3 * n + 9) // 10) AS o
    FROM ranked GROUP BY 1, 2
)
SELECT month, bidding_zone_id, hour_count, offpeak_hours, s AS standard_cost_sek_mwh, o AS offpeak_price_sek_mwh,
       0.7 * s + 0.3 * o AS shifted_cost_sek_mwh,
       CASE WHEN s <> 0 THEN (s - (0.7 * s + 0.3 * o)) / s * 100 END AS saving_percentage
FROM g
""")

PRICE_BY_RENEWABLE_SHARE_SQL = _q("""
, by_type AS (
    SELECT bidding_zone_id, production_type, date_trunc('hour', generation_datetime_utc) AS hour, avg(actual_generation_mw) AS mw
    FROM sg GROUP BY 1, 2, 3
),
shares AS (
    SELECT bidding_zone_id, hour, sum(mw) AS known, coalesce(sum(mw) FILTER (is_renewable), 0) AS renewable
    FROM by_type JOIN production_types USING (production_type) GROUP BY 1, 2
),
hours AS (SELECT bidding_zone_id, date_trunc('hour', prices_datetime_utc) AS hour, avg(price_sek_mwh) AS price FROM pf GROUP BY 1, 2)
SELECT bidding_zone_id, CAST(year(hour) AS INT) AS year,
       CASE WHEN renewable / known < 0.2 THEN 0 WHEN renewable / known < 0.4 THEN 1 WHEN renewable / known < 0.6 THEN 2
            WHEN renewable / known < 0.8 THEN 3 ELSE 4 END AS share_band,
       count(*) AS hour_count, avg(renewable / known) AS avg_renewable_share, avg(price) AS avg_price_sek,
       count(*) FILTER (price < 0) AS negative_hours
FROM shares JOIN hours USING (bidding_zone_id, hour) WHERE known > 0 GROUP BY 1, 2, 3
""")


def _ranges(table: str) -> str:
    return f"""
SELECT '{table}' AS source_name, bidding_zone, min(day) AS start_date, max(day) + 1 AS end_date, count(*) AS day_count,
       CAST(sum(missing) AS BIGINT) AS missing_hours
FROM (
    SELECT bidding_zone, day, count(*) AS missing, day - CAST(row_number() OVER (PARTITION BY bidding_zone ORDER BY day) AS INT) AS run
    FROM (
        SELECT z.bidding_zone, h.hour, CAST(timezone('{TZ}', h.hour) AS DATE) AS day
        FROM (SELECT DISTINCT bidding_zone FROM bidding_zones) z CROSS JOIN hours h
    ) grid
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT bidding_zone, date_trunc('hour', datetime) AS hour FROM {table}) r
                      WHERE r.bidding_zone = grid.bidding_zone AND r.hour = grid.hour)
    GROUP BY 1, 2
) GROUP BY bidding_zone, run
"""


BACKFILL_WINDOW_PLAN_SQL = f"""
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2018-12-31 23:00:00+00', TIMESTAMPTZ '2025-12-30 22:00:00+00', INTERVAL 1 HOUR)) AS hour
)
{_ranges("generation_raw")} UNION ALL {_ranges("prices_raw")}
"""


def _cost_as_of(instant: str) -> str:
    """The cost mart from what had been ingested before an instant."""
    sql = OFFPEAK_SAVINGS_MART_SQL
    for table in ("generation_raw", "prices_raw", "fx_rates_raw"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE ingested_at < {_ts(instant)})")
    return sql


COST_MART_RESTATEMENT_SQL = f"""
SELECT month, bidding_zone_id,
       e.avg_cost_per_gwh AS earlier_avg_cost_per_gwh, e.optimized_cost_per_gwh AS earlier_optimized_cost_per_gwh,
       e.cost_saving_percentage AS earlier_cost_saving_percentage,
       c.avg_cost_per_gwh AS current_avg_cost_per_gwh, c.optimized_cost_per_gwh AS current_optimized_cost_per_gwh,
       c.cost_saving_percentage AS current_cost_saving_percentage,
       e.month IS NULL OR c.month IS NULL OR e.avg_cost_per_gwh IS DISTINCT FROM c.avg_cost_per_gwh
       OR e.optimized_cost_per_gwh IS DISTINCT FROM c.optimized_cost_per_gwh
       OR e.cost_saving_percentage IS DISTINCT FROM c.cost_saving_percentage AS restated
FROM ({_cost_as_of("2024-01-01 00:00:00")}) e FULL JOIN ({OFFPEAK_SAVINGS_MART_SQL}) c USING (month, bidding_zone_id)
"""

GENERATION_DAILY_LOAD_BY_ZONE_SQL = f"""
SELECT z.bidding_zone, count(b.bidding_zone) AS batch_rows, CASE WHEN count(b.bidding_zone) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM bidding_zones z LEFT JOIN (SELECT * FROM ({GENERATION_DAILY_LOAD_SQL}) WHERE ingested_at = {_NOW}) b USING (bidding_zone)
GROUP BY 1
"""


def _price_rows_load(lo: str, hi: str, now: str, extracts: str) -> str:
    """The price table after a load that takes the newest row of each area and instant."""
    window = f"datetime >= {_ts(lo)} AND datetime < {_ts(hi)}"
    return f"""
WITH batch AS (
    SELECT p.utc_start AS datetime, p.price_eur_mwh, z.bidding_zone, {_ts(now)} AS ingested_at
    FROM (
        SELECT * FROM ({extracts}) WHERE fetched_at <= {_ts(now)}
        QUALIFY row_number() OVER (PARTITION BY area_code, utc_start ORDER BY fetched_at DESC, extract_id DESC) = 1
    ) p JOIN bidding_zones z USING (area_code)
    WHERE p.utc_start >= {_ts(lo)} AND p.utc_start < {_ts(hi)}
)
SELECT * FROM prices_raw WHERE NOT ({window} AND coalesce(bidding_zone IN (SELECT bidding_zone FROM batch), false))
UNION ALL SELECT * FROM batch
"""


PRICE_BACKFILL_LOAD_SQL = _price_rows_load(
    "2022-12-31 23:00:00", "2025-12-30 23:00:00", "2026-01-01 17:00:00",
    "SELECT * FROM price_extracts UNION ALL BY NAME SELECT * FROM price_archive")


def _over(sql: str, **tables: str) -> str:
    """A statement with other statements in place of raw tables."""
    for table, body in tables.items():
        sql = sql.replace(f"FROM {table}\n", f"FROM ({body})\n")
    return sql


_ARCHIVE_WINDOW = ("2022-12-31 23:00:00", "2025-11-30 23:00:00", "2026-01-01 17:00:00")

MARKET_HISTORY_BACKFILL_SQL = _over(
    MARKET_HOURLY_FACT_SQL, generation_raw=_generation_load(*_ARCHIVE_WINDOW, "row", False, "generation_archive"),
    prices_raw=_price_rows_load(*_ARCHIVE_WINDOW, "SELECT * FROM price_archive"))

DAILY_WAREHOUSE_RUN_SQL = _over(
    OFFPEAK_SAVINGS_MART_SQL, generation_raw=GENERATION_DAILY_LOAD_SQL, prices_raw=PRICE_DAILY_LOAD_SQL, fx_rates_raw=FX_DAILY_LOAD_SQL)


def _newest_rows(*tables: str) -> str:
    rows = " UNION ALL BY NAME ".join(f"SELECT * FROM {t}" for t in tables)
    return f"""(SELECT * FROM ({rows})
     QUALIFY row_number() OVER (PARTITION BY area_code, utc_start ORDER BY fetched_at DESC, extract_id DESC) = 1)"""


def _landed_generation(*tables: str) -> str:
    """Readings of the newest landed rows."""
    return f"""
SELECT l.utc_start AS datetime, {_TYPE_NAME} AS production_type, l.mw AS actual_generation_mw, z.bidding_zone, l.fetched_at AS ingested_at
FROM (UNPIVOT {_newest_rows(*tables)} ON COLUMNS(* EXCLUDE (utc_start, area_code, extract_id, fetched_at)) INTO NAME type_column VALUE mw) l
     JOIN bidding_zones z USING (area_code)
WHERE NOT isnan(l.mw)
"""


def _landed_prices(*tables: str) -> str:
    return f"""
SELECT p.utc_start AS datetime, p.price_eur_mwh, z.bidding_zone, p.fetched_at AS ingested_at
FROM {_newest_rows(*tables)} p JOIN bidding_zones z USING (area_code)
"""


RESUMABLE_ARCHIVE_INGEST_SQL = f"""
SELECT 'generation' AS source_name, bidding_zone, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month,
       count(*) AS row_count, sum(actual_generation_mw) AS value_sum, max(ingested_at) AS last_fetched_at
FROM ({_landed_generation("generation_archive")}) GROUP BY 1, 2, 3
UNION ALL
SELECT 'prices', bidding_zone, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE), count(*), sum(price_eur_mwh), max(ingested_at)
FROM ({_landed_prices("price_archive")}) GROUP BY 1, 2, 3
"""

WAREHOUSE_BOOTSTRAP_SQL = _over(
    INDUSTRY_ENERGY_MART_SQL, generation_raw=_landed_generation("generation_archive", "generation_wide"),
    prices_raw=_landed_prices("price_archive", "price_extracts"), ipi_raw=IPI_PAYLOAD_STREAM_INGEST_SQL,
    fx_rates_raw=f"""
SELECT date, base, quote, rate, fetched_at AS ingested_at FROM (
    SELECT s.date, s.base, s.quote, s.rate, p.fetched_at, p.payload_id FROM ({FX_SERIES_PARSE_SQL}) s JOIN api_payloads p USING (payload_id)
    UNION ALL
    SELECT date, base, quote, rate, fetched_at, payload_id FROM ({FX_LATEST_PARSE_SQL})
    WHERE base = 'EUR' AND quote = 'SEK' AND rate IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
) QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC, rate DESC) = 1
""")


FLEXIBLE_RUN_SCHEDULE_SQL = f"""
WITH hours AS (
    SELECT *, CAST(timezone('{TZ}', hour_start) AS DATE) AS day FROM ({HOURLY_PRICE_RESAMPLE_SQL}) WHERE NOT isnan(avg_price_eur)
),
runs AS (
    SELECT a.bidding_zone, a.day, a.hour_start AS run_start, avg(b.avg_price_eur) AS run_price_eur
    FROM hours a JOIN hours b ON a.bidding_zone = b.bidding_zone AND a.day = b.day
         AND b.hour_start >= a.hour_start AND b.hour_start < a.hour_start + INTERVAL 4 HOUR
    GROUP BY 1, 2, 3 HAVING count(*) = 4
    QUALIFY row_number() OVER (PARTITION BY a.bidding_zone, a.day ORDER BY round(avg(b.avg_price_eur), 6), a.hour_start) = 1
)
SELECT r.*, d.day_price_eur
FROM runs r JOIN (SELECT bidding_zone, day, avg(avg_price_eur) AS day_price_eur FROM hours GROUP BY 1, 2) d USING (bidding_zone, day)
"""


def _figures(chart: str, sql: str, measures: str, month: str = "NULL", zone: str = "NULL", series: str = "NULL") -> str:
    values = ", ".join(f"{{'m': '{m}', 'v': CAST({m} AS DOUBLE)}}" for m in measures.split())
    return f"""
SELECT '{chart}' AS chart, f.m AS measure, CAST(month AS DATE) AS month, CAST(zone AS VARCHAR) AS bidding_zone_id,
       CAST(series AS VARCHAR) AS series, f.v AS value
FROM (SELECT {month} AS month, {zone} AS zone, {series} AS series, unnest([{values}]) AS f FROM ({sql}))
"""


DASHBOARD_SNAPSHOT_SQL = " UNION ALL ".join([
    _figures("price_kpis", PRICE_KPIS_SQL, "max_price_sek avg_price_sek min_price_sek stddev_price_sek relative_stddev"),
    _figures("price_trend_monthly", PRICE_TREND_MONTHLY_SQL, "avg_price_sek", "month", "bidding_zone_id"),
    _figures("zone_price_ranking", ZONE_PRICE_RANKING_SQL, "avg_price_sek price_rank premium_over_cheapest", zone="bidding_zone_id"),
    _figures("generation_mix", GENERATION_MIX_SQL, "total_generation_mw share", series="production_type"),
    _figures("savings_waterfall", SAVINGS_WATERFALL_SQL, "standard_cost offpeak_cost gap running_gap", "month", "bidding_zone_id"),
    _figures("savings_by_zone", SAVINGS_BY_ZONE_SQL, "month_count avg_saving_percentage saving_rank", zone="bidding_zone_id"),
    _figures("industry_energy_mart", INDUSTRY_ENERGY_MART_SQL, "ipi_index total_generation_mw avg_price_sek total_revenue_sek",
             "observation_month", series="nace_code"),
    _figures("price_ipi_trend", PRICE_IPI_TREND_SQL, "avg_price_sek avg_ipi_index", "observation_month"),
])


def _reconciled(table: str, delivered: str, keys: str, value: str) -> str:
    window = f"datetime >= {_ts(_ARCHIVE_WINDOW[0])} AND datetime < {_ts(_ARCHIVE_WINDOW[1])}"
    return f"""
SELECT '{table}' AS source_name, bidding_zone, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month,
       count(*) FILTER (a = b) AS equal_count, count(*) FILTER (a <> b) AS changed_count, count(*) FILTER (b IS NULL) AS missing_count,
       count(*) FILTER (a IS NULL) AS surplus_count, max(abs(a - b)) AS max_difference
FROM (SELECT {keys}, {value} AS a FROM ({delivered}) WHERE {window} AND {value} IS NOT NULL AND NOT isnan({value})) d
FULL JOIN (
    SELECT * FROM (
        SELECT {keys}, CASE WHEN isnan({value}) THEN NULL ELSE {value} END AS b, ingested_at FROM {table} WHERE {window}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ingested_at DESC, b DESC NULLS LAST) = 1
    ) WHERE b IS NOT NULL
) s USING ({keys})
GROUP BY 1, 2, 3
"""


SOURCE_RECONCILIATION_SQL = (
    _reconciled("generation_raw", _landed_generation("generation_archive"), "datetime, bidding_zone, production_type", "actual_generation_mw")
    + " UNION ALL " + _reconciled("prices_raw", _landed_prices("price_archive"), "datetime, bidding_zone", "price_eur_mwh"))
