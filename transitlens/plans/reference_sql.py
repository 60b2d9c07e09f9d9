"""DuckDB reference SQL for queries whose result SQL can state directly.

Each constant computes one named result over the landed tables registered as
views under their own names (``incident_log``, ``request_log``, …). The test
suite runs them next to the Spark jobs and compares the rows.
"""

from __future__ import annotations

# Unicode white space as RE2 character-class ranges, plus the byte-order mark.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _clean(col: str) -> str:
    return (f"nullif(regexp_replace({col}, '^({_WS}|\\x{{FEFF}})+|{_WS}+$', '', 'g'), '')")


_CLOCK = r"^(\d{1,2}):(\d{2})(:(\d{2}))?$"


def _minute(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_CLOCK}') "
        f"AND CAST(regexp_extract({col}, '{_CLOCK}', 2) AS INT) < 60 "
        f"AND coalesce(CAST(nullif(regexp_extract({col}, '{_CLOCK}', 4), '') AS INT), 0) < 60 "
        f"THEN (CAST(regexp_extract({col}, '{_CLOCK}', 1) AS INT) % 24) * 60 "
        f"+ CAST(regexp_extract({col}, '{_CLOCK}', 2) AS INT) END"
    )


CLEAN_INCIDENTS_SQL = f"""
WITH t AS (
  SELECT {_clean('incident_id')} AS incident_id, {_clean('incident_type')} AS incident_type,
         {_clean('cause_primary')} AS cause_primary, {_clean('symptom')} AS symptom,
         {_clean('line')} AS line, {_clean('time_start')} AS time_start,
         {_clean('time_end')} AS time_end, {_clean('duration_text')} AS duration_text,
         {_clean('calendar_date')} AS calendar_date
  FROM incident_log
), d AS (
  SELECT *,
    CASE WHEN regexp_matches(calendar_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
         THEN CAST(try_strptime(calendar_date, '%Y-%m-%d') AS DATE) END AS date,
    {_minute('time_start')} AS s_min, {_minute('time_end')} AS e_min
  FROM t
), k AS (
  SELECT * FROM d WHERE incident_type = 'T' AND date >= DATE '2019-01-01'
)
SELECT incident_id, date,
  CAST(s_min // 60 AS INT) AS hour,
  CAST(isodow(date) - 1 AS INT) AS dow,
  isodow(date) - 1 < 5 AS is_weekday,
  CAST(CASE line WHEN 'Ligne verte' THEN 1 WHEN 'Ligne orange' THEN 2
       WHEN 'Ligne jaune' THEN 4 WHEN 'Ligne bleue' THEN 5 END AS INT) AS line_id,
  CASE line WHEN 'Ligne verte' THEN 'Green' WHEN 'Ligne orange' THEN 'Orange'
       WHEN 'Ligne jaune' THEN 'Yellow' WHEN 'Ligne bleue' THEN 'Blue'
       ELSE CASE WHEN starts_with(line, 'Ligne') THEN 'Multi' END END AS line_name,
  line AS line_raw,
  CASE WHEN line IS NULL THEN false
       ELSE line NOT IN ('Ligne verte', 'Ligne orange', 'Ligne jaune', 'Ligne bleue') END AS is_multi_line,
  coalesce(
    nullif(CAST(((e_min - s_min) % 1440 + 1440) % 1440 AS DOUBLE), 0),
    CASE duration_text WHEN '02 min et moins' THEN 1.0 WHEN '03 à 04 min' THEN 3.5
      WHEN '05 à 09 min' THEN 7.0 WHEN '10 à 14 min' THEN 12.0 WHEN '15 à 19 min' THEN 17.0
      WHEN '20 à 24 min' THEN 22.0 WHEN '25 à 29 min' THEN 27.0 WHEN '30 min et plus' THEN 35.0 END,
    CAST(nullif(regexp_extract(duration_text, '(\\d+)', 1), '') AS DOUBLE)
  ) AS duration_min,
  cause_primary, symptom, duration_text
FROM k
"""


def _over_clean(body: str) -> str:
    return f"WITH clean_incidents AS ({CLEAN_INCIDENTS_SQL}) {body}"


DAILY_FACTS_SQL = _over_clean("""
SELECT date, count(*) AS incident_count, coalesce(sum(duration_min), 0.0) AS total_disruption_min
FROM clean_incidents GROUP BY date
""")

LINE_DAILY_FACTS_SQL = _over_clean("""
SELECT date, line_id, any_value(line_name) AS line_name, count(*) AS incident_count,
       coalesce(sum(duration_min), 0.0) AS disruption_min
FROM clean_incidents WHERE line_id IS NOT NULL GROUP BY date, line_id
""")

_TRIMMED = """
daily AS (SELECT date, count(*) AS incident_count,
                 coalesce(sum(duration_min), 0.0) AS total_disruption_min
          FROM clean_incidents GROUP BY date),
trimmed AS (
  SELECT daily.* FROM daily, (SELECT max(date) AS mx FROM daily) m
  WHERE m.mx = last_day(m.mx) OR daily.date < date_trunc('month', m.mx)
)
"""

TRIMMED_DAILY_SQL = _over_clean(f", {_TRIMMED} SELECT * FROM trimmed")

MONTHLY_TOTALS_SQL = _over_clean("""
SELECT strftime(date, '%Y-%m') AS month, count(*) AS incident_count FROM clean_incidents GROUP BY 1
""")

YEARLY_ROLLUP_SQL = _over_clean(f""", {_TRIMMED.split('trimmed AS')[0].rstrip().rstrip(',')}
SELECT CAST(year(date) AS INT) AS year, sum(incident_count) AS total_incidents,
       sum(incident_count) / count(*) AS mean_incidents_per_day, count(*) AS day_count
FROM daily GROUP BY 1
""")

AVAILABLE_YEARS_SQL = _over_clean(
    "SELECT DISTINCT CAST(year(date) AS INT) AS year FROM clean_incidents")

DATASET_SNAPSHOT_SQL = _over_clean("""
SELECT count(*) AS incident_rows,
       coalesce(avg(CAST(is_multi_line AS DOUBLE)), 0.0) AS multi_line_share,
       min(date) AS first_date, max(date) AS last_date
FROM clean_incidents
""")

SEASON_RATIO_SQL = _over_clean(f", {_TRIMMED}" + """
SELECT avg(incident_count) FILTER (WHERE month(date) IN (12, 1, 2)) AS flag_mean,
       avg(incident_count) FILTER (WHERE month(date) IN (6, 7, 8)) AS baseline_mean,
       count(*) FILTER (WHERE month(date) IN (12, 1, 2)) AS flag_days,
       count(*) FILTER (WHERE month(date) IN (6, 7, 8)) AS baseline_days,
       CASE WHEN avg(incident_count) FILTER (WHERE month(date) IN (6, 7, 8)) <> 0 THEN
         avg(incident_count) FILTER (WHERE month(date) IN (12, 1, 2))
         / avg(incident_count) FILTER (WHERE month(date) IN (6, 7, 8)) END AS lift
FROM trimmed
""")

WEEKDAY_RATIO_SQL = _over_clean(f", {_TRIMMED}" + """
SELECT avg(incident_count) FILTER (WHERE isodow(date) <= 5) AS flag_mean,
       avg(incident_count) FILTER (WHERE isodow(date) > 5) AS baseline_mean,
       count(*) FILTER (WHERE isodow(date) <= 5) AS flag_days,
       count(*) FILTER (WHERE isodow(date) > 5) AS baseline_days,
       CASE WHEN avg(incident_count) FILTER (WHERE isodow(date) > 5) <> 0 THEN
         avg(incident_count) FILTER (WHERE isodow(date) <= 5)
         / avg(incident_count) FILTER (WHERE isodow(date) > 5) END AS lift
FROM trimmed
""")

ROLLING_MEAN_DAILY_SQL = _over_clean(f", {_TRIMMED}" + """
SELECT date, incident_count,
  CASE WHEN count(*) OVER w >= 7 THEN avg(incident_count) OVER w END AS rolling_mean
FROM trimmed WINDOW w AS (ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
""")

FORECAST_BACKTEST_SQL = f"""
WITH r AS ({ROLLING_MEAN_DAILY_SQL}), c AS (
  SELECT h, r.rolling_mean - a.incident_count AS off, a.incident_count - w.incident_count AS weekly
  FROM r, range(1, 8) hs(h), r a, r w
  WHERE r.rolling_mean IS NOT NULL AND a.date = r.date + CAST(h AS INT) AND w.date = a.date - 7
)
SELECT CAST(g.h AS INT) AS horizon, count(c.off) AS comparisons, avg(c.off) AS mean_error,
       avg(abs(c.off)) AS mean_abs_error, avg(abs(c.weekly)) AS weekday_abs_error
FROM range(1, 8) g(h) LEFT JOIN c ON c.h = g.h GROUP BY 1
"""

ERA_MEANS_SQL = _over_clean(f", {_TRIMMED.split('trimmed AS')[0].rstrip().rstrip(',')}" + """
, eras(era, first_year, last_year) AS (VALUES ('pre', 2019, 2019), ('low', 2020, 2021), ('recent', 2024, 2024))
SELECT era, first_year, last_year,
       count(d.date) AS day_count, avg(d.incident_count) AS mean_incidents_per_day
FROM eras LEFT JOIN daily d ON year(d.date) BETWEEN first_year AND last_year
GROUP BY era, first_year, last_year
""")

HOURLY_PROFILE_SQL = _over_clean("""
, grid AS (SELECT w AS is_weekday, CAST(h AS INT) AS hour
           FROM (VALUES (true), (false)) a(w), range(24) r(h)),
counts AS (SELECT is_weekday, hour, count(*) AS n FROM clean_incidents
           WHERE hour IS NOT NULL GROUP BY ALL),
filled AS (SELECT g.is_weekday, g.hour, coalesce(c.n, 0) AS incident_count
           FROM grid g LEFT JOIN counts c USING (is_weekday, hour))
SELECT is_weekday, hour, incident_count,
  CASE WHEN sum(incident_count) OVER (PARTITION BY is_weekday) = 0 THEN -1
       ELSE first(hour ORDER BY incident_count DESC, hour) OVER (PARTITION BY is_weekday) END AS peak_hour
FROM filled
""")

REQUEST_DAILY_COUNTS_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_matches(dds_date_creation, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}$')
         THEN CAST(try_strptime(replace(dds_date_creation, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') AS DATE)
         END AS date, nature
  FROM request_log
)
SELECT date,
  count(*) FILTER (WHERE nature IN ('Requete', 'Plainte')) AS complaint_count,
  count(*) AS total_count,
  count(*) FILTER (WHERE nature = 'Information') AS information_count
FROM d WHERE date BETWEEN DATE '2019-01-01' AND current_date
GROUP BY date
"""

EVENT_DAYS_SQL = """
SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date,
       event_name
FROM event_windows WHERE start_date <= end_date
"""

TOP_CAUSES_SQL = _over_clean("""
, scoped AS (
  SELECT 'all' AS scope, cause_primary AS cause FROM clean_incidents
  UNION ALL SELECT 'winter', cause_primary FROM clean_incidents WHERE month(date) IN (12, 1, 2)
  UNION ALL SELECT 'summer', cause_primary FROM clean_incidents WHERE month(date) IN (6, 7, 8)
), counted AS (SELECT scope, cause, count(*) AS incident_count FROM scoped GROUP BY ALL),
ranked AS (
  SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY incident_count DESC, cause ASC NULLS LAST)
         AS INT) AS rank, cause, incident_count,
         incident_count / sum(incident_count) OVER (PARTITION BY scope) AS share
  FROM counted)
SELECT * FROM ranked WHERE rank <= 5
""")

LINE_CONCENTRATION_SQL = _over_clean("""
, per_line AS (
  SELECT line_name, count(*) AS incident_count, coalesce(sum(duration_min), 0.0) AS disruption_min
  FROM clean_incidents WHERE line_id IS NOT NULL GROUP BY line_name)
SELECT line_name, incident_count, disruption_min,
  incident_count / sum(incident_count) OVER () AS incident_share,
  row_number() OVER (ORDER BY incident_count DESC, line_name) = 1 AS is_top_incidents,
  row_number() OVER (ORDER BY disruption_min DESC, line_name) = 1 AS is_top_minutes
FROM per_line
""")

MONTH_OF_YEAR_COUNTS_SQL = _over_clean("""
, months AS (SELECT CAST(m AS INT) AS month FROM range(1, 13) r(m)),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE month(date) IN (6, 7, 8)) AS summer_count
           FROM clean_incidents),
per_month AS (SELECT month(date) AS month, count(*) AS c FROM clean_incidents GROUP BY 1)
SELECT months.month,
  ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][months.month] AS month_label,
  coalesce(per_month.c, 0) AS incident_count, totals.summer_count
FROM months CROSS JOIN totals LEFT JOIN per_month USING (month)
WHERE totals.n > 0
""")

MONTH_OF_YEAR_MEANS_SQL = _over_clean(f", {_TRIMMED}" + """
, m AS (SELECT CAST(month(date) AS INT) AS month, avg(incident_count) AS mean_incidents_per_day
        FROM trimmed GROUP BY 1)
SELECT month, mean_incidents_per_day,
  row_number() OVER (ORDER BY mean_incidents_per_day DESC, month) = 1 AS is_peak,
  row_number() OVER (ORDER BY mean_incidents_per_day ASC, month) = 1 AS is_trough,
  avg(mean_incidents_per_day) OVER () AS mean_of_monthly_means
FROM m
""")

RUSH_HOUR_SHARE_SQL = _over_clean("""
, wk AS (SELECT hour FROM clean_incidents WHERE is_weekday AND hour IS NOT NULL),
per_hour AS (SELECT hour, count(*) AS n FROM wk GROUP BY hour)
SELECT (SELECT count(*) FROM wk) AS weekday_incidents,
  CASE WHEN (SELECT count(*) FROM wk) > 0 THEN
    (SELECT count(*) FROM wk WHERE hour IN (7, 8, 9)) / (SELECT count(*) FROM wk) END AS am_rush_share,
  CASE WHEN (SELECT count(*) FROM wk) > 0 THEN
    (SELECT count(*) FROM wk WHERE hour IN (16, 17, 18)) / (SELECT count(*) FROM wk) END AS pm_rush_share,
  coalesce((SELECT hour FROM per_hour ORDER BY n DESC, hour LIMIT 1), -1) AS peak_hour
""")

DURATION_PROFILE_SQL = _over_clean("""
, seg AS (
  SELECT 'all' AS segment, duration_min FROM clean_incidents WHERE duration_min IS NOT NULL
  UNION ALL SELECT 'winter', duration_min FROM clean_incidents
    WHERE duration_min IS NOT NULL AND month(date) IN (12, 1, 2)
  UNION ALL SELECT 'summer', duration_min FROM clean_incidents
    WHERE duration_min IS NOT NULL AND month(date) IN (6, 7, 8)
  UNION ALL SELECT line_name, duration_min FROM clean_incidents
    WHERE duration_min IS NOT NULL AND line_name IS NOT NULL AND line_name <> 'Multi'),
g AS (SELECT segment, quantile_cont(duration_min, 0.5) AS median_min, avg(duration_min) AS mean_min,
             count(*) AS row_count FROM seg GROUP BY segment)
SELECT segment, median_min, mean_min, row_count,
  segment NOT IN ('all', 'winter', 'summer') AND row_number() OVER (
    ORDER BY (segment NOT IN ('all', 'winter', 'summer')) DESC, median_min DESC, segment) = 1 AS is_longest
FROM g
""")

WELL_COVERED_YEARS_SQL = _over_clean("""
SELECT CAST(year(date) AS INT) AS year, count(*) AS incident_rows
FROM clean_incidents GROUP BY 1 HAVING count(*) >= 300
""")

SURVEY_CHANGE_SQL = """
WITH b AS (
  SELECT min(year) AS first_year, arg_min(experience_pct, year) AS first_value,
         max(year) AS last_year, arg_max(experience_pct, year) AS last_value, count(*) AS n
  FROM rider_survey)
SELECT CAST(first_year AS INT) AS first_year, first_value, CAST(last_year AS INT) AS last_year, last_value,
  CAST(trunc(last_value) - trunc(first_value) AS INT) AS change,
  CASE WHEN trunc(last_value) > trunc(first_value) THEN 'rose'
       WHEN trunc(last_value) < trunc(first_value) THEN 'fell' ELSE 'flat' END AS direction
FROM b WHERE n > 0
"""

_WITH_REQUESTS = f""", {_TRIMMED},
requests AS ({REQUEST_DAILY_COUNTS_SQL}),
joined AS (
  SELECT t.date, t.incident_count, t.total_disruption_min,
    CASE WHEN (SELECT count(*) FROM requests) > 0 THEN coalesce(r.complaint_count, 0) END AS complaint_count,
    CASE WHEN (SELECT count(*) FROM requests) > 0 THEN coalesce(r.total_count, 0) END AS total_311_count,
    CASE WHEN (SELECT count(*) FROM requests) > 0 THEN coalesce(r.information_count, 0) END AS information_count
  FROM trimmed t LEFT JOIN requests r USING (date))
"""

REQUEST_TOTALS_SQL = _over_clean(_WITH_REQUESTS + """
SELECT strftime(date, '%Y-%m') AS month, sum(incident_count) AS incident_total,
  sum(complaint_count) AS complaint_total, count(*) AS days, avg(complaint_count) AS complaint_mean_per_day
FROM joined GROUP BY 1
UNION ALL
SELECT 'all', sum(incident_count), sum(complaint_count), count(*), avg(complaint_count) FROM joined
""")

REQUEST_YEARLY_SUMMARY_SQL = _over_clean(_WITH_REQUESTS + """
SELECT CAST(year(date) AS INT) AS year, avg(complaint_count) AS mean_daily_complaints,
  avg(incident_count) AS mean_daily_incidents,
  CASE WHEN avg(incident_count) <> 0 THEN avg(complaint_count) / avg(incident_count) END
    AS complaint_to_incident_ratio
FROM joined GROUP BY 1
""")

COMPLAINT_INCIDENT_CORRELATION_SQL = _over_clean(_WITH_REQUESTS + """
SELECT count(*) FILTER (WHERE complaint_count IS NOT NULL AND incident_count IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE complaint_count IS NOT NULL AND incident_count IS NOT NULL) >= 30
        AND stddev_samp(complaint_count) > 0 AND stddev_samp(incident_count) > 0
       THEN covar_samp(complaint_count, incident_count)
            / (stddev_samp(complaint_count) * stddev_samp(incident_count)) END AS r
FROM joined
""")

EXTRACT_HOME_GAMES_SQL = """
WITH g AS (
  SELECT page_no, unnest(games) AS g, unnest(range(1, len(games) + 1)) AS pos FROM schedule_pages
), kept AS (
  SELECT page_no, pos,
    CASE WHEN regexp_matches(g.gameDate, '^\\d{4}-\\d{2}-\\d{2}$')
         THEN CAST(try_strptime(g.gameDate, '%Y-%m-%d') AS DATE) END AS date,
    coalesce(g.awayTeam.abbrev, '') AS opponent,
    CASE WHEN g.gameType = 3 THEN 'playoffs' ELSE 'regular' END AS game_type,
    CAST(g.season AS VARCHAR) AS season_id
  FROM g WHERE g.homeTeam.abbrev = 'MTL' AND g.gameType IN (2, 3)
)
SELECT date, arg_min(opponent, (page_no, pos)) AS opponent, arg_min(game_type, (page_no, pos)) AS game_type,
       arg_min(season_id, (page_no, pos)) AS season_id
FROM kept WHERE date IS NOT NULL GROUP BY date
"""

GAME_TYPE_COUNTS_SQL = f"SELECT game_type, count(*) AS game_count FROM ({EXTRACT_HOME_GAMES_SQL}) GROUP BY 1"

_CALENDAR = f"""
games AS ({EXTRACT_HOME_GAMES_SQL}),
bounds AS (SELECT greatest(min(date), DATE '2019-01-01') AS lo, max(date) AS hi FROM clean_incidents),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
          WHERE lo <= hi),
events AS (SELECT date, string_agg(event_name, '; ' ORDER BY event_name) AS event_name
           FROM ({EVENT_DAYS_SQL}) GROUP BY date),
hol AS (SELECT date, min(holiday_name) AS holiday_name FROM holiday_calendar GROUP BY date),
calendar AS (
  SELECT s.date, hol.holiday_name IS NOT NULL AS is_holiday, coalesce(hol.holiday_name, '') AS holiday_name,
    isodow(s.date) >= 6 AS is_weekend, coalesce(events.event_name, '') AS event_name,
    events.event_name IS NOT NULL AS is_major_event,
    CAST((isodow(s.date) >= 6)::INT + 2 * (hol.holiday_name IS NOT NULL)::INT
         + 3 * (events.event_name IS NOT NULL)::INT AS INT) AS activity_index,
    games.game_type IS NOT NULL AS is_home_game, coalesce(games.opponent, '') AS opponent,
    coalesce(games.game_type, '') AS game_type
  FROM spine s LEFT JOIN hol USING (date) LEFT JOIN events USING (date) LEFT JOIN games USING (date))
"""

CALENDAR_DIMENSION_SQL = _over_clean(f", {_CALENDAR} SELECT * FROM calendar")

DAILY_WITH_CALENDAR_SQL = _over_clean(f", {_TRIMMED}, {_CALENDAR}" + """
SELECT d.date, d.incident_count, d.total_disruption_min, c.is_holiday, c.holiday_name, c.is_weekend,
  c.event_name, c.is_major_event, c.activity_index, c.is_home_game, c.opponent, c.game_type
FROM daily d LEFT JOIN calendar c USING (date)
""")

CALENDAR_LOOKUP_SQL = _over_clean(f", {_TRIMMED}, {_CALENDAR}" + """
SELECT d.date, coalesce(c.is_holiday, false) AS is_holiday, coalesce(c.is_weekend, false) AS is_weekend,
  coalesce(c.is_major_event, false) AS is_major_event, coalesce(c.is_home_game, false) AS is_home_game,
  coalesce(c.holiday_name, '') AS holiday_name, coalesce(c.event_name, '') AS event_name,
  coalesce(c.opponent, '') AS opponent
FROM daily d LEFT JOIN calendar c USING (date)
""")

CALENDAR_LIFTS_SQL = _over_clean(f", {_TRIMMED}, {_CALENDAR}" + """
, t AS (SELECT tr.date, tr.incident_count, c.is_holiday, c.is_major_event, c.is_home_game
        FROM trimmed tr LEFT JOIN calendar c USING (date)),
long AS (
  SELECT 'is_holiday' AS flag, coalesce(is_holiday, false) AS f, incident_count FROM t
  UNION ALL SELECT 'is_major_event', coalesce(is_major_event, false), incident_count FROM t
  UNION ALL SELECT 'is_home_game', coalesce(is_home_game, false), incident_count FROM t)
SELECT flag, count(*) FILTER (WHERE f) AS flag_days, count(*) FILTER (WHERE NOT f) AS baseline_days,
  avg(incident_count) FILTER (WHERE f) AS flag_mean, avg(incident_count) FILTER (WHERE NOT f) AS baseline_mean,
  CASE WHEN avg(incident_count) FILTER (WHERE NOT f) <> 0
       THEN avg(incident_count) FILTER (WHERE f) / avg(incident_count) FILTER (WHERE NOT f) END AS lift
FROM long GROUP BY flag
""")

PER_EVENT_LIFT_SQL = _over_clean(f", {_TRIMMED}" + f"""
, ev AS ({EVENT_DAYS_SQL}),
tot AS (SELECT count(*) AS days, sum(incident_count) AS total FROM trimmed),
g AS (SELECT ev.event_name, count(*) AS event_days, sum(t.incident_count) AS ev_total
      FROM trimmed t JOIN ev USING (date) GROUP BY ev.event_name)
SELECT event_name, event_days, ev_total / event_days AS mean_incidents_per_day,
  CASE WHEN tot.days - event_days > 0 THEN (tot.total - ev_total) / (tot.days - event_days) END
    AS baseline_mean_per_day,
  CASE WHEN tot.days - event_days > 0 AND tot.total - ev_total <> 0
       THEN (ev_total / event_days) / ((tot.total - ev_total) / (tot.days - event_days)) END AS lift
FROM g CROSS JOIN tot
""")

ACTIVITY_EFFECT_SQL = _over_clean(f", {_TRIMMED}, {_CALENDAR}" + """
, t AS (SELECT tr.incident_count, c.activity_index FROM trimmed tr LEFT JOIN calendar c USING (date))
SELECT avg(incident_count) FILTER (WHERE activity_index >= 3) AS high_mean,
  avg(incident_count) FILTER (WHERE activity_index = 0) AS quiet_mean,
  CASE WHEN avg(incident_count) FILTER (WHERE activity_index = 0) <> 0 THEN
    avg(incident_count) FILTER (WHERE activity_index >= 3) / avg(incident_count) FILTER (WHERE activity_index = 0)
  END AS ratio,
  CASE WHEN stddev_samp(activity_index) FILTER (WHERE incident_count IS NOT NULL) > 0
        AND stddev_samp(incident_count) FILTER (WHERE activity_index IS NOT NULL) > 0
       THEN covar_samp(activity_index, incident_count)
            / (stddev_samp(activity_index) FILTER (WHERE incident_count IS NOT NULL)
               * stddev_samp(incident_count) FILTER (WHERE activity_index IS NOT NULL)) END AS r
FROM t
""")

REFERENCE_SQL: dict[str, str] = {
    "clean_incidents": CLEAN_INCIDENTS_SQL,
    "daily_facts": DAILY_FACTS_SQL,
    "line_daily_facts": LINE_DAILY_FACTS_SQL,
    "trimmed_daily": TRIMMED_DAILY_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "yearly_rollup": YEARLY_ROLLUP_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "dataset_snapshot": DATASET_SNAPSHOT_SQL,
    "season_ratio": SEASON_RATIO_SQL,
    "weekday_ratio": WEEKDAY_RATIO_SQL,
    "rolling_mean_daily": ROLLING_MEAN_DAILY_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "era_means": ERA_MEANS_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "request_daily_counts": REQUEST_DAILY_COUNTS_SQL,
    "event_days": EVENT_DAYS_SQL,
    "top_causes": TOP_CAUSES_SQL,
    "line_concentration": LINE_CONCENTRATION_SQL,
    "month_of_year_counts": MONTH_OF_YEAR_COUNTS_SQL,
    "month_of_year_means": MONTH_OF_YEAR_MEANS_SQL,
    "rush_hour_share": RUSH_HOUR_SHARE_SQL,
    "duration_profile": DURATION_PROFILE_SQL,
    "well_covered_years": WELL_COVERED_YEARS_SQL,
    "survey_change": SURVEY_CHANGE_SQL,
    "request_totals": REQUEST_TOTALS_SQL,
    "request_yearly_summary": REQUEST_YEARLY_SUMMARY_SQL,
    "complaint_incident_correlation": COMPLAINT_INCIDENT_CORRELATION_SQL,
    "extract_home_games": EXTRACT_HOME_GAMES_SQL,
    "game_type_counts": GAME_TYPE_COUNTS_SQL,
    "calendar_dimension": CALENDAR_DIMENSION_SQL,
    "daily_with_calendar": DAILY_WITH_CALENDAR_SQL,
    "calendar_lookup": CALENDAR_LOOKUP_SQL,
    "calendar_lifts": CALENDAR_LIFTS_SQL,
    "per_event_lift": PER_EVENT_LIFT_SQL,
    "activity_effect": ACTIVITY_EFFECT_SQL,
}
