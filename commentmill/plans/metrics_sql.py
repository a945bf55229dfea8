"""DuckDB reference SQL for the metric queries. Each sample is expanded to every tick whose lookback includes it."""

ON_TIME = "epoch_us(received_at) - epoch_us(ts) <= 120000000"
# Alert name -> (summary, description template). Templates are formatted with the instance and value.
_ALERT_ANNOTATIONS = {
    "NodeOutOfMemory": ("Node out of memory", "Node memory has reached {1}%"),
    "HighCPULoad": (
        "High CPU usage",
        "CPU usage on {0} has exceeded 50% (current: {1}%)",
    ),
    "DiskSpaceLow": (
        "Low disk space",
        "Disk space on {0} has dropped below 10% (available: {1}%)",
    ),
}


def _signals_sql(condition: str = "true") -> str:
    """Build the CTEs that derive active alerts from the samples matching ``condition``."""
    return f"""
usable AS (
    SELECT metric, instance, coalesce(cpu, '') AS cpu, coalesce(cpu_mode, '') AS cpu_mode,
           coalesce(mountpoint, '') AS mountpoint, coalesce(fstype, '') AS fstype,
           make_timestamp(epoch_us(ts)) AS ts, reading
    FROM metric_samples WHERE isfinite(reading) AND {condition}),
samples AS (SELECT * EXCLUDE (reading), epoch_us(ts) AS us, max(reading) AS reading FROM usable GROUP BY ALL),
reach AS (
    SELECT *, make_timestamp(tick_us) AS tick
    FROM (SELECT *, unnest(range(us - us % 15000000, us + 300000001, 15000000)) AS tick_us FROM samples)
    WHERE tick_us >= us),
aligned AS (
    SELECT metric, instance, cpu, cpu_mode, mountpoint, fstype, tick, max(ts) AS sample_ts,
           arg_max(reading, us) AS reading
    FROM reach GROUP BY ALL),
ratios AS (
    SELECT resource, instance, mountpoint, fstype, tick, part.reading / nullif(whole.reading, 0) * 100 AS free_pct
    FROM aligned part JOIN aligned whole USING (instance, cpu, cpu_mode, mountpoint, fstype, tick)
    JOIN (VALUES ('memory', 'node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes'),
                 ('disk', 'node_filesystem_avail_bytes', 'node_filesystem_size_bytes')) pairs(resource, free, total)
      ON part.metric = free AND whole.metric = total),
windows AS (
    SELECT instance, cpu, cpu_mode, tick, count(*) AS n, list(reading ORDER BY us) AS r,
           (max(us) - min(us)) / 1e6 AS span, (min(us - tick_us) + 120000000) / 1e6 AS gap,
           min(tick_us - us) / 1e6 AS tail
    FROM reach WHERE metric = 'node_cpu_seconds_total' AND us >= tick_us - 120000000 GROUP BY ALL HAVING n >= 2),
rates AS (
    SELECT *, r[-1] - r[1] + list_sum([if(r[i + 1] < r[i], r[i], 0) FOR i IN range(1, n)]) AS increase,
           span / (n - 1) AS step, if(increase > 0 AND r[1] >= 0, least(gap, span * r[1] / increase), gap) AS head,
           increase * (span + if(head < 1.1 * step, head, step / 2) + if(tail < 1.1 * step, tail, step / 2))
           / span / 120 AS rate
    FROM windows),
busy AS (
    SELECT instance, tick, count(*) AS cpu_count, 100 - 100 * avg(rate) AS busy_pct
    FROM rates WHERE cpu_mode = 'idle' GROUP BY ALL),
breaches(alert, hold, instance, mountpoint, fstype, tick, pct) AS (
    SELECT 'NodeOutOfMemory', 60, * EXCLUDE (resource) FROM ratios WHERE resource = 'memory' AND free_pct < 5
    UNION ALL
    SELECT 'HighCPULoad', 120, instance, '', '', tick, busy_pct FROM busy WHERE busy_pct > 50
    UNION ALL
    SELECT 'DiskSpaceLow', 120, * EXCLUDE (resource) FROM ratios
    WHERE resource = 'disk' AND free_pct < 10 AND fstype NOT IN ('tmpfs', 'overlay')),
alerts AS (
    SELECT alert, instance, mountpoint, fstype, tick, pct,
           min(tick) OVER (PARTITION BY alert, instance, mountpoint, fstype, island) AS active_since,
           if(epoch(tick) - epoch(active_since) >= hold, 'firing', 'pending') AS alert_state
    FROM (SELECT *, epoch(tick) / 15 - row_number() OVER (
                    PARTITION BY alert, instance, mountpoint, fstype ORDER BY tick) AS island
          FROM breaches))
"""


def _humanize_sql(value_expr: str) -> str:
    exponent = f"if({value_expr} = 0, 0, least(8, greatest(-8, floor(log10(nullif(abs({value_expr}), 0)) / 3))))::INT"
    return f"printf('%.4g', {value_expr} / pow(1000, {exponent}) + 0.0::DOUBLE) || trim('yzafpnum kMGTPEZY'[{exponent} + 9])"


def _annotations_sql(name: str, columns: str, relation: str) -> str:
    summary, description = _ALERT_ANNOTATIONS[name]
    return f"""
        SELECT {columns}, 'warning' AS severity, '{summary}' AS summary,
               format('{description}', instance, {_humanize_sql("pct")}) AS description
        FROM {relation} WHERE alert = '{name}'"""


def _alert_sql(name: str, labels: str) -> str:
    return f"WITH {SIGNALS_CTE}" + _annotations_sql(
        name, f"{labels}, tick, pct, active_since, alert_state, alert", "alerts"
    )


SIGNALS_CTE = _signals_sql()

SELECT_SERIES = f"""
WITH {SIGNALS_CTE}
SELECT 'idle_cpu' AS selector, * FROM usable WHERE metric = 'node_cpu_seconds_total' AND cpu_mode = 'idle'
UNION ALL
SELECT 'real_disks', * FROM usable WHERE metric = 'node_filesystem_avail_bytes' AND fstype NOT IN ('tmpfs', 'overlay')
"""

SAMPLE_ASOF = f"WITH {SIGNALS_CTE} SELECT * FROM aligned"
SERIES_RATIO = f"WITH {SIGNALS_CTE} SELECT * FROM ratios"
COUNTER_RATE = f"WITH {SIGNALS_CTE} SELECT instance, cpu, cpu_mode, tick, n AS sample_count, rate FROM rates"
CPU_BUSY_BY_INSTANCE = f"WITH {SIGNALS_CTE} SELECT * FROM busy"

LATEST_READINGS_HUMANIZED = f"""
WITH {SIGNALS_CTE}
SELECT * EXCLUDE (us), {_humanize_sql("reading")} AS shown FROM samples
QUALIFY row_number() OVER (PARTITION BY metric, instance, cpu, cpu_mode, mountpoint, fstype ORDER BY ts DESC) = 1
"""

ALERT_LOW_MEMORY = _alert_sql("NodeOutOfMemory", "instance")
ALERT_HIGH_CPU = _alert_sql("HighCPULoad", "instance")
ALERT_LOW_DISK = _alert_sql("DiskSpaceLow", "instance, mountpoint, fstype")

ALERT_EPISODES = f"""
WITH {SIGNALS_CTE}
SELECT alert, instance, mountpoint, fstype, active_since, count(*) AS ticks,
       min(tick) FILTER (alert_state = 'firing') AS fired_at, max(tick) + INTERVAL 15 SECOND AS ended_at,
       if(alert = 'HighCPULoad', max(pct), min(pct)) AS worst_pct
FROM alerts GROUP BY alert, instance, mountpoint, fstype, active_since
"""

ALERT_NOTIFICATIONS = f"""
WITH {SIGNALS_CTE},
firing AS (
    SELECT alert, instance, mountpoint, fstype, active_since, alert_state AS status, tick AS due_at, pct
    FROM alerts WHERE alert_state = 'firing'),
next_ticks AS (SELECT * REPLACE ('resolved' AS status, due_at + INTERVAL 15 SECOND AS due_at) FROM firing),
messages AS (
    FROM firing ANTI JOIN next_ticks USING (alert, instance, mountpoint, fstype, due_at)
    UNION ALL
    FROM next_ticks ANTI JOIN firing USING (alert, instance, mountpoint, fstype, due_at))
{" UNION ALL ".join(_annotations_sql(name, "*", "messages") for name in _ALERT_ANNOTATIONS)}
"""

STREAM_ALERT_RULES = f"WITH {_signals_sql(ON_TIME)} SELECT * FROM alerts"

STREAM_FREE_SPACE_WINDOWS = f"""
WITH {_signals_sql(ON_TIME)}
SELECT metric, instance, mountpoint, fstype, date_trunc('minute', make_timestamp(us)) AS window_start,
       count(*) AS sample_count, min(reading) AS min_bytes, max(reading) AS max_bytes, avg(reading) AS mean_bytes,
       arg_max(reading, us) AS last_bytes
FROM samples WHERE metric IN ('node_memory_MemAvailable_bytes', 'node_filesystem_avail_bytes') GROUP BY ALL
"""
