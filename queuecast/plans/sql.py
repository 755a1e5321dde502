"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant is a complete query over the input tables registered as views under
their names. Tests run them in DuckDB and compare with the Spark jobs of the same
name; they are written independently of the Spark code, straight from the rules.
"""

# Surrounding white space removed, as in the Spark parsing expressions.
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _number(x: str) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


_FEEDS = """
feeds AS (
    SELECT CAST(call_date AS VARCHAR) AS call_date, CAST(channel AS VARCHAR) AS channel,
           CAST(country AS VARCHAR) AS country, CAST(contacts AS VARCHAR) AS contacts
    FROM voice_feed
    UNION ALL
    SELECT CAST(call_date AS VARCHAR), CAST(channel AS VARCHAR), CAST(country AS VARCHAR), CAST(contacts AS VARCHAR)
    FROM digital_feed
)"""

_CH = f"upper({_strip('channel')})"
_CTRY = _strip("country")
_SEGMENT = f"""(CASE
    WHEN {_CTRY} IS NULL OR {_CTRY} = '' OR upper({_CTRY}) = 'ALL' THEN NULL
    WHEN {_CH} IS NULL OR {_CH} NOT IN ('VOICE', 'CHAT', 'EMAIL') THEN NULL
    ELSE upper(split_part({_CTRY}, '-', 1)) || '-'
         || CASE {_CH} WHEN 'VOICE' THEN 'PH' WHEN 'CHAT' THEN 'CH' ELSE 'EM' END || '-'
         || CASE WHEN strpos({_CTRY}, '-') > 0 THEN upper(substr({_CTRY}, strpos({_CTRY}, '-') + 1)) ELSE 'EN' END
END)"""

SEGMENT_CODES = f"""
WITH {_FEEDS}
SELECT channel, country, {_SEGMENT} AS segment, count(*) AS rows
FROM feeds
GROUP BY channel, country
"""

CONTACT_COUNT_VALUES = f"""
WITH {_FEEDS}
SELECT contacts, coalesce({_number('contacts')}, 0.0) AS count, count(*) AS rows
FROM feeds
GROUP BY contacts
"""

_VOLUME = f"""
volume AS (
    SELECT segment, date, sum(cnt) AS volume, count(*) AS rows
    FROM (
        SELECT {_SEGMENT} AS segment, CAST(substr(call_date, 1, 10) AS DATE) AS date,
               coalesce({_number('contacts')}, 0.0) AS cnt
        FROM feeds
    )
    WHERE segment IS NOT NULL
    GROUP BY segment, date
)"""

DAILY_VOLUME = f"""
WITH {_FEEDS}, {_VOLUME}
SELECT segment, date, volume, rows FROM volume
"""

_PANEL = f"""
{_FEEDS}, {_VOLUME},
latest AS (
    SELECT segment, date, arg_max(contacts, entry_id) AS contacts
    FROM (
        SELECT upper({_strip('segment')}) AS segment, entry_date AS date,
               coalesce(contacts, 0.0) AS contacts, entry_id
        FROM actual_entries
    )
    WHERE segment <> 'TOTAL'
    GROUP BY segment, date
),
observed AS (
    SELECT coalesce(l.segment, v.segment) AS segment, coalesce(l.date, v.date) AS date,
           coalesce(l.contacts, v.volume) AS value
    FROM volume v FULL OUTER JOIN latest l ON v.segment = l.segment AND v.date = l.date
),
observed_days AS (SELECT DISTINCT date FROM observed),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM observed),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
grid AS (
    SELECT s.segment, c.date,
           coalesce(o.value, CASE WHEN d.date IS NOT NULL THEN 0.0 END) AS value
    FROM (SELECT DISTINCT segment FROM observed) s
    CROSS JOIN calendar c
    LEFT JOIN observed o ON o.segment = s.segment AND o.date = c.date
    LEFT JOIN observed_days d ON d.date = c.date
),
panel AS (
    SELECT segment, date, value FROM grid
    UNION ALL
    SELECT 'total', date, sum(value) FROM grid GROUP BY date
)"""

DAILY_PANEL = f"""
WITH {_PANEL}
SELECT segment, date, value FROM panel
"""

SEGMENT_RANKS = f"""
WITH {_PANEL},
volumes AS (SELECT segment, coalesce(sum(value), 0.0) AS volume FROM panel GROUP BY segment)
SELECT segment, volume,
       CAST(row_number() OVER (ORDER BY segment = 'total' DESC, volume DESC, segment) AS INTEGER) AS rank
FROM volumes
"""


def _event_day(x: str) -> str:
    t = _strip(x)
    return f"""(CASE
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?') THEN TRY_CAST(substr({t}, 1, 10) AS DATE)
        WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE)
    END)"""


_INTERVALS = f"""
intervals AS (
    SELECT * FROM (
        SELECT CAST(event_id AS BIGINT) AS event_id, name,
               {_event_day('start_day')} AS "start", {_event_day('end_day')} AS "end",
               coalesce({_number('CAST(impact_pct AS VARCHAR)')}, 0.0) AS impact_pct
        FROM event_calendar
    )
    WHERE "start" IS NOT NULL AND "end" IS NOT NULL
)"""

EVENT_INTERVALS = f"""
WITH {_INTERVALS}
SELECT event_id, name, "start", "end", impact_pct FROM intervals
"""

EVENT_FACTORS = f"""
WITH {_PANEL}, {_INTERVALS},
horizon AS (
    SELECT CAST(h.hi + INTERVAL (i) DAY AS DATE) AS date
    FROM (SELECT max(date) AS hi FROM panel) h, range(1, 91) t(i)
)
SELECT d.date, coalesce(product(1 + e.impact_pct / 100.0), 1.0) AS factor, count(e.event_id) AS events
FROM horizon d LEFT JOIN intervals e ON e."start" <= d.date AND d.date <= e."end"
GROUP BY d.date
"""

CLEANING_WINDOW_FLAGS = f"""
WITH {_PANEL}
SELECT c.date, count(w.window_start) > 0 AS in_window, count(w.window_start) AS windows,
       month(c.date) = 4 AS promo_month
FROM calendar c LEFT JOIN cleaning_windows w ON w.window_start <= c.date AND c.date <= w.window_end
GROUP BY c.date
"""

INPUT_STATUS = f"""
WITH {_PANEL}, {_INTERVALS}
SELECT (SELECT count(*) FROM actual_entries) AS actuals_rows,
       (SELECT count(*) FROM order_log) AS orders_rows,
       (SELECT count(*) FROM event_calendar) AS event_rows,
       (SELECT count(*) FROM intervals WHERE "end" >= (SELECT max(date) FROM panel)) AS upcoming_events
"""

DAILY_DRIVER = f"""
WITH {_PANEL},
order_days AS (SELECT CAST(order_date AS DATE) AS date, coalesce(sum(orders), 0.0) AS orders FROM order_log GROUP BY 1),
bounds AS (
    SELECT least((SELECT min(date) FROM order_days), (SELECT min(date) FROM panel)) AS lo,
           greatest((SELECT max(date) FROM order_days), (SELECT max(date) FROM panel)) AS hi
),
days AS (
    SELECT c.date, o.orders, o.date IS NULL AS filled
    FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds) c
    LEFT JOIN order_days o ON o.date = c.date
),
around AS (
    SELECT date, orders, filled,
           last_value(CASE WHEN NOT filled THEN date END IGNORE NULLS)
               OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
           last_value(orders IGNORE NULLS)
               OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
           first_value(CASE WHEN NOT filled THEN date END IGNORE NULLS)
               OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
           first_value(orders IGNORE NULLS)
               OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
    FROM days
)
SELECT date,
       CASE WHEN NOT filled THEN orders
            WHEN pd IS NULL THEN nv
            WHEN nd IS NULL THEN pv
            ELSE pv + (nv - pv) * (date - pd) / (nd - pd) END AS orders,
       filled
FROM around
WHERE EXISTS (SELECT 1 FROM order_days)
"""

MELTED_ACTUALS = f"""
WITH {_PANEL},
known AS (SELECT DISTINCT upper(segment) AS code FROM panel UNION SELECT 'TOTAL'),
cells AS (
    UNPIVOT (SELECT * FROM wide_actuals) ON COLUMNS(* EXCLUDE (date)) INTO NAME header VALUE cell
),
coded AS (
    SELECT date, upper(replace({_strip('header')}, '_', '-')) AS code, cell FROM cells
),
segment_columns AS (
    SELECT DISTINCT header FROM (SELECT header, upper(replace({_strip('header')}, '_', '-')) AS code FROM cells)
    WHERE code IN (SELECT code FROM known)
)
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, code AS segment, {_number('cell')} AS contacts
FROM coded
WHERE code IN (SELECT code FROM known)
  AND {_number('cell')} IS NOT NULL
  AND (SELECT count(*) FROM segment_columns) >= 2
"""

DELETED_EVENTS = """
WITH names(name) AS (VALUES ('Price Update Notice'), ('Summer Promo'), ('No Such Event'))
SELECT n.name, count(e.event_id) AS removed
FROM names n LEFT JOIN event_calendar e ON e.name = n.name
GROUP BY n.name
"""

APPENDED_ORDERS = """
SELECT CAST(order_date AS DATE) AS order_date, CAST(orders AS DOUBLE) AS orders FROM order_log
UNION ALL
SELECT CAST(entry_date AS DATE), CAST(orders AS DOUBLE) FROM actual_entries WHERE orders IS NOT NULL
"""
