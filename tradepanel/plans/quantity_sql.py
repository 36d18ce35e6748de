"""Plain SQL statements of what the main quantity jobs return.

Each statement reads the tables by name (balance_rows, commodity_pairs,
area_periods, area_groups) and states one result in the most direct way, with
no attention to cost: an independent description to test the Spark jobs
against on small data (it runs on DuckDB). They share building blocks, so each
constant below is a complete statement built from the ones before it.
"""

# Typed values of the well-formed raw lines, with the line that gave them.
CELLS_SQL = r"""
WITH good AS (
    SELECT * FROM balance_rows
    WHERE regexp_full_match(trim(coalesce(areacode, '')), '[0-9]+')
      AND regexp_full_match(trim(coalesce(comcode, '')), '[0-9]+')
      AND regexp_full_match(trim(coalesce(elecode, '')), '[0-9]+')
), cells AS (
    UNPIVOT (SELECT areacode, comcode, elecode, file_time, file_name, line_no, COLUMNS('^Y[0-9]{4}$') FROM good)
    ON COLUMNS('^Y[0-9]{4}$') INTO NAME year_column VALUE cell
)
SELECT
    CAST(trim(areacode) AS INTEGER) AS areacode,
    CAST(trim(comcode) AS INTEGER) AS comcode,
    CAST(trim(elecode) AS INTEGER) AS elecode,
    CAST(substr(year_column, 2) AS INTEGER) AS year,
    CAST(trim(cell) AS DOUBLE) AS value,
    file_time, file_name, line_no
FROM cells
WHERE regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

# Typed, distinct observations of the well-formed raw lines.
OBSERVATIONS_SQL = f"SELECT DISTINCT areacode, comcode, elecode, year, value FROM ({CELLS_SQL})"

# Observations kept by the study: listed pairs, areas not excluded, inside the
# area's validity period, not after 2016.
CLEANED_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
pairs AS (SELECT DISTINCT CAST(comcode AS INTEGER) AS comcode,
                          CAST(elecode AS INTEGER) AS elecode FROM commodity_pairs)
SELECT o.*
FROM obs o
JOIN pairs p ON p.comcode = o.comcode AND p.elecode = o.elecode
LEFT JOIN area_periods a ON a.areacode = o.areacode
WHERE o.areacode NOT IN (229, 248)
  AND (a.start_year IS NULL OR o.year >= a.start_year)
  AND (a.end_year IS NULL OR o.year <= a.end_year)
  AND o.year <= 2016
"""

# The dense panel of the ten study commodities over the year axis.
CLEAN_PANEL_SQL = f"""
WITH kept AS ({CLEANED_SQL}),
axis AS (SELECT DISTINCT year FROM kept),
series AS (
    SELECT DISTINCT areacode, comcode, elecode FROM kept
    WHERE comcode IN (15, 56, 31, 236, 201, 204, 203, 207, 257, 1213)
)
SELECT s.areacode, s.comcode, s.elecode, x.year, k.value
FROM series s
CROSS JOIN axis x
LEFT JOIN kept k
  ON k.areacode = s.areacode AND k.comcode = s.comcode AND k.elecode = s.elecode
 AND k.year = x.year
"""

# Lagged three-year mean and population deviation; NULL unless all three exist.
BASELINES_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
w AS (
    SELECT *,
        count(value) OVER lagged AS n_prev,
        min(value) OVER lagged AS lo,
        max(value) OVER lagged AS hi,
        avg(value) OVER lagged AS mean3,
        stddev_pop(value) OVER lagged AS sd3
    FROM panel
    WINDOW lagged AS (PARTITION BY areacode, comcode, elecode ORDER BY year
                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT areacode, comcode, elecode, year, value,
    CASE WHEN n_prev = 3 THEN CASE WHEN lo = hi THEN lo ELSE mean3 END END AS roll_mean,
    CASE WHEN n_prev = 3 THEN CASE WHEN lo = hi THEN 0.0 ELSE sd3 END END AS roll_sd
FROM w
"""

# The two headline rules: mean*1.3 and mean+SD*1, strict comparisons.
HEADLINE_FLAGS_SQL = f"""
WITH b AS ({BASELINES_SQL})
SELECT *,
    CAST(value > roll_mean * 1.3 AS INTEGER) AS ratio,
    CAST(value > roll_mean + roll_sd * 1.0 AS INTEGER) AS sd
FROM b
"""

# One row per area and scheme it belongs to.
MEMBERSHIP_SQL = """
WITH cells AS (
    UNPIVOT (SELECT Code, COLUMNS(lambda c: c <> 'Code' AND NOT lower(c) LIKE '%source%')
             FROM area_groups)
    ON COLUMNS(lambda c: c <> 'Code') INTO NAME scheme VALUE cell
)
SELECT CAST(Code AS INTEGER) AS areacode, scheme, trim(cell) AS group_name
FROM cells
WHERE trim(cell) <> ''
"""

# Members or the old or the new study group.
STUDY_AREAS_SQL = """
SELECT CAST(Code AS INTEGER) AS areacode,
       coalesce(bool_or(OldGroupOF103 = 'oldGroup'), false) AS in_old,
       coalesce(bool_or(NewGroupOF92 = 'newGroup'), false) AS in_new
FROM area_groups
WHERE OldGroupOF103 = 'oldGroup' OR NewGroupOF92 = 'newGroup'
GROUP BY Code
"""

# Flagship: per group, surges over judged rows for the 201 rules mean*1 .. mean*3.
GROUP_FREQUENCY_SQL = f"""
WITH b AS ({BASELINES_SQL}),
members AS (
    SELECT DISTINCT areacode, group_name FROM ({MEMBERSHIP_SQL})
    WHERE lower(scheme) IN ('ldc', 'g33', 'sve', 'ram', 'wto', 'newgroupof92', 'oldgroupof103')
),
rules AS (
    SELECT 1 + i * CAST(0.01 AS DOUBLE) AS k, CAST(printf('%.15g', k) AS DOUBLE) AS multiplier,
           'mean*' || printf('%.15g', k) AS rule
    FROM range(0, 201) t(i)
),
flags AS (
    SELECT b.areacode, r.rule, r.multiplier,
           CAST(b.value > b.roll_mean * r.k AS INTEGER) AS surge
    FROM b CROSS JOIN rules r
)
SELECT m.group_name, f.rule, 'mean' AS family, f.multiplier,
       coalesce(sum(f.surge), 0) AS surges, count(f.surge) AS eligible,
       coalesce(sum(f.surge), 0) / count(f.surge) AS frequency
FROM flags f JOIN members m ON m.areacode = f.areacode
GROUP BY m.group_name, f.rule, f.multiplier
HAVING count(f.surge) > 0
"""

# Series with data per area of interest and year from 1992, in long form.
AVAILABILITY_LONG_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
areas AS ({STUDY_AREAS_SQL})
SELECT p.areacode, a.country AS areaname, p.year, count(*) AS n_series
FROM panel p
LEFT JOIN area_periods a ON a.areacode = p.areacode
WHERE p.value IS NOT NULL AND p.year >= 1992
  AND p.areacode IN (SELECT areacode FROM areas)
GROUP BY p.areacode, a.country, p.year
"""

# Series and areas with data per commodity and year from 1992, all areas.
AVAILABILITY_BY_COMMODITY_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL})
SELECT comcode, year, count(*) AS n_series, count(DISTINCT areacode) AS n_areas
FROM panel
WHERE value IS NOT NULL AND year >= 1992
GROUP BY comcode, year
"""


# The 201 ratio rules mean*1 .. mean*3 with their multipliers.
RATIO_RULES_SQL = """
SELECT 1 + i * CAST(0.01 AS DOUBLE) AS k, CAST(printf('%.15g', k) AS DOUBLE) AS multiplier,
       'mean*' || printf('%.15g', k) AS rule
FROM range(0, 201) t(i)
"""

# Every baseline row under every ratio rule: threshold and three-valued flag.
FLAGS_BY_RULE_SQL = f"""
WITH b AS ({BASELINES_SQL}), rules AS ({RATIO_RULES_SQL})
SELECT b.areacode, b.comcode, b.elecode, b.year, r.rule, b.value, b.roll_mean, b.roll_sd,
       b.roll_mean * r.k AS threshold,
       CAST(b.value > b.roll_mean * r.k AS INTEGER) AS surge
FROM b CROSS JOIN rules r
"""

# Five-year periods over the years present from 1992: '1992/96', ...; NULL before.
YEAR_PERIODS_SQL = f"""
WITH years AS (SELECT DISTINCT year FROM ({CLEAN_PANEL_SQL})),
runs AS (
    SELECT year, (row_number() OVER (ORDER BY year) - 1) // 5 AS run
    FROM years WHERE year >= 1992
),
labels AS (SELECT run, min(year) AS first_year, max(year) AS last_year FROM runs GROUP BY run)
SELECT y.year,
       CAST(l.first_year AS VARCHAR) || '/' || right(CAST(l.last_year AS VARCHAR), 2) AS period
FROM years y
LEFT JOIN runs r ON r.year = y.year
LEFT JOIN labels l ON l.run = r.run
"""

# Surges per series, period and rule; NULL flags count 0, the NULL period kept.
COUNTRY_PERIOD_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL}), p AS ({YEAR_PERIODS_SQL})
SELECT f.areacode, f.comcode, f.elecode, p.period, f.rule,
       coalesce(sum(f.surge), 0) AS surges
FROM f JOIN p ON p.year = f.year
GROUP BY f.areacode, f.comcode, f.elecode, p.period, f.rule
"""


def _members_sql(schemes: str) -> str:
    return f"""
    SELECT DISTINCT areacode, group_name FROM ({MEMBERSHIP_SQL})
    WHERE lower(scheme) IN ({schemes})
    """


CURVE_SCHEMES_SQL = "'ldc', 'g33', 'sve', 'ram', 'wto', 'newgroupof92', 'oldgroupof103'"
YEARLY_SCHEMES_SQL = "'ldc', 'g33', 'sve', 'ram', 'income', 'newgroupof92', 'oldgroupof103'"

# Surges per group, pair, period and rule (curve schemes), zero cells kept.
REGIONAL_PERIOD_SQL = f"""
WITH c AS ({COUNTRY_PERIOD_SQL}), m AS ({_members_sql(CURVE_SCHEMES_SQL)})
SELECT m.group_name, c.comcode, c.elecode, c.period, c.rule, sum(c.surges) AS surges
FROM c JOIN m ON m.areacode = c.areacode
GROUP BY m.group_name, c.comcode, c.elecode, c.period, c.rule
"""

# Surges per group, pair, year and rule (yearly schemes, income classes included).
REGIONAL_YEAR_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL}), m AS ({_members_sql(YEARLY_SCHEMES_SQL)})
SELECT m.group_name, f.comcode, f.elecode, f.year, f.rule,
       coalesce(sum(f.surge), 0) AS surges
FROM f JOIN m ON m.areacode = f.areacode
GROUP BY m.group_name, f.comcode, f.elecode, f.year, f.rule
"""

# Surges and judged rows per group, pair, year and rule, where some row is judged.
GROUP_SURGE_TABLE_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL}), m AS ({_members_sql(CURVE_SCHEMES_SQL)})
SELECT m.group_name, f.comcode, f.elecode, f.year, f.rule,
       coalesce(sum(f.surge), 0) AS surges, count(f.surge) AS eligible
FROM f JOIN m ON m.areacode = f.areacode
GROUP BY m.group_name, f.comcode, f.elecode, f.year, f.rule
HAVING count(f.surge) > 0
"""

# Per series, the first mean*1.3 surge year and the judged years before it.
FIRST_SURGE_YEAR_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL}),
firsts AS (
    SELECT areacode, comcode, elecode, min(year) AS first_year
    FROM f WHERE ratio = 1 GROUP BY areacode, comcode, elecode
)
SELECT s.areacode, s.comcode, s.elecode, s.first_year,
       count(f.ratio) FILTER (WHERE f.year < s.first_year) AS judged_before
FROM firsts s
JOIN f ON f.areacode = s.areacode AND f.comcode = s.comcode AND f.elecode = s.elecode
GROUP BY s.areacode, s.comcode, s.elecode, s.first_year
"""

# The 100 series with the most mean*1.3 surges.
TOP_SURGE_SERIES_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL}),
per_series AS (
    SELECT areacode, comcode, elecode, coalesce(sum(ratio), 0) AS surges,
           count(ratio) AS eligible
    FROM f GROUP BY areacode, comcode, elecode
),
ranked AS (
    SELECT row_number() OVER (ORDER BY surges DESC, eligible, areacode, comcode, elecode)
           AS rank, *
    FROM per_series
)
SELECT CAST(rank AS INTEGER) AS rank, areacode, comcode, elecode, surges, eligible
FROM ranked WHERE rank <= 100
"""

# Areas surging together per commodity and year under mean*1.3.
SIMULTANEOUS_SURGES_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL})
SELECT comcode, year,
       count(DISTINCT areacode) FILTER (WHERE ratio = 1) AS surging_areas,
       count(DISTINCT areacode) FILTER (WHERE ratio IS NOT NULL) AS judged_areas
FROM f GROUP BY comcode, year
HAVING count(ratio) > 0
"""

# mean*1.3 frequency per commodity and five-year period, all areas.
COMMODITY_PERIOD_FREQUENCY_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL}), p AS ({YEAR_PERIODS_SQL})
SELECT f.comcode, p.period, coalesce(sum(f.ratio), 0) AS surges, count(f.ratio) AS eligible,
       coalesce(sum(f.ratio), 0) / count(f.ratio) AS frequency
FROM f JOIN p ON p.year = f.year
GROUP BY f.comcode, p.period
HAVING count(f.ratio) > 0
"""

# Cross-tabulation of the two headline rules per commodity.
RULE_AGREEMENT_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL})
SELECT comcode, ratio, sd, count(*) AS rows
FROM f WHERE ratio IS NOT NULL AND sd IS NOT NULL
GROUP BY comcode, ratio, sd
"""

# Judged years and surges per series and ratio rule.
ELIGIBLE_OBSERVATIONS_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL})
SELECT areacode, comcode, elecode, rule, count(surge) AS eligible,
       coalesce(sum(surge), 0) AS surges
FROM f GROUP BY areacode, comcode, elecode, rule
HAVING count(surge) > 0
"""

# value / roll_mean of judged rows with a positive baseline.
CRITICAL_MULTIPLIER_SQL = f"""
WITH b AS ({BASELINES_SQL})
SELECT areacode, comcode, elecode, year, value / roll_mean AS critical
FROM b WHERE value IS NOT NULL AND roll_mean > 0
"""

# Runs of consecutive mean*1.3 surge rows of a series.
SURGE_EPISODES_SQL = f"""
WITH f AS ({HEADLINE_FLAGS_SQL}),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY areacode, comcode, elecode ORDER BY year)
              - row_number() OVER (PARTITION BY areacode, comcode, elecode,
                                   coalesce(ratio, -1) = 1 ORDER BY year) AS run
    FROM f
)
SELECT areacode, comcode, elecode, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS years, max(value) AS peak_value
FROM marked WHERE ratio = 1
GROUP BY areacode, comcode, elecode, run
"""

# Episodes per group, pair and duration (3 = three or more years), with their share.
SURGE_DURATION_SQL = f"""
WITH e AS ({SURGE_EPISODES_SQL}), m AS ({_members_sql(CURVE_SCHEMES_SQL)}),
cells AS (
    SELECT m.group_name, e.comcode, e.elecode, CAST(least(e.years, 3) AS INTEGER) AS duration,
           count(*) AS episodes
    FROM e JOIN m ON m.areacode = e.areacode
    GROUP BY m.group_name, e.comcode, e.elecode, least(e.years, 3)
)
SELECT *, episodes / sum(episodes) OVER (PARTITION BY group_name, comcode, elecode) AS share
FROM cells
"""

# Group curves under mean + k standard deviations, k from 1 to 3 by 0.01.
SD_RULES_FREQUENCY_SQL = f"""
WITH b AS ({BASELINES_SQL}),
members AS ({_members_sql(CURVE_SCHEMES_SQL)}),
rules AS (
    SELECT 1 + i * CAST(0.01 AS DOUBLE) AS k, CAST(printf('%.15g', k) AS DOUBLE) AS multiplier,
           'mean+SD*' || printf('%.15g', k) AS rule
    FROM range(0, 201) t(i)
),
flags AS (
    SELECT b.areacode, r.rule, r.multiplier,
           CAST(b.value > b.roll_mean + b.roll_sd * r.k AS INTEGER) AS surge
    FROM b CROSS JOIN rules r
)
SELECT m.group_name, f.rule, 'mean+SD' AS family, f.multiplier,
       coalesce(sum(f.surge), 0) AS surges, count(f.surge) AS eligible,
       coalesce(sum(f.surge), 0) / count(f.surge) AS frequency
FROM flags f JOIN members m ON m.areacode = f.areacode
GROUP BY m.group_name, f.rule, f.multiplier
HAVING count(f.surge) > 0
"""

# The ratio-rule curve of each single area.
AREA_FREQUENCY_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL})
SELECT areacode, rule, coalesce(sum(surge), 0) AS surges, count(surge) AS eligible,
       coalesce(sum(surge), 0) / count(surge) AS frequency
FROM f GROUP BY areacode, rule
HAVING count(surge) > 0
"""

# First and last observed year, observed and missing years, longest gap per series.
SERIES_COVERAGE_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
bounds AS (
    SELECT areacode, comcode, elecode,
           min(year) FILTER (WHERE value IS NOT NULL) AS first_year,
           max(year) FILTER (WHERE value IS NOT NULL) AS last_year,
           count(value) AS observed
    FROM panel GROUP BY areacode, comcode, elecode
),
inside AS (
    SELECT p.*, b.first_year, b.last_year,
           row_number() OVER (PARTITION BY p.areacode, p.comcode, p.elecode ORDER BY p.year)
           - row_number() OVER (PARTITION BY p.areacode, p.comcode, p.elecode,
                                p.value IS NULL ORDER BY p.year) AS run
    FROM panel p JOIN bounds b USING (areacode, comcode, elecode)
),
gaps AS (
    SELECT areacode, comcode, elecode, run, count(*) AS len
    FROM inside
    WHERE value IS NULL AND year > first_year AND year < last_year
    GROUP BY areacode, comcode, elecode, run
)
SELECT b.areacode, b.comcode, b.elecode, b.first_year, b.last_year, b.observed,
       coalesce(sum(g.len), 0) AS missing_inside,
       CAST(coalesce(max(g.len), 0) AS INTEGER) AS longest_gap
FROM bounds b
LEFT JOIN gaps g ON g.areacode = b.areacode AND g.comcode = b.comcode AND g.elecode = b.elecode
GROUP BY b.areacode, b.comcode, b.elecode, b.first_year, b.last_year, b.observed
"""


def _group_curve_sql(baselines_sql: str, members_sql: str, keys: str = "") -> str:
    """Ratio-rule curve per group (and extra flag columns in ``keys``)."""
    extra = f", {keys}" if keys else ""
    return f"""
    WITH b AS ({baselines_sql}), members AS ({members_sql}), rules AS ({RATIO_RULES_SQL}),
    flags AS (
        SELECT b.*, r.rule, r.multiplier,
               CAST(b.value > b.roll_mean * r.k AS INTEGER) AS surge
        FROM b CROSS JOIN rules r
    )
    SELECT m.group_name{extra}, f.rule, f.multiplier,
           coalesce(sum(f.surge), 0) AS surges, count(f.surge) AS eligible,
           coalesce(sum(f.surge), 0) / count(f.surge) AS frequency
    FROM flags f JOIN members m ON m.areacode = f.areacode
    GROUP BY m.group_name{extra}, f.rule, f.multiplier
    HAVING count(f.surge) > 0
    """


# Flagship curve with income classes as the groups.
INCOME_CLASS_FREQUENCY_SQL = _group_curve_sql(BASELINES_SQL, _members_sql("'income'"))

# Flagship curve with development statuses as the groups.
DEVELOPMENT_FREQUENCY_SQL = _group_curve_sql(BASELINES_SQL, _members_sql("'development'"))

# Flagship curve over every listed commodity/element pair.
ALL_PAIRS_FREQUENCY_SQL = _group_curve_sql(
    BASELINES_SQL.replace(
        "WHERE comcode IN (15, 56, 31, 236, 201, 204, 203, 207, 257, 1213)", ""),
    _members_sql(CURVE_SCHEMES_SQL))

# Group curves per commodity and year, elements summed.
GROUP_YEAR_FREQUENCY_SQL = _group_curve_sql(
    BASELINES_SQL, _members_sql(CURVE_SCHEMES_SQL), "comcode, year")

# Group curves per commodity and five-year period, the NULL period included.
GROUP_PERIOD_FREQUENCY_SQL = _group_curve_sql(
    f"""SELECT b.*, p.period FROM ({BASELINES_SQL}) b
        JOIN ({YEAR_PERIODS_SQL}) p ON p.year = b.year""",
    _members_sql(CURVE_SCHEMES_SQL), "comcode, period")

# Raw lines whose codes are not numbers, with the first failing code column.
MALFORMED_LINES_SQL = """
SELECT file_name, line_no,
       CASE WHEN NOT regexp_full_match(trim(coalesce(areacode, '')), '[0-9]+') THEN 'areacode'
            WHEN NOT regexp_full_match(trim(coalesce(comcode, '')), '[0-9]+') THEN 'comcode'
            ELSE 'elecode' END AS reason
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM balance_rows)
WHERE NOT (regexp_full_match(trim(coalesce(areacode, '')), '[0-9]+')
           AND regexp_full_match(trim(coalesce(comcode, '')), '[0-9]+')
           AND regexp_full_match(trim(coalesce(elecode, '')), '[0-9]+'))
"""

# Series-years of the raw load that carry two or more distinct values.
DUPLICATE_SERIES_YEARS_SQL = f"""
SELECT areacode, comcode, elecode, year, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM ({OBSERVATIONS_SQL})
GROUP BY areacode, comcode, elecode, year
HAVING count(DISTINCT value) >= 2
"""

# Observations dated before their area started or after it ended.
VALIDITY_MASKED_SQL = f"""
SELECT o.*, CASE WHEN a.start_year > o.year THEN 'before_start' ELSE 'after_end' END AS side
FROM ({OBSERVATIONS_SQL}) o
JOIN area_periods a ON a.areacode = o.areacode
WHERE a.start_year > o.year OR a.end_year < o.year
"""

# The rule 'mean*1.2|mean+SD*1': the larger of the two thresholds.
CUSTOM_RULE_SQL = f"""
SELECT areacode, comcode, elecode, year, 'mean*1.2|mean+SD*1' AS rule, threshold,
       CAST(value > threshold AS INTEGER) AS surge
FROM (SELECT *, CASE WHEN roll_mean IS NOT NULL AND roll_sd IS NOT NULL
                     THEN greatest(roll_mean * 1.2, roll_mean + roll_sd * 1.0) END AS threshold
      FROM ({BASELINES_SQL}))
"""

# Per group, the smallest multiplier whose frequency is at most 10 percent.
TARGET_MULTIPLIER_SQL = f"""
WITH c AS ({GROUP_FREQUENCY_SQL}),
hit AS (SELECT group_name, min(multiplier) AS multiplier FROM c
        WHERE frequency <= 0.1 GROUP BY group_name)
SELECT g.group_name, h.multiplier, c.frequency
FROM (SELECT DISTINCT group_name FROM c) g
LEFT JOIN hit h ON h.group_name = g.group_name
LEFT JOIN c ON c.group_name = h.group_name AND c.multiplier = h.multiplier
"""

# Surges per series, year and rule; a NULL flag counts 0.
COUNTRY_YEAR_SQL = f"""
SELECT areacode, comcode, elecode, year, rule, CAST(coalesce(surge, 0) AS BIGINT) AS surges
FROM ({FLAGS_BY_RULE_SQL})
"""

# Long export of value, baseline, deviation, threshold and flag for the areas of interest.
COUNTRY_YEAR_EXPORT_SQL = f"""
WITH f AS ({FLAGS_BY_RULE_SQL})
SELECT areacode, comcode, elecode, year, rule, measure, amount
FROM f, LATERAL (VALUES ('value', f.value), ('roll_mean', f.roll_mean),
                        ('roll_sd', f.roll_sd), ('threshold', f.threshold),
                        ('surge', CAST(f.surge AS DOUBLE))) m(measure, amount)
WHERE areacode IN (SELECT areacode FROM ({STUDY_AREAS_SQL}))
"""

# Each panel row with its area's income class (trimmed, NULL when absent or empty).
PANEL_WITH_INCOME_SQL = f"""
SELECT p.*, nullif(trim(g.Income), '') AS region
FROM ({CLEAN_PANEL_SQL}) p
LEFT JOIN area_groups g ON g.Code = p.areacode
"""

# Areas of the clean panel with their official names.
AREA_DIMENSION_SQL = f"""
SELECT DISTINCT p.areacode, a.country AS areaname
FROM ({CLEAN_PANEL_SQL}) p
LEFT JOIN area_periods a ON a.areacode = p.areacode
"""

# Repeated keys and impossible validity bounds in the lookup tables.
LOOKUP_CHECKS_SQL = """
SELECT 'area_periods' AS table_name, CAST(areacode AS VARCHAR) AS key_text,
       'repeated_key' AS problem
FROM area_periods GROUP BY areacode HAVING count(*) > 1
UNION ALL
SELECT 'area_groups', CAST(Code AS VARCHAR), 'repeated_key'
FROM area_groups GROUP BY Code HAVING count(*) > 1
UNION ALL
SELECT 'commodity_pairs', CAST(comcode AS VARCHAR) || '/' || CAST(elecode AS VARCHAR),
       'repeated_key'
FROM commodity_pairs GROUP BY comcode, elecode HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'area_periods', CAST(areacode AS VARCHAR), 'start_after_end'
FROM area_periods WHERE start_year > end_year
"""

# Group frequency under mean*1.3 with baseline windows of 2, 3, 4 and 5 years.
WINDOW_SENSITIVITY_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
members AS ({_members_sql(CURVE_SCHEMES_SQL)}),
based AS (
""" + "\n    UNION ALL\n".join(f"""
    SELECT {n} AS "window", areacode, value,
           CASE WHEN count(value) OVER w = {n} THEN
                CASE WHEN min(value) OVER w = max(value) OVER w THEN min(value) OVER w
                     ELSE avg(value) OVER w END END AS roll_mean
    FROM panel
    WINDOW w AS (PARTITION BY areacode, comcode, elecode ORDER BY year
                 ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)""" for n in (2, 3, 4, 5)) + """
),
flags AS (SELECT "window", areacode, CAST(value > roll_mean * 1.3 AS INTEGER) AS surge
          FROM based)
SELECT CAST(f."window" AS INTEGER) AS "window", m.group_name,
       coalesce(sum(f.surge), 0) AS surges, count(f.surge) AS eligible,
       coalesce(sum(f.surge), 0) / count(f.surge) AS frequency
FROM flags f JOIN members m ON m.areacode = f.areacode
GROUP BY f."window", m.group_name
HAVING count(f.surge) > 0
"""

# Per source file: lines, malformed lines and value, missing and junk cells.
CELL_QUALITY_SQL = r"""
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
           regexp_full_match(trim(coalesce(areacode, '')), '[0-9]+')
           AND regexp_full_match(trim(coalesce(comcode, '')), '[0-9]+')
           AND regexp_full_match(trim(coalesce(elecode, '')), '[0-9]+') AS good
    FROM balance_rows
),
cells AS (
    UNPIVOT (SELECT file_name, line_no, COLUMNS('^Y[0-9]{4}$') FROM lines WHERE good)
    ON COLUMNS('^Y[0-9]{4}$') INTO NAME year_column VALUE cell
),
kinds AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(trim(cell),
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'value'
                WHEN trim(cell) IN ('', 'NA', 'NaN', '...') THEN 'missing'
                ELSE 'junk' END AS kind
    FROM cells
)
SELECT l.file_name, l.lines, l.malformed_lines,
       coalesce(k.value_cells, 0) AS value_cells, coalesce(k.missing_cells, 0) AS missing_cells,
       coalesce(k.junk_cells, 0) AS junk_cells
FROM (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT good) AS malformed_lines
      FROM lines GROUP BY file_name) l
LEFT JOIN (SELECT file_name,
                  count(*) FILTER (WHERE kind = 'value') AS value_cells,
                  count(*) FILTER (WHERE kind = 'missing') AS missing_cells,
                  count(*) FILTER (WHERE kind = 'junk') AS junk_cells
           FROM kinds GROUP BY file_name) k ON k.file_name = l.file_name
"""

# Codes whose trimmed labels are spelled in two or more ways.
LABEL_CONFLICTS_SQL = """
WITH good AS (
    SELECT * FROM balance_rows
    WHERE regexp_full_match(trim(coalesce(areacode, '')), '[0-9]+')
      AND regexp_full_match(trim(coalesce(comcode, '')), '[0-9]+')
      AND regexp_full_match(trim(coalesce(elecode, '')), '[0-9]+')
),
labels AS (
    SELECT 'areaname' AS label_column, CAST(trim(areacode) AS INTEGER) AS code,
           trim(areaname) AS label FROM good
    UNION ALL SELECT 'comname', CAST(trim(comcode) AS INTEGER), trim(comname) FROM good
    UNION ALL SELECT 'elename', CAST(trim(elecode) AS INTEGER), trim(elename) FROM good
    UNION ALL SELECT 'eleunit', CAST(trim(elecode) AS INTEGER), trim(eleunit) FROM good
)
SELECT label_column, code, count(DISTINCT label) AS n_spellings
FROM labels WHERE label IS NOT NULL
GROUP BY label_column, code
HAVING count(DISTINCT label) >= 2
"""

# Surges of five named rules per group; a row needs a value and a whole baseline.
OWN_RULES_SQL = f"""
WITH b AS (SELECT * FROM ({BASELINES_SQL}) WHERE value IS NOT NULL AND roll_mean IS NOT NULL AND roll_sd IS NOT NULL),
m AS ({_members_sql(CURVE_SCHEMES_SQL)}),
t AS (
    SELECT *, roll_mean * CAST(1.3 AS DOUBLE) AS a, roll_mean + roll_sd AS d,
           roll_mean * CASE WHEN roll_sd < roll_mean * CAST(0.2 AS DOUBLE) THEN CAST(1.1 AS DOUBLE) ELSE CAST(1.5 AS DOUBLE) END AS v
    FROM b
),
f AS (
    SELECT areacode, 'ratio' AS rule, value > a AS surge FROM t
    UNION ALL SELECT areacode, 'deviation', value > d FROM t
    UNION ALL SELECT areacode, 'both', value > a AND value > d FROM t
    UNION ALL SELECT areacode, 'either', value > a OR value > d FROM t
    UNION ALL SELECT areacode, 'by volatility', value > v FROM t
)
SELECT m.group_name, f.rule, count(*) FILTER (f.surge) AS surges, count(*) AS eligible,
       count(*) FILTER (f.surge) / count(*) AS frequency
FROM f JOIN m ON m.areacode = f.areacode GROUP BY m.group_name, f.rule
"""

# Periods in which a series-year held a value, by the arrival of the files that gave it.
OBSERVATION_HISTORY_SQL = f"""
WITH given AS (
    SELECT DISTINCT areacode, comcode, elecode, year, file_time, file_name, line_no, value FROM ({CELLS_SQL})
),
last_of_time AS (
    SELECT * FROM given QUALIFY row_number() OVER (
        PARTITION BY areacode, comcode, elecode, year, file_time ORDER BY file_name DESC, line_no DESC) = 1
),
changes AS (
    SELECT * FROM last_of_time QUALIFY lag(value) OVER (
        PARTITION BY areacode, comcode, elecode, year ORDER BY file_time) IS DISTINCT FROM value
)
SELECT areacode, comcode, elecode, year, value, file_time AS valid_from,
       lead(file_time) OVER (PARTITION BY areacode, comcode, elecode, year ORDER BY file_time) AS valid_to
FROM changes
"""
