"""The medal jobs stated in DuckDB SQL over the raw ``medal_file`` table.

Each constant is a complete statement that answers the job of the same name
from the raw lines. The tests run it on DuckDB and compare the result with
the Spark job. ``MEDAL_ROWS`` parses the lines exactly as the Spark reader does.
"""

from __future__ import annotations

MEDAL_ROWS = r"""
WITH split AS (
  SELECT line_no,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '(?s)"(.*)"')
                          THEN replace(regexp_extract(x, '(?s)^"(.*)"$', 1), '""', '"') ELSE x END) AS f
  FROM medal_file
),
medals AS (
  SELECT line_no,
         nullif(f[1], '') AS athlete,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[2], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
         nullif(f[3], '') AS country,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[4], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
         nullif(f[5], '') AS closing_date,
         nullif(f[6], '') AS sport,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[7], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS gold,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[8], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS silver,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[9], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS bronze,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[10], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS total
  FROM split
  WHERE len(f) >= 10
)
"""

INGEST_MEDALS_SQL = MEDAL_ROWS + "SELECT * FROM medals"

MEDAL_QUARANTINE_SQL = MEDAL_ROWS + "SELECT line_no, 'too few fields' AS reason FROM split WHERE len(f) < 10"

ENTRIES_PER_YEAR_SQL = MEDAL_ROWS + "SELECT year, count(*) AS n FROM medals GROUP BY year"

ATHLETES_PER_YEAR_SQL = MEDAL_ROWS + "SELECT year, count(DISTINCT athlete) AS n FROM medals GROUP BY year"

MEDAL_TABLE_SQL = MEDAL_ROWS + """
SELECT country, year, CAST(sum(total) AS BIGINT) AS medals FROM medals GROUP BY country, year
ORDER BY year ASC NULLS LAST, medals DESC NULLS LAST, country ASC NULLS LAST"""

MEDAL_TABLE_ASCENDING_SQL = MEDAL_ROWS + """
SELECT country, year, CAST(sum(total) AS BIGINT) AS medals FROM medals GROUP BY country, year
ORDER BY medals ASC NULLS LAST, year ASC NULLS LAST, country ASC NULLS LAST"""

ATHLETE_MEDAL_TOTALS_SQL = MEDAL_ROWS + """
SELECT athlete, CAST(sum(total) AS BIGINT) AS medals FROM medals GROUP BY athlete
ORDER BY medals DESC NULLS LAST, athlete ASC NULLS LAST"""

TOP_GOLD_ATHLETES_SQL = MEDAL_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY gold DESC, athlete) AS INTEGER) AS rank, athlete, gold
FROM (SELECT athlete, CAST(coalesce(sum(gold), 0) AS BIGINT) AS gold FROM medals
      WHERE athlete IS NOT NULL GROUP BY athlete)
QUALIFY rank <= 10 ORDER BY rank"""

YOUNG_GOLD_COUNT_SQL = MEDAL_ROWS + "SELECT count(*) AS n FROM medals WHERE age < 20 AND gold > 0"

YOUNG_GOLD_ATHLETE_COUNT_SQL = MEDAL_ROWS + "SELECT count(DISTINCT athlete) AS n FROM medals WHERE age < 20 AND gold > 0"

GOLD_AT_MINIMUM_AGE_SQL = MEDAL_ROWS + """
SELECT line_no, athlete, age, country, year, sport, gold, silver, bronze, total FROM medals
WHERE age = (SELECT min(age) FROM medals WHERE age > 0) AND gold > 0"""

YOUNGEST_GOLD_PER_SPORT_YEAR_SQL = MEDAL_ROWS + """,
gold_rows AS (SELECT * FROM medals WHERE gold > 0 AND age > 0 AND sport IS NOT NULL AND year IS NOT NULL)
SELECT line_no, sport, year, athlete, age, country, gold FROM gold_rows g
WHERE age = (SELECT min(age) FROM gold_rows g2 WHERE g2.sport = g.sport AND g2.year = g.year)"""

ENTRIES_BY_COUNTRY_YEAR_SPORT_SQL = MEDAL_ROWS + """
SELECT country, year, sport, count(*) AS n FROM medals GROUP BY country, year, sport
ORDER BY year ASC NULLS LAST, n DESC, country ASC NULLS LAST, sport ASC NULLS LAST"""

MEDALLISTS_BY_COUNTRY_YEAR_SPORT_SQL = MEDAL_ROWS + """
SELECT country, year, sport, count(DISTINCT athlete) AS n FROM medals WHERE total > 0 GROUP BY country, year, sport"""

ENTRIES_PER_SPORT_SQL = MEDAL_ROWS + """
SELECT sport, count(*) AS n FROM medals GROUP BY sport ORDER BY n DESC, sport ASC NULLS LAST"""

MEDALLISTS_PER_SPORT_SQL = MEDAL_ROWS + """
SELECT sport, count(DISTINCT athlete) AS n FROM medals WHERE total > 0 GROUP BY sport
ORDER BY n DESC, sport ASC NULLS LAST"""

COUNTRY_RANKING_SQL = MEDAL_ROWS + """
SELECT country, CAST(sum(total) AS BIGINT) AS medals FROM medals WHERE sport = 'Wrestling' AND year = 2012
GROUP BY country ORDER BY medals DESC NULLS LAST, country ASC NULLS LAST"""

LEADING_COUNTRY_SQL = MEDAL_ROWS + """,
ranking AS (SELECT country, CAST(sum(total) AS BIGINT) AS medals FROM medals
            WHERE sport = 'Wrestling' AND year = 2012 GROUP BY country)
SELECT country, medals FROM ranking WHERE medals = (SELECT max(medals) FROM ranking)"""

ATHLETE_CAREER_TOTALS_SQL = MEDAL_ROWS + """
SELECT athlete, count(DISTINCT year) AS games,
       CAST(coalesce(sum(gold), 0) AS BIGINT) AS gold, CAST(coalesce(sum(silver), 0) AS BIGINT) AS silver,
       CAST(coalesce(sum(bronze), 0) AS BIGINT) AS bronze, CAST(coalesce(sum(total), 0) AS BIGINT) AS total
FROM medals WHERE athlete IS NOT NULL GROUP BY athlete"""

COUNTRY_RANKING_ALL_EVENTS_SQL = MEDAL_ROWS + """,
totals AS (SELECT sport, year, country, CAST(coalesce(sum(total), 0) AS BIGINT) AS medals FROM medals
           WHERE sport IS NOT NULL AND year IS NOT NULL AND country IS NOT NULL GROUP BY sport, year, country)
SELECT sport, year, country, medals,
       CAST(rank() OVER (PARTITION BY sport, year ORDER BY medals DESC) AS INTEGER) AS rank
FROM totals"""

ATHLETE_IDENTITIES_SQL = MEDAL_ROWS + """
, named AS (SELECT line_no, trim(athlete, ' ') AS athlete, trim(country, ' ') AS country, year - age AS born FROM medals),
years AS (SELECT DISTINCT athlete, country, born FROM named WHERE athlete IS NOT NULL AND country IS NOT NULL AND born IS NOT NULL),
starts AS (SELECT *, born - lag(born) OVER (PARTITION BY athlete, country ORDER BY born) <= 1 AS joined FROM years)
SELECT line_no, athlete, country,
       (SELECT max(s.born) FROM starts s
        WHERE s.athlete = n.athlete AND s.country = n.country AND s.born <= n.born AND s.joined IS NOT TRUE) AS born
FROM named n
"""

MEDAL_SQL = {
    "athlete_identities": ATHLETE_IDENTITIES_SQL,
    "ingest_medals": INGEST_MEDALS_SQL,
    "medal_quarantine": MEDAL_QUARANTINE_SQL,
    "entries_per_year": ENTRIES_PER_YEAR_SQL,
    "athletes_per_year": ATHLETES_PER_YEAR_SQL,
    "medal_table": MEDAL_TABLE_SQL,
    "medal_table_ascending": MEDAL_TABLE_ASCENDING_SQL,
    "athlete_medal_totals": ATHLETE_MEDAL_TOTALS_SQL,
    "top_gold_athletes": TOP_GOLD_ATHLETES_SQL,
    "young_gold_count": YOUNG_GOLD_COUNT_SQL,
    "young_gold_athlete_count": YOUNG_GOLD_ATHLETE_COUNT_SQL,
    "gold_at_minimum_age": GOLD_AT_MINIMUM_AGE_SQL,
    "youngest_gold_per_sport_year": YOUNGEST_GOLD_PER_SPORT_YEAR_SQL,
    "entries_by_country_year_sport": ENTRIES_BY_COUNTRY_YEAR_SPORT_SQL,
    "medallists_by_country_year_sport": MEDALLISTS_BY_COUNTRY_YEAR_SPORT_SQL,
    "entries_per_sport": ENTRIES_PER_SPORT_SQL,
    "medallists_per_sport": MEDALLISTS_PER_SPORT_SQL,
    "country_ranking": COUNTRY_RANKING_SQL,
    "leading_country": LEADING_COUNTRY_SQL,
    "athlete_career_totals": ATHLETE_CAREER_TOTALS_SQL,
    "country_ranking_all_events": COUNTRY_RANKING_ALL_EVENTS_SQL,
}
