"""The passenger jobs stated in DuckDB SQL over the raw ``passenger_file`` table.

Each constant is a complete statement that answers the job of the same name
from the raw lines. The tests run it on DuckDB and compare the result with
the Spark job. ``PASSENGER_ROWS`` parses the lines exactly as the Spark reader does.
"""

from __future__ import annotations

PASSENGER_ROWS = r"""
WITH split AS (
  SELECT line_no,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '(?s)"(.*)"')
                          THEN replace(regexp_extract(x, '(?s)^"(.*)"$', 1), '""', '"') ELSE x END) AS f
  FROM passenger_file
),
checked AS (
  SELECT line_no, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS passenger_id
  FROM split
),
passengers AS (
  SELECT line_no, passenger_id,
         CASE WHEN f[2] IN ('', 'NA') THEN NULL ELSE f[2] END AS pclass,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(f[3], '^([+-]?[0-9]+)', 1) AS INTEGER) END AS survived,
         CASE WHEN f[4] IN ('', 'NA') THEN NULL ELSE f[4] END AS name,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS age,
         CASE WHEN f[6] IN ('', 'NA') THEN NULL ELSE f[6] END AS embarked,
         CASE WHEN f[7] IN ('', 'NA') THEN NULL ELSE f[7] END AS home_dest,
         CASE WHEN f[8] IN ('', 'NA') THEN NULL ELSE f[8] END AS room,
         CASE WHEN f[9] IN ('', 'NA') THEN NULL ELSE f[9] END AS ticket,
         CASE WHEN f[10] IN ('', 'NA') THEN NULL ELSE f[10] END AS boat,
         CASE WHEN f[11] IN ('', 'NA') THEN NULL ELSE f[11] END AS sex
  FROM checked
  WHERE len(f) >= 11 AND passenger_id IS NOT NULL
)
"""

INGEST_PASSENGERS_SQL = PASSENGER_ROWS + "SELECT * FROM passengers"

PASSENGER_QUARANTINE_SQL = PASSENGER_ROWS + """
SELECT line_no, CASE WHEN len(f) < 11 THEN 'too few fields' ELSE 'passenger id is not an integer' END AS reason
FROM checked WHERE len(f) < 11 OR passenger_id IS NULL"""

AVG_AGE_BY_SURVIVAL_SQL = PASSENGER_ROWS + """
SELECT s.survived, (SELECT avg(age) FROM passengers p WHERE p.survived = s.survived) AS avg_age
FROM (VALUES (0), (1)) AS s(survived)"""

_CELLS = "(VALUES ('male', 1), ('male', 2), ('male', 3), ('female', 1), ('female', 2), ('female', 3)) AS c(sex, band)"
_BAND = "CASE WHEN p.age <= 20 THEN 1 WHEN p.age <= 50 THEN 2 ELSE 3 END"

SEX_AGE_BANDS_SQL = PASSENGER_ROWS + f"""
SELECT c.sex, c.band, (SELECT count(*) FROM passengers p WHERE p.sex = c.sex AND {_BAND} = c.band) AS n
FROM {_CELLS}"""

SURVIVOR_SEX_AGE_BANDS_SQL = PASSENGER_ROWS + f"""
SELECT c.sex, c.band,
       (SELECT count(*) FROM passengers p WHERE p.survived = 1 AND p.sex = c.sex AND {_BAND} = c.band) AS n
FROM {_CELLS}"""

EMBARKATION_COUNTS_SQL = PASSENGER_ROWS + """
SELECT embarked, count(*) AS n FROM passengers GROUP BY embarked ORDER BY n ASC, embarked ASC NULLS FIRST"""

SURVIVORS_BY_CLASS_SQL = PASSENGER_ROWS + "SELECT pclass, count(*) AS n FROM passengers WHERE survived = 1 GROUP BY pclass"

YOUNG_SURVIVOR_COUNT_SQL = PASSENGER_ROWS + """
SELECT count(*) AS n FROM passengers WHERE survived = 1 AND pclass = '2nd' AND age < 30"""

YOUNG_MALE_SURVIVOR_COUNT_SQL = PASSENGER_ROWS + """
SELECT count(*) AS n FROM passengers WHERE survived = 1 AND pclass = '2nd' AND sex = 'male' AND age < 30"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = PASSENGER_ROWS + """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM passengers WHERE survived IS NOT NULL GROUP BY pclass, sex"""

PASSENGER_SQL = {
    "ingest_passengers": INGEST_PASSENGERS_SQL,
    "passenger_quarantine": PASSENGER_QUARANTINE_SQL,
    "avg_age_by_survival": AVG_AGE_BY_SURVIVAL_SQL,
    "sex_age_bands": SEX_AGE_BANDS_SQL,
    "survivor_sex_age_bands": SURVIVOR_SEX_AGE_BANDS_SQL,
    "embarkation_counts": EMBARKATION_COUNTS_SQL,
    "survivors_by_class": SURVIVORS_BY_CLASS_SQL,
    "young_survivor_count": YOUNG_SURVIVOR_COUNT_SQL,
    "young_male_survivor_count": YOUNG_MALE_SURVIVOR_COUNT_SQL,
    "survival_rate_by_class_sex": SURVIVAL_RATE_BY_CLASS_SEX_SQL,
}
