"""Reference SQL (DuckDB dialect) for the queries that plain SQL can state.

Each constant computes the same rows as the Spark job of the same name, over
the tables registered as views under their own names. They are written
independently of the Spark code: names are cleaned by splitting them into
alternating runs of word and non-word characters (DuckDB's regular
expressions have no look-behind), dates are matched with full-match patterns
and cast. Queries whose scores need a longest-common-subsequence have no
reference SQL here.
"""

from __future__ import annotations

# Unicode white space, as Python's str.split() sees it.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TITLES = "('Mr', 'Mrs', 'Ms', 'Dr', 'Jr', 'Sr', 'I', 'II', 'III')"
_Y = "([0-9]{4})"
_M = "(1[0-2]|0[1-9]|[1-9])"
_D = "(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
_DATETIME = _Y + "-" + _M + "-" + _D + _WS + "+(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])"
_US = _M + "/" + _D + "/" + _Y
_ISO = _Y + "-" + _M + "-" + _D


def _date_from(raw: str, pattern: str, y: int, m: int, d: int) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({raw}, '{pattern}', {i})"

    text = f"{part(y)} || '-' || lpad(trim({part(m)}), 2, '0') || '-' || lpad(trim({part(d)}), 2, '0')"
    return (
        f"CASE WHEN regexp_full_match({raw}, '{pattern}') AND {part(y)} <> '0000' "
        f"THEN try_cast({text} AS DATE) END"
    )


_DT = _date_from("individual_birthdate", _DATETIME, 1, 2, 3)
_USD = _date_from("individual_birthdate", _US, 3, 1, 2)
_ISOD = _date_from("individual_birthdate", _ISO, 1, 2, 3)

PEOPLE_KEYS_SQL = f"""
raw AS (
  SELECT 'S' AS side, row_no, record_id AS id_number, profession,
         individual_name, individual_birthdate, individual_gender
  FROM program_records
  UNION ALL
  SELECT 'T', row_no, license_id, profession,
         individual_name, individual_birthdate, individual_gender
  FROM license_records
),
runs AS (
  SELECT *, regexp_extract_all(individual_name, '[\\pL\\pN_]+|[^\\pL\\pN_]+') AS r FROM raw
),
stripped AS (
  SELECT *, list_aggregate(list_transform(range(1, len(r) + 1), lambda i:
           CASE WHEN r[i] IN {_TITLES} THEN ''
                WHEN i > 1 AND r[i - 1] IN {_TITLES} THEN regexp_replace(r[i], '^\\.?{_WS}*', '')
                ELSE r[i] END), 'string_agg', '') AS s
  FROM runs
),
keys AS (
  SELECT side, row_no, id_number, profession, individual_name, individual_birthdate, individual_gender,
         nullif(trim(regexp_replace(lower(s), '{_WS}+', ' ', 'g')), '') AS name_norm,
         coalesce({_DT}, {_USD}, {_ISOD}) AS birth_date,
         CASE WHEN individual_birthdate IS NULL THEN 'null'
              WHEN {_DT} IS NOT NULL THEN 'datetime'
              WHEN {_USD} IS NOT NULL THEN 'us'
              WHEN {_ISOD} IS NOT NULL THEN 'iso'
              ELSE 'invalid' END AS date_format,
         regexp_replace(lower(individual_gender), '^{_WS}+|{_WS}+$', '', 'g') AS gender_norm
  FROM stripped
)"""

NORMALIZE_NAMES_SQL = f"WITH {PEOPLE_KEYS_SQL} SELECT side, row_no, individual_name, name_norm FROM keys"

STANDARDIZE_DATES_SQL = f"WITH {PEOPLE_KEYS_SQL} SELECT side, row_no, individual_birthdate, birth_date FROM keys"

NORMALIZE_GENDER_SQL = f"WITH {PEOPLE_KEYS_SQL} SELECT side, row_no, individual_gender, gender_norm FROM keys"

SPLIT_NAMES_SQL = f"""WITH {PEOPLE_KEYS_SQL},
toks AS (SELECT side, row_no, name_norm, string_split(name_norm, ' ') AS t FROM keys)
SELECT side, row_no, t[1] AS given_name,
       CASE WHEN len(t) > 2 THEN array_to_string(t[2:len(t) - 1], ' ') END AS middle_name,
       t[len(t)] AS surname, CAST(len(t) AS INTEGER) AS n_tokens
FROM toks"""

DATE_FORMAT_PROFILE_SQL = f"""WITH {PEOPLE_KEYS_SQL}
SELECT side, date_format, count(*) AS n_rows FROM keys GROUP BY side, date_format"""

GENDER_VALUE_COUNTS_SQL = f"""WITH {PEOPLE_KEYS_SQL}
SELECT side, gender_norm, count(*) AS n_rows FROM keys GROUP BY side, gender_norm"""

MATCH_FIELD_QUALITY_SQL = f"""WITH {PEOPLE_KEYS_SQL}
SELECT side, profession, count(*) AS n_rows,
       count(*) FILTER (WHERE name_norm IS NULL) AS name_missing,
       count(*) FILTER (WHERE birth_date IS NULL) AS date_missing,
       count(*) FILTER (WHERE gender_norm IS NULL OR gender_norm = '') AS gender_missing,
       count(*) FILTER (WHERE birth_date = DATE '1900-01-01') AS placeholder_dates
FROM keys GROUP BY side, profession"""

BLOCKING_KEY_LOAD_SQL = f"""WITH {PEOPLE_KEYS_SQL},
per_side AS (
  SELECT birth_date, count(*) FILTER (WHERE side = 'S') AS n_source, count(*) FILTER (WHERE side = 'T') AS n_target
  FROM keys WHERE birth_date IS NOT NULL GROUP BY birth_date
)
SELECT birth_date, n_source, n_target, n_source * n_target AS n_pairs
FROM per_side WHERE n_source > 0 AND n_target > 0
ORDER BY n_pairs DESC, birth_date LIMIT 100"""

_EXACT = f"""WITH {PEOPLE_KEYS_SQL},
exact AS (
  SELECT s.row_no AS src_row_no, min(t.row_no) AS tgt_row_no, count(*) AS n_tied, max(t.row_no) AS max_tgt_row_no
  FROM keys s JOIN keys t
    ON s.side = 'S' AND t.side = 'T' AND s.name_norm = t.name_norm
   AND s.birth_date = t.birth_date AND s.gender_norm = t.gender_norm
  GROUP BY s.row_no
)"""

EXACT_LINK_SQL = _EXACT + " SELECT src_row_no, tgt_row_no, 100.0::DOUBLE AS match_score FROM exact"

TIED_EXACT_LINKS_SQL = _EXACT + " SELECT src_row_no, tgt_row_no, n_tied, max_tgt_row_no FROM exact WHERE n_tied >= 2"

UNLINKED_SQL = _EXACT + """ SELECT k.row_no AS src_row_no, k.id_number AS record_id
FROM keys k WHERE k.side = 'S' AND k.row_no NOT IN (SELECT src_row_no FROM exact)"""

CURRENT_PROGRAM_RECORDS_SQL = """
SELECT record_id, row_no, individual_name, individual_birthdate, individual_gender, profession, program,
       campus, cohort_year, completed_on, exported_at, notes
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC, row_no DESC) AS rn
      FROM program_records WHERE record_id IS NOT NULL)
WHERE rn = 1"""

CURRENT_LICENSE_RECORDS_SQL = """
SELECT license_id, row_no, individual_name, individual_birthdate, individual_gender, profession,
       license_status, issued_on, expires_on, jurisdiction, updated_at, remarks
FROM (SELECT *, row_number() OVER (PARTITION BY license_id ORDER BY updated_at DESC, row_no DESC) AS rn
      FROM license_records WHERE license_id IS NOT NULL)
WHERE rn = 1"""

LATEST_REVIEW_DECISIONS_SQL = """
SELECT record_id, license_id, decision, reviewer, decided_at, n_reviews
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY record_id, license_id) AS n_reviews
      FROM review_decisions
      WINDOW w AS (PARTITION BY record_id, license_id ORDER BY decided_at DESC, decision_id DESC))
WHERE rn = 1"""

REVIEW_PAIRS_SQL = """
SELECT p.row_no AS src_row_no, l.row_no AS tgt_row_no, d.record_id, d.license_id
FROM (SELECT DISTINCT record_id, license_id FROM review_decisions) d
JOIN program_records p ON p.record_id = d.record_id
JOIN license_records l ON l.license_id = d.license_id"""

FIELD_AGREEMENT_SQL = f"""WITH {PEOPLE_KEYS_SQL},
pairs AS ({REVIEW_PAIRS_SQL})
SELECT pairs.src_row_no, pairs.tgt_row_no,
       CASE WHEN s.birth_date = t.birth_date THEN 100 ELSE 0 END AS date_score,
       CASE WHEN s.gender_norm = t.gender_norm THEN 100 ELSE 0 END AS gender_score
FROM pairs
JOIN keys s ON s.side = 'S' AND s.row_no = pairs.src_row_no
JOIN keys t ON t.side = 'T' AND t.row_no = pairs.tgt_row_no"""

REPEATED_EXPORTS_SQL = """
SELECT record_id, count(*) AS n_rows,
       count(DISTINCT [individual_name, individual_birthdate, individual_gender]) AS n_versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM program_records WHERE record_id IS NOT NULL
GROUP BY record_id HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "normalize_names": NORMALIZE_NAMES_SQL,
    "standardize_dates": STANDARDIZE_DATES_SQL,
    "normalize_gender": NORMALIZE_GENDER_SQL,
    "split_names": SPLIT_NAMES_SQL,
    "date_format_profile": DATE_FORMAT_PROFILE_SQL,
    "gender_value_counts": GENDER_VALUE_COUNTS_SQL,
    "match_field_quality": MATCH_FIELD_QUALITY_SQL,
    "blocking_key_load": BLOCKING_KEY_LOAD_SQL,
    "exact_link": EXACT_LINK_SQL,
    "unlinked": UNLINKED_SQL,
    "latest_review_decisions": LATEST_REVIEW_DECISIONS_SQL,
    "review_pairs": REVIEW_PAIRS_SQL,
    "field_agreement": FIELD_AGREEMENT_SQL,
    "repeated_exports": REPEATED_EXPORTS_SQL,
}
