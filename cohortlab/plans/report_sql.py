"""The study's tables stated as plain SQL (DuckDB dialect) over the four raw sources.

These are independent statements of what the Spark jobs compute, used to check them: the raw
tables are registered as views under their own names and each constant is run as is. They are
single-machine SQL and not part of any job.
"""

from __future__ import annotations

# Shared steps from the raw sources to the per-profile rollup.
STUDY_CTES = r"""
WITH parsed AS (
    SELECT message_id, ingested_ts, message,
           CASE WHEN json_valid(message) AND ltrim(message) LIKE '{%' THEN message::JSON END AS j
    FROM feedback_messages
), fields AS (
    SELECT message_id, ingested_ts, message, j,
        j->>'$.survey' AS survey,
        CASE
            WHEN json_type(j, '$.profileId') = 'VARCHAR' THEN
                CASE WHEN regexp_full_match(j->>'$.profileId', '[0-9]+') THEN TRY_CAST(j->>'$.profileId' AS BIGINT) END
            WHEN json_type(j, '$.profileId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.profileId' AS BIGINT)
            WHEN json_type(j, '$.profileId') = 'DOUBLE'
                 AND TRY_CAST(j->>'$.profileId' AS DOUBLE) = floor(TRY_CAST(j->>'$.profileId' AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(j->>'$.profileId' AS DOUBLE) AS BIGINT)
        END AS profile_id,
        CASE
            WHEN json_type(j, '$.userId') = 'VARCHAR' THEN
                CASE WHEN regexp_full_match(j->>'$.userId', '[0-9]+') THEN TRY_CAST(j->>'$.userId' AS BIGINT) END
            WHEN json_type(j, '$.userId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.userId' AS BIGINT)
            WHEN json_type(j, '$.userId') = 'DOUBLE'
                 AND TRY_CAST(j->>'$.userId' AS DOUBLE) = floor(TRY_CAST(j->>'$.userId' AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(j->>'$.userId' AS DOUBLE) AS BIGINT)
        END AS user_id,
        CASE WHEN json_type(j, '$.feedback.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(round(TRY_CAST(j->>'$.feedback.score' AS DOUBLE)) AS INTEGER) END AS ces_score,
        replace(j->>'$.feedback.comment', '"', '') AS ces_comment,
        j->>'$.payload."client-platform"' AS platform,
        CASE WHEN regexp_full_match(j->>'$.submittedDate', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
            THEN TRY_CAST(replace(regexp_replace(j->>'$.submittedDate', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS submitted_ts
    FROM parsed
), responses AS (
    SELECT profile_id, user_id, ces_score, ces_comment, submitted_ts AS survey_ts,
           CAST(submitted_ts AS DATE) AS survey_date, platform
    FROM fields
    WHERE j IS NOT NULL
      AND survey ILIKE '%BUSINESS_ONBOARDING_VERIFICATION_DROP_OFF_SURVEY%'
      AND submitted_ts >= TIMESTAMP '2024-10-01 00:00:00'
      AND profile_id IS NOT NULL AND profile_id <> 0
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY submitted_ts, message_id) = 1
), kyc AS (
    SELECT case_id, profile_id AS profile_text,
           CASE WHEN regexp_full_match(trim(profile_id, ' '), '[0-9]+') THEN TRY_CAST(trim(profile_id, ' ') AS BIGINT) END AS profile_id,
           created_ts, tier_three, contains_virtual_agent
    FROM support_cases
    WHERE first_contact_channel = 'chat' AND profile_type = 'BUSINESS' AND tier_one = 'kyc'
), anchor AS (
    SELECT r.profile_id, max(v.created_ts) AS verification_start_ts
    FROM responses r JOIN verification_attempts v ON v.profile_id = r.profile_id AND v.created_ts <= r.survey_ts
    GROUP BY r.profile_id
), anchored0 AS (
    SELECT r.*, a.verification_start_ts FROM responses r JOIN anchor a USING (profile_id)
), contacts AS (
    SELECT a.profile_id, count(*) AS n, min(k.created_ts) AS f, max(k.created_ts) AS l
    FROM anchored0 a JOIN kyc k
      ON k.profile_text = CAST(a.profile_id AS VARCHAR)
     AND k.created_ts >= a.verification_start_ts AND k.created_ts < a.survey_ts
    GROUP BY a.profile_id
), anchored AS (
    SELECT a.profile_id, a.user_id, a.ces_score, a.ces_comment, a.survey_ts, a.survey_date, a.platform,
           a.verification_start_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS kyc_contact_count,
           c.f AS first_kyc_contact_ts, c.l AS last_kyc_contact_ts,
           CASE WHEN coalesce(c.n, 0) > 0 THEN 1 ELSE 0 END AS had_kyc_contact
    FROM anchored0 a LEFT JOIN contacts c USING (profile_id)
), cohort AS (
    SELECT * FROM anchored WHERE had_kyc_contact = 1
    UNION ALL
    SELECT * FROM (
        SELECT * FROM anchored WHERE had_kyc_contact = 0
        QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(profile_id AS VARCHAR)), profile_id)
                <= (SELECT count(*) FROM anchored WHERE had_kyc_contact = 1)
    )
), valid AS (
    SELECT * FROM money_movements
    WHERE is_successful AND aggregation_type IS NOT NULL AND NOT (aggregation_type ILIKE '%duplicate%')
), prior AS (
    SELECT c.profile_id, count(m.profile_id) AS n
    FROM cohort c LEFT JOIN valid m ON m.profile_id = c.profile_id AND m.created_ts < c.verification_start_ts
    GROUP BY c.profile_id
), post AS (
    SELECT c.profile_id, m.transfer_id, CAST(m.created_ts AS DATE) AS transaction_date, m.amount
    FROM cohort c JOIN valid m ON m.profile_id = c.profile_id AND CAST(m.created_ts AS DATE) >= c.survey_date
    QUALIFY row_number() OVER (PARTITION BY c.profile_id, m.transfer_id ORDER BY m.created_ts, m.movement_id) = 1
), extract AS (
    SELECT c.profile_id, c.had_kyc_contact, c.ces_score, c.ces_comment, c.survey_date, c.platform,
           c.verification_start_ts, c.kyc_contact_count, c.first_kyc_contact_ts, c.last_kyc_contact_ts,
           CASE WHEN p.n > 0 THEN 1 ELSE 0 END AS is_existing_user, CAST(p.n AS BIGINT) AS pre_verif_txn_count,
           t.transfer_id, t.transaction_date, t.amount
    FROM cohort c JOIN prior p USING (profile_id) LEFT JOIN post t USING (profile_id)
), rollup AS (
    SELECT profile_id,
        any_value(had_kyc_contact) AS had_kyc_contact, any_value(ces_score) AS ces_score,
        any_value(ces_comment) AS ces_comment, any_value(survey_date) AS survey_date,
        any_value(platform) AS platform, any_value(verification_start_ts) AS verification_start_ts,
        any_value(kyc_contact_count) AS kyc_contact_count, any_value(first_kyc_contact_ts) AS first_kyc_contact_ts,
        any_value(last_kyc_contact_ts) AS last_kyc_contact_ts, any_value(is_existing_user) AS is_existing_user,
        any_value(pre_verif_txn_count) AS pre_verif_txn_count,
        min(transaction_date) AS first_transaction_date,
        first(amount ORDER BY transaction_date, transfer_id NULLS LAST) FILTER (WHERE amount IS NOT NULL) AS first_amount,
        CAST(count(DISTINCT transfer_id) AS BIGINT) AS send_count,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS send_value,
        CAST(date_diff('day', any_value(survey_date), min(transaction_date)) AS DOUBLE) AS time_to_first_transfer,
        CAST(date_trunc('month', any_value(survey_date)) AS DATE) AS survey_month,
        CASE WHEN min(transaction_date) IS NOT NULL THEN 1 ELSE 0 END AS converted
    FROM extract GROUP BY profile_id
), converters AS (
    SELECT * FROM rollup WHERE converted = 1
), dated AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY transaction_date, transfer_id NULLS LAST) AS ordinal
    FROM extract WHERE transaction_date IS NOT NULL
), second AS (
    SELECT profile_id, any_value(had_kyc_contact) AS had_kyc_contact, any_value(ces_score) AS ces_score,
           max(CASE WHEN ordinal = 1 THEN transaction_date END) AS first_txn_date,
           max(CASE WHEN ordinal = 2 THEN transaction_date END) AS second_txn_date
    FROM dated WHERE ordinal <= 2 GROUP BY profile_id HAVING count(*) = 2
)
"""

SURVEY_RESPONSES_SQL = STUDY_CTES + "SELECT * FROM responses"

KYC_CHAT_CASES_SQL = STUDY_CTES + "SELECT * FROM kyc"

ANCHORED_EXPOSURE_SQL = STUDY_CTES + "SELECT * FROM anchored"

BALANCED_COHORT_SQL = STUDY_CTES + "SELECT * FROM cohort"

PRIOR_ACTIVITY_SQL = STUDY_CTES + """
SELECT profile_id, CAST(n AS BIGINT) AS pre_verif_txn_count, CASE WHEN n > 0 THEN 1 ELSE 0 END AS is_existing_user
FROM prior"""

POST_SURVEY_TRANSFERS_SQL = STUDY_CTES + "SELECT * FROM post"

COHORT_EXTRACT_SQL = STUDY_CTES + "SELECT * FROM extract"

EXTRACT_CSV_ROUNDTRIP_SQL = COHORT_EXTRACT_SQL

PROFILE_ROLLUP_SQL = STUDY_CTES + "SELECT * FROM rollup"

VERIFICATION_SPAN_SQL = """
SELECT profile_id, CAST(count(DISTINCT verification_id) AS BIGINT) AS attempts,
       min(created_ts) AS first_attempt_ts, max(created_ts) AS latest_attempt_ts
FROM verification_attempts WHERE profile_id IS NOT NULL GROUP BY profile_id"""

CONTACT_SUMMARY_SINCE_CUTOFF_SQL = STUDY_CTES + """
SELECT r.profile_id, r.survey_ts, CAST(count(*) AS BIGINT) AS kyc_contact_count,
       min(k.created_ts) AS first_kyc_contact_ts, max(k.created_ts) AS last_kyc_contact_ts
FROM responses r JOIN kyc k ON k.profile_id = r.profile_id
 AND k.created_ts >= TIMESTAMP '2024-10-01 00:00:00' AND k.created_ts < r.survey_ts
GROUP BY r.profile_id, r.survey_ts"""

TRANSFER_TOTALS_SINCE_CUTOFF_SQL = STUDY_CTES + """
SELECT profile_id, CAST(count(DISTINCT transfer_id) AS BIGINT) AS tot_transfers,
       CAST(min(created_ts) AS DATE) AS first_transaction_date, CAST(sum(amount) AS DECIMAL(28, 2)) AS tot_vol
FROM valid WHERE created_ts >= TIMESTAMP '2024-10-01 00:00:00' AND profile_id IS NOT NULL
GROUP BY profile_id"""

CASE_KEY_MISMATCHES_SQL = STUDY_CTES + """
SELECT case_id, profile_text, profile_id, created_ts FROM kyc
WHERE profile_id IN (SELECT profile_id FROM responses) AND profile_text <> CAST(profile_id AS VARCHAR)"""

FIRST_LEG_PER_TRANSFER_SQL = STUDY_CTES + """
SELECT profile_id, transfer_id,
       arg_min_null(movement_id, (created_ts, movement_id)) AS first_movement_id,
       min(created_ts) AS first_created_ts,
       arg_min_null(amount, (created_ts, movement_id)) AS first_amount,
       CAST(count(*) AS BIGINT) AS valid_legs
FROM valid
WHERE created_ts >= TIMESTAMP '2024-10-01 00:00:00' AND profile_id IS NOT NULL AND transfer_id IS NOT NULL
GROUP BY profile_id, transfer_id"""

ARM_HEADLINE_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CAST(count(*) AS BIGINT) AS profiles, avg(ces_score) AS mean_score,
       CAST(sum(converted) AS BIGINT) AS converters,
       quantile_cont(CASE WHEN converted = 1 THEN send_count END, 0.5) AS median_transfers
FROM rollup GROUP BY had_kyc_contact"""

CONVERSION_BY_CONTACT_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CAST(count(*) AS BIGINT) AS profiles, CAST(sum(converted) AS BIGINT) AS converters,
       sum(converted) / count(*) AS rate
FROM rollup GROUP BY had_kyc_contact"""

CONVERSION_BY_TENURE_CONTACT_SQL = STUDY_CTES + """
, cells AS (
    SELECT is_existing_user, had_kyc_contact, CAST(count(*) AS BIGINT) AS profiles,
           CAST(sum(converted) AS BIGINT) AS converters, sum(converted) / count(*) AS rate
    FROM rollup GROUP BY is_existing_user, had_kyc_contact
)
SELECT c.*, (SELECT max(rate) FROM cells x WHERE x.is_existing_user = c.is_existing_user AND x.had_kyc_contact = 1)
          - (SELECT max(rate) FROM cells x WHERE x.is_existing_user = c.is_existing_user AND x.had_kyc_contact = 0) AS rate_gap
FROM cells c"""

SURVEY_MONTH_SUMMARY_SQL = STUDY_CTES + """
SELECT CAST(survey_month AS DATE) AS survey_month, had_kyc_contact, CAST(count(*) AS BIGINT) AS profiles,
       avg(ces_score) AS mean_score, CAST(sum(converted) AS BIGINT) AS converters, sum(converted) / count(*) AS rate
FROM rollup GROUP BY survey_month, had_kyc_contact"""

SCORE_BY_CONTACT_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CAST(count(*) AS BIGINT) AS converters, CAST(count(ces_score) AS BIGINT) AS scored,
       avg(ces_score) AS mean_score, quantile_cont(ces_score, 0.5) AS median_score
FROM converters GROUP BY had_kyc_contact"""

TRANSFERS_BY_SCORE_CONTACT_SQL = STUDY_CTES + """
SELECT 'arm' AS grain, had_kyc_contact, CAST(NULL AS INTEGER) AS ces_score,
       quantile_cont(send_count, 0.5) AS median_send_count, CAST(count(*) AS BIGINT) AS n
FROM converters GROUP BY had_kyc_contact
UNION ALL
SELECT 'score_arm', had_kyc_contact, ces_score, quantile_cont(send_count, 0.5), CAST(count(*) AS BIGINT)
FROM converters WHERE ces_score IS NOT NULL GROUP BY had_kyc_contact, ces_score"""

BAND_CONTACT_SUMMARY_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CASE WHEN ces_score >= 6 THEN '>5' ELSE '<=5' END AS ces_band,
       avg(send_count) AS mean_count, quantile_cont(send_count, 0.5) AS median_count,
       avg(CAST(send_value AS DOUBLE)) AS mean_value, quantile_cont(CAST(send_value AS DOUBLE), 0.5) AS median_value,
       CAST(count(*) AS BIGINT) AS n
FROM converters GROUP BY 1, 2"""

SCORE_DISTRIBUTION_SQL = STUDY_CTES + """
, grid AS (SELECT a AS had_kyc_contact, s AS ces_score FROM range(0, 2) t(a), range(1, 8) u(s))
SELECT g.had_kyc_contact, CAST(g.ces_score AS INTEGER) AS ces_score,
       CASE WHEN (SELECT count(*) FROM converters c WHERE c.had_kyc_contact = g.had_kyc_contact AND c.ces_score IS NOT NULL) > 0
            THEN (SELECT count(*) FROM converters c WHERE c.had_kyc_contact = g.had_kyc_contact AND c.ces_score = g.ces_score)
                 / (SELECT count(*) FROM converters c WHERE c.had_kyc_contact = g.had_kyc_contact AND c.ces_score IS NOT NULL)
       END AS share
FROM grid g"""

TENURE_CONTACT_SUMMARY_SQL = STUDY_CTES + """
SELECT CASE is_existing_user WHEN 0 THEN 'New' WHEN 1 THEN 'Existing' END AS user_type,
       CASE had_kyc_contact WHEN 0 THEN 'No contact' WHEN 1 THEN 'Contacted' END AS contact,
       CAST(count(DISTINCT profile_id) AS BIGINT) AS n,
       round_even(avg(ces_score), 2) AS mean_ces,
       round_even(quantile_cont(send_count, 0.5), 2) AS median_followon,
       round_even(avg(send_count), 2) AS mean_followon
FROM converters GROUP BY 1, 2"""

BAND_CONTACT_TENURE_MEDIANS_SQL = STUDY_CTES + """
, cells AS (
    SELECT CASE WHEN ces_score >= 6 THEN '>5' ELSE '<=5' END AS ces_band, had_kyc_contact, is_existing_user,
           quantile_cont(send_count, 0.5) AS median_count, quantile_cont(CAST(send_value AS DOUBLE), 0.5) AS median_value,
           count(DISTINCT profile_id) AS n
    FROM converters GROUP BY 1, 2, 3
), grid AS (
    SELECT b AS ces_band, a AS had_kyc_contact, e AS is_existing_user
    FROM (VALUES ('>5'), ('<=5')) t(b), (VALUES (0), (1)) u(a), (VALUES (0), (1)) v(e)
)
SELECT g.ces_band, g.had_kyc_contact, g.is_existing_user, c.median_count, c.median_value,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN cells c USING (ces_band, had_kyc_contact, is_existing_user)"""

TIME_TO_FIRST_TRANSFER_SUMMARY_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CAST(count(time_to_first_transfer) AS BIGINT) AS n, avg(time_to_first_transfer) AS mean_days,
       quantile_cont(time_to_first_transfer, 0.5) AS median_days,
       min(time_to_first_transfer) AS min_days, max(time_to_first_transfer) AS max_days
FROM converters GROUP BY had_kyc_contact"""

TIME_TO_SECOND_TRANSFER_SQL = STUDY_CTES + """
SELECT profile_id, had_kyc_contact, ces_score, first_txn_date, second_txn_date,
       CAST(date_diff('day', first_txn_date, second_txn_date) AS DOUBLE) AS days_to_2nd
FROM second"""

TRANSFER_ORDINALS_SQL = STUDY_CTES + """
SELECT profile_id, transfer_id, transaction_date, CAST(ordinal AS INTEGER) AS ordinal FROM dated"""

CONTACT_TIMING_SQL = STUDY_CTES + """
SELECT profile_id, kyc_contact_count,
       epoch_us(first_kyc_contact_ts) / 86400000000.0 - epoch_us(verification_start_ts) / 86400000000.0 AS days_to_first_contact,
       epoch_us(survey_ts) / 86400000000.0 - epoch_us(last_kyc_contact_ts) / 86400000000.0 AS days_last_contact_to_survey
FROM cohort WHERE had_kyc_contact = 1"""

REPEAT_RATE_BY_ARM_SQL = STUDY_CTES + """
SELECT had_kyc_contact, CAST(count(*) AS BIGINT) AS converters,
       CAST(count(s.profile_id) AS BIGINT) AS repeaters, count(s.profile_id) / count(*) AS repeat_rate
FROM converters c LEFT JOIN second s USING (profile_id, had_kyc_contact) GROUP BY had_kyc_contact"""

REPEAT_GAP_BOX_STATS_SQL = STUDY_CTES + """
, gaps AS (
    SELECT had_kyc_contact, CAST(date_diff('day', first_txn_date, second_txn_date) AS DOUBLE) AS d FROM second
), q AS (
    SELECT had_kyc_contact, CAST(count(*) AS BIGINT) AS n, avg(d) AS mean,
           quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.75) AS q3
    FROM gaps GROUP BY had_kyc_contact
)
SELECT q.*,
       (SELECT min(d) FROM gaps g WHERE g.had_kyc_contact = q.had_kyc_contact AND d >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(d) FROM gaps g WHERE g.had_kyc_contact = q.had_kyc_contact AND d <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q"""

FOLLOWON_CAPS_SQL = STUDY_CTES + """
SELECT 'count' AS outcome, CAST(count(*) AS BIGINT) AS n, quantile_cont(CAST(send_count - 1 AS DOUBLE), 0.95) AS cap
FROM converters WHERE send_count - 1 >= 0
UNION ALL
SELECT 'value', CAST(count(*) AS BIGINT), quantile_cont(CAST(send_value - first_amount AS DOUBLE), 0.95)
FROM converters WHERE send_value - first_amount > 0"""

WINSORIZED_FOLLOWON_SQL = FOLLOWON_CAPS_SQL.replace(STUDY_CTES, STUDY_CTES + ", caps AS (", 1) + """
)
SELECT profile_id, CAST(send_count - 1 AS BIGINT) AS followon_count,
       CASE WHEN send_count - 1 >= 0 THEN least(CAST(send_count - 1 AS DOUBLE), (SELECT cap FROM caps WHERE outcome = 'count')) END AS followon_count_w,
       CAST(send_value - first_amount AS DOUBLE) AS followon_value,
       CASE WHEN send_value - first_amount > 0 THEN least(CAST(send_value - first_amount AS DOUBLE), (SELECT cap FROM caps WHERE outcome = 'value')) END AS followon_value_w
FROM converters"""

EXISTING_USER_SHARE_SQL = STUDY_CTES + """
, flags AS (
    SELECT a.profile_id, a.had_kyc_contact,
           EXISTS (SELECT 1 FROM valid m WHERE m.profile_id = a.profile_id AND m.created_ts < a.verification_start_ts) AS e
    FROM anchored a
)
SELECT CAST(had_kyc_contact AS VARCHAR) AS arm, CAST(count(*) AS BIGINT) AS anchored,
       CAST(count(*) FILTER (WHERE e) AS BIGINT) AS existing, count(*) FILTER (WHERE e) / count(*) AS share
FROM flags GROUP BY had_kyc_contact
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE e) AS BIGINT), count(*) FILTER (WHERE e) / count(*)
FROM flags"""

POPULATION_COMPARISON_SQL = STUDY_CTES + """
, summary AS (
    SELECT r.profile_id FROM responses r JOIN kyc k ON k.profile_id = r.profile_id
     AND k.created_ts >= TIMESTAMP '2024-10-01 00:00:00' AND k.created_ts < r.survey_ts
    GROUP BY r.profile_id
), contacted AS (
    SELECT profile_id FROM summary WHERE profile_id IN (SELECT profile_id FROM verification_attempts)
), totals AS (
    SELECT profile_id, count(DISTINCT transfer_id) AS tot_transfers, CAST(min(created_ts) AS DATE) AS first_transaction_date,
           sum(amount) AS tot_vol
    FROM valid WHERE created_ts >= TIMESTAMP '2024-10-01 00:00:00' AND profile_id IS NOT NULL GROUP BY profile_id
)
SELECT CASE WHEN r.profile_id IN (SELECT profile_id FROM contacted) THEN 'has kyc contact' ELSE 'no kyc contact' END AS has_kyc_contact,
       CASE WHEN r.ces_score > 5 THEN '>5' ELSE '<=5' END AS ces_band,
       CAST(count(DISTINCT r.profile_id) AS BIGINT) AS profiles,
       CAST(sum(t.tot_transfers) AS DOUBLE) / count(DISTINCT r.profile_id) AS trans_per_profile,
       CAST(sum(t.tot_vol) AS DOUBLE) / count(DISTINCT r.profile_id) AS vol_per_profile
FROM responses r LEFT JOIN totals t ON t.profile_id = r.profile_id AND t.first_transaction_date >= r.survey_date
GROUP BY 1, 2"""

FEEDBACK_QUARANTINE_SQL = STUDY_CTES + """
SELECT DISTINCT message_id, ingested_ts,
       CASE WHEN j IS NULL THEN 'invalid_json'
            WHEN profile_id IS NULL OR profile_id = 0 THEN 'missing_profile'
            WHEN submitted_ts IS NULL THEN 'bad_date' END AS reason,
       message
FROM fields
WHERE j IS NULL OR profile_id IS NULL OR profile_id = 0 OR submitted_ts IS NULL"""

SOURCE_LOAD_CHECK_SQL = """
SELECT 'feedback_messages' AS table_name, (SELECT count(*) FROM feedback_messages) AS rows,
       (SELECT count(DISTINCT message_id) FROM feedback_messages) AS distinct_ids,
       (SELECT count(*) FROM feedback_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feedback_messages)) AS repeated_rows
UNION ALL
SELECT 'verification_attempts', (SELECT count(*) FROM verification_attempts),
       (SELECT count(DISTINCT verification_id) FROM verification_attempts),
       (SELECT count(*) FROM verification_attempts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM verification_attempts))
UNION ALL
SELECT 'support_cases', (SELECT count(*) FROM support_cases), (SELECT count(DISTINCT case_id) FROM support_cases),
       (SELECT count(*) FROM support_cases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_cases))
UNION ALL
SELECT 'money_movements', (SELECT count(*) FROM money_movements), (SELECT count(DISTINCT movement_id) FROM money_movements),
       (SELECT count(*) FROM money_movements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM money_movements))"""

COHORT_FUNNEL_SQL = STUDY_CTES + """
SELECT 'messages' AS stage, (SELECT count(DISTINCT message_id) FROM feedback_messages) AS count
UNION ALL SELECT 'respondents', (SELECT count(*) FROM responses)
UNION ALL SELECT 'anchored', (SELECT count(*) FROM anchored)
UNION ALL SELECT 'contacted', (SELECT count(*) FROM anchored WHERE had_kyc_contact = 1)
UNION ALL SELECT 'pool', (SELECT count(*) FROM anchored WHERE had_kyc_contact = 0)
UNION ALL SELECT 'cohort', (SELECT count(*) FROM cohort)
UNION ALL SELECT 'existing', (SELECT count(*) FROM rollup WHERE is_existing_user = 1)
UNION ALL SELECT 'converters', (SELECT count(*) FROM rollup WHERE converted = 1)
UNION ALL SELECT 'repeats', (SELECT count(*) FROM second)
UNION ALL SELECT 'extract', (SELECT count(*) FROM extract)"""

COHORT_OVERVIEW_SQL = STUDY_CTES + """
SELECT 'profiles' AS measure, 'all' AS level, CAST(count(*) AS DOUBLE) AS value FROM rollup HAVING count(*) > 0
UNION ALL SELECT 'platform', platform, count(*) FROM rollup WHERE platform IS NOT NULL GROUP BY platform
UNION ALL SELECT 'had_kyc_contact', CAST(had_kyc_contact AS VARCHAR), count(*) FROM rollup GROUP BY had_kyc_contact
UNION ALL SELECT 'is_existing_user', CAST(is_existing_user AS VARCHAR), count(*) FROM rollup GROUP BY is_existing_user
UNION ALL SELECT 'converters', 'all', sum(converted) FROM rollup HAVING count(*) > 0
UNION ALL SELECT 'mean_kyc_contact_count', 'contacted', avg(kyc_contact_count) FROM rollup WHERE had_kyc_contact = 1 HAVING count(*) > 0
UNION ALL SELECT 'mean_ces_score', CAST(had_kyc_contact AS VARCHAR), avg(ces_score) FROM rollup GROUP BY had_kyc_contact"""

CONTACT_RATE_MONITOR_SQL = STUDY_CTES + """, episodes AS (
    SELECT profile_id, created_ts AS started, lead(created_ts) OVER (PARTITION BY profile_id ORDER BY created_ts) AS ended
    FROM (SELECT DISTINCT profile_id, created_ts FROM verification_attempts WHERE profile_id IS NOT NULL AND created_ts IS NOT NULL)
), rated AS (
    SELECT date_trunc('month', started)::DATE AS month, count(*) AS episodes,
           CAST(sum(CASE WHEN EXISTS (
               SELECT 1 FROM kyc k WHERE k.profile_text = CAST(e.profile_id AS VARCHAR)
                 AND k.created_ts >= e.started AND (e.ended IS NULL OR k.created_ts < e.ended)) THEN 1 ELSE 0 END) AS BIGINT) AS contacted
    FROM episodes e GROUP BY 1
)
SELECT month, episodes, contacted, contacted / episodes AS contact_rate,
       (SELECT count(*) FROM anchored a WHERE date_trunc('month', a.verification_start_ts)::DATE = r.month) AS responses,
       (SELECT avg(ces_score) FROM anchored a WHERE date_trunc('month', a.verification_start_ts)::DATE = r.month) AS mean_score
FROM rated r"""

FIRST_TRANSFER_CURVE_SQL = STUDY_CTES + """, subjects AS (
    SELECT had_kyc_contact, converted, CAST(CASE WHEN converted = 1 THEN time_to_first_transfer
           ELSE (SELECT max(created_ts)::DATE FROM money_movements) - survey_date END AS INTEGER) AS day
    FROM rollup
), days AS (
    SELECT had_kyc_contact, day, sum(converted) AS n FROM subjects GROUP BY ALL HAVING sum(converted) > 0
), risk AS (
    SELECT d.*, (SELECT count(*) FROM subjects s WHERE s.had_kyc_contact = d.had_kyc_contact AND s.day >= d.day) AS at_risk FROM days d
)
SELECT had_kyc_contact, day, at_risk, CAST(n AS BIGINT) AS first_transfers,
       1 - (SELECT product(1 - e.n / e.at_risk) FROM risk e
            WHERE e.had_kyc_contact = r.had_kyc_contact AND e.day <= r.day) AS converted_share
FROM risk r"""

COMMENT_TERMS_BY_BAND_SQL = STUDY_CTES + r""", written AS (
    SELECT coalesce(ces_score >= 6, false) AS high,
           list_distinct(list_transform(regexp_extract_all(ces_comment, '\p{L}[\p{L}\p{M}]*'), lambda t: lower(t))) AS terms
    FROM responses WHERE regexp_matches(ces_comment, '\p{L}')
), used AS (
    SELECT term, count(*) FILTER (NOT high) AS low_comments, count(*) FILTER (high) AS high_comments
    FROM (SELECT high, unnest(terms) AS term FROM written) GROUP BY term
), totals AS (
    SELECT nullif(count(*) FILTER (NOT high), 0) AS low, nullif(count(*) FILTER (high), 0) AS high FROM written
)
SELECT term, low_comments, high_comments, low_comments / low AS low_share, high_comments / high AS high_share,
       low_comments / low - high_comments / high AS share_gap
FROM used, totals"""

ONBOARDING_PATHS_SQL = STUDY_CTES + """, events AS (
    SELECT profile_id, created_ts AS happened, 1 AS step FROM verification_attempts WHERE profile_id IS NOT NULL AND created_ts IS NOT NULL
    UNION SELECT profile_id, survey_ts, 2 FROM responses
    UNION SELECT profile_id, created_ts, 3 FROM kyc WHERE profile_text = CAST(profile_id AS VARCHAR)
    UNION SELECT profile_id, created_ts, 4 FROM valid WHERE profile_id IS NOT NULL
), begun AS (
    SELECT profile_id, min(happened) AS started FROM events WHERE step = 1 GROUP BY profile_id
), ended AS (
    SELECT profile_id, min(happened) AS sent FROM events JOIN begun USING (profile_id) WHERE step = 4 AND happened >= started GROUP BY profile_id
), steps AS (
    SELECT *, lag(step) OVER (PARTITION BY profile_id ORDER BY happened, step) AS earlier
    FROM events JOIN begun USING (profile_id) LEFT JOIN ended USING (profile_id)
    WHERE happened >= started AND happened <= coalesce(sent, happened)
), routes AS (
    SELECT profile_id, string_agg(substr('VSCT', step, 1), '' ORDER BY happened, step) AS path,
           any_value((epoch_us(sent) - epoch_us(started)) / 86400000000.0) AS days
    FROM steps WHERE earlier IS DISTINCT FROM step GROUP BY profile_id
)
SELECT path, count(*) AS profiles, CAST(path LIKE '%T' AS INTEGER) AS transferred, median(days) AS median_days
FROM routes GROUP BY path"""

TRANSFER_EVENT_STUDY_SQL = STUDY_CTES + """, people AS (
    SELECT profile_id, had_kyc_contact, verification_start_ts AS started,
           CAST(EXISTS (SELECT 1 FROM valid v WHERE v.profile_id = a.profile_id AND v.created_ts < a.verification_start_ts) AS INTEGER) AS is_existing_user
    FROM anchored a
), weeks AS (
    SELECT p.*, CAST(w AS INTEGER) AS week, started + to_days(CAST(7 * w AS INTEGER)) AS begins, started + to_days(CAST(7 * w + 7 AS INTEGER)) AS ends
    FROM people p, range(-80, 80) r(w)
), seen AS (
    SELECT * FROM weeks WHERE begins >= (SELECT min(created_ts) FROM money_movements) AND ends <= (SELECT max(created_ts) FROM money_movements)
), transfers AS (
    SELECT profile_id, min(created_ts) AS at FROM valid WHERE transfer_id IS NOT NULL GROUP BY profile_id, transfer_id
), sent AS (
    SELECT s.profile_id, s.week, count(*) AS n FROM seen s JOIN transfers t ON t.profile_id = s.profile_id AND t.at >= s.begins AND t.at < s.ends
    GROUP BY ALL
)
SELECT had_kyc_contact, is_existing_user, week, count(*) AS observed, count(n) AS active, CAST(coalesce(sum(n), 0) AS BIGINT) AS transfers,
       coalesce(sum(n), 0) / count(*) AS transfers_per_profile
FROM seen LEFT JOIN sent USING (profile_id, week) GROUP BY ALL"""

CONTACT_TOPIC_OUTCOMES_SQL = STUDY_CTES + """, outcomes AS (
    SELECT *, CAST(EXISTS (SELECT 1 FROM valid v WHERE v.profile_id = a.profile_id AND CAST(v.created_ts AS DATE) >= a.survey_date) AS INTEGER) AS sent
    FROM anchored a
), chats AS (
    SELECT o.profile_id, o.ces_score, o.sent, k.tier_three, k.contains_virtual_agent, count(*) AS n
    FROM outcomes o JOIN kyc k ON k.profile_text = CAST(o.profile_id AS VARCHAR)
     AND k.created_ts >= o.verification_start_ts AND k.created_ts < o.survey_ts
    GROUP BY ALL
), usual AS (
    SELECT avg(ces_score) AS score, avg(sent) AS rate FROM outcomes WHERE had_kyc_contact = 0
)
SELECT tier_three, contains_virtual_agent, CAST(sum(n) AS BIGINT) AS contacts, count(*) AS respondents,
       avg(ces_score) AS mean_score, avg(sent) AS rate,
       avg(ces_score) - (SELECT score FROM usual) AS score_gap, avg(sent) - (SELECT rate FROM usual) AS rate_gap
FROM chats GROUP BY tier_three, contains_virtual_agent"""

CONVERSION_BY_SURVEY_MONTH_SQL = STUDY_CTES + """
SELECT survey_month, had_kyc_contact, count(*) AS n, avg(converted) AS rate,
       max(avg(converted)) FILTER (had_kyc_contact = 1) OVER month - max(avg(converted)) FILTER (had_kyc_contact = 0) OVER month AS rate_gap
FROM rollup GROUP BY survey_month, had_kyc_contact WINDOW month AS (PARTITION BY survey_month)"""

# Report name -> DuckDB SQL that states its result, for the reports whose result SQL can state exactly.
ORACLE_SQL: dict[str, str] = {
    "survey_responses": SURVEY_RESPONSES_SQL,
    "kyc_chat_cases": KYC_CHAT_CASES_SQL,
    "anchored_exposure": ANCHORED_EXPOSURE_SQL,
    "balanced_cohort": BALANCED_COHORT_SQL,
    "prior_activity": PRIOR_ACTIVITY_SQL,
    "post_survey_transfers": POST_SURVEY_TRANSFERS_SQL,
    "cohort_extract": COHORT_EXTRACT_SQL,
    "extract_csv_roundtrip": EXTRACT_CSV_ROUNDTRIP_SQL,
    "profile_rollup": PROFILE_ROLLUP_SQL,
    "verification_span": VERIFICATION_SPAN_SQL,
    "contact_summary_since_cutoff": CONTACT_SUMMARY_SINCE_CUTOFF_SQL,
    "transfer_totals_since_cutoff": TRANSFER_TOTALS_SINCE_CUTOFF_SQL,
    "case_key_mismatches": CASE_KEY_MISMATCHES_SQL,
    "first_leg_per_transfer": FIRST_LEG_PER_TRANSFER_SQL,
    "arm_headline": ARM_HEADLINE_SQL,
    "conversion_by_contact": CONVERSION_BY_CONTACT_SQL,
    "conversion_by_tenure_contact": CONVERSION_BY_TENURE_CONTACT_SQL,
    "survey_month_summary": SURVEY_MONTH_SUMMARY_SQL,
    "score_by_contact": SCORE_BY_CONTACT_SQL,
    "transfers_by_score_contact": TRANSFERS_BY_SCORE_CONTACT_SQL,
    "band_contact_summary": BAND_CONTACT_SUMMARY_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "tenure_contact_summary": TENURE_CONTACT_SUMMARY_SQL,
    "band_contact_tenure_medians": BAND_CONTACT_TENURE_MEDIANS_SQL,
    "time_to_first_transfer_summary": TIME_TO_FIRST_TRANSFER_SUMMARY_SQL,
    "time_to_second_transfer": TIME_TO_SECOND_TRANSFER_SQL,
    "transfer_ordinals": TRANSFER_ORDINALS_SQL,
    "contact_timing": CONTACT_TIMING_SQL,
    "repeat_rate_by_arm": REPEAT_RATE_BY_ARM_SQL,
    "repeat_gap_box_stats": REPEAT_GAP_BOX_STATS_SQL,
    "followon_caps": FOLLOWON_CAPS_SQL,
    "winsorized_followon": WINSORIZED_FOLLOWON_SQL,
    "existing_user_share": EXISTING_USER_SHARE_SQL,
    "population_comparison": POPULATION_COMPARISON_SQL,
    "feedback_quarantine": FEEDBACK_QUARANTINE_SQL,
    "source_load_check": SOURCE_LOAD_CHECK_SQL,
    "cohort_funnel": COHORT_FUNNEL_SQL,
    "cohort_overview": COHORT_OVERVIEW_SQL,
    "contact_rate_monitor": CONTACT_RATE_MONITOR_SQL,
    "first_transfer_curve": FIRST_TRANSFER_CURVE_SQL,
    "comment_terms_by_band": COMMENT_TERMS_BY_BAND_SQL,
    "onboarding_paths": ONBOARDING_PATHS_SQL,
    "transfer_event_study": TRANSFER_EVENT_STUDY_SQL,
    "contact_topic_outcomes": CONTACT_TOPIC_OUTCOMES_SQL,
    "conversion_by_survey_month": CONVERSION_BY_SURVEY_MONTH_SQL,
}
