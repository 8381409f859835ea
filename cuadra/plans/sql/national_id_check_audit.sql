-- People whose stored check character is missing or differs from the modulo-11 check of their id.
WITH people AS (
  SELECT 'doctor' AS source, doctor_id AS person_id, check_digit AS stored FROM doctor
  UNION ALL SELECT 'patient', patient_id, check_digit FROM patient
  UNION ALL SELECT 'debtor', debtor_id, check_digit FROM debtor
),
e AS (
  SELECT *, 11 - (list_sum(list_transform(range(length(CAST(person_id AS VARCHAR))),
              lambda i: CAST(substr(reverse(CAST(person_id AS VARCHAR)), i + 1, 1) AS INTEGER) * (i % 6 + 2))) % 11) AS r
  FROM people
)
SELECT source, person_id, stored, CASE WHEN r = 11 THEN '0' WHEN r = 10 THEN 'K' ELSE CAST(r AS VARCHAR) END AS expected
FROM e
WHERE stored IS NULL OR upper(trim(stored)) <> CASE WHEN r = 11 THEN '0' WHEN r = 10 THEN 'K' ELSE CAST(r AS VARCHAR) END
