-- Patients that agree in birth date, first name and one surname, directly or through others, share the smallest id.
WITH RECURSIVE p AS (
  SELECT patient_id, birth_date, nullif(upper(trim(regexp_replace(nfc_normalize(first_name), '\s+', ' ', 'g'))), '') AS f,
         nullif(upper(trim(regexp_replace(nfc_normalize(surname1), '\s+', ' ', 'g'))), '') AS s1,
         nullif(upper(trim(regexp_replace(nfc_normalize(surname2), '\s+', ' ', 'g'))), '') AS s2
  FROM patient),
l AS (SELECT a.patient_id AS a, b.patient_id AS b FROM p a JOIN p b ON a.birth_date = b.birth_date AND a.f = b.f AND (a.s1 = b.s1 OR a.s2 = b.s2)),
r AS (SELECT patient_id AS a, patient_id AS b FROM p UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
m AS (SELECT a AS patient_id, min(b) AS master_id FROM r GROUP BY a)
SELECT patient_id, master_id, count(*) OVER (PARTITION BY master_id) AS records FROM m
