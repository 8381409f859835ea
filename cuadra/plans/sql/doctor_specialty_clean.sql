-- Distinct links between known doctors and known specialties.
SELECT DISTINCT ds.doctor_id, ds.specialty_id, s.name AS specialty
FROM doctor_specialty ds JOIN doctor d ON d.doctor_id = ds.doctor_id JOIN code_book s ON s.code_set = 'specialty' AND s.code_id = ds.specialty_id
