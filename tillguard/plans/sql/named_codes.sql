-- The training codes, with the text by which a request names each id.
SELECT *, CASE key_kind WHEN 'customer' THEN 'C_' ELSE 'T_' END || key_id AS id_text
FROM $training_codes
