-- Every Unicode white space character, as one text.
SELECT string_agg(chr(point::INT), '') AS characters
FROM range(1, 12289) AS points(point)
WHERE point BETWEEN 9 AND 13 OR point BETWEEN 28 AND 32 OR point BETWEEN 8192 AND 8202
   OR point IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
