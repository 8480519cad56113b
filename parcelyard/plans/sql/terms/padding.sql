-- The characters that trimming removes.
SELECT ' ' || chr(9) || chr(11) || chr(13) || chr(10) || chr(0) AS characters
