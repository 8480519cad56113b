-- The lines after the header, beside the headings of their file (also last first).
SELECT l.*, h.cells AS headings, coalesce(len(l.cells) = len(h.cells), false) AS is_record
FROM feed_cells l
LEFT JOIN feed_cells h ON h.feed = l.feed AND h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no <> 1
