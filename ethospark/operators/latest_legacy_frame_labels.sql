-- Valid rows of the newest legacy file (greatest mtime, then greatest name).
SELECT * FROM ({migrate_legacy_frame_labels})
WHERE source_file = (SELECT source_file FROM legacy_frame_labels ORDER BY file_mtime DESC, source_file DESC LIMIT 1)
