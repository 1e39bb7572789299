-- Listed files that no manifest row expects.
SELECT path, size_bytes, modified_at FROM file_listing
WHERE path NOT IN (SELECT path FROM batch_manifest)
