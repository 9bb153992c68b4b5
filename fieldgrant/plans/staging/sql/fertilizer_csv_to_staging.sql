WITH $fertilizer_export
FROM fertilizer_export
