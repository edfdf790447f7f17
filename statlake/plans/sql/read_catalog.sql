-- The catalog as landed.
SELECT code, name, theme_code, comment, source, source_url, row_pos FROM series_catalog
