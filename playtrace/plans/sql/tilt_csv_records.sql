-- The labelled base table as text, empty values being null.
-- uses: tilt_agg
SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM tilt_agg
