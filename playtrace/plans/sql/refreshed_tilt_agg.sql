-- The labelled base table of the merged log.
-- uses: merged_log AS current_log, tilt_agg
SELECT * FROM tilt_agg
